SELECT
    ticker,
    timezone('UTC', date_trunc('hour', timezone('UTC', created_time))) AS hour_start,
    first(yes_price_dollars ORDER BY created_time, trade_id) AS open_price,
    max(yes_price_dollars) AS high_price,
    min(yes_price_dollars) AS low_price,
    last(yes_price_dollars ORDER BY created_time, trade_id) AS close_price,
    count(*) AS trade_count,
    sum(count_fp) AS contracts,
    sum(yes_price_dollars * count_fp) / sum(count_fp) AS vwap
FROM ${distinct_trades}
WHERE yes_price_dollars BETWEEN 0 AND 1 AND count_fp > 0
GROUP BY ALL
