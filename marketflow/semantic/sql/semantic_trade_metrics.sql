SELECT
    category, frequency, market_type, taker_side,
    count(*) AS trade_count,
    sum(count_fp) AS total_contracts,
    avg(yes_price_dollars) AS avg_yes_price,
    avg(no_price_dollars) AS avg_no_price
FROM ${distinct_trades} AS trades LEFT JOIN ${markets_with_series} AS markets USING (ticker)
GROUP BY ALL
