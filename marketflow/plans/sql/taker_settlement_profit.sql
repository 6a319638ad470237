WITH settled AS (
    SELECT
        series.category,
        taker_side,
        if(taker_side = 'yes', yes_price_dollars, no_price_dollars) * count_fp AS paid,
        if(taker_side = result, count_fp, 0) AS received
    FROM store_trades
    JOIN store_markets USING (ticker)
    LEFT JOIN store_series AS series ON series.ticker = event_ticker
    WHERE result IN ('yes', 'no') AND taker_side IN ('yes', 'no')
)
SELECT
    category,
    taker_side,
    count(*) AS trade_count,
    sum(paid)::DECIMAL(38, 6) AS cost,
    sum(received)::DECIMAL(38, 6) AS payout,
    sum(received - paid)::DECIMAL(38, 6) AS profit
FROM settled
WHERE paid IS NOT NULL
GROUP BY ALL
