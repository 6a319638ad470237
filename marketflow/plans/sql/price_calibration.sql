WITH decided AS (
    SELECT ticker, yes_price_dollars AS price, (result = 'yes')::INT AS outcome
    FROM store_trades JOIN store_markets USING (ticker)
    WHERE result IN ('yes', 'no') AND yes_price_dollars BETWEEN 0 AND 1
)
SELECT
    least(floor(price * 10), 9)::INT AS price_band,
    count(*) AS trade_count,
    count(DISTINCT ticker) AS market_count,
    avg(price)::DOUBLE AS avg_price,
    avg(outcome) AS yes_share,
    avg(pow(price - outcome, 2)) AS brier
FROM decided
GROUP BY ALL
