SELECT
    trade_id, ticker, created_time,
    count(*) OVER past_day AS trades_24h,
    (sum(coalesce(count_fp, 0)) OVER past_day)::DECIMAL(30, 2) AS contracts_24h
FROM store_trades
WINDOW past_day AS (
    PARTITION BY ticker ORDER BY epoch_us(created_time)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
