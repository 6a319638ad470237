SELECT
    ticker,
    count(*) AS trade_count,
    sum(count_fp)::DECIMAL(30, 2) AS contracts,
    min(created_time) AS first_trade,
    max(created_time) AS last_trade
FROM store_trades
WHERE ticker NOT IN (SELECT ticker FROM store_markets)
GROUP BY ticker
