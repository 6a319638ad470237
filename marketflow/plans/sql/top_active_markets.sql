SELECT
    ticker, title, status,
    last_price_dollars AS price, volume_24h_fp AS vol_24h, open_interest_fp AS oi,
    strftime(timezone('UTC', close_time), '%Y-%m-%d %H:%M') AS closes
FROM store_markets
WHERE status = 'active'
ORDER BY vol_24h DESC NULLS LAST, ticker
LIMIT 20
