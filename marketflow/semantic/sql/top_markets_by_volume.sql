SELECT ticker, title, status, last_price_dollars, volume_24h_fp, open_interest_fp
FROM ${current_markets}
WHERE status = 'active'
ORDER BY volume_24h_fp DESC NULLS LAST, ticker
LIMIT 10
