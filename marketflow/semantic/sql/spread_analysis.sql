SELECT
    ticker, title, yes_ask_dollars - yes_bid_dollars AS spread,
    yes_bid_dollars, yes_ask_dollars, volume_24h_fp
FROM ${current_markets}
WHERE status = 'active' AND spread IS NOT NULL
ORDER BY spread DESC, ticker
LIMIT 20
