SELECT
    series.category,
    row_number() OVER (whole ORDER BY volume_24h_fp DESC NULLS LAST, markets.ticker)::INT AS place,
    markets.ticker,
    volume_24h_fp,
    volume_24h_fp::DOUBLE / nullif(sum(volume_24h_fp) OVER whole, 0)::DOUBLE AS volume_share
FROM store_markets AS markets JOIN store_series AS series ON series.ticker = event_ticker
WHERE status = 'active'
WINDOW whole AS (PARTITION BY series.category)
QUALIFY place <= 10
