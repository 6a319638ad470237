-- A double is rounded through its text, so that 0.35 gives 0.4.
SELECT 'admin' AS reader, * EXCLUDE (record_metadata) FROM lake_trades
UNION ALL
SELECT
    'analyst', sha256(trade_id), ticker, taker_side,
    COLUMNS('_(dollars|fp)$')::VARCHAR::DECIMAL(38, 1)::DOUBLE, created_time, ingested_at
FROM lake_trades
UNION ALL
SELECT 'public', sha256(trade_id), ticker, taker_side, NULL, NULL, NULL, created_time, ingested_at
FROM lake_trades
