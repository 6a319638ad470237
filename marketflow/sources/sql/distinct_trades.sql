-- The first loaded copy of each trade.
SELECT * FROM lake_trades
QUALIFY row_number() OVER (
    PARTITION BY trade_id ORDER BY ingested_at NULLS LAST, record_metadata
) = 1
