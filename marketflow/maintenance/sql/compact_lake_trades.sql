SELECT trades.* EXCLUDE (record_metadata), copies
FROM ${distinct_trades} AS trades
JOIN (SELECT trade_id, count(*) AS copies FROM lake_trades GROUP BY trade_id) USING (trade_id)
