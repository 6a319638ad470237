SELECT markets.* EXCLUDE (record_metadata), snapshots
FROM ${current_markets} AS markets
JOIN (SELECT ticker, count(*) AS snapshots FROM lake_markets GROUP BY ticker) USING (ticker)
