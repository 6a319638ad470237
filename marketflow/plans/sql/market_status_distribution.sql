SELECT status, count(*) AS cnt FROM store_markets GROUP BY ALL
