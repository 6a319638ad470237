-- What the lake's suites count, with a row for each table.
WITH lake (table_name, ticker, ingested_at, least_price) AS (
    SELECT 'lake_series', ticker, ingested_at, NULL FROM lake_series
    UNION ALL SELECT 'lake_markets', ticker, ingested_at, last_price_dollars FROM lake_markets
    UNION ALL SELECT 'lake_trades', ticker, ingested_at, least(yes_price_dollars, no_price_dollars)
        FROM lake_trades
), widths AS (
    SELECT table_name, count(*) AS width FROM information_schema.columns
    WHERE table_name IN ('lake_series', 'lake_markets', 'lake_trades')
    GROUP BY table_name
)
SELECT
    table_name,
    MAP {
        'tables': count(*) OVER (),
        'columns': width,
        'rows': count(lake.table_name),
        'null tickers': count(lake.table_name) - count(ticker),
        'last day': count(*) FILTER (ingested_at > TIMESTAMPTZ '2025-03-30 12:00:00+00'),
        'last hour': count(*) FILTER (ingested_at > TIMESTAMPTZ '2025-03-31 11:00:00+00'),
        'negative': count(*) FILTER (least_price < 0)
    } AS counts
FROM widths LEFT JOIN lake USING (table_name)
GROUP BY table_name, width
