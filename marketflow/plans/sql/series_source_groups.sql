WITH RECURSIVE entries AS (
    SELECT ticker, unnest(json_extract(try_cast(settlement_sources AS JSON), '$[*].url')) AS url
    FROM store_series
), sources AS (
    SELECT ticker, url ->> '$' AS url FROM entries
    WHERE json_type(entries.url) = 'VARCHAR' AND (entries.url ->> '$') != ''
), reaches (ticker, other) AS (
    SELECT ticker, ticker FROM store_series
    UNION
    SELECT reaches.ticker, sharing.ticker
    FROM reaches
    JOIN sources ON sources.ticker = reaches.other
    JOIN sources AS sharing ON sharing.url = sources.url
), members AS (
    SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reaches GROUP BY ticker
), stakes AS (
    SELECT reaches.ticker, sum(open_interest_fp) AS open_interest
    FROM reaches JOIN store_markets ON event_ticker = other AND status = 'active'
    GROUP BY reaches.ticker
)
SELECT ticker, group_ticker, group_size, coalesce(open_interest, 0) AS group_open_interest
FROM members LEFT JOIN stakes USING (ticker)
