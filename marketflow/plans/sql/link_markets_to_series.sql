-- Each current market with the series that its event ticker or a stem of it or its ticker names.
WITH markets AS ${current_markets}, series AS ${current_series},
links AS (
    SELECT m.ticker, s.ticker AS series_ticker, s.category, CASE
        WHEN m.event_ticker = s.ticker THEN 1
        WHEN starts_with(m.event_ticker, s.ticker || '-') THEN 2
        WHEN starts_with(m.ticker, s.ticker || '-') THEN 3
    END AS rule
    FROM markets m, series s
    WHERE s.ticker != '' AND rule IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m.ticker ORDER BY rule, length(s.ticker) DESC) = 1
)
SELECT
    ticker,
    event_ticker,
    series_ticker,
    category,
    coalesce(['exact', 'event_stem', 'ticker_stem'][rule], 'none') AS matched_by
FROM markets LEFT JOIN links USING (ticker)
