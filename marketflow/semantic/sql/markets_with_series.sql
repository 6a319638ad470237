-- Each current market with the names of its series, which are null if it has none.
SELECT
    markets.*,
    series.ticker AS series_ticker, series.title AS series_title, series.category, series.frequency
FROM ${current_markets} AS markets
LEFT JOIN ${current_series} AS series ON series.ticker = markets.event_ticker
