WITH tagged AS (
    SELECT DISTINCT * FROM (SELECT ticker, category, unnest(tags) AS tag FROM store_series)
    WHERE tag IS NOT NULL
)
SELECT
    tagged.category,
    tagged.tag,
    count(pairs.tag) > 0 AS listed,
    count(DISTINCT tagged.ticker) AS series_count,
    count(DISTINCT markets.ticker) AS market_count,
    count(trade_id) AS trade_count,
    coalesce(sum(count_fp), 0) AS contracts
FROM tagged
LEFT JOIN store_category_tags AS pairs
    ON pairs.category = tagged.category AND pairs.tag = tagged.tag
LEFT JOIN store_markets AS markets ON markets.event_ticker = tagged.ticker
LEFT JOIN store_trades AS trades ON trades.ticker = markets.ticker
GROUP BY tagged.category, tagged.tag
