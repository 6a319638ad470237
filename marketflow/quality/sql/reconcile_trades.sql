WITH lake AS (
    SELECT * REPLACE (
        yes_price_dollars::VARCHAR::DECIMAL(38, 4) AS yes_price_dollars,
        no_price_dollars::VARCHAR::DECIMAL(38, 4) AS no_price_dollars,
        count_fp::VARCHAR::DECIMAL(38, 2) AS count_fp
    )
    FROM ${distinct_trades}
)
SELECT
    coalesce(store.trade_id, lake.trade_id) AS trade_id,
    coalesce(store.ticker, lake.ticker) AS ticker,
    coalesce(store.created_time, lake.created_time) AS created_time,
    CASE
        WHEN lake.trade_id IS NULL THEN 'store_only'
        WHEN store.trade_id IS NULL THEN 'lake_only'
        ELSE 'differs'
    END AS finding,
    CASE WHEN finding = 'differs' THEN concat_ws(
        ',',
        if(store.ticker != lake.ticker, 'ticker', NULL),
        if(store.taker_side IS DISTINCT FROM lake.taker_side, 'taker_side', NULL),
        if(store.yes_price_dollars IS DISTINCT FROM lake.yes_price_dollars,
            'yes_price_dollars', NULL),
        if(store.no_price_dollars IS DISTINCT FROM lake.no_price_dollars, 'no_price_dollars', NULL),
        if(store.count_fp IS DISTINCT FROM lake.count_fp, 'count_fp', NULL),
        if(store.created_time != lake.created_time, 'created_time', NULL)
    ) END AS differing
FROM store_trades AS store FULL JOIN lake ON store.trade_id = lake.trade_id
WHERE differing IS DISTINCT FROM ''
