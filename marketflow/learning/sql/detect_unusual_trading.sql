WITH trades AS (
    SELECT quoted.*, count_fp
    FROM ${trades_with_quotes} AS quoted JOIN ${distinct_trades} USING (trade_id)
), observations (ticker, event_time, trade_id, kind, observed) AS (
    SELECT ticker, created_time, trade_id, 'outsized', count_fp FROM trades WHERE count_fp >= 0
    UNION ALL
    SELECT
        ticker, created_time, trade_id, 'off_quote',
        round_even(10000 * greatest(
            yes_bid_dollars - yes_price_dollars, yes_price_dollars - yes_ask_dollars, 0), 0) / 100
    FROM trades
    WHERE quoted_at IS NOT NULL AND yes_price_dollars IS NOT NULL
    UNION ALL
    SELECT
        ticker, timezone('UTC', date_trunc('hour', timezone('UTC', created_time))), NULL, 'burst',
        count(*)
    FROM trades
    GROUP BY ALL
), levels AS (
    SELECT *, ln(1 + observed) AS level FROM observations
), markets AS (
    SELECT
        ticker, kind,
        count(*) * var_pop(level) AS scatter,
        sum(count(*) * var_pop(level)) OVER (PARTITION BY kind) AS all_scatter,
        sum(count(*) - 1) OVER (PARTITION BY kind) AS all_freedom
    FROM levels
    GROUP BY ticker, kind
), left_out AS (
    SELECT
        *,
        count(*) OVER own_others AS history,
        coalesce(sum(level) OVER own_others, 0) AS own_total,
        coalesce(count(*) OVER own_others * var_pop(level) OVER own_others, 0) AS own_scatter,
        coalesce(avg(level) OVER all_others, level) AS all_mean,
        coalesce(var_pop(level) OVER all_others, 0) AS all_variance
    FROM levels JOIN markets USING (ticker, kind)
    WINDOW own_others AS (
        PARTITION BY ticker, kind
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ), all_others AS (
        PARTITION BY kind
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
), compared AS (
    SELECT
        *,
        greatest(
            (all_scatter - scatter + own_scatter) / greatest(all_freedom - 1, 1), 0.35 ** 2
        ) AS noise,
        noise / greatest(all_variance - noise, 0.35 ** 2) AS pull,
        (own_total + pull * all_mean) / (history + pull) AS usual,
        (own_scatter + 4 * noise) / (greatest(history - 1, 0) + 4) AS own_variance,
        sqrt(greatest(own_variance, 0.35 ** 2) + noise / (history + pull)) AS spread
    FROM left_out
)
SELECT
    ticker, event_time, trade_id, kind, observed,
    exp(usual) - 1 AS typical,
    (level - usual) / spread AS score
FROM compared
WHERE score >= 3.5
