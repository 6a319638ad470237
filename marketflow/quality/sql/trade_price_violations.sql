SELECT
    trade_id, ticker, yes_price_dollars, no_price_dollars,
    (yes_price_dollars + no_price_dollars - 1)::DECIMAL(12, 4) AS deviation,
    coalesce(least(yes_price_dollars, no_price_dollars) < 0, false) AS is_negative,
    coalesce(deviation NOT BETWEEN -0.01 AND 0.01, false) AS is_off_pair
FROM store_trades
WHERE is_negative OR is_off_pair
