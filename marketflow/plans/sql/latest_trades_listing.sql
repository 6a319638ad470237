SELECT
    trade_id, ticker, taker_side,
    yes_price_dollars AS yes_px, no_price_dollars AS no_px, count_fp AS qty,
    strftime(timezone('UTC', created_time), '%Y-%m-%d %H:%M:%S') AS traded_at
FROM store_trades
ORDER BY created_time DESC, trade_id
LIMIT 20
