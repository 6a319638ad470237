SELECT
    trade_id, taker_side, trades.created_time AS trade_time,
    yes_price_dollars AS yes_price, no_price_dollars AS no_price, count_fp AS quantity,
    markets.ticker AS market_ticker, title AS market_title, status AS market_status,
    last_price_dollars AS last_price,
    yes_bid_dollars AS yes_bid, yes_ask_dollars AS yes_ask,
    no_bid_dollars AS no_bid, no_ask_dollars AS no_ask,
    volume_fp AS volume, volume_24h_fp AS volume_24h,
    open_interest_fp AS open_interest, liquidity_dollars AS liquidity,
    series_ticker, series_title, category
FROM ${distinct_trades} AS trades
LEFT JOIN ${markets_with_series} AS markets ON markets.ticker = trades.ticker
