"""Price expressions shared by data quality checks, audits and analyses.

A contract pays one dollar, so a trade's yes and no prices should add up to one.
"""

PRICE_SUM_DEVIATION = "(yes_price_dollars + no_price_dollars - 1)"
HAS_PRICE_SUM_MISMATCH = f"(abs({PRICE_SUM_DEVIATION}) > 0.01)"
IS_NEGATIVE_TRADE = "(yes_price_dollars < 0 OR no_price_dollars < 0)"
IS_NEGATIVE_MARKET = "(last_price_dollars < 0)"
HAS_PLAUSIBLE_PRICE = "(yes_price_dollars >= 0 AND yes_price_dollars <= 1)"
IS_DECIDED = "(result IN ('yes', 'no'))"
