-- Stored rows of dates without a landed session file, plus every landed session's quotes.
WITH @deliveries@, @lines@
SELECT symbol, trade_date, series, open_price, close_price
FROM price_history
WHERE trade_date NOT IN (SELECT trade_date FROM deliveries)
UNION ALL
SELECT symbol, trade_date, series, open_price, close_price FROM latest
