-- Accepted quotes of the in-force delivery of the latest session named by a quote file.
WITH @deliveries@, @lines@
SELECT symbol, trade_date, series, open_price, close_price
FROM latest
WHERE trade_date = (SELECT max(trade_date) FROM deliveries)
