-- The 30 latest sessions on or before (latest session + 1 day) - 1 day: their accepted quotes.
WITH @deliveries@, @lines@,
chosen AS (
  SELECT DISTINCT trade_date FROM deliveries
  WHERE trade_date <= (SELECT max(trade_date) FROM deliveries)
  ORDER BY trade_date DESC LIMIT 30)
SELECT symbol, trade_date, series, open_price, close_price
FROM latest WHERE trade_date IN (SELECT trade_date FROM chosen)
