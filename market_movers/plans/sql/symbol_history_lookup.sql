-- All clean quotes of the latest session's 25 best listed EQ gainers.
WITH @clean@, @names@,
top AS (
  SELECT c.symbol FROM clean c JOIN names n USING (symbol)
  WHERE c.series = 'EQ' AND c.trade_date = (SELECT max(trade_date) FROM price_history)
  ORDER BY CAST((c.close_price - c.open_price) * 100 AS DOUBLE) / NULLIF(CAST(c.open_price * 100 AS DOUBLE), 0)
           DESC NULLS LAST, c.symbol
  LIMIT 25)
SELECT symbol, trade_date, series, open_price, close_price FROM clean WHERE symbol IN (SELECT symbol FROM top)
