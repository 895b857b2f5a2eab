-- Top 25 listed EQ gainers of the latest session file that has lines, from its accepted quotes.
WITH @deliveries@, @lines@, @names@,
d AS (
  SELECT max(trade_date) AS d FROM deliveries
  WHERE delivery_id IN (SELECT delivery_id FROM bhav_lines)),
g AS (
  SELECT l.symbol, n.name,
         CAST((l.close_price - l.open_price) * 100 AS DOUBLE)
           / NULLIF(CAST(l.open_price * 100 AS DOUBLE), 0) AS gain
  FROM latest l JOIN names n USING (symbol)
  WHERE l.series = 'EQ' AND l.trade_date = (SELECT d FROM d))
SELECT CAST(row_number() OVER (ORDER BY gain DESC NULLS LAST, symbol) AS BIGINT) AS rank,
       name, symbol, gain
FROM g QUALIFY rank <= 25 ORDER BY rank
