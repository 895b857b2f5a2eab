-- On the latest session: listed EQ symbols ranked by open over the previous clean EQ close.
WITH @clean@, @names@,
p AS (
  SELECT symbol, trade_date, open_price,
         lag(trade_date) OVER w AS previous_date, lag(close_price) OVER w AS previous_close
  FROM clean WHERE series = 'EQ'
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
g AS (
  SELECT p.symbol, n.name, p.previous_date,
         CAST((open_price - previous_close) * 100 AS DOUBLE) / NULLIF(CAST(previous_close * 100 AS DOUBLE), 0) AS gap
  FROM p JOIN names n USING (symbol)
  WHERE p.previous_date IS NOT NULL AND p.trade_date = (SELECT max(trade_date) FROM price_history))
SELECT CAST(row_number() OVER (ORDER BY gap DESC NULLS LAST, symbol) AS BIGINT) AS rank,
       name, symbol, gap, previous_date
FROM g QUALIFY rank <= 25 ORDER BY rank
