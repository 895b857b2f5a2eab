-- Listed symbols with clean EQ rows on all of the 30 latest sessions, ranked by the gain
-- from the first session's open to the last session's close; the best 25.
WITH @clean@, @names@, @win30@,
p AS (
  SELECT c.symbol, count(*) AS n,
         max(CASE WHEN c.trade_date = win.s THEN c.open_price END) AS start_open,
         max(CASE WHEN c.trade_date = win.e THEN c.close_price END) AS end_close
  FROM clean c, win
  WHERE c.series = 'EQ' AND c.trade_date BETWEEN win.s AND win.e
  GROUP BY c.symbol),
g AS (
  SELECT p.symbol, n.name,
         CAST((end_close - start_open) * 100 AS DOUBLE) / NULLIF(CAST(start_open * 100 AS DOUBLE), 0) AS gain
  FROM p JOIN names n USING (symbol)
  WHERE p.n = 30)
SELECT CAST(row_number() OVER (ORDER BY gain DESC NULLS LAST, symbol) AS BIGINT) AS rank,
       name, symbol, gain
FROM g
QUALIFY rank <= 25
ORDER BY rank
