-- Every qualifying symbol of the 30-session period ranking against the mean of their gains.
WITH @clean@, @names@, @win30@,
p AS (
  SELECT c.symbol, count(*) AS n,
         max(CASE WHEN c.trade_date = win.s THEN c.open_price END) AS start_open,
         max(CASE WHEN c.trade_date = win.e THEN c.close_price END) AS end_close
  FROM clean c, win
  WHERE c.series = 'EQ' AND c.trade_date BETWEEN win.s AND win.e
  GROUP BY c.symbol),
g AS (
  SELECT p.symbol,
         CAST((end_close - start_open) * 100 AS DOUBLE) / NULLIF(CAST(start_open * 100 AS DOUBLE), 0) AS gain
  FROM p JOIN names n USING (symbol)
  WHERE p.n = 30),
r AS (SELECT symbol, gain, gain - avg(gain) OVER () AS relative FROM g WHERE gain IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY relative DESC, symbol) AS BIGINT) AS rank, symbol, gain, relative,
       coalesce(CAST((SELECT count(*) FROM r r2 WHERE r2.relative < r.relative) AS DOUBLE)
                / NULLIF((SELECT count(*) FROM r) - 1, 0), 0.0) AS percentile
FROM r
ORDER BY rank
