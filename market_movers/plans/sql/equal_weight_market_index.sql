-- Equal-weight index of all EQ symbols' daily returns, chained from 1000.
WITH @clean@,
p AS (
  SELECT symbol, trade_date, close_price, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS pc
  FROM clean WHERE series = 'EQ'),
r AS (SELECT trade_date, CAST((close_price - pc) * 100 AS DOUBLE) / NULLIF(CAST(pc * 100 AS DOUBLE), 0) AS ret
      FROM p WHERE pc IS NOT NULL),
s AS (SELECT DISTINCT trade_date FROM clean WHERE series = 'EQ'),
d AS (
  SELECT s.trade_date, count(r.ret) AS members, coalesce(avg(r.ret), 0.0) AS mean_return
  FROM s LEFT JOIN r USING (trade_date) GROUP BY s.trade_date)
SELECT trade_date, members, mean_return,
       1000.0 * product(1 + mean_return) OVER (ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS index_level
FROM d
