-- Daily returns at least 4 standard deviations from the symbol's previous 60 returns.
WITH @clean@,
p AS (
  SELECT symbol, trade_date, close_price, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS pc
  FROM clean WHERE series = 'EQ'),
r AS (SELECT symbol, trade_date, CAST((close_price - pc) * 100 AS DOUBLE) / NULLIF(CAST(pc * 100 AS DOUBLE), 0) AS ret
      FROM p WHERE pc IS NOT NULL),
s AS (
  SELECT symbol, trade_date, ret,
         count(*) OVER w AS n, avg(ret) OVER w AS mu, stddev_samp(ret) OVER w AS sd
  FROM r WHERE ret IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT symbol, trade_date, ret AS close_return, (ret - mu) / sd AS score
FROM s WHERE n = 60 AND sd > 0 AND abs((ret - mu) / sd) >= 4
