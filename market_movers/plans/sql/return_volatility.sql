-- Sample standard deviation of each EQ symbol's daily returns over the whole history, annualised.
WITH @clean@,
p AS (
  SELECT symbol, trade_date, close_price, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS pc
  FROM clean WHERE series = 'EQ'),
r AS (SELECT symbol, CAST((close_price - pc) * 100 AS DOUBLE) / NULLIF(CAST(pc * 100 AS DOUBLE), 0) AS ret FROM p WHERE pc IS NOT NULL)
SELECT symbol, count(ret) AS returns, avg(ret) AS mean_return, stddev_samp(ret) AS stdev,
       stddev_samp(ret) * sqrt(250) AS annualised
FROM r WHERE ret IS NOT NULL GROUP BY symbol HAVING count(ret) >= 2
