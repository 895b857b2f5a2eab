-- 20- and 50-session moving averages of each clean EQ close, with crossovers.
WITH @clean@,
m AS (
  SELECT symbol, trade_date, close_price,
         CASE WHEN count(*) OVER w20 = 20 THEN avg(CAST(close_price AS DOUBLE)) OVER w20 END AS ma20,
         CASE WHEN count(*) OVER w50 = 50 THEN avg(CAST(close_price AS DOUBLE)) OVER w50 END AS ma50
  FROM clean WHERE series = 'EQ'
  WINDOW w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)),
p AS (
  SELECT *, lag(ma20) OVER w AS p20, lag(ma50) OVER w AS p50
  FROM m WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, trade_date, close_price, ma20, ma50,
       CASE WHEN ma50 IS NOT NULL AND p50 IS NOT NULL AND ma20 > ma50 AND p20 <= p50 THEN 'up'
            WHEN ma50 IS NOT NULL AND p50 IS NOT NULL AND ma20 < ma50 AND p20 >= p50 THEN 'down' END AS cross
FROM p
