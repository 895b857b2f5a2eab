-- Mean close-to-close returns 1, 5 and 20 sessions on: the 25 top gainers and all listed equities.
WITH @clean@, @names@,
s AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS place
      FROM (SELECT DISTINCT trade_date FROM price_history)),
spans AS (
  SELECT a.trade_date, h.horizon, b.trade_date AS target_date
  FROM s a CROSS JOIN (VALUES (1), (5), (20)) h(horizon) JOIN s b ON b.place = a.place + h.horizon),
eq AS (
  SELECT c.*, row_number() OVER (PARTITION BY trade_date ORDER BY
           CASE WHEN open_price <> 0 THEN
             (CAST(close_price * 100 AS DOUBLE) - CAST(open_price * 100 AS DOUBLE)) / CAST(open_price * 100 AS DOUBLE)
           END DESC NULLS LAST, symbol) AS rank
  FROM clean c JOIN names USING (symbol) WHERE series = 'EQ'),
r AS (
  SELECT p.trade_date, p.horizon, p.target_date, a.rank,
         CASE WHEN a.close_price <> 0
              THEN CAST(b.close_price AS DOUBLE) / CAST(a.close_price AS DOUBLE) - 1 END AS r,
         b.close_price > a.close_price AS up
  FROM spans p LEFT JOIN eq a ON a.trade_date = p.trade_date
  LEFT JOIN eq b ON b.trade_date = p.target_date AND b.symbol = a.symbol)
SELECT trade_date, horizon, target_date,
       count(r) FILTER (rank <= 25) AS gainers, count(r) AS market,
       avg(r) FILTER (rank <= 25) AS gainers_return, avg(r) AS market_return,
       avg(CASE WHEN up THEN 1.0 ELSE 0.0 END) FILTER (rank <= 25 AND r IS NOT NULL) AS hit_share
FROM r GROUP BY ALL
