-- Per session: EQ symbols closing strictly above (below) every close of the previous 364 days.
WITH @clean@,
e AS (SELECT * FROM clean WHERE series = 'EQ'),
f AS (
  SELECT t.trade_date, t.symbol, t.close_price,
         (SELECT max(p.close_price) FROM e p WHERE p.symbol = t.symbol
            AND p.trade_date BETWEEN t.trade_date - INTERVAL 364 DAY AND t.trade_date - INTERVAL 1 DAY) AS hi,
         (SELECT min(p.close_price) FROM e p WHERE p.symbol = t.symbol
            AND p.trade_date BETWEEN t.trade_date - INTERVAL 364 DAY AND t.trade_date - INTERVAL 1 DAY) AS lo
  FROM e t)
SELECT trade_date, count(*) FILTER (WHERE close_price > hi) AS new_highs,
       count(*) FILTER (WHERE close_price < lo) AS new_lows
FROM f GROUP BY trade_date
