-- EQ quotes that opened 2% or more above the previous close and at least three falling closes followed.
WITH @clean@,
r AS (
  SELECT symbol, trade_date, open_price, close_price, row_number() OVER w AS i, lag(close_price) OVER w AS prev
  FROM clean WHERE series = 'EQ' WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
ends AS (
  SELECT a.symbol, a.i, coalesce(min(b.i), (SELECT max(i) + 1 FROM r t WHERE t.symbol = a.symbol)) AS stop
  FROM r a LEFT JOIN r b ON b.symbol = a.symbol AND b.i > a.i AND NOT b.close_price < b.prev
  WHERE a.prev > 0 AND a.open_price * 100 >= a.prev * 102 GROUP BY a.symbol, a.i)
SELECT r.symbol, r.trade_date AS start_date, z.trade_date AS end_date, e.stop - e.i - 1 AS falls,
       CAST((r.open_price - r.prev) * 100 AS DOUBLE) / CAST(r.prev * 100 AS DOUBLE) AS gap,
       CAST((z.close_price - r.close_price) * 100 AS DOUBLE) / CAST(r.close_price * 100 AS DOUBLE) AS change
FROM ends e JOIN r ON r.symbol = e.symbol AND r.i = e.i JOIN r z ON z.symbol = e.symbol AND z.i = e.stop - 1
WHERE e.stop - e.i - 1 >= 3
