-- For every run of whole calendar months, the 25 best gains of listed symbols with a clean EQ quote on each session.
WITH @clean@, @names@,
sessions AS (SELECT DISTINCT trade_date FROM price_history),
months AS (SELECT date_trunc('month', trade_date) AS m, min(trade_date) AS s, max(trade_date) AS e FROM sessions GROUP BY 1),
wins AS (
  SELECT a.s, b.e, (SELECT count(*) FROM sessions t WHERE t.trade_date BETWEEN a.s AND b.e) AS n
  FROM months a JOIN months b ON a.m <= b.m),
g AS (
  SELECT w.s, w.e, c.symbol, max(c.open_price) FILTER (c.trade_date = w.s) AS o,
         max(c.close_price) FILTER (c.trade_date = w.e) AS c
  FROM wins w JOIN clean c ON c.trade_date BETWEEN w.s AND w.e AND c.series = 'EQ'
  GROUP BY w.s, w.e, w.n, c.symbol HAVING count(*) = w.n),
r AS (
  SELECT g.s AS start_date, g.e AS end_date, n.name, symbol,
         CAST((g.c - g.o) * 100 AS DOUBLE) / NULLIF(CAST(g.o * 100 AS DOUBLE), 0) AS gain
  FROM g JOIN names n USING (symbol))
SELECT start_date, end_date,
       row_number() OVER (PARTITION BY start_date, end_date ORDER BY gain DESC NULLS LAST, symbol) AS rank,
       name, symbol, gain
FROM r QUALIFY rank <= 25
