-- For every calendar month: listed symbols with clean EQ rows on all of the month's
-- sessions, ranked by first-session open to last-session close; the best 25.
WITH @clean@, @names@,
months AS (
  SELECT date_trunc('month', trade_date) AS month, count(DISTINCT trade_date) AS n,
         min(trade_date) AS first_day, max(trade_date) AS last_day
  FROM price_history GROUP BY 1),
p AS (
  SELECT c.symbol, m.month, m.n, count(*) AS quoted,
         max(CASE WHEN c.trade_date = m.first_day THEN c.open_price END) AS start_open,
         max(CASE WHEN c.trade_date = m.last_day THEN c.close_price END) AS end_close
  FROM clean c JOIN months m ON date_trunc('month', c.trade_date) = m.month
  WHERE c.series = 'EQ'
  GROUP BY c.symbol, m.month, m.n),
g AS (
  SELECT CAST(p.month AS DATE) AS month, n.name, p.symbol,
         CAST((end_close - start_open) * 100 AS DOUBLE) / NULLIF(CAST(start_open * 100 AS DOUBLE), 0) AS gain
  FROM p JOIN names n USING (symbol) WHERE p.quoted = p.n)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY gain DESC NULLS LAST, symbol) AS BIGINT) AS rank,
       name, symbol, gain
FROM g QUALIFY rank <= 25
