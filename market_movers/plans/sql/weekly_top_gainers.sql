-- For every week from Monday: listed symbols with clean EQ rows on all of the week's
-- sessions, ranked by first-session open to last-session close; the best 25.
WITH @clean@, @names@,
weeks AS (
  SELECT date_trunc('week', trade_date) AS week_start, count(DISTINCT trade_date) AS n,
         min(trade_date) AS first_day, max(trade_date) AS last_day
  FROM price_history GROUP BY 1),
p AS (
  SELECT c.symbol, m.week_start, m.n, count(*) AS quoted,
         max(CASE WHEN c.trade_date = m.first_day THEN c.open_price END) AS start_open,
         max(CASE WHEN c.trade_date = m.last_day THEN c.close_price END) AS end_close
  FROM clean c JOIN weeks m ON date_trunc('week', c.trade_date) = m.week_start
  WHERE c.series = 'EQ'
  GROUP BY c.symbol, m.week_start, m.n),
g AS (
  SELECT CAST(p.week_start AS DATE) AS week_start, n.name, p.symbol,
         CAST((end_close - start_open) * 100 AS DOUBLE) / NULLIF(CAST(start_open * 100 AS DOUBLE), 0) AS gain
  FROM p JOIN names n USING (symbol) WHERE p.quoted = p.n)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY gain DESC NULLS LAST, symbol) AS BIGINT) AS rank,
       name, symbol, gain
FROM g QUALIFY rank <= 25
