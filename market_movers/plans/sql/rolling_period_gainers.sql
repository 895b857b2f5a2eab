-- Period top 25 gainers for every window of 30 consecutive sessions of the history.
WITH @clean@, @names@,
sessions AS (
  SELECT trade_date, row_number() OVER (ORDER BY trade_date) - 1 AS idx
  FROM (SELECT DISTINCT trade_date FROM price_history)),
windows AS (
  SELECT e.trade_date AS end_date, s.trade_date AS start_date
  FROM sessions e JOIN sessions s ON s.idx = e.idx - 29),
p AS (
  SELECT w.end_date, c.symbol, count(*) AS n,
         max(CASE WHEN c.trade_date = w.start_date THEN c.open_price END) AS start_open,
         max(CASE WHEN c.trade_date = w.end_date THEN c.close_price END) AS end_close
  FROM windows w JOIN clean c ON c.trade_date BETWEEN w.start_date AND w.end_date
  WHERE c.series = 'EQ'
  GROUP BY w.end_date, c.symbol),
g AS (
  SELECT p.end_date, p.symbol, n.name,
         CAST((end_close - start_open) * 100 AS DOUBLE) / NULLIF(CAST(start_open * 100 AS DOUBLE), 0) AS gain
  FROM p JOIN names n USING (symbol) WHERE p.n = 30)
SELECT end_date,
       CAST(row_number() OVER (PARTITION BY end_date ORDER BY gain DESC NULLS LAST, symbol) AS BIGINT) AS rank,
       name, symbol, gain
FROM g
QUALIFY rank <= 25
