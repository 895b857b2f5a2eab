-- Pairs and triples of symbols among the top 25 gainers of at least three common sessions.
WITH @clean@, @names@,
g AS (
  SELECT trade_date, symbol, CAST((close_price - open_price) * 100 AS DOUBLE) / NULLIF(CAST(open_price * 100 AS DOUBLE), 0) AS gain
  FROM clean JOIN names USING (symbol) WHERE series = 'EQ'),
t AS (
  SELECT trade_date, symbol FROM g
  QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY gain DESC NULLS LAST, symbol) <= 25),
n AS (SELECT CAST(count(DISTINCT trade_date) AS DOUBLE) AS n FROM t),
one AS (SELECT symbol, count(*) / (SELECT n FROM n) AS share FROM t GROUP BY symbol),
sets AS (
  SELECT [a.symbol, b.symbol] AS symbols, count(*) AS sessions
  FROM t a JOIN t b ON a.trade_date = b.trade_date AND a.symbol < b.symbol GROUP BY 1
  UNION ALL
  SELECT [a.symbol, b.symbol, c.symbol], count(*)
  FROM t a JOIN t b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
       JOIN t c ON c.trade_date = b.trade_date AND b.symbol < c.symbol GROUP BY 1)
SELECT s.symbols, s.sessions, s.sessions / (SELECT n FROM n) / product(o.share) AS lift
FROM sets s JOIN one o ON list_contains(s.symbols, o.symbol) WHERE s.sessions >= 3 GROUP BY s.symbols, s.sessions
