-- Per EQ symbol over the whole history: sessions quoted and the longest run of missed sessions.
WITH @clean@,
s AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS idx FROM (SELECT DISTINCT trade_date FROM price_history)),
q AS (SELECT c.symbol, s.idx FROM clean c JOIN s USING (trade_date) WHERE c.series = 'EQ'),
g AS (SELECT symbol, idx - lag(idx) OVER (PARTITION BY symbol ORDER BY idx) - 1 AS gap FROM q)
SELECT symbol, count(*) AS sessions_quoted, (SELECT count(*) FROM s) AS sessions_total,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM s) AS coverage,
       coalesce(max(gap), 0) AS longest_gap
FROM g GROUP BY symbol
