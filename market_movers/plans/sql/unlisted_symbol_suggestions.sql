-- For each quoted symbol without a master row, the listed ones with the same ISIN or at most two edits away.
WITH @names@,
q AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol, NULL AS isin FROM price_history
  UNION SELECT DISTINCT upper(trim(symbol)), upper(trim(isin)) FROM bhav_lines),
u AS (SELECT * FROM q WHERE length(symbol) > 0 AND symbol NOT IN (SELECT symbol FROM names)),
same AS (
  SELECT DISTINCT u.symbol, upper(trim(l.symbol)) AS suggestion
  FROM u JOIN equity_listing l ON upper(trim(l.isin_number)) = u.isin WHERE length(u.isin) > 0),
p AS (
  SELECT s.symbol, n.symbol AS suggestion, n.name, levenshtein(s.symbol, n.symbol) AS distance,
         (s.symbol, n.symbol) IN (SELECT (symbol, suggestion) FROM same) AS same_isin
  FROM (SELECT DISTINCT symbol FROM u) s, names n)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY same_isin DESC, distance, suggestion) AS rank,
       suggestion, name, same_isin, distance
FROM p WHERE same_isin OR distance <= 2
