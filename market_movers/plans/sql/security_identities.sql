-- Symbols linked by chains of shared ISINs, with the name and size of their group.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT symbol, isin FROM (
    SELECT upper(trim(symbol)) AS symbol, upper(trim(isin_number)) AS isin FROM equity_listing
    UNION ALL SELECT upper(trim(symbol)), upper(trim(isin)) FROM bhav_lines)
  WHERE length(isin) > 0 AND length(symbol) > 0),
links AS (SELECT DISTINCT a.symbol, b.symbol AS other FROM pairs a JOIN pairs b USING (isin)),
reach AS (
  SELECT symbol, other FROM links
  UNION SELECT r.symbol, l.other FROM reach r JOIN links l ON l.symbol = r.other),
listed AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM equity_listing)
SELECT r.symbol, coalesce(min(r.other) FILTER (r.other IN (SELECT symbol FROM listed)), min(r.other)) AS security,
       count(DISTINCT r.other) AS symbols, count(DISTINCT p.isin) AS isins
FROM reach r JOIN pairs p ON p.symbol = r.other GROUP BY r.symbol
