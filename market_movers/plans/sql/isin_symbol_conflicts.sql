-- ISINs linked to several symbols and symbols linked to several ISINs.
WITH pairs AS (
  SELECT DISTINCT symbol, isin FROM (
    SELECT upper(trim(symbol)) AS symbol, upper(trim(isin_number)) AS isin FROM equity_listing
    UNION ALL
    SELECT upper(trim(symbol)), upper(trim(isin)) FROM bhav_lines)
  WHERE isin IS NOT NULL AND length(isin) > 0)
SELECT 'isin_many_symbols' AS kind, isin AS value, count(*) AS linked FROM pairs GROUP BY isin HAVING count(*) > 1
UNION ALL
SELECT 'symbol_many_isins', symbol, count(*) FROM pairs GROUP BY symbol HAVING count(*) > 1
