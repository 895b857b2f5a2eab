-- Master symbols absent from the stored history and from every landed line.
WITH @names@
SELECT symbol, name FROM names
WHERE symbol NOT IN (SELECT upper(trim(symbol)) FROM price_history WHERE symbol IS NOT NULL)
  AND symbol NOT IN (SELECT upper(trim(symbol)) FROM bhav_lines WHERE symbol IS NOT NULL)
