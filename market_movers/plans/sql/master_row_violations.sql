-- Every master row copy the master load would reject, once per broken rule.
WITH norm AS (
  SELECT upper(trim(symbol)) AS symbol, trim(name_of_company) AS name, upper(trim(series)) AS series,
         trim(date_of_listing) AS date_of_listing, trim(isin_number) AS isin_number,
         TRY_CAST(trim(paid_up_value) AS DECIMAL(38,10)) AS pv,
         TRY_CAST(trim(market_lot) AS DECIMAL(38,10)) AS ml,
         TRY_CAST(trim(face_value) AS DECIMAL(38,10)) AS fv,
         coalesce(length(trim(paid_up_value)), 0) = 0 AS pv_blank,
         coalesce(length(trim(market_lot)), 0) = 0 AS ml_blank,
         coalesce(length(trim(face_value)), 0) = 0 AS fv_blank
  FROM equity_listing),
typed AS (
  SELECT *,
    CASE WHEN trunc(pv) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(pv) AS INTEGER) END AS paid_up_value,
    CASE WHEN trunc(ml) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(ml) AS INTEGER) END AS market_lot,
    CASE WHEN trunc(fv) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(fv) AS INTEGER) END AS face_value
  FROM norm),
checked AS (
  SELECT *, list_filter([
    CASE WHEN coalesce(length(symbol), 0) = 0 OR coalesce(length(name), 0) = 0
           OR coalesce(length(series), 0) = 0 OR coalesce(length(date_of_listing), 0) = 0
           OR coalesce(length(isin_number), 0) = 0 OR pv_blank OR ml_blank OR fv_blank
         THEN 'field_missing' END,
    CASE WHEN length(symbol) > 15 THEN 'symbol_too_long' END,
    CASE WHEN length(name) > 255 OR length(series) > 255 OR length(date_of_listing) > 255
           OR length(isin_number) > 255 THEN 'text_too_long' END,
    CASE WHEN (NOT pv_blank AND paid_up_value IS NULL) OR (NOT ml_blank AND market_lot IS NULL)
           OR (NOT fv_blank AND face_value IS NULL) THEN 'bad_number' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM typed),
conflicts AS (
  SELECT symbol FROM (
    SELECT DISTINCT symbol, name, series, date_of_listing, paid_up_value, market_lot, isin_number, face_value
    FROM checked WHERE len(problems) = 0)
  GROUP BY symbol HAVING count(*) > 1)
SELECT symbol, unnest(problems) AS reason FROM checked
UNION ALL
SELECT symbol, 'conflicting_symbol' FROM checked
WHERE len(problems) = 0 AND symbol IN (SELECT symbol FROM conflicts)
