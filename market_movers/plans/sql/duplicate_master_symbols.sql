-- Master symbols listed more than once, with their distinct normalised rows.
WITH n AS (
  SELECT upper(trim(symbol)) AS symbol,
         nullif(trim(name_of_company), '') AS name, nullif(upper(trim(series)), '') AS series,
         nullif(trim(date_of_listing), '') AS date_of_listing,
         coalesce(CAST(CAST(trunc(TRY_CAST(trim(paid_up_value) AS DECIMAL(38,10))) AS INTEGER) AS VARCHAR), nullif(trim(paid_up_value), '')) AS pv,
         coalesce(CAST(CAST(trunc(TRY_CAST(trim(market_lot) AS DECIMAL(38,10))) AS INTEGER) AS VARCHAR), nullif(trim(market_lot), '')) AS ml,
         nullif(trim(isin_number), '') AS isin,
         coalesce(CAST(CAST(trunc(TRY_CAST(trim(face_value) AS DECIMAL(38,10))) AS INTEGER) AS VARCHAR), nullif(trim(face_value), '')) AS fv
  FROM equity_listing)
SELECT symbol, count(*) AS row_count,
       count(DISTINCT (name, series, date_of_listing, pv, ml, isin, fv)) AS distinct_rows
FROM n GROUP BY symbol HAVING count(*) > 1
