-- Volume-weighted average price of each accepted landed quote and the close's premium over it.
WITH @deliveries@, @lines@,
q AS (
  SELECT trade_date, symbol, series, close_price,
         CASE WHEN regexp_full_match(trim(tottrdqty), '[+-]?[0-9]+') THEN TRY_CAST(trim(tottrdqty) AS BIGINT) END AS qty,
         TRY_CAST(TRY_CAST(trim(tottrdval) AS DECIMAL(38,10)) AS DECIMAL(20,2)) AS value
  FROM latest),
a AS (SELECT *, CASE WHEN qty <> 0 THEN CAST(value AS DOUBLE) / CAST(qty AS DOUBLE) END AS avg_price FROM q)
SELECT trade_date, symbol, series, avg_price,
       CASE WHEN avg_price <> 0 THEN CAST(close_price AS DOUBLE) / avg_price - 1 END AS close_premium
FROM a
