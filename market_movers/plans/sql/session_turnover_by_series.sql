-- Per landed session and series: accepted quotes and total quantity, value and trades.
WITH @deliveries@, @lines@,
q AS (
  SELECT trade_date, series,
         CASE WHEN regexp_full_match(trim(tottrdqty), '[+-]?[0-9]+') THEN TRY_CAST(trim(tottrdqty) AS BIGINT) END AS qty,
         TRY_CAST(TRY_CAST(trim(tottrdval) AS DECIMAL(38,10)) AS DECIMAL(20,2)) AS value,
         CASE WHEN regexp_full_match(trim(totaltrades), '[+-]?[0-9]+') THEN TRY_CAST(trim(totaltrades) AS BIGINT) END AS trades
  FROM latest)
SELECT trade_date, series, count(*) AS quotes, coalesce(sum(qty), 0) AS total_qty,
       CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total_value, coalesce(sum(trades), 0) AS total_trades
FROM q GROUP BY trade_date, series
