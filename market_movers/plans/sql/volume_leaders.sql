-- Per landed session, the 10 EQ symbols with the most shares traded.
WITH @deliveries@, @lines@,
q AS (
  SELECT trade_date, symbol,
         CASE WHEN regexp_full_match(trim(tottrdqty), '[+-]?[0-9]+') THEN TRY_CAST(trim(tottrdqty) AS BIGINT) END AS qty
  FROM latest WHERE series = 'EQ')
SELECT trade_date, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY qty DESC, symbol) AS BIGINT) AS rank,
       symbol, qty AS traded_qty
FROM q WHERE qty IS NOT NULL
QUALIFY rank <= 10
