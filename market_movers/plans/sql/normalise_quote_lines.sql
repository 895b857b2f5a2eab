-- Every line of a session-file delivery, typed, with its session date and whether superseded.
WITH @deliveries@
SELECT b.delivery_id, d.trade_date, d.pos > 1 AS superseded,
       upper(trim(b.symbol)) AS symbol, upper(trim(b.series)) AS series,
       TRY_CAST(TRY_CAST(trim(b.open) AS DECIMAL(38,10)) AS DECIMAL(10,2)) AS open,
       TRY_CAST(TRY_CAST(trim(b.high) AS DECIMAL(38,10)) AS DECIMAL(10,2)) AS high,
       TRY_CAST(TRY_CAST(trim(b.low) AS DECIMAL(38,10)) AS DECIMAL(10,2)) AS low,
       TRY_CAST(TRY_CAST(trim(b.close) AS DECIMAL(38,10)) AS DECIMAL(10,2)) AS close,
       TRY_CAST(TRY_CAST(trim(b.last) AS DECIMAL(38,10)) AS DECIMAL(10,2)) AS last,
       TRY_CAST(TRY_CAST(trim(b.prevclose) AS DECIMAL(38,10)) AS DECIMAL(10,2)) AS prevclose,
       CASE WHEN regexp_full_match(trim(b.tottrdqty), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.tottrdqty) AS BIGINT) END AS traded_qty,
       TRY_CAST(TRY_CAST(trim(b.tottrdval) AS DECIMAL(38,10)) AS DECIMAL(20,2)) AS traded_value,
       CASE WHEN regexp_full_match(trim(b.totaltrades), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.totaltrades) AS BIGINT) END AS trades,
       trim(b.isin) AS isin
FROM bhav_lines b JOIN deliveries d USING (delivery_id)
