-- Quotes the latest delivery of a session added, removed or changed against the one before it.
WITH @deliveries@, @lines@,
new AS (SELECT * FROM accepted WHERE pos = 1 AND trade_date IN (SELECT trade_date FROM deliveries WHERE n_deliveries > 1)),
old AS (SELECT * FROM accepted WHERE pos = 2),
both_sides AS (
  SELECT coalesce(n.trade_date, o.trade_date) AS trade_date, coalesce(n.symbol, o.symbol) AS symbol,
         coalesce(n.series, o.series) AS series,
         o.open_price AS old_open, o.close_price AS old_close, n.open_price AS new_open, n.close_price AS new_close
  FROM new n FULL OUTER JOIN old o ON n.trade_date = o.trade_date AND n.symbol = o.symbol AND n.series = o.series)
SELECT trade_date, symbol, series,
       CASE WHEN old_open IS NULL THEN 'added' WHEN new_open IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_open, old_close, new_open, new_close
FROM both_sides
WHERE old_open IS NULL OR new_open IS NULL OR old_open <> new_open OR old_close <> new_close
