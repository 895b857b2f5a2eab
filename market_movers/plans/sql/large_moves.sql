-- Clean EQ quotes that moved by at least a tenth of the open, and whether they are listed.
WITH @clean@, @names@
SELECT c.symbol, c.trade_date,
       CAST((c.close_price - c.open_price) * 100 AS DOUBLE) / CAST(c.open_price * 100 AS DOUBLE) AS gain,
       CASE WHEN c.close_price > c.open_price THEN 'up' ELSE 'down' END AS direction,
       n.symbol IS NOT NULL AS listed
FROM clean c LEFT JOIN names n USING (symbol)
WHERE c.series = 'EQ' AND c.open_price <> 0
  AND abs(c.close_price - c.open_price) >= 0.1 * c.open_price
