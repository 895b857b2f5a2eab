-- After all deliveries: per session, deliveries received and accepted and rejected lines of the one in force.
WITH @deliveries@, @lines@,
rejected AS (
  SELECT c.delivery_id, count(*) AS n FROM checked c
  LEFT JOIN key_lines k USING (delivery_id, sym, ser)
  WHERE len(c.problems) > 0 OR k.n > 1
  GROUP BY c.delivery_id),
acc AS (SELECT delivery_id, count(*) AS n FROM accepted GROUP BY delivery_id)
SELECT d.trade_date, d.n_deliveries AS deliveries, d.delivery_id AS latest_delivery_id,
       d.landed_at AS latest_landed_at, coalesce(a.n, 0) AS accepted, coalesce(r.n, 0) AS rejected
FROM deliveries d LEFT JOIN acc a USING (delivery_id) LEFT JOIN rejected r USING (delivery_id)
WHERE d.pos = 1
