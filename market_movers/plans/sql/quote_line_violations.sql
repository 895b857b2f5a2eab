-- Every line of every session-file delivery that a load would reject, once per broken rule.
WITH @deliveries@, @lines@,
repeated AS (
  SELECT c.delivery_id, c.sym, c.ser, 'repeated_key' AS reason
  FROM checked c JOIN key_lines k USING (delivery_id, sym, ser)
  WHERE len(c.problems) = 0 AND k.n > 1)
SELECT delivery_id, sym AS symbol, ser AS series, unnest(problems) AS reason FROM checked
UNION ALL
SELECT delivery_id, sym, ser, reason FROM repeated
