-- Every delivery of a session file, judged, and which one of each session is published.
WITH @deliveries@, @lines@,
counted AS (
  SELECT delivery_id, count(*) AS n,
         count(*) FILTER (upper(trim(session_text)) IS DISTINCT FROM upper(strftime(trade_date, '%d-%b-%Y'))) AS wrong
  FROM lines GROUP BY 1),
good AS (SELECT delivery_id, count(*) AS n FROM accepted GROUP BY 1),
j AS (
  SELECT d.trade_date, d.delivery_id, d.landed_at, coalesce(c.n, 0) AS lines, coalesce(g.n, 0) AS accepted,
         coalesce(2 * c.wrong > c.n, false) AS wrong_session
  FROM deliveries d LEFT JOIN counted c USING (delivery_id) LEFT JOIN good g USING (delivery_id)),
usual AS (
  SELECT trade_date, max(max(accepted)) OVER (ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS most
  FROM j GROUP BY trade_date),
f AS (SELECT j.*, coalesce(2 * j.accepted < u.most, false) AS short FROM j JOIN usual u USING (trade_date)),
s AS (SELECT *, accepted > 0 AND NOT wrong_session AND NOT short AS sound FROM f)
SELECT trade_date, delivery_id, lines, accepted, wrong_session, short,
       sound AND row_number() OVER (PARTITION BY trade_date, sound ORDER BY landed_at DESC, delivery_id DESC) = 1 AS published
FROM s
