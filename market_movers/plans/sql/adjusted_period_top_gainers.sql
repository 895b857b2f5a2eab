-- Listed symbols with EQ quotes on all of the 30 latest landed sessions, ranked by their
-- gain with the splits after the first session undone; the best 25.
WITH @deliveries@, @lines@, @names@,
q AS (
  SELECT symbol, trade_date, close_price,
         CASE WHEN TRY_CAST(trim(prevclose) AS DECIMAL(38,10)) BETWEEN 0 AND 99999999.99
              THEN CAST(TRY_CAST(trim(prevclose) AS DECIMAL(38,10)) AS DECIMAL(10,2)) END AS prevclose
  FROM latest WHERE series = 'EQ'),
p AS (
  SELECT *, lag(trade_date) OVER w AS previous_date, lag(close_price) OVER w AS previous_close
  FROM q WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
f AS (
  SELECT *, CAST(floor(CAST(previous_close AS DOUBLE) / CAST(prevclose AS DOUBLE) + 0.5) AS BIGINT) AS factor
  FROM p WHERE prevclose > 0 AND previous_close IS NOT NULL),
days AS (SELECT DISTINCT trade_date FROM latest ORDER BY trade_date DESC LIMIT 30),
win AS (SELECT min(trade_date) AS s, max(trade_date) AS e FROM days),
splits AS (
  SELECT symbol, CAST(product(factor) AS BIGINT) AS factor FROM f, win
  WHERE factor >= 2 AND abs(previous_close - factor * prevclose) * 50 <= factor * prevclose
    AND trade_date > s AND trade_date <= e
  GROUP BY symbol),
per AS (
  SELECT symbol, max(CASE WHEN trade_date = s THEN open_price END) AS o,
         max(CASE WHEN trade_date = e THEN close_price END) AS c
  FROM latest, win WHERE series = 'EQ' AND trade_date BETWEEN s AND e
  GROUP BY symbol HAVING count(*) = 30),
g AS (
  SELECT n.name, symbol, coalesce(x.factor, 1) AS factor,
         (CAST(c * 100 AS DOUBLE) * coalesce(x.factor, 1) - CAST(o * 100 AS DOUBLE))
           / NULLIF(CAST(o * 100 AS DOUBLE), 0) AS gain
  FROM per JOIN names n USING (symbol) LEFT JOIN splits x USING (symbol))
SELECT row_number() OVER (ORDER BY gain DESC NULLS LAST, symbol) AS rank, name, symbol, factor, gain
FROM g QUALIFY rank <= 25
