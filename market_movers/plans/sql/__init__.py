"""Reference SQL for the jobs, in DuckDB's dialect, over the tables registered as views
under their own names (price_history, equity_listing, landing_files, bhav_lines).

Each ``<job>.sql`` states what that job returns with its default parameters, written
independently of the Spark plan; the tests compare the two.  Common table expressions
used by several files are written once below and spliced in where a file names them
as ``@name@``.
"""

from __future__ import annotations

from pathlib import Path

# Clean history: identical rows count once, keys whose copies disagree are left out.
CLEAN = """clean AS (
  SELECT symbol, trade_date, series, min(open_price) AS open_price, min(close_price) AS close_price
  FROM price_history
  GROUP BY symbol, trade_date, series
  HAVING min(open_price) = max(open_price) AND min(close_price) = max(close_price))"""

# Listed symbols with their names (least trimmed name when several rows differ).
NAMES = """names AS (
  SELECT upper(trim(symbol)) AS symbol, min(trim(name_of_company)) AS name
  FROM equity_listing
  WHERE length(trim(symbol)) > 0
  GROUP BY 1)"""

# The 30 latest trade_dates of the history: s (first) and e (last).
WINDOW30 = """win AS (
  SELECT min(trade_date) AS s, max(trade_date) AS e
  FROM (SELECT DISTINCT trade_date FROM price_history ORDER BY trade_date DESC LIMIT 30))"""

# Session-file deliveries with their session date, whether superseded, and count per session.
DELIVERIES = """named AS (
  SELECT delivery_id, file_name, landed_at,
         CASE WHEN regexp_full_match(file_name,
                'cm[0-9]{2}(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[0-9]{4}bhav\\.csv\\.zip')
              THEN CAST(try_strptime(substr(file_name, 3, 9), '%d%b%Y') AS DATE) END AS trade_date
  FROM landing_files),
deliveries AS (
  SELECT delivery_id, file_name, landed_at, trade_date,
         row_number() OVER (PARTITION BY trade_date ORDER BY landed_at DESC, delivery_id DESC) AS pos,
         count(*) OVER (PARTITION BY trade_date) AS n_deliveries
  FROM named WHERE trade_date IS NOT NULL)"""

# Every line of a session-file delivery, normalised, with the reasons it is rejected.
LINES = """lines AS (
  SELECT b.*, d.trade_date, d.pos,
         upper(trim(b.symbol)) AS sym, upper(trim(b.series)) AS ser,
         TRY_CAST(trim(b.open) AS DECIMAL(38,10)) AS o,
         TRY_CAST(trim(b.close) AS DECIMAL(38,10)) AS c
  FROM bhav_lines b JOIN deliveries d USING (delivery_id)),
checked AS (
  SELECT *,
    list_filter([
      CASE WHEN sym IS NULL OR length(sym) = 0 OR length(sym) > 15 THEN 'symbol_length' END,
      CASE WHEN ser IS NULL OR length(ser) = 0 THEN 'series_missing' END,
      CASE WHEN coalesce(length(trim(open)), 0) = 0 OR coalesce(length(trim(close)), 0) = 0
           THEN 'price_missing' END,
      CASE WHEN (coalesce(length(trim(open)), 0) > 0 AND o IS NULL)
             OR (coalesce(length(trim(close)), 0) > 0 AND c IS NULL) THEN 'price_not_number' END,
      CASE WHEN o < 0 OR o > 99999999.99 OR c < 0 OR c > 99999999.99 THEN 'price_out_of_range' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM lines),
distinct_valid AS (
  SELECT DISTINCT delivery_id, trade_date, pos, symbol, series, open, high, low, close, last,
         prevclose, tottrdqty, tottrdval, session_text, totaltrades, isin, sym, ser, o, c
  FROM checked WHERE len(problems) = 0),
key_lines AS (
  SELECT delivery_id, sym, ser, count(*) AS n FROM distinct_valid GROUP BY ALL),
accepted AS (
  SELECT v.delivery_id, v.trade_date, v.pos, v.sym AS symbol, v.ser AS series,
         CAST(v.o AS DECIMAL(10,2)) AS open_price, CAST(v.c AS DECIMAL(10,2)) AS close_price,
         v.high, v.low, v.prevclose, v.tottrdqty, v.tottrdval, v.totaltrades
  FROM distinct_valid v JOIN key_lines k USING (delivery_id, sym, ser)
  WHERE k.n = 1),
latest AS (SELECT * FROM accepted WHERE pos = 1)"""

FRAGMENTS = {"clean": CLEAN, "names": NAMES, "win30": WINDOW30,
             "deliveries": DELIVERIES, "lines": LINES}


def load(name: str) -> str:
    """The reference SQL of one job, with shared expressions spliced in."""
    text = (Path(__file__).parent / f"{name}.sql").read_text()
    for key, fragment in FRAGMENTS.items():
        text = text.replace(f"@{key}@", fragment)
    return text


def all_sql() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(Path(__file__).parent.glob("*.sql"))}
