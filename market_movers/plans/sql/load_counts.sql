-- Stored rows per session: all rows, EQ rows and distinct symbols.
SELECT trade_date, count(*) AS row_count, count(*) FILTER (WHERE series = 'EQ') AS eq_rows,
       count(DISTINCT symbol) AS distinct_symbols
FROM price_history GROUP BY trade_date
