"""End-of-day equity market analytics on Apache Spark.

The package ingests a securities master and daily quote ("bhav") files, validates
them, keeps a date-partitioned price history and answers ranking, data-quality and
time-series questions over it.  Every job is a DataFrame plan: column expressions
live in :mod:`market_movers.functions`, reusable relational building blocks in
:mod:`market_movers.operators`, readers and writers in :mod:`market_movers.sources`,
the end-to-end jobs in :mod:`market_movers.plans` and the incremental jobs that
follow the landing folder in :mod:`market_movers.streaming`.
"""

__version__ = "0.1.0"
