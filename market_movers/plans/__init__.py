"""End-to-end jobs.  Each job has a DataFrame form (tables in, result out) and a
``run_*`` form taking ``(spark, data_dir)`` that reads the tables of a data folder."""
