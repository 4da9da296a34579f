"""Jobs over a folder of raw tables: each takes ``(spark, table_dir)`` and
returns a DataFrame, with plain SQL of its result beside it where one exists."""
