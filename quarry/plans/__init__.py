"""The analytics jobs. Each public job takes ``(spark, tables_dir)``, reads its input tables from
that folder and returns a DataFrame; the DataFrame-level building blocks are exposed beside them.
SQL constants state the same result for DuckDB over the same tables and are used as test oracles.
"""
