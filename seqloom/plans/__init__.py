"""Built-in jobs and reports over a folder of tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Those that write files take
an optional ``output`` folder and otherwise use a new one under ``spark.checkpoint.dir``. The
streaming jobs are in ``streams``. The ``*_sql`` modules contain equivalent DuckDB reference
queries, used to verify the results independently.
"""
