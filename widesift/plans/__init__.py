"""Ready-made jobs and reports over a data folder.

Functions that take ``(spark, data_dir)`` read the offer-click tables by name and return a
DataFrame. Those that also persist results take an ``output`` folder; without one they write to a
new folder under ``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries
that independently verify the results of the corresponding Spark module.
"""
