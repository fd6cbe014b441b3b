"""Jobs: ready-made plans over a folder of observation tables.

Every job is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding the Parquet tables (``observations.parquet``,
``variable_catalog.parquet``, ...).  Jobs that keep results write them under
the shared folder named by the session's ``spark.checkpoint.dir``.
"""
