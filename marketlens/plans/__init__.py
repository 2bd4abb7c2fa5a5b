"""Jobs: each takes a SparkSession and the folder holding the raw tables.

Every function here has the signature ``(spark, location) -> DataFrame`` and
reads the raw tables it needs from ``location`` (``<location>/<table>.parquet``).
Jobs that publish tables write them under the session's shared work folder
(``spark.checkpoint.dir``) and return what they read back.
"""
