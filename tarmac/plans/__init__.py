"""Named jobs over the flight tables.

Each public job takes ``(spark, data_dir)`` -- the folder holding the flight
tables as Parquet -- reads what it needs, does its work on Spark and returns a
DataFrame.  Jobs that publish tables or models write them below the shared
folder named by ``spark.checkpoint.dir`` (see :mod:`tarmac.workspace`).
"""
