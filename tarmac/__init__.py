"""tarmac: flight-delay analytics and predictive modelling on Apache Spark.

The package turns raw flight records into clean, encoded and split training
sets, fits and tunes classifiers and regressors with ``pyspark.ml``, scores
new records, and reports metrics -- every result is a Spark DataFrame.

Sub-packages:

* ``sources``    -- table readers, the comma-separated feed parser, model storage
* ``functions``  -- column expressions (unit conversion, labels, keyed hashing)
* ``operators``  -- reusable DataFrame transformations and metric aggregates
* ``models``     -- model fitting, scoring, reports and parameter search
* ``plans``      -- named jobs that read the flight tables and return results
* ``streaming``  -- Structured Streaming versions of the ingest, scoring and merge jobs
"""

__version__ = "0.1.0"
