"""Model fitting, scoring, reports and parameter search on ``pyspark.ml``."""
