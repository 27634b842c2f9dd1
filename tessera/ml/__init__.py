"""Feature preparation, model training and evaluation with ``pyspark.ml``."""
