"""tessera: batch analytics and machine learning jobs on Spark DataFrames.

Every job is a function that takes a SparkSession and the folder holding the
raw Parquet tables, builds a logical plan with the DataFrame or SQL API and
returns the resulting DataFrame.  Nothing is collected to the driver except
scalar statistics and fitted model parameters.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
