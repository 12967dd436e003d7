"""marketlens: marketplace sales and delivery analytics on Spark.

Every report is a function from DataFrames to a DataFrame built from
Spark built-ins, so Catalyst plans it and the work runs on executors.
"""

from marketlens.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
