"""Retail analytics on Spark: cleaning, sales and customer metrics, trends,
recommendations, landed-file loading and streaming views.

Every operator is a function from DataFrames to a DataFrame that only extends
the logical plan; Spark's optimizer and adaptive execution choose the physical
strategy. `shoplytics.queries` binds each named result to a folder of tables.
"""

__version__ = "0.1.0"
