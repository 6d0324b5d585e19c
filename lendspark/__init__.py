"""lendspark: portfolio risk analytics for a retail lending book, on Spark.

Operators take the book's tables (customers, loans, the monthly instalment
feed and the product table) as DataFrames and return lazy DataFrames made of
built-in Spark expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
