"""ledgerlint: audited cleaning, profiling and reconciliation of registry data on Spark.

Every job is a function from DataFrames to DataFrames. Table contracts are plain data
(the ``column_rules`` table) that turn into Column expressions, so cleaning, logging,
deduplication and reporting run inside Catalyst plans and never pull rows to the driver.
"""

__version__ = "0.1.0"
