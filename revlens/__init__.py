"""revlens: product-review and catalogue analytics on Spark.

Every operator takes DataFrames and column names and returns a lazy DataFrame;
model fits return Spark ML models. Nothing collects a table to the driver.
"""

# Bumped whenever saved outputs or stream state change shape, so resumable jobs
# never resume from another version's files.
__version__ = "0.2.0"

__all__ = ["functions", "operators", "sources", "learn", "plans", "streaming"]
