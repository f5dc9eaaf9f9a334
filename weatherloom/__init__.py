"""weatherloom: sensor-log cleaning and weather time-series summaries on Spark.

The package turns raw read attempts from a fleet of weather stations into a
typed table of accepted runs, and summarises that table by hour, by day, per
station or in equal-count buckets.  Every operator takes and returns Spark
DataFrames; jobs that write take their output folders as arguments.
"""

__version__ = "0.1.0"
