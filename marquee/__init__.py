"""marquee: calendar-aware forecasting and batch text enrichment on Spark.

Every operator takes and returns Spark DataFrames. The ``plans`` package holds
the ready-made jobs (one function per job, taking a SparkSession and the folder
that holds the input tables); ``operators`` holds the reusable building blocks.
"""

__version__ = "0.1.0"
