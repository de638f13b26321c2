"""rollwise: rule-driven log metrics and event-stream jobs on Spark.

The library is a set of ``DataFrame -> DataFrame`` building blocks
(``functions``, ``operators``), readers and writers (``sources``,
``streaming``) and end-to-end jobs (``plans``) that compose them.
Every job takes a SparkSession and the folder that holds its input
tables, and returns a DataFrame; nothing is collected on the driver.
"""

__all__ = ["session"]
