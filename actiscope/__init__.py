"""actiscope: engagement analytics and table anomaly detection on Spark.

The package is a set of DataFrame-to-DataFrame operators (``actiscope.operators``),
readers and writers for the store's tables (``actiscope.sources``), shared column
expressions (``actiscope.functions``), end-to-end jobs over a folder of tables
(``actiscope.plans``) and Structured Streaming jobs (``actiscope.streaming``).
"""

__version__ = "0.1.0"
