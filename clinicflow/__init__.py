"""clinicflow: the data pipeline and reports of a therapy practice, on Spark.

Layers: ``sources`` (schemas, extracts with pseudonymization, table storage),
``functions`` (column helpers), ``operators`` (filters, aggregations, windows,
joins), ``plans`` (staging, core tables, reports, quality checks, pipeline
jobs) and ``streaming`` (continuous extract and report).
"""

__version__ = "0.1.0"
