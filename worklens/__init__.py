"""worklens: Spark-native analytics for billing and workflow incident work items.

The library turns raw work-item extracts and a plant directory into classified
incident rows and the monthly report tables built from them (agent scorecards,
top plants, category mix, inventory pivots), plus data-quality diagnostics,
history and streaming jobs.  Every operator is a lazy ``DataFrame -> DataFrame``
transformation built from Spark SQL expressions, so Catalyst can prune columns,
push filters into the Parquet scan and plan joins and aggregations for the
cluster it runs on.
"""

__version__ = "0.1.0"
