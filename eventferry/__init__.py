"""Move shopping events from CSV exports and operational tables to a warehouse, on Spark.

CSV exports -> operational table -> change feed -> topic -> warehouse -> audits and reports
"""

__version__ = "0.2.0"
