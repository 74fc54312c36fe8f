"""Laboratory results reporting on Spark.

Turns normalised sample, task, instrument and value tables into one
analysis-ready results table and keeps it current.  Every job is a
DataFrame-to-DataFrame function; nothing passes through the driver.
"""

from assaytrail.config import ReportConfig

__all__ = ["ReportConfig"]
