"""Public-procurement analytics on Spark: from a portal's CSV exports to lots, marts and reports."""

__version__ = "0.1.0"
