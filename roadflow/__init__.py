"""Road-camera analytics on Spark: from uploaded frames to counts, a star schema and reports."""

__version__ = "0.1.0"
