"""Customer-care reporting and analytics for a delivery marketplace, as Spark jobs."""

__version__ = "0.1.0"
