"""Prediction, forecasting and clustering models, trained on the cluster with Spark MLlib."""

from datetime import date

# Models train on rows before this date and score rows on or after it.
DEFAULT_CUTOFF = date(2025, 1, 1)
