"""Source data quality checks and audits that reconcile differences between reports."""
