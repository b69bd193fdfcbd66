"""Load, reconcile and analyse half-hourly electricity demand and hourly weather with PySpark."""
