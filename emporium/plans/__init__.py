"""The analytical jobs.  Each public job takes ``(spark, base)`` where
``base`` is the folder holding the raw tables, and returns a DataFrame."""
