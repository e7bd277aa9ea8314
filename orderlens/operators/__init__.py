"""DataFrame -> DataFrame operators: the report, summaries, analytics, data quality, landing, ranking and models."""
