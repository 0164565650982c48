"""A Spark data warehouse for business reviews: ingestion, star schema, reports and analytics."""
