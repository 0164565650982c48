"""Batch jobs that populate the warehouse: export ingestion, single-table loads and full builds."""
