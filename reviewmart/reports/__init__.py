"""Dashboard measures and pages, and data quality audits of the underlying tables.

Every report takes a ``data_dir`` that is either a built warehouse or a folder of landed documents.
"""
