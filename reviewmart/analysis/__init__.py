"""Analytics beyond the dashboard: businesses, categories, users, review text and friendships.

Every job takes a ``data_dir`` pointing to either a built warehouse or a landing directory.
"""
