"""Jobs that update stored tables incrementally instead of rebuilding them.

Each module has functions that apply a batch of changes to a warehouse and can be called for every
new batch. The functions that take ``(spark, data_dir)`` run the initial load if the table is
missing, apply the directory's entire change feed and return the result. They write under
``warehouse_dir``, or under a new scratch directory if none is given.
"""
