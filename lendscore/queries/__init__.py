"""Named queries: one function of (spark, data_dir) each.

``data_dir`` is a folder holding the data set's tables as
``<name>.parquet``.  Jobs that write zones or publish catalog objects put
them under :func:`lendscore.session.work_path`, one folder per data folder,
and a rerun replaces what an earlier run wrote.
"""
