"""Named jobs: each takes ``(spark, table_dir)`` and returns its result DataFrame.

``table_dir`` is a folder holding the job-board tables as
``<name>.parquet``.  Jobs only wire table readers to operators and plans.
"""
