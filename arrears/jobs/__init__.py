"""Named jobs: each takes ``(spark, table_root)`` and returns a DataFrame.

``table_root`` is a folder holding the raw sources as ``<table>.parquet``. Jobs that must
leave a table behind write it under the session's shared folder (see ``arrears.session``)
and return the table read back.
"""
