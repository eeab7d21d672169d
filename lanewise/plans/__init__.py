"""Report and job entry points, each a function ``(spark, input_dir) -> DataFrame``.

``input_dir`` contains one Parquet file or directory per feed and dimension. Reports cover all received
data, using the latest version of each record. Jobs that write tables create a new store in the
shared directory; for a persistent warehouse, use ``lanewise.warehouse`` or the CLI.

The ``sql`` directory contains reference SQL for most plans, which the tests compare results against.
"""
