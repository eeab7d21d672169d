"""Prepare text corpora for training language models: filter, deduplicate, redact, tokenize and batch.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators that add columns
overwrite any with the same name and preserve the rest. Intermediate tables are materialized to
shared storage, so losing an executor only requires retrying its running tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
