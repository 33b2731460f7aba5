"""Prepare LLM training data: ingest, profile, filter, deduplicate and mix text.

Operators take DataFrames. Reporting operators read only their documented columns and return a fixed
schema; operators that filter or transform documents preserve the input columns. Extra columns
therefore never cause name collisions. Each module ends with a job that takes ``(spark, folder)``
and applies its operator to a whole corpus.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
