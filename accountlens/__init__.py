"""Customer account analytics on PySpark.

Every report and job is a function of ``(spark, source, ...)`` that returns a DataFrame. ``source``
is a directory of Parquet tables or a :class:`Tables` instance. Jobs that write tables also take a
``target`` directory.
"""

from accountlens.session import build_session
from accountlens.sources.store import TableStore
from accountlens.sources.tables import Tables

__all__ = ["TableStore", "Tables", "build_session"]
