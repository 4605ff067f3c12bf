"""Public-transport analytics, bulk changes and data quality on Apache Spark."""

from tramlake.session import build_session
from tramlake.sources.store import Store
from tramlake.sources.tables import Tables, open_tables

__all__ = ["Store", "Tables", "build_session", "open_tables"]
