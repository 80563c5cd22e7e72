"""Tillstar: Spark ETL and analytics jobs for a retail star-schema warehouse."""

from tillstar.session import build_session
from tillstar.sources.snapshot import Snapshot
from tillstar.sources.warehouse import Warehouse

__all__ = ["Snapshot", "Warehouse", "build_session"]
