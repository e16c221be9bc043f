"""Readers of landed data and writers of published tables."""

from pitchside.sources.landed import LandedTables, read_landed_table
from pitchside.sources.documents import read_fixture_documents, read_snapshot_documents
from pitchside.sources.sinks import (
    publish_dir,
    publish_snapshots,
    read_published,
    write_jdbc_table,
)

__all__ = [
    "LandedTables",
    "publish_dir",
    "publish_snapshots",
    "read_fixture_documents",
    "read_landed_table",
    "read_published",
    "read_snapshot_documents",
    "write_jdbc_table",
]
