"""Versioned, season-partitioned baseball tables and analytics on Apache Spark."""

from pressbox.releases.client import ReleaseClient
from pressbox.releases.publishing import PublishedSource
from pressbox.session import build_session
from pressbox.sources.accessors import GameTables, RegisterTables
from pressbox.sources.mirror import Mirror
from pressbox.sources.season_store import SeasonStore

__all__ = [
    "GameTables",
    "Mirror",
    "PublishedSource",
    "RegisterTables",
    "ReleaseClient",
    "SeasonStore",
    "build_session",
]
