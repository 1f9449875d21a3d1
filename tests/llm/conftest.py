"""Fixtures that configure Spark to treat small tables like large ones."""

from __future__ import annotations

import pytest


@pytest.fixture
def many_tasks(spark, no_broadcasts):
    """Disable AQE partition coalescing so related rows aren't co-located by accident."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
