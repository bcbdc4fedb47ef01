"""Joins with a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import shared_dir

DEFAULT_BROADCAST_ROWS = 200_000


def checked_small_side(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialise ``small`` in the shared checkpoint folder (cutting its lineage, so a lost
    executor does not recompute it) and mark it for broadcast only when it has at most
    ``max_rows`` rows; beyond that it is joined with a shuffle."""
    shared_dir(small.sparkSession)
    materialised = small.checkpoint(eager=True)
    return F.broadcast(materialised) if materialised.count() <= max_rows else materialised
