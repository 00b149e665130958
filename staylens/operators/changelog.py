"""Change-log merging: the current version of every key.

A change log holds one row per version of an entity.  The current state keeps,
per key, the row with the greatest version column.  The merge is a single
aggregation: ``max_by`` is combined map-side before the shuffle, so a key with
many versions sends one row per input partition across the network, and the
result does not depend on the order in which versions arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(
    log: DataFrame,
    key: str,
    version: str,
    columns: Sequence[str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Per ``key``, the row with the greatest ``version``.

    ``columns`` limits the payload carried through the shuffle (column
    pruning); by default every column of ``log`` is kept, in its order.
    Rows with equal key and version must be identical copies.  ``within`` names
    columns that depend on the key alone; a log that is partitioned by them is merged
    without another shuffle, and the result keeps them.
    """
    cols = list(columns) if columns is not None else list(log.columns)
    cols = [c for c in cols if c not in within]
    payload = [c for c in cols if c != key]
    if version not in payload:
        payload.append(version)
    merged = log.groupBy(*within, key).agg(
        F.max_by(F.struct(*payload), F.col(version)).alias("_latest")
    )
    return merged.select(*within, key, *[F.col(f"_latest.{c}").alias(c) for c in payload]).select(
        *[c for c in cols] + ([version] if version not in cols else []), *within
    )
