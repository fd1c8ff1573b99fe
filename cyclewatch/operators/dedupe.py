"""Removing repeated deliveries.

Repeated rows of the input tables are identical copies under their key, so
keeping any one row per key is exact. ``dropDuplicates`` becomes a hash
aggregate on the key with a partial aggregate in every map task: copies that
land in the same task are merged before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def keep_one(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` value, all columns unchanged."""
    return df.dropDuplicates(list(keys))
