"""Hot key detection and salted joins, for keys with too many rows for a single task.

Hot keys are estimated from a small sample, like range partition boundaries. The estimate only
affects how work is distributed: every row is processed, and any estimate gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.session import task_count

# Session config key for the minimum number of rows that justifies a separate slice.
MIN_SLICE_ROWS_CONF = "spark.tidemill.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = "10000"

# Several slices per task keep hash partitions balanced. A key is hot once it has half an average task's rows.
_SLICES_PER_TASK = 8
_HOT_SLICES = _SLICES_PER_TASK // 2
# Together these cap the sample at about a million (hash, position) pairs.
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 32
_MAX_SALTS = 2_048


@dataclass(frozen=True)
class HotKeys:
    """The hot values of `keys` in a DataFrame whose rows are distinguished by the integer column `position`.

    `marks` are the boundary positions that split the hot rows into slices of roughly equal size.
    """

    keys: tuple[str, ...]
    position: str
    hashes: Sequence[int] = ()
    marks: Sequence[int] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], position_column: str) -> HotKeys:
        """Detect hot keys in `df`, which should be cheap to scan. With no keys, all rows count as one hot key."""
        spark, row_count = df.sparkSession, df.count()
        slices_by_size = row_count // int(
            spark.conf.get(MIN_SLICE_ROWS_CONF, _DEFAULT_MIN_SLICE_ROWS)
        )
        if row_count == 0 or (keys and slices_by_size <= _HOT_SLICES):
            return cls(tuple(keys), position_column)

        num_slices = min(
            max(slices_by_size, _HOT_SLICES),
            _SLICES_PER_TASK * task_count(spark),
            _MAX_SLICES,
        )
        sample = df.select(_hash_keys(keys), position_column).sample(
            min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
        )
        hashes, positions = (column.to_numpy() for column in sample.toArrow().columns)
        samples_per_slice = max(1, len(hashes) // num_slices)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        hot_hashes = (
            unique_hashes[counts >= _HOT_SLICES * samples_per_slice]
            if keys
            else unique_hashes
        )
        boundaries = np.sort(positions[np.isin(hashes, hot_hashes)])[
            ::samples_per_slice
        ]
        return cls(
            tuple(keys), position_column, hot_hashes.tolist(), boundaries.tolist()
        )

    @property
    def is_hot(self) -> Column:
        return _hash_keys(self.keys).isin(*self.hashes) if self.hashes else F.lit(False)

    @property
    def has_hot_position(self) -> bool:
        """Whether a single position fills a slice, e.g. when one row is heavily duplicated."""
        return len(set(self.marks)) < len(self.marks)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        spread_by: str | None = None,
    ) -> DataFrame:
        """Join `df` to a `lookup` that has few rows per key, salting the hot keys.

        The salt is a hash of the position column or `spread_by`, so it is deterministic across task
        retries. A hot key's lookup rows are replicated for each salt value.
        """
        if not self.hashes:
            return df.join(lookup, list(self.keys), how)
        num_salts = F.when(self.is_hot, min(len(self.marks), _MAX_SALTS)).otherwise(1)
        salted_df = df.withColumn(
            "_salt", F.pmod(F.hash(spread_by or self.position), num_salts)
        )
        # Align the join key types, because equal values of different widths hash differently.
        aligned_lookup = lookup.withColumns(
            {key: F.col(key).try_cast(df.schema[key].dataType) for key in self.keys}
        )
        replicated_lookup = aligned_lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_lookup, [*self.keys, "_salt"], how).drop(
            "_salt"
        )


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)
