"""Plain Parquet tables, partitioned by key range, that streaming flows use to look up previously processed rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tidemill.operators.merge import KEYS_PER_RANGE, key_range
from tidemill.runtime import create_small_df
from tidemill.sources.lake import Lake

BUCKETS = 4096
_BUCKET = "bucket"


@dataclass(frozen=True)
class KeyedLog:
    """An append-only log keyed by the integer column `key`. Replaying a batch after a crash may append duplicates."""

    lake: Lake
    name: str
    key: str
    schema: StructType
    keys_per_bucket: int = KEYS_PER_RANGE

    @property
    def path(self) -> str:
        return f"{self.lake.root}/{self.name}"

    def append(self, df: DataFrame) -> None:
        bucketed_df = df.select(*self.schema.names, self._bucket).hint(
            "rebalance", _BUCKET
        )
        bucketed_df.sortWithinPartitions(_BUCKET, self.key).write.parquet(
            self.path, "append", _BUCKET
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the distinct log rows whose key appears in `df`. Only those keys' buckets are listed or read."""
        spark = self.lake.spark
        fs = self.lake.files
        existing_paths = []
        if fs.exists(self.path):
            paths = (
                f"{self.path}/{_BUCKET}={bucket}"
                for (bucket,) in df.select(self._bucket).distinct().collect()
            )
            existing_paths = list(filter(fs.exists, paths))
        if not existing_paths:
            return create_small_df(spark, [], self.schema)
        log_df = spark.read.schema(self.schema).parquet(*existing_paths)
        return (
            log_df.join(df.select(self.key).distinct(), self.key, "semi")
            .select(self.schema.names)
            .distinct()
        )

    @property
    def _bucket(self) -> Column:
        return key_range(self.key, self.keys_per_bucket, BUCKETS).alias(_BUCKET)
