"""Snapshot tables maintained by incremental batch merges."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulegauge.session import materialize
from rulegauge.sources import files

_BATCH_NAME_PATTERN = re.compile(r"[\w.-]+")


@dataclass(frozen=True)
class SnapshotTable:
    """A hash-bucketed Parquet table where each merge rewrites only the affected buckets.

    Each merge writes its buckets to a new `<version>-<batch_name>` folder, followed by a manifest
    that maps every bucket to its current folder. Readers use the latest manifest with a success
    marker, so an interrupted merge leaves the previous snapshot readable. Folder names also record
    which batches have been merged, so a manifest must be retained as long as its batch may be
    redelivered. Buckets not referenced by the latest manifest can be removed by a retention policy.
    """

    spark: SparkSession
    location: str
    buckets: int = 32

    def batches(self) -> list[str]:
        """Return the names of the merged batches, oldest first."""
        return [folder.partition("-")[2] for folder in self._complete_folders()]

    def read(self) -> DataFrame:
        folders = self._complete_folders()
        if not folders:
            raise FileNotFoundError(
                f"No batch has been merged into {self.location} yet."
            )
        manifest = self._manifest(folders[-1])
        return self._read(
            manifest.schema["row"].dataType, dict(manifest.drop("row").collect())
        )

    def merge(
        self,
        batch_name: str,
        rows: DataFrame,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> bool:
        """Merge a named batch idempotently. Return True if written, False if already merged.

        `combine` must reduce any mix of existing and incoming rows to one row per `key`.
        """
        if not _BATCH_NAME_PATTERN.fullmatch(batch_name):
            raise ValueError(
                f"A batch name takes letters, digits, '_', '.' and '-': {batch_name!r}"
            )
        if batch_name in self.batches():
            return False
        version, bucket_folders = 0, {}
        if folders := self._complete_folders():
            version = int(folders[-1].partition("-")[0]) + 1
            bucket_folders = dict(self._manifest(folders[-1]).drop("row").collect())
            if len(bucket_folders) != self.buckets:
                raise ValueError(
                    f"{self.location} has {len(bucket_folders)} buckets, not {self.buckets}."
                )

        updates_df = materialize(combine(rows))
        bucket = F.pmod(F.xxhash64(*key), F.lit(self.buckets))
        affected_buckets = {
            row[0] for row in updates_df.select(bucket).distinct().collect()
        }
        existing_df = self._read(
            updates_df.schema, {n: bucket_folders.get(n) for n in affected_buckets}
        )
        merged_df = (
            combine(existing_df.unionByName(updates_df))
            if bucket_folders
            else updates_df
        )
        folder = f"{version:010d}-{batch_name}"
        writer = (
            merged_df.withColumn("bucket", bucket).hint("rebalance", "bucket").write
        )
        writer.parquet(
            f"{self.location}/{folder}/rows", mode="overwrite", partitionBy="bucket"
        )
        bucket_folders = [
            folder if n in affected_buckets else bucket_folders.get(n)
            for n in range(self.buckets)
        ]
        self._commit(folder, bucket_folders, updates_df.schema)
        return True

    def _read(
        self, schema: StructType, bucket_folders: dict[int, str | None]
    ) -> DataFrame:
        paths = (
            f"{self.location}/{folder}/rows/bucket={n}"
            for n, folder in bucket_folders.items()
            if folder
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(
        self, folder: str, bucket_folders: list[str | None], schema: StructType
    ) -> None:
        """Write the manifest, storing the table schema as the type of its null `row` column."""
        manifest = self.spark.range(1, numPartitions=1).select(
            F.posexplode(F.lit(bucket_folders).cast("array<string>")).alias(
                "bucket", "home"
            ),
            F.lit(None).cast(schema).alias("row"),
        )
        writer = manifest.write.options(**files.SUCCESS_MARKER_OPTIONS)
        writer.parquet(f"{self.location}/{folder}/manifest", mode="overwrite")

    def _manifest(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{folder}/manifest")

    def _complete_folders(self) -> list[str]:
        markers = files.glob(
            self.spark, self.location, f"[0-9]*-*/manifest/{files.SUCCESS_MARKER}"
        )
        return [marker.split("/")[-3] for marker in markers]
