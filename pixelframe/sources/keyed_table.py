"""A merge-on-read Parquet table that supports upserts and deletes without rewriting unchanged rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from pixelframe.batches import create_local_dataframe
from pixelframe.runtime import broadcast_if_small
from pixelframe.sources.folders import Folder
from pixelframe.sources.tables import literal_reader

_COMMIT_MARKER = "_COMMITTED"


class KeyedTable:
    """A table with one row per key, stored as a snapshot followed by change batches, each in a versioned folder.

    A folder is visible only once its commit marker exists, so an interrupted write leaves the table unchanged. The cost
    of a merge is proportional to its changes, which are compacted into a new snapshot every ``max_batches`` merges.
    Files are never modified or deleted, so readers get snapshot isolation. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_batches: int = 64,
    ):
        self.spark = spark
        self.folder = Folder.at(path)
        self.schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.max_batches = max_batches

    def read(self) -> DataFrame:
        """Return the current rows. The snapshot is not shuffled as long as the changed keys can be broadcast."""
        active = self._live_folders()
        if not active:
            return create_local_dataframe(self.spark, [], self.schema)
        df = self._scan(active[:1])
        if len(active) > 1:
            changes = self._scan(active[1:])
            changed_keys = broadcast_if_small(
                changes.select(F.struct(*self.keys).alias("_key"))
            )
            unchanged = df.join(
                changed_keys, F.struct(*self.keys) == F.col("_key"), "left_anti"
            )
            if len(active) > 2:
                latest = F.max_by(F.struct(*changes.columns), "_version")
                changes = (
                    changes.groupBy(*self.keys)
                    .agg(latest.alias("_row"))
                    .select("_row.*")
                )
            df = unchanged.unionByName(changes)
        return df.filter(~F.col("_deleted")).select(*self.schema.names)

    def merge(self, changes: DataFrame, deleted: Column | None = None) -> None:
        """Upsert one row per key, or delete the key where ``deleted`` is true. This operation is idempotent."""
        n_active = len(self._live_folders())
        self._commit(changes, deleted, "changes" if n_active else "snapshot")
        if n_active >= self.max_batches:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a new snapshot."""
        self._commit(self.read(), None, "snapshot")

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer need, for cleanup by the owner's retention policy."""
        active = self._live_folders()
        return [
            self.folder.uri(key)
            for key in self._folders()
            if active and key < active[-1] and key not in active
        ]

    def _folders(self) -> list[str]:
        children = self.folder.children() if self.folder.is_folder() else ()
        return sorted(
            key for key, _ in children if key.endswith(("-snapshot/", "-changes/"))
        )

    def _live_folders(self) -> list[str]:
        """Return the latest committed snapshot and the committed change batches after it."""
        active = []
        for key in reversed(self._folders()):
            if self.folder.size(key + _COMMIT_MARKER) is not None:
                active.insert(0, key)
                if key.endswith("-snapshot/"):
                    break
        return active

    def _scan(self, folder_keys: Sequence[str]) -> DataFrame:
        storage_schema = (
            StructType(list(self.schema))
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        return (
            literal_reader(self.spark)
            .schema(storage_schema)
            .parquet(*map(self.folder.uri, folder_keys))
        )

    def _commit(self, df: DataFrame, deleted: Column | None, commit_type: str) -> None:
        version = (
            max((int(key.split("-")[0]) for key in self._folders()), default=0) + 1
        )
        key = f"{version:012d}-{commit_type}/"
        df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema),
            F.lit(version).cast("long").alias("_version"),
            (F.lit(False) if deleted is None else deleted.eqNullSafe(True)).alias(
                "_deleted"
            ),
        ).write.parquet(self.folder.uri(key))
        self.folder.write(key + _COMMIT_MARKER, [])
