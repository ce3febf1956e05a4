"""Incrementally updated tables. Batch writes are idempotent."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fwdlake.errors import InvalidInputError
from fwdlake.locations import Location
from fwdlake.operators.lineage import materialize_with_metric
from fwdlake.sinks.outputs import read_parquet, write_parquet

# Retain the previous version for readers that are still using it.
_RETAINED_VERSIONS = 2


def hash_shard(*keys: str, shards: int = 16) -> Column:
    """Hash the keys to a shard ID, for rows with no natural shard key such as a day.

    The shard count must stay fixed for the lifetime of a table.
    """
    return F.pmod(F.xxhash64(*keys), F.lit(shards))


class BatchTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, location: Location):
        self.location = location
        self._schema: StructType | None = None

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Publish the batch's rows, unless an earlier attempt already published them."""
        self._schema = rows.schema
        partition_dir = self.location / f"part={batch_id}"
        if not partition_dir.exists():
            with self.location.staging() as staging_dir:
                write_parquet(rows, staging_dir)
                staging_dir.move_to(partition_dir)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than `before`."""
        rows = read_parquet(self.location, self._schema)
        return (rows if before is None else rows.filter(F.col("part") < before)).drop(
            "part"
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return read_parquet(self.location / f"part={batch_id}", self._schema)


class VersionedTable:
    """A table where each batch commits a new version with an atomic rename.

    Rows are stored in shards. A version contains the shards its batch changed and a manifest pointing to the
    versions that store the rest. It may also contain extra datasets that must be committed together with the rows.
    """

    def __init__(self, location: Location):
        self.location = location
        self._schemas: dict[str, StructType] = {}
        self._written_by_this_run: list[int] = []

    def _version(self, version: int) -> Location:
        return self.location / f"version-{version:012d}"

    def latest(self) -> int | None:
        """Return the latest version number, or None if nothing has been committed."""
        names = self.location.names("version-*")
        return int(names[-1].removeprefix("version-")) if names else None

    def has_applied(self, batch_id: int) -> bool:
        latest = self.latest()
        return latest is not None and latest >= batch_id

    def _holders(self, version: int | None) -> dict[str, int]:
        """Read the given version's manifest, which maps each shard to the version that stores it."""
        return (
            {}
            if version is None
            else json.loads((self._version(version) / "_shards.json").read_bytes())
        )

    def _read_shards(
        self, shards: Iterable[str], manifest: Mapping[str, int]
    ) -> DataFrame:
        reader = self.location.spark.read
        schema = self._schemas.get("rows")
        paths = (
            (self._version(manifest[shard]) / "rows" / shard).escaped
            for shard in shards
        )
        return (reader if schema is None else reader.schema(schema)).parquet(*paths)

    def read(self, dataset: str = "rows") -> DataFrame:
        latest = self.latest()
        if latest is None:
            raise InvalidInputError(f"{self.location} has no version yet")
        if dataset != "rows":
            return read_parquet(
                self._version(latest) / dataset, self._schemas.get(dataset)
            )
        manifest = self._holders(latest)
        return self._read_shards(manifest, manifest)

    def with_stored(self, rows: DataFrame, dataset: str = "rows") -> DataFrame:
        """Union the given rows with the stored dataset, if a version exists."""
        return rows if self.latest() is None else rows.unionByName(self.read(dataset))

    def commit(self, batch_id: int, rows: DataFrame, **datasets: DataFrame) -> None:
        """Publish a version that replaces all rows."""
        self._publish(batch_id, rows.withColumn("shard", F.lit(0)), {}, datasets)

    def upsert(
        self,
        batch_id: int,
        updates_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        shard: Column,
        **datasets: DataFrame,
    ) -> None:
        """Upsert rows into a new version, using `merge` to reduce existing and new rows to one row per key.

        `shard` must be an integer expression that depends only on the key. Only affected shards are read and written.
        """
        updates_df, affected_shard_ids = materialize_with_metric(
            merge(updates_df), F.collect_set(shard)
        )
        manifest = self._holders(self.latest())
        if shards_to_merge := manifest.keys() & {
            f"shard={shard_id}" for shard_id in affected_shard_ids
        }:
            updates_df = merge(
                updates_df.unionByName(self._read_shards(shards_to_merge, manifest))
            )
        self._publish(
            batch_id,
            updates_df.withColumn("shard", shard).hint("rebalance", "shard"),
            manifest,
            datasets,
        )

    def _publish(
        self,
        batch_id: int,
        sharded_df: DataFrame,
        manifest: Mapping[str, int],
        datasets: Mapping[str, DataFrame],
    ) -> None:
        if self.location.names("part*"):
            raise InvalidInputError(f"{self.location} holds a table without versions")
        rows = sharded_df.drop("shard")
        with self.location.staging() as staging_dir:
            write_parquet(sharded_df, staging_dir / "rows", partition_by="shard")
            if not manifest and not (staging_dir / "rows").names("shard=*"):
                write_parquet(rows.limit(0), staging_dir / "rows" / "shard=0")
            manifest_updates = dict.fromkeys(
                (staging_dir / "rows").names("shard=*"), batch_id
            )
            (staging_dir / "_shards.json").write_text(
                json.dumps({**manifest, **manifest_updates})
            )
            for name, df in datasets.items():
                write_parquet(df, staging_dir / name)
            staging_dir.move_to(self._version(batch_id))
        self._schemas.update(
            (name, df.schema) for name, df in {"rows": rows, **datasets}.items()
        )
        self._written_by_this_run.append(batch_id)
        self._prune()

    def _prune(self) -> None:
        """Delete shards and versions written by this instance that its retained versions no longer reference."""
        written_versions = self._written_by_this_run
        in_use = {
            entry
            for version in written_versions[-_RETAINED_VERSIONS:]
            for entry in self._holders(version).items()
        }
        for version in written_versions[:-_RETAINED_VERSIONS]:
            rows_dir = self._version(version) / "rows"
            for shard in rows_dir.names("shard=*"):
                if (shard, version) not in in_use:
                    (rows_dir / shard).remove_own()
            if not rows_dir.names("shard=*"):
                self._version(version).remove_own()
                written_versions.remove(version)
