"""A versioned Parquet table with upserts and atomic commits.

Overwriting Parquet in place loses data if the job fails midway, so writes are copy-on-write. Each commit writes the
affected shards to a new directory, then publishes a small manifest that maps every shard to its current directory::

    versions/00000002.json
    data/<attempt>/changes/deleted=false/shard=202004-7/
    data/<attempt>/merged/shard=202003-7/

Concurrent writers are not supported. Files are never deleted, so earlier versions remain readable.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.session import create_small_df
from casetally.storage.files import list_folder, to_uri
from casetally.storage.journal import Journal

# One month of data for this many daily series gives a shard of about 500,000 rows.
SERIES_PER_BUCKET = 16_384

# Maps each shard name to its directory, relative to the table root.
Shards = dict[str, str]


class _StagedChange(NamedTuple):
    """A change that has been written to storage but not yet committed."""

    number: int
    folder: str
    buckets: int
    upserts: Shards
    deletes: Shards


class StoredTable:
    """A versioned table stored at ``path``. It is empty until the first commit.

    Args:
        spark: The session used for reads and writes.
        path: The table's root directory.
        schema: The table schema as a DDL string.
        shard: An integer expression over the key columns that partitions rows into groups rewritten together.
        series: Key columns that are hashed to split each partition into buckets. The bucket count is computed when
            an empty table is first loaded or the table is replaced, and is stored in the manifest. A merge rebuckets
            the table once the series count has doubled; all rebucketing costs less than writing the final table twice.
        series_per_bucket: The target number of series per bucket when computing the bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        shard: Column | None = None,
        series: Sequence[str] = (),
        series_per_bucket: int = SERIES_PER_BUCKET,
    ) -> None:
        self.spark = spark
        self._uri = to_uri(spark, path)
        self._schema = schema
        self._shard = F.lit(0) if shard is None else shard
        self._series = series
        self._series_per_bucket = series_per_bucket
        self._versions = Journal(f"{self._uri}/versions")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot after ``version`` commits. Later commits do not affect it."""
        return self._read(self._layout(version)[0].values(), self._schema)

    def read_buckets_of(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`read`, but prune the buckets that none of the series in ``rows`` hash to."""
        shards, buckets = self._layout()
        bucket_ids = (
            {row[0] for row in rows.select(self._bucket(buckets)).distinct().collect()}
            if buckets > 1
            else {0}
        )
        return self._read(
            [shards[name] for name in shards if _parse_bucket_id(name) in bucket_ids],
            self._schema,
        )

    def change_log(self, schema: str) -> DataFrame:
        """Return the input rows of all commits, including any extra columns declared in ``schema``."""
        return self._read([manifest["changes"] for manifest in self._versions], schema)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        change = self._fit_buckets(self._stage(rows, self._shard, buckets=1))
        self._publish(change, change.upserts)

    def append(
        self,
        rows: DataFrame,
        rebalance: bool = True,
        before_publishing: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append ``rows`` as a new shard. Use this only on tables that are never merged into.

        If ``rebalance`` is false, each input partition is written directly to a file, which avoids a shuffle.
        ``before_publishing`` is a pre-commit hook called with the staged rows. If it raises, nothing is committed.
        """
        change = self._stage(
            rows, F.lit(len(self._versions)), buckets=1, rebalance=rebalance
        )
        if before_publishing is not None:
            before_publishing(self._read(change.upserts.values(), self._schema))
        self._publish(change, self._layout(change.number)[0] | change.upserts)

    def merge(
        self, rows: DataFrame, keys: Sequence[str], delete: Column | None = None
    ) -> None:
        """Upsert ``rows`` on ``keys``, which must not be null.

        Rows matching ``delete`` are tombstones: they remove their keys and are not inserted. Unaffected shards are
        neither read nor written, unless the table needs rebucketing. The merge is idempotent, so a batch can safely
        be retried after a failure.
        """
        current_shards, buckets = self._layout()
        change = self._stage(rows, self._shard, buckets, delete)
        if not current_shards:
            change = self._fit_buckets(change)
        affected = current_shards.keys() & (
            change.upserts.keys() | change.deletes.keys()
        )
        # New shards need no rewrite, so their staged files are used directly.
        shards = {
            shard: folder
            for shard, folder in (current_shards | change.upserts).items()
            if shard not in affected
        }

        def read_affected_shards(*sources: Shards) -> DataFrame:
            folders = [
                source[shard]
                for source in sources
                for shard in affected & source.keys()
            ]
            return self._read(folders, self._schema)

        if affected:
            changed_keys_df = (
                read_affected_shards(change.upserts, change.deletes)
                .select(*keys)
                .distinct()
            )
            unchanged_df = read_affected_shards(current_shards).join(
                changed_keys_df, list(keys), "left_anti"
            )
            merged_dir = f"{change.folder}/merged"
            partition_cols = {"shard": self._shard_name(self._shard, buckets)}
            self._write(
                unchanged_df.unionByName(read_affected_shards(change.upserts)),
                merged_dir,
                partition_cols,
            )
            shards |= self._shards_in(merged_dir)
        if (
            current_shards
            and (target_buckets := self._buckets_after(change, shards)) > buckets
        ):
            rebucketed_dir = f"{change.folder}/spread"
            partition_cols = {"shard": self._shard_name(self._shard, target_buckets)}
            self._write(
                self._read(shards.values(), self._schema),
                rebucketed_dir,
                partition_cols,
            )
            change, shards = change._replace(buckets=target_buckets), self._shards_in(
                rebucketed_dir
            )
        self._publish(change, shards)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._series), buckets) if buckets > 1 else F.lit(0)

    def _shard_name(self, shard: Column, buckets: int) -> Column:
        return F.concat_ws("-", shard, self._bucket(buckets))

    def _stage(
        self,
        rows: DataFrame,
        shard: Column,
        buckets: int,
        delete: Column | None = None,
        rebalance: bool = True,
    ) -> _StagedChange:
        commit_index = len(self._versions)
        folder = f"data/{uuid.uuid4().hex}"
        is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
        partition_cols = {
            "deleted": is_deleted,
            "shard": self._shard_name(shard, buckets),
        }
        self._write(rows, f"{folder}/changes", partition_cols, rebalance)
        upserts, deletes = (
            self._shards_in(f"{folder}/changes/deleted={flag}")
            for flag in ("false", "true")
        )
        return _StagedChange(commit_index, folder, buckets, upserts, deletes)

    def _fit_buckets(self, change: _StagedChange) -> _StagedChange:
        """Count the staged series and restage the change if it needs a different bucket count."""
        if not (self._series and change.upserts):
            return change
        buckets = self._buckets_for(change.upserts.values())
        if buckets == change.buckets:
            return change
        staged_df = self.spark.read.parquet(f"{self._uri}/{change.folder}/changes")
        return self._stage(
            staged_df, self._shard, buckets, F.col("deleted").cast("boolean")
        )

    def _buckets_after(self, change: _StagedChange, shards: Shards) -> int:
        """Return the post-merge bucket count. Buckets fill evenly, so sample one to decide whether to count all."""
        if not (self._series and change.upserts):
            return change.buckets
        sample_bucket = min(map(_parse_bucket_id, change.upserts))
        if (
            self._buckets_for(
                shards[name]
                for name in change.upserts
                if _parse_bucket_id(name) == sample_bucket
            )
            <= 2
        ):
            return change.buckets
        target_buckets = self._buckets_for(shards.values())
        return (
            target_buckets if target_buckets >= 2 * change.buckets else change.buckets
        )

    def _buckets_for(self, folders: Iterable[str]) -> int:
        series_count = (
            self._read(folders, self._schema).select(*self._series).distinct().count()
        )
        return math.ceil(series_count / self._series_per_bucket)

    def _publish(self, change: _StagedChange, shards: Shards) -> None:
        manifest = {
            "changes": f"{change.folder}/changes",
            "buckets": change.buckets,
            "shards": shards,
        }
        self._versions.add(change.number, manifest)

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        partition_cols: dict[str, Column],
        rebalance: bool = True,
    ) -> None:
        output_df = rows.withColumns(partition_cols)
        # Rebalancing writes a small shard as one file and splits a large one across tasks. Splitting requires
        # adaptive query execution (AQE), which is disabled in the micro-batches of a stateful stream.
        if (
            rebalance
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            output_df = output_df.hint("rebalance", "shard")
        output_df.write.partitionBy(*partition_cols).parquet(f"{self._uri}/{folder}")

    def _read(self, folders: Iterable[str], schema: str) -> DataFrame:
        uris = [f"{self._uri}/{folder}" for folder in folders]
        if not uris:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*uris, recursiveFileLookup=True)

    def _shards_in(self, folder: str) -> Shards:
        names = [
            entry.base_name
            for entry in list_folder(f"{self._uri}/{folder}", missing_ok=True)
        ]
        return {name: f"{folder}/{name}" for name in names if name.startswith("shard=")}

    def _layout(self, version: int | None = None) -> tuple[Shards, int]:
        """Return the shards and bucket count after ``version`` commits, defaulting to the latest version."""
        version = len(self._versions) if version is None else version
        manifest = (
            self._versions[version - 1] if version else {"shards": {}, "buckets": 1}
        )
        return manifest["shards"], manifest["buckets"]


def _parse_bucket_id(shard: str) -> int:
    return int(shard.rpartition("-")[2])
