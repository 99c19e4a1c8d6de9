"""Parquet result tables that support overwrite, append and upsert, and are safe for job reruns.

Each write goes to a new directory and then commits a small manifest that lists the table's directories. A job that
fails mid-write therefore leaves the previous version intact, and a table can be overwritten by a query that reads it.
Nothing is deleted: `SavedTable.superseded_folders` lists the directories that can be expired.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.expressions import quoted
from tallyforge.operators.joins import null_safe_join
from tallyforge.plans.lineage import checkpoint
from tallyforge.sources.storage import StoragePath, count_numbered_paths

# An append writes only its own rows. Compaction runs once this many appends have accumulated.
MERGE_AFTER = 16
MAX_BUCKETS = 1024

_NO_FOLDERS = {"rows": [], "appends": 0, "partition_by": None}
# Spark's directory name for an empty or null partition value.
_UNNAMED_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _bucket_expression(manifest: dict) -> str:
    # Cast keys to string so that INT and BIGINT values hash to the same bucket.
    return f"pmod(xxhash64({', '.join(f'string({key})' for key in manifest['bucket_by'])}), {manifest['buckets']})"


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _split_affected_buckets(
    manifest: dict, rows: DataFrame
) -> tuple[list[str], list[str]]:
    """Split the bucket directories into those that `rows` hash to and the rest."""
    bucket_ids = set(
        rows.selectExpr(f"collect_set({_bucket_expression(manifest)})").first()[0]
    )
    folders = manifest["rows"]
    return [f for f in folders if _parse_bucket_id(f) in bucket_ids], [
        f for f in folders if _parse_bucket_id(f) not in bucket_ids
    ]


class SavedTable:
    """A single-writer table stored under `path`. Upserts require `keys`, which must uniquely identify a row.

    A keyed table is hash-bucketed on `bucket_by` (some or all of the keys), with one bucket per core of the cluster
    that creates it. Lookups and upserts then process only the affected buckets.

    A write with a `batch_id` is skipped if that batch, or a later one, has already been committed. This makes
    micro-batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self.bucket_by = list(bucket_by or keys)

    def exists(self) -> bool:
        return StoragePath(self.spark, self._manifest_path(1)).exists()

    def last_batch_id(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return self._manifest()["batch_id"]

    def folders(self) -> list[str]:
        """List the Parquet directories of the current table version."""
        return [f"{self.path}/{folder}" for folder in self._manifest()["rows"]]

    def superseded_folders(self) -> list[str]:
        """List directories from old versions and aborted writes. Deleted rows stay on disk until these are expired."""
        active_paths = set(self.folders())
        active_parents = {folder.rpartition("/")[0] for folder in active_paths}
        data_dirs = (
            name
            for name in StoragePath(self.spark, self.path).names()
            if name.startswith("data-")
        )
        folder_groups = (
            (
                self._partitions(data_dir)
                if f"{self.path}/{data_dir}" in active_parents
                else [data_dir]
            )
            for data_dir in data_dirs
        )
        paths = (
            f"{self.path}/{folder}" for folders in folder_groups for folder in folders
        )
        return [path for path in paths if path not in active_paths]

    def copy_to(self, path: str) -> None:
        """Export the current rows to a new directory as plain Parquet, for readers that do not use this library."""
        self.read().write.parquet(str(path))

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        manifest = self._manifest()
        if not manifest["version"]:
            raise FileNotFoundError(f"no table has been saved at {self.path}")
        return self._load(manifest)

    def read_or_empty(self, schema: str | StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it does not exist."""
        if self.exists():
            return self.read()
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            self.spark.range(1)
            .limit(0)
            .select(F.lit(None).cast(struct_type).alias("row"))
            .select("row.*")
        )

    def matching(self, rows: DataFrame, schema: str | StructType) -> DataFrame:
        """Return the saved rows that match `rows` on `bucket_by`, scanning only the relevant buckets."""
        manifest = self._manifest()
        lookup_keys = rows.selectExpr(*self.bucket_by)
        if not manifest["version"]:
            return self.read_or_empty(schema)
        affected_folders, _ = _split_affected_buckets(manifest, lookup_keys)
        return null_safe_join(
            self._load(manifest | {"rows": affected_folders}),
            lookup_keys.distinct(),
            self.bucket_by,
            "semi",
        )

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot."""
        return self._commit(None, lambda _: self._rewritten(rows, partition_by))

    def replace_partitions(
        self, rows: DataFrame, partition_by: str, values: Collection[str]
    ) -> DataFrame:
        """Overwrite only the partitions listed in `values` with `rows`, and return the whole table.

        `rows` must not contain other partition values. A listed partition with no new rows is dropped.
        """
        target_partitions = {
            f"{partition_by}={value or _UNNAMED_PARTITION}" for value in values
        }

        def write_changes(manifest: dict) -> dict:
            if self.keys or (
                manifest["version"]
                and manifest.get("partition_by", partition_by) != partition_by
            ):
                raise ValueError(
                    f"the table at {self.path} is not partitioned by {partition_by}"
                )
            folder_groups = (
                [folder] if "/" in folder else self._partitions(folder)
                for folder in manifest["rows"]
            )
            retained_folders = [
                folder
                for group in folder_groups
                for folder in group
                if unquote(folder.partition("/")[2]) not in target_partitions
            ]
            manifest_update = self._rewritten(rows, partition_by)
            return manifest_update | {
                "rows": retained_folders + manifest_update["rows"]
            }

        return self._commit(None, write_changes)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append `rows` and return the whole table."""

        def write_changes(manifest: dict) -> dict:
            folders = [*manifest["rows"], self._write(rows)]
            append_count = manifest["appends"] + 1
            # Tiered compaction: each row is rewritten only O(log(append_count)) times.
            tier_writes = append_count
            while tier_writes % MERGE_AFTER == 0:
                compacted = self._read(folders[-MERGE_AFTER:], rows.schema).hint(
                    "rebalance"
                )
                folders[-MERGE_AFTER:], tier_writes = [
                    self._write(compacted)
                ], tier_writes // MERGE_AFTER
            return {
                "schema": rows.schema.jsonValue(),
                "rows": folders,
                "appends": append_count,
            }

        return self._commit(batch_id, write_changes)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        deletes: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `rows` by key, delete the keys in `deletes` that are not in `rows`, and return the whole table.

        Only the affected buckets are rewritten.
        """
        if not self.keys:
            raise ValueError(f"the table at {self.path} was opened without keys")

        def write_changes(manifest: dict) -> dict:
            if not manifest["version"]:
                return self._rewritten(rows)
            changes = rows.selectExpr("*", "true AS _present")
            if deletes is not None:
                tombstones = deletes.selectExpr(*self.keys, "false AS _present")
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            # Checkpoint the changes: they are used three times and may be expensive or non-deterministic.
            changes = checkpoint(changes)
            affected_folders, retained_folders = _split_affected_buckets(
                manifest, changes
            )
            unchanged = null_safe_join(
                self._load(manifest | {"rows": affected_folders}),
                changes.selectExpr(*self.keys),
                self.keys,
                "anti",
            )
            merged = unchanged.unionByName(
                changes.where("_present").dropDuplicates(self.keys),
                allowMissingColumns=True,
            )
            return {
                "rows": retained_folders
                + self._write_buckets(
                    merged.selectExpr(*map(quoted, unchanged.columns)), manifest
                )
            }

        return self._commit(batch_id, write_changes)

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifest-{version:08d}.json"

    def _manifest(self) -> dict:
        version = count_numbered_paths(self.spark, self._manifest_path)
        if not version:
            return _NO_FOLDERS | {"version": 0, "batch_id": -1}
        manifest = json.loads(
            StoragePath(self.spark, self._manifest_path(version)).read_text()
        )
        if manifest.get("changes"):
            raise ValueError(
                f"the table at {self.path} has unmerged changes in an older format; "
                "call table.replace(table.read()) with the version that wrote it"
            )
        return manifest

    def _commit(
        self, batch_id: int | None, write_changes: Callable[[dict], dict]
    ) -> DataFrame:
        manifest = self._manifest()
        if batch_id is None or batch_id > manifest["batch_id"]:
            batch_metadata = {} if batch_id is None else {"batch_id": batch_id}
            manifest = (
                manifest
                | write_changes(manifest)
                | batch_metadata
                | {"version": manifest["version"] + 1}
            )
            StoragePath(
                self.spark, self._manifest_path(manifest["version"])
            ).publish_text(json.dumps(manifest))
        return self._load(manifest)

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        folder = f"data-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        return folder

    def _write_buckets(self, rows: DataFrame, layout: dict) -> list[str]:
        bucketed = rows.selectExpr("*", f"{_bucket_expression(layout)} AS _bucket")
        return self._partitions(
            self._write(bucketed.hint("rebalance", "_bucket"), "_bucket")
        )

    def _partitions(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in StoragePath(self.spark, f"{self.path}/{folder}").names()
            if "=" in name
        ]

    def _rewritten(self, rows: DataFrame, partition_by: str | None = None) -> dict:
        manifest_update = _NO_FOLDERS | {"schema": rows.schema.jsonValue()}
        if not self.keys:
            return manifest_update | {
                "rows": [self._write(rows, partition_by)],
                "partition_by": partition_by,
            }
        num_buckets = min(self.spark.sparkContext.defaultParallelism, MAX_BUCKETS)
        manifest_update |= {
            "keys": self.keys,
            "bucket_by": self.bucket_by,
            "buckets": num_buckets,
        }
        return manifest_update | {"rows": self._write_buckets(rows, manifest_update)}

    def _read(
        self, folders: Sequence[str], schema: StructType, **options: str
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).options(**options)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _read_partitions(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        # Partition discovery works from a single base path, so each write needs a separate scan.
        folders_by_write = groupby(folders, lambda folder: folder.partition("/")[0])
        scans = (
            self._read(list(group), schema, basePath=f"{self.path}/{data_dir}")
            for data_dir, group in folders_by_write
        )
        return reduce(DataFrame.unionByName, scans)

    def _load(self, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        read = self._read_partitions if manifest.get("partition_by") else self._read
        return read(manifest["rows"], schema).selectExpr(*map(quoted, schema.names))


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return the new snapshot."""
    return SavedTable(rows.sparkSession, path).replace(rows)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved table at `path`."""
    return SavedTable(spark, path).read()
