"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes existing data before the new data is committed, and can't overwrite a
table it is reading from. Instead, each write goes to a new directory under `data/` and is then committed
by a numbered JSON manifest under `versions/` that lists the table's directories. An interrupted job
leaves the previous version intact, and existing files are never modified or deleted.
"""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from marketloom.sources.files import Location
from marketloom.sources.scratch import cached, parquet_writer, scratch_path

log = logging.getLogger(__name__)

# Date partition values are ISO date prefixes, so they sort chronologically.
BY_YEAR = "left(string(date), 4)"
BY_MONTH = "left(string(date), 7)"
BY_DAY = "string(date)"

_DEFAULT_PARTITION = "all"
# Compact a partition once streaming appends have spread it over this many directories.
_MOST_FOLDERS_PER_PART = 32
# Broadcast the keys of up to this many changed rows to avoid shuffling the existing rows.
_MAX_BROADCAST_KEYS = 200_000


def by_bucket(buckets: int, column: str = "ticker") -> str:
    """Return a hash partition expression, so that updates to a few keys leave most partitions untouched."""
    return f"pmod(xxhash64({column}), {buckets})"


def by_period_and_bucket(period: str, buckets: int) -> str:
    """Return a `<period>_<bucket>` partition expression.

    A daily load affects only one period, and a ticker's corrections affect only one bucket.
    """
    return f"concat({period}, '_', {by_bucket(buckets)})"


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's columns or types don't match the table schema."""


class _VersionLog:
    """A commit log of sequentially numbered JSON files, where the last entry is the current version."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._known: dict = {}

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if nothing has been committed.

        Version numbers are contiguous, so an exponential search avoids listing the directory.
        """
        number, stride = self._known.get("number", 0), 1
        while stride:
            if self._file(number + stride).exists():
                number, stride = number + stride, 2 * stride
            else:
                stride //= 2
        if number != self._known.get("number", 0):
            self._known = json.loads(self._file(number).read_text())
        return self._known

    def publish(self, base_version: dict, content: dict) -> dict:
        """Commit the version after `base_version`. Fails if a concurrent writer has already committed it."""
        entry = {"number": base_version.get("number", 0) + 1} | content
        self._file(entry["number"]).publish_text(json.dumps(entry, default=str))
        return entry

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:010d}.json"


class Table:
    """A versioned table with optional partitions (`parts`) that can be read and overwritten independently.

    `part_by` is a SQL expression that yields a simple, non-null, low-cardinality partition value, such
    as a year. It is saved in the manifest, so readers and partial writes don't need to supply it.

    Writes shuffle rows by partition value, coalescing small partitions into one task and splitting large
    ones across tasks. Disable `rebalance` if every task has enough rows per partition to fill a file.
    """

    def __init__(
        self,
        folder: Location,
        part_by: str | None = None,
        file_format: str = "parquet",
        rebalance: bool = True,
        **writer_options: int | str,
    ) -> None:
        self.spark = folder.spark
        self._folder = folder
        self._part_by = part_by
        self._format = file_format
        self._rebalance = rebalance
        self._writer_options = writer_options
        self._versions = _VersionLog(folder / "versions")

    def exists(self) -> bool:
        return bool(self._versions.latest())

    def stamp(self) -> str | None:
        """Return the lineage stamp that identifies the inputs of the last write."""
        return self._versions.latest().get("stamp")

    def parts(self) -> list[str]:
        return sorted(self._versions.latest().get("parts", {}))

    def scattered_parts(self) -> list[str]:
        """Return the partitions that need compaction after repeated appends."""
        partition_paths = self._versions.latest().get("parts", {})
        return [
            part
            for part, paths in partition_paths.items()
            if len(paths) >= _MOST_FOLDERS_PER_PART
        ]

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that `rows` belong to."""
        return (
            [_DEFAULT_PARTITION]
            if self._layout() is None
            else sorted(self._rows_per_part(rows))
        )

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        return self._folders(self._versions.latest())

    def read(self, parts: Iterable[object] | None = None) -> DataFrame:
        """Read the current version, pruned to the partitions in `parts` if given."""
        return self._read(self._versions.latest(), parts)

    def replace(self, rows: DataFrame, stamp: str | None = None) -> DataFrame:
        """Overwrite the table with `rows` and read back the new version."""
        return self._read(
            self._publish(
                {"number": self._versions.latest().get("number", 0)}, rows, [], stamp
            )
        )

    def replace_parts(
        self, rows: DataFrame, parts: Iterable[object], stamp: str | None = None
    ) -> None:
        """Overwrite only the given partitions with `rows`."""
        self._publish(self._versions.latest(), rows, parts, stamp)

    def append(self, rows: DataFrame) -> None:
        self.replace_parts(rows, [])

    def append_new(
        self, rows: DataFrame, key: Sequence[str], parts: Iterable[object] | None = None
    ) -> None:
        """Append rows whose key isn't already in the table, checking only the partitions in `parts` if given."""
        version = self._versions.latest()
        to_compact = self.scattered_parts()
        if version:
            rows = rows.join(self._read(version, parts), list(key), "left_anti")
        self._publish(
            version,
            rows.unionByName(self._read(version, to_compact)) if to_compact else rows,
            to_compact,
        )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        key: Sequence[str] = (),
    ) -> list[str]:
        """Rewrite only the partitions affected by `updates`, and return their names.

        `merge_fn` receives the union of those partitions' existing rows and the updates, and returns the rows
        to write. If it operates per `key` and the updates are small enough to broadcast, existing rows with
        other keys bypass it and are copied unchanged.
        """
        row_counts = self._rows_per_part(updates)
        version = self._versions.latest()
        affected_parts = sorted(row_counts)
        if not row_counts.keys() & version.get("parts", {}).keys():
            merged = merge_fn(updates)
        elif key and sum(row_counts.values()) <= _MAX_BROADCAST_KEYS:
            matched, unmatched = _split_by_key(
                self._read(version, affected_parts), updates, key, few=True
            )
            merged = merge_fn(matched.unionByName(updates)).unionByName(unmatched)
        else:
            merged = merge_fn(self._read(version, affected_parts).unionByName(updates))
        self._publish(version, merged, affected_parts)
        return affected_parts

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert `rows`, replacing all existing rows with the same key.

        `key` is a sequence of SQL expressions and must determine the row's partition.
        """
        version = self._versions.latest()
        if not version:
            self._publish(version, rows, [])
            return
        with cached(rows):
            counts = self._rows_per_part(rows)
            _, unmatched = _split_by_key(
                self._read(version, counts),
                rows,
                key,
                few=sum(counts.values()) <= _MAX_BROADCAST_KEYS,
            )
            self._publish(version, unmatched.unionByName(rows), counts)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by superseded or incomplete writes, down to partition level.

        Deleting them is left to a retention job.
        """
        used = {
            path
            for paths in self._versions.latest().get("parts", {}).values()
            for path in paths
        }
        write_dirs = {f"data/{name}" for name in (self._folder / "data").names("*")}
        active_dirs = write_dirs & {path.rpartition("/")[0] for path in used}
        partition_dirs = {
            f"{path}/{name}"
            for path in active_dirs
            for name in (self._folder / path).names("part=*")
        }
        return [
            f"{self._folder.path}/{path}"
            for path in sorted((write_dirs - active_dirs | partition_dirs) - used)
        ]

    def _layout(self) -> str | None:
        return self._versions.latest().get("part_by", self._part_by)

    def _rows_per_part(self, rows: DataFrame) -> dict[str, int]:
        counts = (
            rows.selectExpr(
                f"string({self._layout() or repr(_DEFAULT_PARTITION)}) AS part"
            )
            .groupBy("part")
            .count()
        )
        return dict(counts.collect())

    def _folders(
        self, version: dict, parts: Iterable[object] | None = None
    ) -> list[str]:
        if not version:
            raise FileNotFoundError(f"no table has been stored at {self._folder.path}")
        selected_parts = (
            version["parts"] if parts is None else dict.fromkeys(map(str, parts))
        )
        return [
            f"{self._folder.path}/{path}"
            for part in selected_parts
            for path in version["parts"].get(part, [])
        ]

    def _read(self, version: dict, parts: Iterable[object] | None = None) -> DataFrame:
        folders = self._folders(version, parts)
        return self.spark.read.load(
            folders, version["format"], StructType.fromJson(version["schema"])
        )

    def _publish(
        self,
        version: dict,
        rows: DataFrame,
        overwritten: Iterable[object],
        stamp: str | None = None,
    ) -> dict:
        """Commit a new version on top of `version`, dropping the `overwritten` partitions and adding `rows`."""
        if "schema" in version:
            rows = conform_to_schema(
                rows, StructType.fromJson(version["schema"]), self._folder.path
            )
        part_by, overwritten = version.get("part_by", self._part_by), set(
            map(str, overwritten)
        )
        partition_paths = {
            part: paths
            for part, paths in version.get("parts", {}).items()
            if part not in overwritten
        }
        for part, path in self._write(rows, part_by).items():
            partition_paths[part] = [*partition_paths.get(part, []), path]
        metadata = {
            "format": self._format,
            "schema": rows.schema.jsonValue(),
            "part_by": part_by,
        }
        return self._versions.publish(
            version, metadata | {"parts": partition_paths, "stamp": stamp}
        )

    def _write(self, rows: DataFrame, part_by: str | None) -> dict[str, str]:
        path = f"data/{uuid4().hex}"
        target = self._folder / path
        if part_by is None:
            parquet_writer(rows).save(target.path, self._format, **self._writer_options)
            return {_DEFAULT_PARTITION: path}
        rows = rows.selectExpr("*", f"{part_by} AS part")
        if self._rebalance:
            rows = rows.hint("rebalance", "part")
        parquet_writer(rows).partitionBy("part").save(
            target.path, self._format, **self._writer_options
        )
        return {
            name.removeprefix("part="): f"{path}/{name}"
            for name in target.names("part=*")
        }


def _split_by_key(
    existing: DataFrame, updates: DataFrame, key: Sequence[str], few: bool
) -> list[DataFrame]:
    """Split `existing` into rows with and without a matching key in `updates`. Set `few` to broadcast the keys."""
    key_expr = f"struct({', '.join(key)})"
    keys = updates.selectExpr(f"{key_expr} AS changed_key")
    join_condition = expr(f"{key_expr} = changed_key")
    return [
        existing.join(broadcast(keys) if few else keys, join_condition, how)
        for how in ("semi", "anti")
    ]


def conform_to_schema(
    rows: DataFrame, schema: StructType, table_name: str
) -> DataFrame:
    """Reorder columns to match `schema`, raising `SchemaMismatch` if their names or types differ."""
    expected = {field.name: field.dataType.simpleString() for field in schema}
    actual = dict(rows.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'missing')} but should be {expected.get(name, 'absent')}"
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")
    return rows if rows.columns == list(expected) else rows.select(*expected)


class Store:
    """The root directory for job tables and reports. Defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.folder = Location(spark, path or scratch_path(spark))
        self.path = self.folder.path

    def table(
        self, name: str, part_by: str | None = None, **options: int | str
    ) -> Table:
        return Table(self.folder / name, part_by, **options)

    def report(self, name: str, metrics: DataFrame | list[dict]) -> None:
        """Log and persist a small set of summary metrics for a job run."""
        rows = (
            metrics
            if isinstance(metrics, list)
            else [row.asDict() for row in metrics.collect()]
        )
        log.info("%s: %s", name, rows)
        versions = _VersionLog(self.folder / f"reports/{name}")
        versions.publish(versions.latest(), {"rows": rows})

    def last_report(self, name: str) -> list[dict]:
        entry = _VersionLog(self.folder / f"reports/{name}").latest()
        if not entry:
            raise FileNotFoundError(
                f"no report '{name}' has been stored at {self.folder.path}"
            )
        return entry["rows"]
