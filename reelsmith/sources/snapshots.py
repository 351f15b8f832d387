"""Versioned tables stored as hash-bucketed Parquet, where an update rewrites only the affected buckets."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelsmith.sources.storage import Folder
from reelsmith.workspace import run_concurrently

BUCKET_BYTES = 64 * 1024 * 1024

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class BucketUpdate:
    """The ``rows`` for a subset of a table's buckets. Publishing the update overwrites only those buckets."""

    rows: DataFrame
    numbers: frozenset[str]

    def holding(self, rows: DataFrame) -> BucketUpdate:
        return replace(self, rows=rows)


@dataclass(frozen=True)
class _TableLayout:
    """A table's schema, plus the root-relative path and size in bytes of each non-empty bucket."""

    schema: dict
    n_buckets: int
    buckets: dict[str, tuple[str, int]]


class SnapshotStore:
    """A group of related tables under ``root`` that are versioned together.

    Each version is a folder containing the buckets it wrote and a manifest of all its buckets, old and new. It is
    committed with a single rename, so a crash leaves either the old or the new tables, never a mix. ``keys`` maps
    each table to the SQL expression it is hash-bucketed by. A table is rebucketed whenever its average bucket size
    reaches twice ``bucket_bytes``. Buckets written by this instance are retained while any of its last ``keep``
    versions references them, to protect in-flight readers. ``codec`` overrides the session's Parquet compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Mapping[str, str],
        keep: int = 3,
        bucket_bytes: int = BUCKET_BYTES,
        codec: str | None = None,
    ):
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        self._spark = spark
        self._root = Folder(spark, root)
        self._keys = keys
        self._bucket_bytes = bucket_bytes
        self._codec = codec
        self._in_use: deque[set[str]] = deque(maxlen=keep)
        self._written: dict[Folder, set[str]] = {}

    def version(self) -> int:
        """Return the current version number. Versions start at 1, and 0 means nothing has been published."""
        return max(
            (int(name.removeprefix("v")) for name in self._root.children()), default=0
        )

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the current version."""
        layout = self._manifest(version or self.version())[table]
        return self._scan(layout, layout.buckets)

    def touched(self, table: str, changes_df: DataFrame) -> BucketUpdate:
        """Return the buckets that the keys in ``changes_df`` hash to. They are empty before the first version."""
        layout = self._manifest(self.version()).get(table)
        if layout is None:
            return BucketUpdate(changes_df.limit(0), frozenset())
        bucket_ids = frozenset(["0"])
        if layout.n_buckets > 1:
            bucket_ids_df = changes_df.select(
                self._bucket(table, layout.n_buckets)
            ).distinct()
            bucket_ids = frozenset(
                str(bucket_id) for (bucket_id,) in bucket_ids_df.collect()
            )
        return BucketUpdate(
            self._scan(layout, bucket_ids & layout.buckets.keys()), bucket_ids
        )

    def publish(self, version: int, **tables: DataFrame | BucketUpdate) -> None:
        """Commit full ``tables`` or bucket updates as ``version``. Omitted tables are left unchanged.

        Raises ``FileExistsError`` if another writer has already committed this version or a later one.
        """
        folder = self._root / _name(version)
        current_version = self.version()
        if version <= current_version:
            raise FileExistsError(folder.path)
        manifest = self._manifest(current_version)
        with folder.publishing(self._root) as path:
            temp_folder = Folder(self._spark, path)
            layouts = run_concurrently(
                self._spark,
                lambda name: self._write(
                    temp_folder, name, tables[name], manifest.get(name)
                ),
                tables,
            )
            manifest |= {
                name: _relocate_layout(layout, temp_folder, version)
                for name, layout in zip(tables, layouts)
            }
            temp_folder.write_text(
                _MANIFEST,
                json.dumps({name: asdict(layout) for name, layout in manifest.items()}),
            )
        self._remove_unused(folder, version, manifest)

    def _manifest(self, version: int) -> dict[str, _TableLayout]:
        entries = (
            json.loads((self._root / _name(version)).read_text(_MANIFEST))
            if version
            else {}
        )
        return {table: _TableLayout(**entry) for table, entry in entries.items()}

    def _bucket(self, table: str, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.expr(self._keys[table])), F.lit(n_buckets))

    def _scan(self, layout: _TableLayout, bucket_ids: Iterable[str]) -> DataFrame:
        paths = [
            f"{self._root.path}/{layout.buckets[bucket_id][0]}"
            for bucket_id in bucket_ids
        ]
        reader = self._spark.read.schema(StructType.fromJson(layout.schema))
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _write(
        self,
        temp_folder: Folder,
        table: str,
        data: DataFrame | BucketUpdate,
        old_layout: _TableLayout | None,
    ) -> _TableLayout:
        df = data.rows if isinstance(data, BucketUpdate) else data
        layout = _TableLayout(df.schema.jsonValue(), 1, {})
        if old_layout and isinstance(data, BucketUpdate):
            unchanged = {
                bucket_id: entry
                for bucket_id, entry in old_layout.buckets.items()
                if bucket_id not in data.numbers
            }
            layout = replace(old_layout, buckets=unchanged)
        layout = self._add_buckets(
            temp_folder,
            table,
            df.to(StructType.fromJson(layout.schema).toNullable()),
            layout,
        )
        target_n_buckets = (
            sum(size for _, size in layout.buckets.values()) // self._bucket_bytes
        )
        if target_n_buckets < 2 * layout.n_buckets:
            return layout
        return self._add_buckets(
            temp_folder,
            table,
            self._scan(layout, layout.buckets),
            _TableLayout(layout.schema, target_n_buckets, {}),
        )

    def _add_buckets(
        self, temp_folder: Folder, table: str, df: DataFrame, layout: _TableLayout
    ) -> _TableLayout:
        folder = temp_folder / f"{table}-of-{layout.n_buckets}"
        if layout.n_buckets == 1:
            df.write.parquet(f"{folder.path}/bucket=0", compression=self._codec)
        else:
            bucketed_df = df.withColumn(
                "bucket", self._bucket(table, layout.n_buckets)
            ).hint("rebalance", "bucket")
            bucketed_df.write.partitionBy("bucket").parquet(
                folder.path, compression=self._codec
            )
        relative_path = folder.path.removeprefix(f"{self._root.path}/")
        names = folder.children()
        new_buckets = {
            name.removeprefix("bucket="): (
                f"{relative_path}/{name}",
                (folder / name).size(),
            )
            for name in names
        }
        if new_buckets.keys() & layout.buckets.keys():
            raise ValueError(
                f"rows for {table} fall outside the buckets that they are to replace"
            )
        return replace(layout, buckets=layout.buckets | new_buckets)

    def _remove_unused(
        self, folder: Folder, version: int, manifest: dict[str, _TableLayout]
    ) -> None:
        tables = [name for name in folder.children() if name != _MANIFEST]
        subpaths = [
            _MANIFEST,
            *(
                f"{table}/{bucket}"
                for table in tables
                for bucket in (folder / table).children()
            ),
        ]
        self._written[folder] = {f"{_name(version)}/{subpath}" for subpath in subpaths}
        bucket_paths = (
            path for layout in manifest.values() for path, _ in layout.buckets.values()
        )
        self._in_use.append({f"{_name(version)}/{_MANIFEST}", *bucket_paths})
        referenced_paths = set().union(*self._in_use)
        for version_folder, paths in list(self._written.items()):
            if paths.isdisjoint(referenced_paths):
                del self._written[version_folder]
                version_folder.withdraw()
                continue
            for path in paths - referenced_paths:
                version_folder.withdraw(path.partition("/")[2])
            paths &= referenced_paths


def _name(version: int) -> str:
    return f"v{version:010d}"


def _relocate_layout(
    layout: _TableLayout, temp_folder: Folder, version: int
) -> _TableLayout:
    """Rewrite the layout's bucket paths from the temporary folder to the final version folder."""
    temp_name = temp_folder.path.rpartition("/")[2]
    buckets = {
        key: (path.replace(temp_name, _name(version)), size)
        for key, (path, size) in layout.buckets.items()
    }
    return replace(layout, buckets=buckets)
