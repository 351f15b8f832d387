"""Append-only load targets for named tables. Existing rows are never overwritten or deleted."""

from __future__ import annotations

import logging
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from reelsmith.functions.expressions import quoted
from reelsmith.sources.storage import Folder
from reelsmith.workspace import create_scratch_folder, get_shared_root

log = logging.getLogger(__name__)

_NESTED_TYPES = (ArrayType, MapType, StructType)


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""

    def __init__(self, table: str):
        super().__init__(f"table {table} already exists")


class Target(ABC):
    """Interface to a folder or database used by the load jobs. Each write returns the number of rows written."""

    # Whether the target supports parallel reads, which make reading a table back cheaper than recomputing it.
    reads_in_parallel = False

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read the table. Pass the ``schema`` it was written with to restore the original column types."""

    @abstractmethod
    def create(self, table: str, df: DataFrame) -> int:
        """Create and populate a table atomically. Raises :class:`TableExistsError` if it already exists."""

    @abstractmethod
    def append(self, table: str, df: DataFrame) -> int:
        """Append rows to a table, creating it if it does not exist."""

    @abstractmethod
    def has_part(self, table: str, part: str) -> bool:
        """Return whether :meth:`append_part` has written this part, in this process or an earlier one."""

    @abstractmethod
    def append_part(self, table: str, df: DataFrame, part: str) -> int:
        """Atomically append rows as a named part. The part must not already exist in the table."""

    def staging_folder(self, spark: SparkSession) -> Folder:
        """Return a new location for staging Parquet parts before loading. It persists after the process exits."""
        return Folder(spark, get_shared_root(spark)) / f"staged-{uuid.uuid4().hex}"

    def take_part(self, table: str, df: DataFrame, part: str, staged: Folder) -> int:
        """Like :meth:`append_part`, for rows already written to ``staged``, a folder under :meth:`staging_folder`."""
        return self.append_part(table, df, part)

    def count(self, table: str) -> int:
        """Return the table's row count, or 0 if the table does not exist."""
        return self.read(table).count() if self.exists(table) else 0


class FolderTarget(Target):
    """A target that stores each table as a Parquet folder under a common root."""

    reads_in_parallel = True

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root)

    def exists(self, table: str) -> bool:
        return (self._root / table).exists()

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self._spark.read.option("recursiveFileLookup", True)
        return (reader.schema(schema) if schema else reader).parquet(
            f"{self._root.path}/{table}"
        )

    def read_parts(
        self, table: str, parts: Iterable[str], schema: StructType | str
    ) -> DataFrame:
        paths = [f"{self._root.path}/{_part_path(table, part)}" for part in parts]
        return (
            self._spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def create(self, table: str, df: DataFrame) -> int:
        try:
            with (self._root / table).publishing(self._root) as temp_path:
                return _write_and_count(df, temp_path, "errorifexists")
        except FileExistsError as error:
            raise TableExistsError(table) from error

    def append(self, table: str, df: DataFrame) -> int:
        return _write_and_count(df, f"{self._root.path}/{table}", "append")

    def has_part(self, table: str, part: str) -> bool:
        return self.exists(_part_path(table, part))

    def append_part(self, table: str, df: DataFrame, part: str) -> int:
        return self.create(_part_path(table, part), df)

    def staging_folder(self, spark: SparkSession) -> Folder:
        return self._root / f"staged-{uuid.uuid4().hex}"

    def take_part(self, table: str, df: DataFrame, part: str, staged: Folder) -> int:
        if not (n_rows := df.count()):
            return self.append_part(table, df, part)
        staged.move_to(self._root / _part_path(table, part))
        return n_rows


def _part_path(table: str, part: str) -> str:
    return f"{table}/part={part}"


def _write_and_count(df: DataFrame, path: str, mode: str) -> int:
    """Write ``df`` and return its row count, using an observation to avoid a second scan."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("n_rows")).write.mode(mode).parquet(path)
    return observation.get["n_rows"]


def create_scratch_target(spark: SparkSession) -> FolderTarget:
    """Create an empty target that is deleted on application exit."""
    return FolderTarget(spark, create_scratch_folder(spark, "target"))


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON for targets with only scalar types. Nulls are preserved."""
    nested_columns = [
        field.name for field in df.schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    return df.withColumns({name: F.to_json(quoted(name)) for name in nested_columns})


def nested_from_json(df: DataFrame, schema: StructType) -> DataFrame:
    """Reverse :func:`nested_to_json`, restoring the original ``schema``."""
    return df.select(
        *[
            (
                F.from_json(quoted(field.name), field.dataType).alias(field.name)
                if isinstance(field.dataType, _NESTED_TYPES)
                else quoted(field.name).cast(field.dataType)
            )
            for field in schema
        ]
    )


@dataclass(frozen=True)
class LoadReport:
    """The row count and duration of a single table write."""

    table: str
    rows_loaded: int
    elapsed_s: float


def load_audit(
    df: DataFrame, table: str, write_fn: Callable[[str, DataFrame], int]
) -> LoadReport:
    """Call a target's write method and log the row count and duration."""
    start_time = time.monotonic()
    report = LoadReport(table, write_fn(table, df), time.monotonic() - start_time)
    log.info(
        "loaded %d rows into %s in %.1f s", report.rows_loaded, table, report.elapsed_s
    )
    return report


def write_table(
    df: DataFrame, target: Target, table: str, mode: str = "errorifexists"
) -> LoadReport:
    """Create a table, or append to it with ``mode='append'``, and return a load report."""
    writers = {"errorifexists": target.create, "append": target.append}
    if mode not in writers:
        raise ValueError(f"mode must be one of {sorted(writers)}, not {mode!r}")
    return load_audit(df, table, writers[mode])


def append_once(
    df: DataFrame, target: Target, table: str, part: str
) -> LoadReport | None:
    """Idempotently append ``df`` as ``part`` of a table. Skips the write and returns None if the part exists."""
    if target.has_part(table, part):
        return None
    return load_audit(df, table, partial(target.append_part, part=part))
