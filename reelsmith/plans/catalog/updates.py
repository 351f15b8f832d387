"""Process incremental catalog updates, which may be duplicated, late-arriving or corrupt."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.functions.casts import safe_cast
from reelsmith.functions.expressions import is_true
from reelsmith.operators.casting import uncastable_columns
from reelsmith.operators.grouping import dedup_keep_first
from reelsmith.operators.joins import lookup
from reelsmith.operators.ordering import ordered_window
from reelsmith.operators.shaping import create_single_row_df
from reelsmith.plans.catalog.cleaning import (
    CATALOG_TYPES,
    VALID_ADULT_FLAGS,
    clean_catalog,
)
from reelsmith.sources.snapshots import BUCKET_BYTES, SnapshotStore
from reelsmith.sources.targets import Target, append_once
from reelsmith.workspace import checkpoint, materialize

ACCEPTED_TABLE = "accepted_updates"
QUARANTINE_TABLE = "quarantined_updates"
HISTORY_COLUMNS = ("title", "budget", "revenue", "runtime", "release_date")


def film_id() -> Column:
    return safe_cast(F.col("id"), "bigint")


def is_valid_update() -> Column:
    """Check that a raw update has a valid ``adult`` flag and a parseable film id."""
    return is_true(F.col("adult").isin(*VALID_ADULT_FLAGS)) & F.isnotnull(film_id())


def update_ordering_key() -> Column:
    """Return the sort key for updates: change timestamp, with arrival order as the tiebreaker."""
    return F.struct("changed_at", "update_no")


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by ``update_no``."""
    return dedup_keep_first(updates, ["update_no"], ["changed_at"])


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each film, uncast, with an added integer ``kaggle_id``."""
    valid_updates = updates.filter(is_valid_update()).withColumn("kaggle_id", film_id())
    return dedup_keep_first(
        valid_updates, ["kaggle_id"], [update_ordering_key().desc()]
    )


def classify_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates and add ``bad_columns`` (the columns that fail to cast) and a validation ``outcome``."""
    outcome = (
        F.when(~is_true(F.col("adult").isin(*VALID_ADULT_FLAGS)), "corrupt")
        .when(F.col("adult") == "True", "adult")
        .when(F.size("bad_columns") > 0, "unreadable")
        .when(F.isnull("id"), "no_id")
        .otherwise("accepted")
    )
    checked = deduplicate_updates(updates).withColumn(
        "bad_columns", uncastable_columns(CATALOG_TYPES)
    )
    return checked.withColumn("outcome", outcome)


def quarantine_updates(updates: DataFrame, target: Target) -> DataFrame:
    """Write accepted updates as typed rows, quarantine the rest as is with their reasons, and return all outcomes.

    The batch id is derived from the update numbers, so a retry writes only what earlier attempts did not.
    """
    classified = checkpoint(classify_updates(updates))
    n_updates, digest = classified.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("update_no")))
    ).first()
    batch_id = f"{n_updates}-{digest}"
    is_accepted = F.col("outcome") == "accepted"
    accepted = clean_catalog(
        classified.filter(is_accepted).select(*updates.columns), on_error="null"
    )
    append_once(accepted, target, ACCEPTED_TABLE, batch_id)
    append_once(classified.filter(~is_accepted), target, QUARANTINE_TABLE, batch_id)
    return classified.select(
        "update_no", film_id().alias("kaggle_id"), "outcome", "bad_columns"
    )


def build_change_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each film's title, budget, revenue, runtime and release date.

    Updates can be heavily skewed towards one film, so a film's rows are spread across multiple tasks.
    """
    typed = clean_catalog(updates, on_error="null").filter(F.isnotnull("id"))
    by_film_and_time = typed.groupBy(
        F.col("id").alias("kaggle_id"), F.col("changed_at").alias("valid_from")
    )
    states = by_film_and_time.agg(
        F.max_by(F.struct(*HISTORY_COLUMNS), "update_no").alias("state")
    )
    with_previous = ordered_window(
        states, ["valid_from"], ["kaggle_id"], previous={"before": F.col("state")}
    )
    versions = ordered_window(
        with_previous.filter(~F.equal_null("state", "before")).drop("before"),
        ["valid_from"],
        ["kaggle_id"],
        running_sums={"version_no": F.lit(1)},
        following={"valid_to": F.col("valid_from")},
    )
    return versions.select(
        "kaggle_id", "version_no", "valid_from", "valid_to", "state.*"
    )


class IncrementalTable:
    """A persisted table maintained incrementally from catalog updates, keyed by film.

    ``build`` transforms raw catalog rows into table rows and must preserve ``update_no``. ``key`` is the
    table's film id column. The latest update applied to each film is tracked alongside the table, even if it
    deleted the film, so replayed and stale updates are no-ops.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        build: Callable[[DataFrame], DataFrame],
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self._store = SnapshotStore(
            spark,
            path,
            {"rows": key, "applied": "kaggle_id"},
            bucket_bytes=bucket_bytes,
        )
        self._key = key
        self._build = build

    def start(self, initial_df: DataFrame) -> None:
        """Write the initial snapshot, with no updates applied."""
        null_bigint = F.lit(None).cast("bigint")
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        applied = create_single_row_df(
            initial_df.sparkSession,
            kaggle_id=null_bigint,
            changed_at=null_timestamp,
            update_no=null_bigint,
        ).limit(0)
        self._store.publish(
            1, rows=initial_df.withColumn("update_no", null_bigint), applied=applied
        )

    def read(self) -> DataFrame:
        return self._store.read("rows")

    def apply(self, updates: DataFrame) -> bool:
        """Replace the rows of each film that has a newer update. Return whether any update was applied."""
        version = self._store.version()
        applied_buckets = self._store.touched(
            "applied", updates.select(film_id().alias("kaggle_id"))
        )
        last_applied = applied_buckets.rows.select(
            "kaggle_id", update_ordering_key().alias("last_applied")
        )
        changes = materialize(
            get_latest_updates(updates)
            .join(last_applied, "kaggle_id", "left")
            .filter(~is_true(update_ordering_key() <= F.col("last_applied")))
            .drop("last_applied")
        )
        if changes.isEmpty():
            return False
        changed_keys = changes.select(F.col("kaggle_id").alias(self._key))
        row_buckets = self._store.touched("rows", changed_keys)
        unchanged_rows = lookup(row_buckets.rows, changed_keys, self._key, "left_anti")
        unchanged_applied = applied_buckets.rows.join(changes, "kaggle_id", "left_anti")
        self._store.publish(
            version + 1,
            rows=row_buckets.holding(
                unchanged_rows.unionByName(
                    self._build(changes.drop("kaggle_id", "changed_at"))
                )
            ),
            applied=applied_buckets.holding(
                unchanged_applied.unionByName(
                    changes.select(*unchanged_applied.columns)
                )
            ),
        )
        return True


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Clean the catalog and keep the first row for each parseable id."""
    typed = clean_catalog(catalog, on_error="null").filter(F.isnotnull("id"))
    return dedup_keep_first(typed, ["id"], ["pos"]).drop("pos")


def open_catalog_table(
    spark: SparkSession, path: str, bucket_bytes: int = BUCKET_BYTES
) -> IncrementalTable:
    """Open the typed catalog as an incremental table. Initialise it with the output of :func:`deduplicate_catalog`."""
    return IncrementalTable(
        spark,
        path,
        "id",
        lambda changes: clean_catalog(changes, on_error="null"),
        bucket_bytes,
    )
