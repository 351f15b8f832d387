"""Tests for streaming sink recovery from the worst-case failure: a batch is written but not yet checkpointed."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelsmith.plans.catalog.updates import QUARANTINE_TABLE
from reelsmith.plans.films.queries import reconcile_films
from reelsmith.sources.tables import SCHEMAS, read_table
from reelsmith.sources.targets import FolderTarget
from reelsmith.streaming import sql
from reelsmith.streaming.feeds import start_file_stream
from reelsmith.streaming.films import CatalogStateSink, CleanInfoboxesSink
from reelsmith.streaming.ratings import (
    BATCH_LOG_TABLE,
    DailyRatingsSink,
    FilmRatingCountsSink,
    RatingsLoader,
)
from tests import samples
from tests.support import assert_same_table, run_sql, collect_sorted_tuples
from tests.traffic import traffic


@pytest.fixture
def stream(spark, tmp_path):
    """Stream an edge-case table in three micro-batches, crash and restart after the second, and return the sink."""

    def run_stream(table_name, sink_factory):
        rows = samples.edge_case_tables()[table_name]
        (tmp_path / "inbox").mkdir()
        for file_no in range(3):
            pq.write_table(
                samples.make_arrow_table(table_name, rows[file_no::3]),
                tmp_path / "inbox" / f"{file_no}.parquet",
            )
        processed_batch_ids = []

        def write_batch_and_fail_once(batch_df, batch_id):
            sink_factory(str(tmp_path / "tables"))(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise RuntimeError("stopped on purpose")

        def start_query():
            return start_file_stream(
                spark,
                str(tmp_path / "inbox"),
                SCHEMAS[table_name],
                write_batch_and_fail_once,
                str(tmp_path / "progress"),
                files_per_batch=1,
            )

        with pytest.raises(StreamingQueryException, match="on purpose"):
            start_query().awaitTermination()
        start_query().awaitTermination()
        assert processed_batch_ids == [0, 1, 1, 2]
        return sink_factory(str(tmp_path / "tables"))

    return run_stream


def test_ratings_are_appended_and_logged_exactly_once(
    spark, stream, awkward_dir, tmp_path
):
    stream("ratings", lambda output_dir: RatingsLoader(FolderTarget(spark, output_dir)))
    target = FolderTarget(spark, str(tmp_path / "tables"))
    assert_same_table(target.read("ratings"), read_table(spark, awkward_dir, "ratings"))
    batch_ids, row_counts, durations = zip(
        *collect_sorted_tuples(target.read(BATCH_LOG_TABLE))
    )
    assert (batch_ids, sum(row_counts)) == ((0, 1, 2), target.count("ratings")) and min(
        durations
    ) > 0


def test_film_rating_counts_match_reference_sql(spark, stream, awkward_dir):
    sink = stream(
        "ratings",
        lambda output_dir: FilmRatingCountsSink(
            spark, output_dir, reconcile_films(spark, awkward_dir)
        ),
    )
    assert_same_table(sink.read(), run_sql(sql.STREAM_FILM_RATING_COUNTS, awkward_dir))


@pytest.mark.parametrize("bucket_bytes", [1_500, 10**8])
def test_daily_ratings_match_reference_sql(spark, stream, awkward_dir, bucket_bytes):
    sink = stream(
        "ratings", lambda output_dir: DailyRatingsSink(spark, output_dir, bucket_bytes)
    )
    assert_same_table(
        sink.read().drop("rating_sum"), run_sql(sql.STREAM_DAILY_RATINGS, awkward_dir)
    )


def test_clean_infoboxes_match_reference_sql(spark, stream, awkward_dir):
    sink = stream("infoboxes", lambda output_dir: CleanInfoboxesSink(spark, output_dir))
    assert_same_table(sink.read(), run_sql(sql.STREAM_CLEAN_INFOBOXES, awkward_dir))


def test_catalog_state_matches_reference_sql_and_quarantines_invalid_updates(
    spark, stream, awkward_dir
):
    sink = stream(
        "catalog_updates", lambda output_dir: CatalogStateSink(spark, output_dir)
    )
    assert_same_table(sink.read(), run_sql(sql.STREAM_CATALOG_UPDATES, awkward_dir))
    assert collect_sorted_tuples(
        sink.side_tables.read(QUARANTINE_TABLE).select("update_no")
    ) == [(8,), (9,), (10,)]


def test_crash_between_quarantine_write_and_snapshot_loses_no_data(spark, tmp_path):
    initial_rows = [samples.update(1, 1, 7)]
    new_rows = [samples.update(2, 2, 7), samples.update(3, 2, 7, adult="?")]
    sink = CatalogStateSink(spark, str(tmp_path))
    sink(samples.make_source_df(spark, "catalog_updates", initial_rows), 0)
    sink.merge(
        samples.make_source_df(spark, "catalog_updates", initial_rows + new_rows), 1
    )
    sink(samples.make_source_df(spark, "catalog_updates", initial_rows + new_rows), 1)
    assert (
        sink.read().first().n_updates,
        sink.side_tables.count(QUARANTINE_TABLE),
    ) == (2, 1)


def count_rewritten_files(sink, table_name: str, batch_df) -> int:
    """Process a second batch and return how many files it rewrites in a multi-file table."""
    files_before = set(sink.store.read(table_name).inputFiles())
    assert len(files_before) >= 6
    sink(batch_df, 1)
    return len(files_before - set(sink.store.read(table_name).inputFiles()))


def test_late_rating_rewrites_only_affected_history_buckets(spark, tmp_path):
    history = [(hour, hour, 4.0, hour * 3_600) for hour in range(5_000)]
    sink = DailyRatingsSink(spark, str(tmp_path), bucket_bytes=8_000)
    sink(samples.make_source_df(spark, "ratings", history), 0)
    batch_df = samples.make_source_df(
        spark, "ratings", [history[0], (9, 9, 1.0, 5), history[-1]]
    )
    assert count_rewritten_files(sink, "seen", batch_df) <= 2
    assert sum(row.n_ratings for row in sink.read().collect()) == 5_001


def test_new_infobox_record_rewrites_single_bucket(spark, tmp_path):
    rows = samples.infobox_rows([samples.infobox(n) for n in range(6_000)])
    sink = CleanInfoboxesSink(spark, str(tmp_path), bucket_bytes=20_000)
    sink(samples.make_source_df(spark, "infoboxes", rows[1:]), 0)
    assert (
        count_rewritten_files(
            sink, "rows", samples.make_source_df(spark, "infoboxes", rows[:1])
        )
        == 1
    )
    assert sink.read().count() == 6_000


def test_rejects_batch_id_from_mismatched_checkpoint(spark, tmp_path):
    with pytest.raises(RuntimeError, match="does not follow"):
        DailyRatingsSink(spark, str(tmp_path))(
            samples.make_source_df(spark, "ratings", []), 5
        )


def test_batch_does_not_rewrite_or_shuffle_unaffected_hours(
    spark, tmp_path, as_if_large
):
    history = [(n, n, 4.0, n * 36) for n in range(10_000)]
    sink = DailyRatingsSink(spark, str(tmp_path))
    sink(samples.make_source_df(spark, "ratings", history), 0)
    with traffic(spark) as io_metrics:
        sink(
            samples.make_source_df(
                spark, "ratings", [history[0], (9, 9, 1.0, 5), history[-1]]
            ),
            1,
        )
    assert io_metrics.written_rows + io_metrics.shuffled_rows < 2_000
    assert sum(row.n_ratings for row in sink.read().collect()) == 10_001


def test_crash_between_merge_and_snapshot_counts_ratings_exactly_once(spark, tmp_path):
    initial_rows = [(1, 1, 4.0, 10)]
    new_rows = [(2, 1, 2.0, 10)]
    sink = DailyRatingsSink(spark, str(tmp_path))
    sink(samples.make_source_df(spark, "ratings", initial_rows), 0)
    sink.merge(samples.make_source_df(spark, "ratings", initial_rows + new_rows), 1)
    sink(samples.make_source_df(spark, "ratings", initial_rows + new_rows), 1)
    sink(samples.make_source_df(spark, "ratings", new_rows), 2)
    assert collect_sorted_tuples(sink.read().select("n_ratings", "mean_rating")) == [
        (2, 3.0)
    ]
