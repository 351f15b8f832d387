"""Tests for target table contents after loads and merges, including failed, interrupted and repeated runs."""

import json
from itertools import islice

import pytest
from pyspark.sql import functions as F

from reelsmith.operators.casting import UncastableValuesError
from reelsmith.plans.catalog import updates
from reelsmith.plans.catalog.cleaning import clean_catalog
from reelsmith.plans.catalog.sql import UPSERT_CATALOG
from reelsmith.plans.films.sql import RECONCILE_FILMS
from reelsmith.plans.infoboxes.cleaning import clean_infoboxes
from reelsmith.plans.infoboxes.pruning import prune_infoboxes
from reelsmith.plans.loading.load import build_films, read_catalog_folder, run_etl
from reelsmith.plans.loading.queries import load_movies_table
from reelsmith.plans.loading.recurring import FilmStore
from reelsmith.plans.loading.restart import run_resumable_load
from reelsmith.plans.loading.sql import FILM_LOAD_FULL
from reelsmith.plans.loading.tolerant import build_films_lenient
from reelsmith.plans.loading.warehouse import find_key_violations, load_warehouse
from reelsmith.plans.ratings import files
from reelsmith.plans.ratings.queries import load_audit
from reelsmith.plans.ratings.sql import (
    DELIVERED_RATINGS,
    MERGE_RATING_COUNTS,
    ROWS_LOADED_PER_FILE,
)
from reelsmith.sources.deliveries import unpack_delivery
from reelsmith.sources.json_files import read_json_records
from reelsmith.sources.snapshots import SnapshotStore
from reelsmith.sources.tables import MAIN_SOURCES, read_table, read_tables
from reelsmith.sources.targets import FolderTarget, TableExistsError
from tests import samples
from tests.support import (
    assert_same_table,
    run_sql,
    fetch_sql_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def sources(spark, awkward_dir):
    return read_tables(spark, awkward_dir, *MAIN_SOURCES)


@pytest.fixture
def target(spark, tmp_path):
    return FolderTarget(spark, str(tmp_path))


def make_catalog_df(spark, *rows):
    return samples.make_source_df(spark, "film_catalog", samples.catalog_rows(rows))


def get_parquet_mtimes(directory) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob("*.parquet")
        if "/staged-" not in str(path)
    }


def test_load_writes_films_and_raw_ratings_and_rejects_rerun(
    sources, target, awkward_dir, tmp_path
):
    result = run_etl(*sources, target)
    assert_same_table(target.read("movies"), run_sql(RECONCILE_FILMS, awkward_dir))
    assert_same_table(target.read("ratings"), sources[2])
    assert {report.table: report.rows_loaded for report in result.reports} == {
        name: target.count(name) for name in ("movies", "ratings")
    }
    mtimes_before = get_parquet_mtimes(tmp_path)
    with pytest.raises(TableExistsError):
        run_etl(*sources, target)
    with pytest.raises(TableExistsError):
        list(run_resumable_load(*sources, target))
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_rating_counts_use_only_current_load_with_or_without_target(
    sources, target, awkward_dir
):
    target.append("ratings", sources[2])
    for destination in (None, target):
        assert_same_table(
            run_etl(*sources, destination).films, run_sql(FILM_LOAD_FULL, awkward_dir)
        )


def test_invalid_unmatched_catalog_row_fails_load_before_any_write(
    spark, sources, target, tmp_path
):
    catalog = make_catalog_df(
        spark,
        samples.catalog_row(777, budget="1.5", release_date="soon", revenue="lots"),
    )
    with pytest.raises(UncastableValuesError, match="in: budget, release_date$"):
        run_etl(sources[0], catalog, sources[2], target)
    with pytest.raises(UncastableValuesError):
        list(run_resumable_load(sources[0], catalog, sources[2], target))
    with pytest.raises(UncastableValuesError):
        build_films_lenient(sources[0], catalog, sources[2])
    assert not any(tmp_path.iterdir())


def test_on_error_modes_for_uncastable_values(spark):
    catalog = make_catalog_df(
        spark, samples.catalog_row(1), samples.catalog_row(2, id="2b")
    )
    assert collect_sorted_tuples(
        clean_catalog(catalog, on_error="null").select("id", "vote_count")
    ) == [(None, 12), (1, 12)]
    assert collect_sorted_tuples(
        clean_catalog(catalog, on_error="keep_text").select("id", "vote_count")
    ) == [("1", 12), ("2b", 12)]


def test_load_resumed_after_every_step_writes_rows_exactly_once(
    spark, sources, target, tmp_path
):
    mtimes, loaded_tables = {}, []
    while reports := list(
        islice(
            run_resumable_load(
                *sources,
                FolderTarget(spark, str(tmp_path)),
                n_parts=3 + len(loaded_tables),
            ),
            1,
        )
    ):
        assert get_parquet_mtimes(tmp_path).items() > mtimes.items()
        mtimes = get_parquet_mtimes(tmp_path)
        loaded_tables.append(reports[0].table)
    assert loaded_tables == ["movies", "ratings", "ratings", "ratings"]
    assert get_parquet_mtimes(tmp_path) == mtimes
    assert_same_table(target.read("ratings"), sources[2])


@pytest.mark.parametrize("n_files", [1, 20])
def test_ratings_with_null_timestamps_are_loaded_in_batches(
    spark, sources, tmp_path, n_files
):
    df = samples.make_source_df(
        spark, "ratings", [(n % 2, 1, 4.0, None) for n in range(300)]
    )
    df.repartition(n_files).write.parquet(str(tmp_path / "source"))
    ratings = spark.read.parquet(str(tmp_path / "source"))
    target = FolderTarget(spark, str(tmp_path / "target"))
    _, *reports = run_resumable_load(*sources[:2], ratings, target, n_parts=3)
    assert len(reports) == 3 and all(report.rows_loaded < 300 for report in reports)
    assert_same_table(target.read("ratings"), ratings)


def test_audited_load_preserves_ratings_schema(spark, awkward_dir, sources, target):
    delivery_dir = unpack_delivery(spark, awkward_dir, "rating_files")
    audit = files.append_with_audit(
        spark, delivery_dir, read_table(spark, awkward_dir, "rating_files"), target
    )
    assert target.read("ratings").dtypes == sources[2].dtypes
    assert max(row.rows_after for row in audit.collect()) == target.count("ratings")


def test_database_load_resumes_after_interruption(
    spark, sources, database, awkward_dir
):
    # The test database cannot store NaN or infinity.
    ratings = sources[2].filter(
        F.col("rating").isNull() | F.col("rating").between(0.5, 11)
    )
    assert (
        len(
            list(
                islice(
                    run_resumable_load(*sources[:2], ratings, database, n_parts=3), 2
                )
            )
        )
        == 2
    )
    assert 0 < database.count("ratings") < ratings.count()
    assert [
        report.table for report in run_resumable_load(*sources[:2], ratings, database)
    ] == ["ratings", "ratings"]
    assert_same_table(database.read("ratings", ratings.schema), ratings)
    assert_same_table(
        database.read("movies", build_films(*sources[:2]).schema),
        run_sql(RECONCILE_FILMS, awkward_dir),
    )
    with pytest.raises(TableExistsError):
        run_etl(*sources[:2], ratings, database)


def test_array_columns_round_trip_as_json_in_scalar_only_target(spark, data_dir):
    expected = run_sql(RECONCILE_FILMS, data_dir)
    array_columns = [
        field.name for field in expected.schema if str(field.type).startswith("list")
    ]
    stored = load_movies_table(spark, data_dir).toArrow().to_pylist()
    decoded = [
        row | {name: row[name] and json.loads(row[name]) for name in array_columns}
        for row in stored
    ]
    assert not any(row[name] == "null" for row in stored for name in array_columns)
    assert sorted(map(repr, decoded)) == sorted(map(repr, expected.to_pylist()))


def test_box_office_ranges_are_parsed_only_when_enabled(spark):
    raw = samples.make_source_df(
        spark,
        "infoboxes",
        samples.infobox_rows([samples.infobox(1, {"Box office": "$1–2 million"})]),
    )
    assert [
        clean_infoboxes(raw, box_office_ranges=flag).first().box_office
        for flag in (False, True)
    ] == [None, 2e6]


def test_prune_infoboxes_keeps_only_dense_fields(spark):
    records = [
        samples.infobox(n, {"Box office": "$1–2 million", "Starring": ["A", "B"]})
        for n in range(10)
    ]
    records[0]["Budget"] = "$5 million"
    pruned = prune_infoboxes(
        samples.make_source_df(spark, "infoboxes", samples.infobox_rows(records))
    )
    first_row = pruned.orderBy("pos").first()
    assert "budget" not in pruned.columns
    assert (first_row.director, first_row.starring, first_row.parsed) == (
        "Director 0",
        '["A","B"]',
        (2e6, None, None, None),
    )


def test_audit_counts_rows_loaded_per_file(spark, data_dir):
    audit = load_audit(spark, data_dir)
    assert_same_table(audit.drop("elapsed_s"), run_sql(ROWS_LOADED_PER_FILE, data_dir))
    assert all(row.elapsed_s >= 0 for row in audit.collect())


def test_every_rating_line_is_either_loaded_or_quarantined(spark, awkward_dir, target):
    quarantined = files.append_with_validation(
        spark, unpack_delivery(spark, awkward_dir, "rating_files"), target
    )
    assert_same_table(target.read(files.QUARANTINE_TABLE), quarantined)
    # Four lines are valid: one in each of the three long files, and one after another file's empty first line.
    assert (
        collect_sorted_tuples(target.read(files.RATINGS_TABLE)) == [(1, 2, 3.0, 4)] * 4
    )
    assert quarantined.count() + 4 == len(
        fetch_sql_rows(DELIVERED_RATINGS, awkward_dir)
    )


def test_rating_count_merge_is_idempotent(spark, awkward_dir, sources, tmp_path):
    delivery_dir = unpack_delivery(spark, awkward_dir, "rating_files")
    files.IncrementalRatingCounts(spark, str(tmp_path)).start(sources[2])
    assert [
        files.IncrementalRatingCounts(spark, str(tmp_path)).merge(delivery_dir)
        for _ in range(2)
    ] == [True, False]
    assert_same_table(
        files.IncrementalRatingCounts(spark, str(tmp_path)).read(),
        run_sql(MERGE_RATING_COUNTS, awkward_dir),
    )


def test_every_update_is_either_accepted_or_quarantined(spark, awkward_dir, target):
    updates_df = read_table(spark, awkward_dir, "catalog_updates")
    for _ in range(2):
        updates.quarantine_updates(updates_df, target)
    accepted = target.read(updates.ACCEPTED_TABLE)
    quarantined = target.read(updates.QUARANTINE_TABLE)
    assert (
        dict(accepted.dtypes)["budget"] == "bigint"
        and accepted.count() == accepted.distinct().count()
    )
    assert_same_table(
        quarantined.select(updates_df.columns),
        updates_df.distinct().join(accepted, "update_no", "left_anti"),
    )


def test_late_updates_do_not_overwrite_newer_rows_or_restore_deleted_films(
    spark, awkward_dir, sources, tmp_path
):
    updates_df = read_table(spark, awkward_dir, "catalog_updates")
    is_late = F.col("update_no").isin(2, 3, 4, 6)
    catalog_table = updates.open_catalog_table(spark, str(tmp_path), bucket_bytes=3_000)
    catalog_table.start(updates.deduplicate_catalog(sources[1]))
    assert [
        catalog_table.apply(batch)
        for batch in (
            updates_df.filter(~is_late),
            updates_df.filter(is_late),
            updates_df,
        )
    ] == [True, False, False]
    assert_same_table(catalog_table.read(), run_sql(UPSERT_CATALOG, awkward_dir))


def test_incremental_load_is_atomic_idempotent_and_matches_full_load(
    spark, sample_dir, tmp_path, monkeypatch
):
    infoboxes, catalog, ratings = read_tables(spark, sample_dir, *MAIN_SOURCES)
    delivery_dirs = [
        unpack_delivery(spark, sample_dir, f"{source}_files")
        for source in ("infobox", "catalog", "rating")
    ]
    store = FilmStore(spark, str(tmp_path), bucket_bytes=30_000)
    store.load(infoboxes, catalog, ratings)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(SnapshotStore, "publish")
        store.apply(*delivery_dirs)
    assert store.ratings().count() == ratings.count()
    assert [store.apply(*delivery_dirs) for _ in range(2)] == [True, False]

    new_infoboxes = read_json_records(spark, delivery_dirs[0]).selectExpr(
        "file_no * 1000 + ordinal - 1e12", "record_json"
    )
    new_catalog = read_catalog_folder(spark, delivery_dirs[1]).filter(
        F.col("adult").isin("True", "False")
    )
    replaced_ids = [
        film_id
        for (film_id,) in new_catalog.select(updates.film_id()).dropna().collect()
    ]
    unchanged_catalog = catalog.drop("pos").filter(
        ~updates.film_id().isin(replaced_ids).eqNullSafe(True)
    )
    all_ratings = ratings.union(files.read_rating_files(spark, delivery_dirs[2]))
    assert_same_table(
        store.films(),
        run_etl(
            infoboxes.union(new_infoboxes),
            unchanged_catalog.union(new_catalog),
            all_ratings,
        ).films,
    )
    assert store.ratings().count() == all_ratings.count()


def test_warehouse_detects_duplicate_keys_and_orphaned_foreign_keys(sources, target):
    load_warehouse(*sources, target)
    target.append("people", target.read("people").limit(2))
    target.append(
        "film_ratings",
        target.read("film_ratings").limit(1).withColumn("movie_id", F.lit(-(2**40))),
    )
    assert collect_sorted_tuples(find_key_violations(target)) == [
        ("film_ratings.movie_id is not in films", 1),
        ("people repeats a key", 2),
    ]
    with pytest.raises(TableExistsError):
        load_warehouse(*sources, target)
