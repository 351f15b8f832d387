"""Round-trip tests for readers, write targets and the shared workspace."""

import csv
import json
import random
import re
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelsmith import workspace
from reelsmith.plans.infoboxes.queries import read_infobox_files, widen_infoboxes
from reelsmith.sources.csv_files import NULL_TOKENS, read_csv_table, read_plain_csv
from reelsmith.sources.deliveries import unpack_delivery, unpack_files
from reelsmith.sources.json_files import read_json_delivery, read_json_records
from reelsmith.sources.lines import read_lines
from reelsmith.sources.snapshots import SnapshotStore
from reelsmith.sources.storage import Folder
from reelsmith.sources.targets import (
    FolderTarget,
    TableExistsError,
    append_once,
    write_table,
)
from tests import samples
from tests.support import (
    assert_same_table,
    get_final_plan,
    fetch_sql_rows,
    table,
    collect_sorted_tuples,
)


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter(F.raise_error("interrupted on purpose").isNull())


def test_unpack_files_preserves_bytes_and_stays_in_output_dir(spark, tmp_path):
    file_rows = samples.edge_case_tables()["infobox_files"]
    unpack_files(
        samples.make_source_df(spark, "infobox_files", file_rows),
        str(tmp_path / "in box"),
        "json",
    )
    assert [path.name for path in tmp_path.iterdir()] == ["in box"]
    actual = {
        int(path.name.split("_")[0]): path.read_bytes()
        for path in (tmp_path / "in box").iterdir()
    }
    assert actual == {file_no: text.encode() for file_no, _, text in file_rows}


def test_json_reader_matches_python_json_parser(spark, data_dir):
    expected, malformed_file_nos = [], set()
    for file_no, text in sorted(
        fetch_sql_rows("SELECT file_no, file_text FROM infobox_files", data_dir)
    ):
        try:
            elements = json.loads(text)
        except ValueError:
            elements = None
        if not isinstance(elements, list):
            malformed_file_nos.add(file_no)
            continue
        for ordinal, element in enumerate(elements):
            keys = sorted(element) if isinstance(element, dict) else []
            null_keys, list_keys = (
                [key for key in keys if isinstance(element[key], value_type)]
                for value_type in (type(None), list)
            )
            expected.append((file_no, ordinal, keys, null_keys, list_keys, element))
    assert [
        (*row[:5], json.loads(row[6]))
        for row in collect_sorted_tuples(read_infobox_files(spark, data_dir))
    ] == expected
    unreadable_df = read_json_delivery(
        spark, unpack_delivery(spark, data_dir, "infobox_files")
    ).unreadable
    assert (
        {row.file_no for row in unreadable_df.collect()} == malformed_file_nos != set()
    )


def test_truncated_json_file_yields_no_records(spark, tmp_path):
    valid_json = '[{"a": ["x", 1], "values": []}, "y", [null], {"b": "]"}]'
    for length in range(len(valid_json) + 1):
        (tmp_path / f"{length}_cut.json").write_text(valid_json[:length])
    assert [
        row.file_no for row in read_json_records(spark, str(tmp_path)).collect()
    ] == [len(valid_json)] * 4
    assert read_json_delivery(spark, str(tmp_path)).unreadable.count() == len(
        valid_json
    )


def test_json_reader_preserves_values_and_validates_raw_file_text(spark, tmp_path):
    def parse_json(text: str):
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)

    valid_texts = [r'[{"a":1,"a":2},"hello","{\"Director\":\"x\"}"]', "[1e400, null]"]
    valid_texts += [f"[{'7' * 1_200}, 0.{'3' * 50}]", " [ ]"]
    # Intentionally malformed JSON.
    malformed_texts = [
        '[{"title":"T"}],null],"x":[1',
        '1],"values":[[{"a":1}]',
        "[1e400,]",
        "[1e4 2]",
        "[1e4] x",
        "[1e4}",
        " ",
    ]
    for file_no, text in enumerate(valid_texts + malformed_texts):
        (tmp_path / f"{file_no}_a b.json").write_text(text)
    records_df, unreadable_df = read_json_delivery(spark, str(tmp_path))
    expected = [
        (file_no, *element)
        for file_no, text in enumerate(valid_texts)
        for element in enumerate(parse_json(text))
    ]
    assert [
        (file_no, ordinal, parse_json(text))
        for file_no, _, ordinal, text in collect_sorted_tuples(records_df)
    ] == expected
    assert [row[0] for row in collect_sorted_tuples(unreadable_df)] == list(
        range(len(valid_texts), len(valid_texts + malformed_texts))
    )


def test_reads_json_lines_from_unnumbered_file(spark, tmp_path):
    (tmp_path / "pages.jsonl").write_text('{"a": 1}\n\n{"b": 2}\n')
    rows = collect_sorted_tuples(read_json_records(spark, str(tmp_path), lines=True))
    assert rows == [
        (None, "pages.jsonl", 0, '{"a": 1}'),
        (None, "pages.jsonl", 2, '{"b": 2}'),
    ]


def test_widen_infoboxes_preserves_all_values(spark, sample_dir):
    wide_df = widen_infoboxes(spark, sample_dir)
    keys = [field.metadata["key"] for field in wide_df.schema[1:]]
    records = [
        json.loads(text)
        for _, text in sorted(fetch_sql_rows("FROM infoboxes", sample_dir))
    ]
    assert sorted(keys) == sorted({key for record in records for key in record})
    for (_, *texts), record in zip(
        collect_sorted_tuples(wide_df), records, strict=True
    ):
        actual = {
            key: text if isinstance(record[key], str) else json.loads(text)
            for key, text in zip(keys, texts)
            if text is not None
        }
        assert actual == {
            key: value for key, value in record.items() if value is not None
        }


@pytest.mark.parametrize("split_bytes", [500, 10**6])
def test_read_lines_is_independent_of_split_size(
    spark, tmp_path, settings, split_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    large_file_lines = [
        "head",
        *("x" * (n % 23) for n in range(600)),
        "y" * 2_000,
        "a\rb",
        " \t",
        "head",
        "7\r",
    ]
    cases = product(
        ["", "\ufeff"], [large_file_lines, ["", "z\r"], ["\r"]], ["", "\r\n"]
    )
    expected = []
    for file_no, (bom, lines, terminator) in enumerate(cases):
        (tmp_path / f"{file_no}_a").write_bytes(
            (bom + "\r\n".join(lines) + terminator).encode()
        )
        expected += [
            (file_no, f"{file_no}_a", line_no, line, bom + lines[0])
            for line_no, line in enumerate(lines, 1)
        ]
    assert (
        collect_sorted_tuples(read_lines(spark, str(tmp_path), with_first_line=True))
        == expected
    )


def test_plain_csv_is_read_in_jvm_without_shuffle(spark, tmp_path):
    (tmp_path / "1_a.csv").write_bytes(b"a,b\r\n1,2\r\n \n\n7,77\r")
    df = read_plain_csv(spark, str(tmp_path), {"a": "bigint", "b": "bigint"})
    assert collect_sorted_tuples(df.select("a", "b")) == [
        (None, None),
        (1, 2),
        (7, None),
    ]
    assert not re.search("Python|Arrow|ShuffleQueryStage", get_final_plan(df))


def test_carriage_return_is_stripped_only_outside_quotes(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(
        b'a,b\r\n1,"x\r"\n"\r"\n\r\n2,"x\r"\r\n3,x \r\n\n4,5"\r\n5,x,y\r\n"\r"'
    )
    df = read_csv_table(spark, str(tmp_path), ["a", "b"]).drop("file_no", "file_name")
    expected = [
        ("1", "x\r"),
        ("\r", None),
        ("2", "x\r"),
        ("3", "x "),
        ("4", '5"'),
        ("5", "x"),
        ("\r", None),
    ]
    assert collect_sorted_tuples(df) == [
        (ordinal, *row) for ordinal, row in enumerate(expected)
    ]
    assert "Window" not in get_final_plan(df)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_quoted_csv_round_trip(spark, tmp_path, ending, quoting):
    rng = random.Random(10)
    tokens = ["a", "é", " ", "\t", ",", '"', "\\", "\n", "\r", "\r\n", "#", "NA", "'"]
    rows = [
        [
            "".join(rng.choices(tokens, k=rng.randrange(5)))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(2_000)
    ]
    with open(tmp_path / "rows.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending, quoting=quoting).writerows(
            [["a", "b.c", "d"], *rows]
        )
    df = read_csv_table(spark, str(tmp_path)).drop("file_no", "file_name")
    assert df.columns == ["ordinal", "a", "b.c", "d"]
    padded_rows = [
        [None if field in NULL_TOKENS else field for field in [*row, "", ""][:3]]
        for row in rows
    ]
    assert collect_sorted_tuples(df) == [
        (ordinal, *row) for ordinal, row in enumerate(padded_rows)
    ]


class TestTargets:
    @pytest.fixture(params=["folder", "database"])
    def target(self, request, spark, tmp_path):
        return (
            FolderTarget(spark, str(tmp_path))
            if request.param == "folder"
            else request.getfixturevalue("database")
        )

    @pytest.fixture
    def rows(self, spark):
        schema = "id bigint, text string, amount double, day date, names array<string>"
        long_text = "é\r\n\N{CLAPPER BOARD}" * 20_000
        return table(
            spark,
            schema,
            [
                (2**62, long_text, 0.1, date(1990, 7, 4), ['"a"', ""]),
                (1, "", 0.0, None, []),
                (None,) * 5,
            ],
        )

    def test_round_trip(self, target, rows):
        assert (target.exists("films"), target.count("films")) == (False, 0)
        assert write_table(rows, target, "films").rows_loaded == 3
        assert_same_table(target.read("films", rows.schema), rows)

    def test_existing_table_allows_append_but_not_create_or_overwrite(
        self, target, rows
    ):
        write_table(rows, target, "films", mode="append")
        write_table(rows, target, "films", mode="append")
        with pytest.raises(TableExistsError):
            write_table(rows, target, "films")
        with pytest.raises(ValueError, match="mode"):
            write_table(rows, target, "films", mode="overwrite")
        assert target.count("films") == 6

    def test_writes_are_atomic_and_append_once_is_idempotent(self, target, rows):
        with pytest.raises(Exception, match="on purpose"):
            target.create("films", make_failing_df(rows))
        with pytest.raises(Exception, match="on purpose"):
            append_once(make_failing_df(rows), target, "films", "first")
        assert target.count("films") == 0
        reports = [
            append_once(rows, target, "films", part_id)
            for part_id in ("first", "second", "first")
        ]
        assert [report and report.rows_loaded for report in reports] == [3, 3, None]
        assert target.count("films") == 6


class TestSnapshots:
    KEYS = {"a": "id", "b": "id"}

    def test_publish_is_atomic_across_tables(self, spark, tmp_path):
        store = SnapshotStore(spark, str(tmp_path), self.KEYS)
        store.publish(1, a=spark.range(1), b=spark.range(1))
        with pytest.raises(Exception, match="on purpose"):
            store.publish(2, a=spark.range(2), b=make_failing_df(spark.range(2)))
        reopened_store = SnapshotStore(spark, str(tmp_path), self.KEYS)
        assert (reopened_store.version(), reopened_store.read("a").count()) == (1, 1)
        with pytest.raises(FileExistsError):
            reopened_store.publish(1, a=spark.range(3))

    def test_retention_deletes_only_versions_from_current_run(self, spark, tmp_path):
        SnapshotStore(spark, str(tmp_path), self.KEYS).publish(1, a=spark.range(1))
        second_run_store = SnapshotStore(spark, str(tmp_path), self.KEYS, keep=1)
        for version in (2, 3):
            second_run_store.publish(version, a=spark.range(version))
        assert Folder(spark, str(tmp_path)).children() == ["v0000000001", "v0000000003"]
        with pytest.raises(PermissionError):
            Folder(spark, str(tmp_path)).withdraw()

    def test_update_reads_and_rewrites_only_affected_buckets(self, spark, tmp_path):
        store = SnapshotStore(
            spark, str(tmp_path), self.KEYS, keep=1, bucket_bytes=4_000
        )
        store.publish(1, a=spark.range(10_000), b=spark.range(1))
        files_before = set(store.read("a").inputFiles())
        affected_buckets = store.touched("a", spark.range(7, 8))
        assert len(files_before) >= 8 and len(affected_buckets.rows.inputFiles()) == 1
        with pytest.raises(ValueError, match="outside"):
            store.publish(2, a=affected_buckets.holding(spark.range(100)))
        store.publish(
            2, a=affected_buckets.holding(affected_buckets.rows.filter("id <> 7"))
        )
        assert files_before - set(store.read("a").inputFiles()) == set(
            affected_buckets.rows.inputFiles()
        )
        assert (
            collect_sorted_tuples(store.read("a"))
            == [(n,) for n in range(10_000) if n != 7]
            and store.read("b").count() == 1
        )
        assert len(list(tmp_path.glob("*/a-*/*/*.parquet"))) == len(files_before)


def test_scratch_scope_deletes_tables_on_exit_unless_kept(spark):
    with workspace.ScratchScope(spark) as scratch:
        temp_df = scratch.table(spark.range(3))
        retained_df = scratch.keep(scratch.table(spark.range(4)))
    assert (
        retained_df.count() == 4 and not Folder(spark, temp_df.inputFiles()[0]).exists()
    )


def test_materialize_writes_under_shared_root(spark):
    root = Folder(spark, workspace.get_shared_root(spark)).path
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(Path(file).is_relative_to(root) for file in files)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=mock_context, conf={}))
