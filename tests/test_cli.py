"""End-to-end CLI tests, from argument parsing to output tables."""

import json

import pytest

from reelsmith.cli import main
from reelsmith.sources.targets import FolderTarget
from tests import samples
from tests.support import QUERIES, collect_sorted_tuples


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.parametrize(
    ("leading", "options"), [({}, []), ({"homepage": "none"}, ["--by-header"])]
)
def test_load_files_writes_tables_and_rejects_rerun(
    spark, tmp_path, caplog, leading, options
):
    row = {**leading, **samples.catalog_row(1, budget="0")}
    file_contents = {
        "pages.json": json.dumps([samples.infobox(1, {"Budget": "$2 million"})]),
        "catalog.csv": "\n".join(
            [",".join(row), ",".join(value or "" for value in row.values())]
        ),
        "ratings.csv": f"{samples.RATING_HEADER}\n7,1,4.5,1000\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    argv = [
        "load-files",
        *options,
        *(str(tmp_path / name) for name in [*file_contents, "target"]),
    ]
    assert [main(argv), main(argv)] == [0, 1]
    assert (
        "loaded 1 rows into movies" in caplog.text
        and "refused: table movies already exists" in caplog.text
    )
    target = FolderTarget(spark, str(tmp_path / "target"))
    assert collect_sorted_tuples(
        target.read("movies").select("kaggle_id", "budget")
    ) == [(1, 2e6)]
    assert collect_sorted_tuples(target.read("ratings")) == [(7, 1, 4.5, 1000)]


def test_resumable_load_is_idempotent(spark, awkward_dir, tmp_path):
    assert [
        main(["load", awkward_dir, str(tmp_path), "--resumable"]) for _ in range(2)
    ] == [0, 0]
    assert FolderTarget(spark, str(tmp_path)).count("ratings") == len(
        samples.edge_case_tables()["ratings"]
    )


def test_query_writes_parquet_output(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "rating_histogram",
                awkward_dir,
                "--output",
                str(tmp_path / "bins"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "bins")).count() == 10
