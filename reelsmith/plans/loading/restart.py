"""A multi-step load that can be interrupted and resumed by another process."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.operators.shaping import create_single_row_df
from reelsmith.plans.loading.load import MOVIES_TABLE, build_films
from reelsmith.plans.ratings.files import RATINGS_TABLE
from reelsmith.sources.storage import Folder
from reelsmith.sources.targets import (
    LoadReport,
    TableExistsError,
    Target,
    append_once,
    load_audit,
    write_table,
)

PLAN_TABLE = "load_plan"
FILES_PER_PART = 4


def run_resumable_load(
    infoboxes: DataFrame,
    catalog: DataFrame,
    ratings: DataFrame,
    target: Target,
    n_parts: int = 16,
) -> Iterator[LoadReport]:
    """Run the remaining load steps, yielding a report after each. Exhaust the iterator to complete the load.

    The steps are ``movies`` and then ``n_parts`` parts of the ratings, each written atomically. The partitioning is
    saved in the target before the first step and does not depend on column values. Ratings spread over many files
    are partitioned by file, so each step opens only its own files. Otherwise they are staged round-robin in one
    pass, and a folder target commits each staged part by renaming it. Either way the source is read once.
    """
    if n_parts < 2:
        raise ValueError("a load in steps needs at least two parts")
    if not target.exists(MOVIES_TABLE):
        films = build_films(infoboxes, catalog)
        if not target.exists(PLAN_TABLE):
            target.create(PLAN_TABLE, _build_load_plan(ratings, target, n_parts))
        yield write_table(films, target, MOVIES_TABLE)
    elif not target.exists(PLAN_TABLE):
        raise TableExistsError(MOVIES_TABLE)

    n_parts, staging_path = target.read(PLAN_TABLE).first()
    for part_no in range(n_parts):
        part_name = f"{part_no}-of-{n_parts}"
        if target.has_part(RATINGS_TABLE, part_name):
            continue
        if staging_path:
            staged_folder = Folder(
                ratings.sparkSession, f"{staging_path}/part={part_no}"
            )
            staged_ratings = ratings.sparkSession.read.schema(ratings.schema).parquet(
                staged_folder.path
            )
            yield load_audit(
                staged_ratings,
                RATINGS_TABLE,
                partial(target.take_part, part=part_name, staged=staged_folder),
            )
        else:
            is_in_part = (
                F.pmod(F.xxhash64(_get_source_file_column(ratings)), F.lit(n_parts))
                == part_no
            )
            yield append_once(
                ratings.filter(is_in_part), target, RATINGS_TABLE, part_name
            )


def _get_source_file_column(ratings: DataFrame) -> Column | None:
    """Return the source file name column, or None if the rows are not read directly from files."""
    try:
        return ratings.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        return None


def _build_load_plan(ratings: DataFrame, target: Target, n_parts: int) -> DataFrame:
    """Stage the ratings unless they can be partitioned by file. Returns ``n_parts`` and the staging path, if any."""
    staging_path = None
    if (
        _get_source_file_column(ratings) is None
        or len(ratings.inputFiles()) < FILES_PER_PART * n_parts
    ):
        folder = target.staging_folder(ratings.sparkSession)
        part_column = F.pmod(
            F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(n_parts)
        )
        ratings.withColumn("part", part_column).write.partitionBy("part").parquet(
            staging_path := folder.path
        )
        for part_no in range(n_parts):
            (folder / f"part={part_no}").create()
    return create_single_row_df(
        ratings.sparkSession,
        n_parts=F.lit(n_parts),
        staging=F.lit(staging_path).cast("string"),
    )
