"""Build the infobox table with columns selected by null fraction instead of from a fixed list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.cells import has_value
from reelsmith.functions.expressions import literal_array, matching_condition_names
from reelsmith.operators import records
from reelsmith.operators.profiling import is_below_null_threshold
from reelsmith.plans.infoboxes import rules
from reelsmith.plans.infoboxes.cleaning import (
    build_alt_title_list,
    first_per_film,
    build_parsed_fields,
    title_id,
)
from reelsmith.workspace import checkpoint, collect_at_most, repartition_if_small

MAX_NULL_FRACTION = 0.9


def harmonise_records(parsed_df: DataFrame) -> DataFrame:
    """Return each film's full ``record``, with synonyms merged and alternate titles moved to ``alt_title_cells``."""
    return (
        parsed_df.select("pos", "record")
        .transform(
            records.filter_by_keys,
            rules.DIRECTOR_KEYS,
            [rules.LINK_KEY],
            [rules.SERIES_KEY],
        )
        .transform(
            records.fold_keys_to_map, rules.ALT_TITLE_KEYS, into="alt_title_cells"
        )
        .transform(records.merge_synonym_keys, rules.SYNONYMS)
        .withColumn("imdb_id", title_id(F.col("record")[rules.LINK_KEY]))
        .transform(first_per_film)
    )


def profile_field_nulls(
    harmonised_df: DataFrame, max_null_fraction: float = MAX_NULL_FRACTION
) -> DataFrame:
    """Compute ``n_null`` and ``null_share`` for each harmonised column, and whether it ``survives`` pruning.

    Cells are counted directly from the record map, so the wide table is never built.
    """
    derived_flags = {
        "imdb_id": F.isnotnull("imdb_id"),
        rules.ALT_TITLES: F.when(F.isnotnull("alt_title_cells"), True),
    }
    source_cells = F.map_filter("record", lambda key, _: ~key.isin(*derived_flags))
    is_filled = F.map_concat(
        F.transform_values(source_cells, lambda _, cell: has_value(cell)),
        F.map_from_arrays(
            literal_array(derived_flags), F.array(*derived_flags.values())
        ),
    )
    counts_df = checkpoint(
        harmonised_df.select(F.explode(is_filled).alias("column_name", "is_filled"))
        .dropna()
        .groupBy("column_name")
        .agg(F.count("*").alias("n_present"), F.count_if("is_filled").alias("n_filled"))
    )
    n_films = (
        counts_df.filter(F.col("column_name") == "imdb_id").select("n_present").scalar()
    )
    n_null = F.col("n_films") - F.col("n_filled")
    return counts_df.withColumn("n_films", n_films).select(
        "column_name",
        n_null.alias("n_null"),
        (n_null / F.col("n_films")).alias("null_share"),
        is_below_null_threshold(n_null, F.col("n_films"), max_null_fraction).alias(
            "survives"
        ),
    )


def prune_infoboxes(
    infoboxes_df: DataFrame,
    max_null_fraction: float = MAX_NULL_FRACTION,
    max_columns: int = 2_000,
) -> DataFrame:
    """Return one row per film, with a column for each field whose null fraction is below ``max_null_fraction``.

    The ``parsed`` struct holds the typed money, date and running-time values, using the upper bound of box-office
    ranges. A struct field is null in every row if its source field was too sparse to keep. Raises an error if
    more than ``max_columns`` fields are retained.
    """
    harmonised_df = checkpoint(
        harmonise_records(records.parse_records(repartition_if_small(infoboxes_df)))
    )
    retained_fields_df = (
        profile_field_nulls(harmonised_df, max_null_fraction)
        .filter("survives")
        .select("column_name")
    )
    retained_fields = sorted(collect_at_most(retained_fields_df, max_columns))

    cell_columns = {
        f"{column}_cell": F.when(
            F.lit(field in retained_fields), F.col("record")[field]
        )
        for column, field in rules.PARSED_FIELDS.items()
    }
    parsed_columns = [
        value.alias(column)
        for column, value in build_parsed_fields(box_office_ranges=True).items()
    ]
    derived_columns = {
        "imdb_id": F.col("imdb_id"),
        rules.ALT_TITLES: build_alt_title_list(F.col("alt_title_cells")),
    }
    films_df = harmonised_df.withColumns(cell_columns).select(
        "pos",
        *([] if "imdb_id" in retained_fields else ["imdb_id"]),
        *[
            value.alias(name, metadata={"key": name})
            for name, value in derived_columns.items()
            if name in retained_fields
        ],
        F.struct(*parsed_columns).alias("parsed"),
        "record",
    )
    return records.records_to_table(
        films_df, [field for field in retained_fields if field not in derived_columns]
    )


def summarise_pruned(pruned_df: DataFrame) -> DataFrame:
    """Return a fixed-schema view of the pruned table: each film's ``filled_columns`` and its typed values."""
    not_null_conditions = {
        field: F.isnotnull(column)
        for field, column in sorted(records.get_key_column_mapping(pruned_df).items())
    }
    return pruned_df.select(
        "pos",
        "imdb_id",
        matching_condition_names(not_null_conditions).alias("filled_columns"),
        "parsed.*",
    )
