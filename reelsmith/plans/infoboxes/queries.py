"""Entry points that run the infobox jobs on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.operators.records import parse_records, records_to_table
from reelsmith.plans.infoboxes import (
    cleaning,
    currency,
    files,
    profile,
    pruning,
    sampling,
    tracing,
)
from reelsmith.sources.deliveries import unpack_delivery
from reelsmith.sources.json_files import read_json_records
from reelsmith.sources.tables import read_table
from reelsmith.sources.targets import create_scratch_target, write_table
from reelsmith.workspace import repartition_if_small


def _load_extracted_infoboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.extract_infobox_fields(read_table(spark, data_dir, "infoboxes"))


def _load_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(repartition_if_small(read_table(spark, data_dir, "infoboxes")))


def _load_deduplicated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate_film_records(_load_extracted_infoboxes(spark, data_dir))


def clean_infoboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw semi-structured records into one typed row per film."""
    return cleaning.clean_infoboxes(read_table(spark, data_dir, "infoboxes"))


def clean_infoboxes_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the films with sparse fields dropped, and report which remaining fields each film populates."""
    target = create_scratch_target(spark)
    pruned_df = pruning.prune_infoboxes(read_table(spark, data_dir, "infoboxes"))
    write_table(pruned_df, target, "pruned_infoboxes")
    return pruning.summarise_pruned(target.read("pruned_infoboxes", pruned_df.schema))


def screen_infoboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw record is kept as a film, and if not, why."""
    return cleaning.classify_records(_load_extracted_infoboxes(spark, data_dir))


def widen_infoboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records as a wide table with one string column per distinct key."""
    return records_to_table(
        _load_parsed_records(spark, data_dir).select("pos", "record")
    )


def fold_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each record's titles in other languages and scripts into one nested column."""
    return tracing.alt_titles(_load_parsed_records(spark, data_dir))


def merge_synonym_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source key for each field of each record, and the keys it overrides."""
    return tracing.trace_field_sources(_load_parsed_records(spark, data_dir))


def parse_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's box-office text and the dollar amount parsed from it."""
    return tracing.box_office(_load_extracted_infoboxes(spark, data_dir))


def parse_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's budget text and the dollar amount parsed from it."""
    return tracing.budget(_load_extracted_infoboxes(spark, data_dir))


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's release text and the date parsed from it."""
    return tracing.release_date(_load_extracted_infoboxes(spark, data_dir))


def parse_running_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's running-time text and the minutes parsed from it."""
    return tracing.running_time(_load_extracted_infoboxes(spark, data_dir))


def convert_money_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert budgets and box-office amounts to US dollars at the exchange rate as of the release date."""
    return currency.convert_amounts_to_usd(
        _load_extracted_infoboxes(spark, data_dir),
        read_table(spark, data_dir, "fx_rates"),
    )


def peek_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a few raw records from the start, middle and end of the source."""
    return sampling.preview_rows(read_table(spark, data_dir, "infoboxes"))


def key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every record key before and after harmonisation, to find synonyms and unexpected keys."""
    return profile.count_keys_by_stage(
        parse_records(_load_extracted_infoboxes(spark, data_dir))
    )


def infobox_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each harmonised field's null fraction and whether it is low enough to keep the field."""
    return pruning.profile_field_nulls(
        pruning.harmonise_records(_load_parsed_records(spark, data_dir))
    )


def non_string_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the money, date and running-time cells that hold a list or a number instead of a string."""
    return profile.find_non_string_cells(_load_deduplicated_films(spark, data_dir))


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the money and running-time values that each pattern matches."""
    return profile.compute_pattern_coverage(_load_deduplicated_films(spark, data_dir))


def unmatched_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the money and running-time values that the patterns do not match."""
    return profile.find_pattern_mismatches(_load_deduplicated_films(spark, data_dir))


def budget_cleanup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the budgets that fail to parse, and the amounts that each cleaning step recovers, changes or loses."""
    return profile.audit_budget_cleanup(_load_deduplicated_films(spark, data_dir))


def rare_key_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records containing each rare key, to help interpret the key."""
    return profile.find_records_with_rare_keys(_load_parsed_records(spark, data_dir))


def imprecise_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films whose release date lacks day precision or cannot be parsed."""
    return profile.find_imprecise_dates(_load_deduplicated_films(spark, data_dir))


def read_infobox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records in the delivered JSON files, in order. Malformed files are reported and skipped."""
    delivery = files.read_infobox_delivery(
        spark, unpack_delivery(spark, data_dir, "infobox_files")
    )
    files.report_unreadable_files(delivery, create_scratch_target(spark))
    return files.describe_records(delivery.records)


def infobox_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keys in the delivered JSON files with the existing keys, to detect renamed fields."""
    delivered_df = read_json_records(
        spark, unpack_delivery(spark, data_dir, "infobox_files")
    )
    return profile.detect_key_drift(
        _load_parsed_records(spark, data_dir), parse_records(delivered_df)
    )
