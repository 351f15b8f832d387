"""Convert budgets and box-office amounts from any currency to US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions.cells import flatten_text
from reelsmith.functions.dates import date_in
from reelsmith.functions.money import money_in
from reelsmith.operators.columns import evaluate_once
from reelsmith.operators.joins import as_of_join
from reelsmith.operators.shaping import explode_labelled_rows
from reelsmith.plans.infoboxes.cleaning import get_raw_cell
from reelsmith.plans.infoboxes.rules import PARSED_FIELDS
from reelsmith.workspace import collect_at_most

DOLLAR_SYMBOL = "$"
MONEY_COLUMNS = ("box_office", "budget")


def _collect_currency_symbols(fx_rates_df: DataFrame, max_symbols: int) -> set[str]:
    symbols_df = fx_rates_df.filter(F.col("mark") != "").select("mark").distinct()
    return {DOLLAR_SYMBOL, *collect_at_most(symbols_df, max_symbols)}


def convert_amounts_to_usd(
    extracted_df: DataFrame, fx_rates_df: DataFrame, max_symbols: int = 5_000
) -> DataFrame:
    """Return one row per record and money field with an amount: its currency ``mark``, ``amount`` and ``usd`` value.

    Uses the latest exchange rate as of the film's release date. For non-dollar amounts, ``usd_per_unit`` and ``usd``
    are null if the date or rate is missing. The currency symbols are combined into a single regex, so exceeding
    ``max_symbols`` raises an error.
    """
    texts_by_field = {
        PARSED_FIELDS[column]: [flatten_text(get_raw_cell(column)).alias("text")]
        for column in MONEY_COLUMNS
    }
    cells_df = extracted_df.withColumn(
        "released", date_in(flatten_text(get_raw_cell("release_date")))
    ).select("pos", "released", explode_labelled_rows("field_name", texts_by_field))
    amounts_df = (
        evaluate_once(
            cells_df,
            "money",
            money_in(
                F.col("text"), _collect_currency_symbols(fx_rates_df, max_symbols)
            ),
        )
        .filter(F.isnotnull("money"))
        .select("pos", "field_name", "released", "money.*")
    )
    with_rates_df = as_of_join(
        amounts_df,
        fx_rates_df.dropna(),
        on="mark",
        day="released",
        valid_from="valid_from",
    )
    rate = F.when(F.col("mark") == DOLLAR_SYMBOL, 1.0).otherwise(F.col("usd_per_unit"))
    return with_rates_df.select(
        "pos",
        "field_name",
        "mark",
        "amount",
        rate.alias("usd_per_unit"),
        (F.col("amount") * rate).alias("usd"),
    )
