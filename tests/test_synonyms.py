"""Tests that fuzzy matching considers every similarly named key as a synonym candidate."""

from reelsmith.operators.records import parse_records
from reelsmith.plans.learning.synonyms import suggest_synonyms
from tests import samples
from tests.support import collect_sorted_tuples


def test_edit_distance_scales_with_key_length_and_all_stem_variants_are_candidates(
    spark,
):
    long_key = "Principal photography location of the second unit"
    misspelled_key = "Principel fotography lokation of the sekond unjt"
    rows = [
        {
            "Original music composer": "Ann Lee",
            long_key: "north, by sea",
            "Distributor": "$5",
        }
    ] * 5
    rows += [{"Distributors": "see the REPORT"}] * 3
    rows += [
        {
            "Originel musik composor": "Ann Lee",
            misspelled_key: "north, by sea",
            "Distributer": "see the REPORT",
        }
    ]
    suggestions_df = suggest_synonyms(
        parse_records(
            samples.make_source_df(spark, "infoboxes", samples.infobox_rows(rows))
        )
    )
    assert collect_sorted_tuples(suggestions_df.select("key_name", "similar_key")) == [
        ("Distributer", "Distributors"),
        ("Originel musik composor", "Original music composer"),
        (misspelled_key, long_key),
    ]
