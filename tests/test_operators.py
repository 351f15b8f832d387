"""Tests for the relational operators, using generic data independent of the film schema."""

import json
import math
import random
from datetime import date, timedelta
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsmith.functions.cells import cell_kind, flatten_text
from reelsmith.operators import (
    casting,
    columns,
    filters,
    grouping,
    joins,
    ordering,
    profiling,
    reconcile,
    records,
    statistics,
)
from tests.support import table, collect_sorted_tuples


def parsed(spark, *objects):
    rows = [(index, json.dumps(value)) for index, value in enumerate(objects)]
    return records.parse_records(table(spark, "n int, record_json string", rows)).drop(
        "record_json"
    )


def collect_as_dicts(df, column="record"):
    return [
        text and json.loads(text)
        for _, text in collect_sorted_tuples(df.select("n", F.to_json(column)))
    ]


def numbers(df):
    return sorted(row.n for row in df.collect())


class TestColumns:
    def test_supports_dotted_and_swapped_column_names(self, spark):
        df = table(spark, "`a.b` int, c int", [(None, 2)])
        assert collect_sorted_tuples(
            columns.select_columns(columns.fill_nulls(df, ["a.b"], 0), ["c", "a.b"])
        ) == [(2, 0)]
        assert columns.rename_columns(df, {"a.b": "c", "c": "a.b"}).columns == [
            "c",
            "a.b",
        ]
        assert columns.prefix_columns(df, "x_", exclude=["c"]).columns == ["x_a.b", "c"]
        assert columns.drop_columns(df, ["a.b"]).columns == ["c"]

    @pytest.mark.parametrize(
        "operator",
        [columns.select_columns, columns.drop_columns, columns.rename_columns],
    )
    def test_missing_column_raises_key_error(self, spark, operator):
        with pytest.raises(KeyError, match="typo"):
            operator(spark.range(1), {"typo": "x"})

    def test_derive_column_propagates_nulls(self, spark):
        df = table(spark, "a string", [("x",), (None,)])
        assert collect_sorted_tuples(
            columns.derive_column(df, "a", "b", lambda a: F.concat_ws("-", a, a))
        ) == [(None, None), ("x", "x-x")]


class TestFilters:
    @pytest.fixture
    def df(self, spark):
        rows = [
            (0, "False", "False"),
            (1, "True", "x"),
            (2, "", None),
            (3, None, None),
            (4, " ", " "),
        ]
        return table(spark, "n int, a string, b string", rows)

    def test_nulls_and_blanks(self, df):
        assert numbers(filters.filter_nulls(df, "b")) == [0, 1, 4]
        assert numbers(filters.filter_nulls(df, "b", keep="null")) == [2, 3]
        assert numbers(filters.filter_blank_rows(df, "a")) == [2, 3]

    def test_flags(self, df):
        assert collect_sorted_tuples(filters.filter_by_flag(df, "a", "False")) == [
            (0, "False")
        ]
        assert numbers(filters.find_domain_violations(df, "a", ["True", "False"])) == [
            2,
            3,
            4,
        ]

    def test_null_handling_in_predicates(self, df):
        assert numbers(filters.filter_bounds(df, {"n": (0, 4), "b": (None, "z")})) == [
            1
        ]
        assert numbers(filters.drop_where(df, F.col("b") > "G")) == [0, 2, 3, 4]
        assert numbers(filters.find_column_mismatches(df, "a", "b")) == [1, 2, 3]
        assert numbers(filters.find_unmatched_rows(df, "a", ["^f", "RUE"])) == [2, 4]

    def test_non_string_cells(self, spark):
        cells = parsed(
            spark, {"k": "[]"}, {"k": []}, {"k": 1}, {"k": None}, {}
        ).withColumn("k", F.col("record")["k"])
        assert numbers(filters.non_string_cells(cells, "k")) == [1, 2]


class TestRecords:
    def test_key_with_null_value_counts_as_present(self, spark):
        df = parsed(
            spark,
            {"a": None, "c": 1},
            {"b": 1, "c": 1, "d": None},
            {"A": 1, "c": 1},
            {"a": 1},
        )
        assert numbers(
            records.filter_by_keys(df, any_of=["a", "b"], all_of=["c"], none_of=["d"])
        ) == [0]

    def test_malformed_json_is_never_partially_parsed(self, spark):
        # Mutate a synthetic record by deleting or inserting one character at each position.
        valid_json = '{"a": ["x", 1], "skipped": ["y", null], "A": "z\\n", "a": {"k": [true]}, "b": null}'
        positions = range(len(valid_json) + 1)
        texts = [valid_json[:pos] + valid_json[pos + 1 :] for pos in positions]
        texts += [
            valid_json[:pos] + char + valid_json[pos:]
            for pos in positions
            for char in 'x1,:"\\\n[]{}'
        ]
        df = table(
            spark, "n int, record_json string", list(enumerate(texts))
        ).repartition(1)

        def parse_with_stdlib(text):
            try:
                return json.loads(text)
            except ValueError:
                return {}

        keys = ["a", "A", "b"]
        extractor = records.KeyExtractor(keys)
        extracted = collect_as_dicts(
            extractor.parse(df).withColumn("record", extractor.fold(keys))
        )
        for text, record, fields in zip(
            texts, collect_as_dicts(records.parse_records(df)), extracted, strict=True
        ):
            assert record == parse_with_stdlib(text), text
            assert (fields or {}) == {
                key: record[key] for key in keys if key in record
            }, text

    def test_fold_keys_to_map_moves_keys_out_of_record(self, spark):
        result = records.fold_keys_to_map(
            parsed(spark, {"a": 1, "b": None, "c": 2}, {"c": 3}), ["a", "b"], "moved"
        )
        assert collect_as_dicts(result) == [{"c": 2}, {"c": 3}]
        assert collect_as_dicts(result, "moved") == [{"a": 1, "b": None}, None]

    def test_merge_synonym_keys_uses_highest_precedence_key(self, spark):
        df = parsed(
            spark, {"f": 1, "weak": 2, "x": 0}, {"weak": 2, "strong": None}, {"f": 1}
        )
        merged = records.merge_synonym_keys(df, {"f": ["strong", "weak"]})
        assert collect_as_dicts(merged) == [{"f": 2, "x": 0}, {"f": None}, {"f": 1}]
        assert collect_as_dicts(records.merge_synonym_keys(df, {})) == collect_as_dicts(
            df
        )

    def test_records_to_table_resolves_column_name_collisions(self, spark):
        wide = records.records_to_table(
            parsed(spark, {"a.b": "x", "A b": ["y"], "N": 1}, {"a.b": None, "": 2})
        )
        assert records.get_key_column_mapping(wide) == {
            "a.b": "a_b",
            "": "unnamed",
            "A b": "a_b_2",
            "N": "n_2",
        }
        assert collect_sorted_tuples(wide) == [
            (0, "x", None, '["y"]', "1"),
            (1, None, "2", None, None),
        ]

    def test_records_to_table_handles_thousands_of_keys(self, spark):
        wide = records.records_to_table(
            parsed(spark, {f"k{n:04d}": n for n in range(2_005)})
        )
        assert collect_sorted_tuples(wide) == [(0, *map(str, range(2_005)))]

    def test_edge_case_value_does_not_drop_other_fields_in_either_parser(self, spark):
        duplicate_keys = '{"k":1,"k":2}'
        deeply_nested = "[" * 1_200 + "]" * 1_200
        kinds = {
            duplicate_keys: "other",
            "7" * 1_200: "number",
            deeply_nested: "list",
            f'["x", {duplicate_keys}, "y"]': "list",
        }
        texts = [
            f'{{"a": 1, "a": "kept", "none": null, "{key}": {cell}}}'
            for key in ("b", "c")
            for cell in kinds
        ]
        texts += [f'{{"a": "kept", "none": null, "{"k" * 60_000}": 1}}']
        # Intentionally malformed JSON.
        malformed = [
            f'{{"a": "kept", "b": {duplicate_keys},}}',
            f'{{"a": "kept", "b": {deeply_nested[:-1]}}}',
            '{"a": 1},null],"x":[1',
        ]
        df = table(
            spark, "n int, record_json string", list(enumerate(texts + malformed))
        )
        keys = ["a", "b", "none"]
        extractor = records.KeyExtractor(keys)
        for parsed_df in (
            records.parse_records(df),
            extractor.parse(df).withColumn("record", extractor.fold(keys)),
        ):
            a, b, none = (F.col("record")[key] for key in keys)
            actual = collect_sorted_tuples(
                parsed_df.select(
                    "n",
                    flatten_text(a),
                    F.is_variant_null(none),
                    cell_kind(b),
                    flatten_text(b),
                )
            )
            assert [row[1:3] for row in actual] == [("kept", True)] * len(texts) + [
                (None, False)
            ] * len(malformed)
            assert [row[3:] for row in actual[:4]] == list(
                zip(kinds.values(), [None, None, "", "x y"])
            )


class TestJoins:
    def test_suffixes_fan_out_and_null_keys(self, spark):
        left = table(spark, "k int, v string", [(1, "a"), (None, "b")])
        right = table(
            spark, "k int, v string, w int", [(1, "c", 0), (1, "d", 0), (None, "e", 0)]
        )
        joined = joins.join_with_suffixes(left, right, "k", ("_l", "_r"))
        assert joined.columns == ["k", "v_l", "v_r", "w"]
        assert collect_sorted_tuples(joined) == [(1, "a", "c", 0), (1, "a", "d", 0)]
        null_safe_joined = joins.join_with_suffixes(
            left, right, "k", ("_l", "_r"), match_nulls=True
        )
        assert collect_sorted_tuples(null_safe_joined) == [
            (None, "b", "e", 0),
            *collect_sorted_tuples(joined),
        ]

    def test_left_enrich_fills_only_added_columns(self, spark):
        left = table(spark, "k int", [(1,), (2,), (None,)])
        right = table(spark, "k int, v int", [(1, 7), (3, 8)])
        assert collect_sorted_tuples(
            joins.left_enrich(left, right, "k", "k", fill=0)
        ) == [(None, 0), (1, 7), (2, 0)]

    def test_as_of_join_matches_brute_force(self, spark):
        rng = random.Random(1)
        days = [
            date(1960, 1, 1) + timedelta(offset)
            for offset in rng.sample(range(20_000), 120)
        ]
        history = [
            (rng.choice("ab"), day, value) for value, day in enumerate(days[:25])
        ]
        rows = [(key, day) for key in "abc" for day in [*days, None, date.max]]

        def lookup_as_of(key, day):
            return max(
                (
                    (start, value)
                    for k, start, value in history
                    if k == key and day and start <= day
                ),
                default=(None, None),
            )

        joined = joins.as_of_join(
            table(spark, "k string, day date", rows),
            table(spark, "k string, start date, v int", history),
            "k",
            "day",
            "start",
        )
        assert sorted(map(repr, collect_sorted_tuples(joined))) == sorted(
            repr((*row, *lookup_as_of(*row))) for row in rows
        )


class TestOrdering:
    def test_head_tail_and_slice(self, spark):
        df = spark.range(10).select((9 - F.col("id")).alias("n"))
        assert numbers(ordering.head_rows(df, 2, ["n"])) == [0, 1]
        assert numbers(ordering.tail_rows(df, 2, ["n"])) == [8, 9]
        assert numbers(ordering.slice_rows(df, 8, 12, ["n"])) == [8, 9]

    @pytest.mark.parametrize("within", [["g"], []])
    def test_ordered_window_across_range_partitions(self, spark, as_if_large, within):
        rng = random.Random(2)
        rows = [
            (
                rng.choice([None, None, "hot", "hot", "hot", f"g{n}"]),
                n,
                rng.choice([None, n]),
            )
            for n in range(400)
        ]
        value = F.col("v")
        result = ordering.ordered_window(
            table(spark, "g string, n int, v int", rows),
            [F.desc("n")],
            within,
            running_sums={"total": value},
            previous={"before": value},
            following={"after": value},
        )

        def get_partition_key(row):
            return str(row[0]) if within else ""

        expected = set()
        for _, group in groupby(
            sorted(rows[::-1], key=get_partition_key), get_partition_key
        ):
            group_rows = list(group)
            values = [row[2] for row in group_rows]
            window_values = zip(
                accumulate(v or 0 for v in values), [None, *values], [*values[1:], None]
            )
            expected |= {row + extra for row, extra in zip(group_rows, window_values)}
        assert (
            len(collect_sorted_tuples(result)) == len(rows)
            and set(collect_sorted_tuples(result)) == expected
        )


class TestGrouping:
    @pytest.mark.parametrize("n_partitions", [1, 5])
    def test_dedup_keeps_first_row_regardless_of_partitioning(
        self, spark, n_partitions
    ):
        df = table(
            spark, "n int, k string", [(2, "a"), (1, "a"), (4, None), (3, None)]
        ).repartition(n_partitions)
        deduplicated = grouping.dedup_keep_first(df, ["k"], ["n"])
        assert (
            numbers(deduplicated)
            == numbers(grouping.dedup_keep_first(deduplicated, ["k"], ["n"]))
            == [1, 3]
        )

    def test_counts_and_pivots(self, spark):
        rows = [
            (1, 0.5, 9),
            (1, 0.5, 9),
            (1, 2.0, 9),
            (2, 2.0, None),
            (None, 0.5, 9),
            (3, math.nan, 9),
        ]
        df = table(spark, "k int, v double, who int", rows)
        assert collect_sorted_tuples(grouping.group_count(df, ["k", "v"], "who")) == [
            (1, 0.5, 2),
            (1, 2.0, 1),
            (2, 2.0, 0),
        ]
        pivoted = grouping.pivot_counts(df, "k", "v", "who")
        assert pivoted.columns == ["k", "0_5", "2_0"]
        assert (
            collect_sorted_tuples(pivoted)
            == collect_sorted_tuples(
                grouping.pivot_counts(df, "k", "v", "who", [0.5], "rest")
            )
            == [(1, 2, 1), (2, 0, 0)]
        )

    def test_pivot_rejects_high_cardinality_column(self, spark):
        with pytest.raises(ValueError, match="more than"):
            grouping.pivot_counts(
                spark.range(2_000).withColumn("k", F.lit(1)), "k", "id", "id"
            )

    def test_value_counts(self, spark):
        df = table(spark, "v string", [("b",), (None,), ("a",), ("c",), ("c",)])
        assert collect_sorted_tuples(grouping.value_counts(df, "v")) == [
            ("a", 1, 2),
            ("b", 1, 3),
            ("c", 2, 1),
        ]
        assert (None, 1, 4) in collect_sorted_tuples(
            grouping.value_counts(df, "v", dropna=False)
        )

    def test_list_value_counts_treats_list_as_single_value(self, spark):
        cells = ["x", ["x"], ["x"], ["x", "y"], ["y", "x"], None, 1]
        df = parsed(spark, *({"k": cell} for cell in cells)).select(
            F.col("record")["k"].alias("k")
        )
        assert collect_sorted_tuples(grouping.list_value_counts(df, "k")) == [
            ("list", ["x"], 2, 1),
            ("list", ["x", "y"], 1, 3),
            ("list", ["y", "x"], 1, 3),
            ("missing", None, 2, 1),
            ("string", ["x"], 1, 3),
        ]


class TestCasting:
    TYPES = {"good": "bigint", "bad": "double"}

    @pytest.fixture
    def df(self, spark):
        return table(
            spark, "good string, bad string", [("1", "1"), (None, "x"), ("2", "")]
        )

    def test_column_with_uncastable_value_remains_string(self, df, caplog):
        result = casting.cast_guarded(df, self.TYPES)
        assert result.failures == {"bad": 2}
        assert collect_sorted_tuples(result.table) == [(None, "x"), (1, "1"), (2, "")]
        assert "column bad stays text" in caplog.text

    def test_require_castable_reports_failing_columns(self, df):
        with pytest.raises(
            casting.UncastableValuesError, match="2 rows hold unreadable values in: bad"
        ):
            casting.require_castable(df, self.TYPES)


class TestProfiles:
    def test_drops_column_with_exactly_90_percent_nulls(self, spark):
        df = spark.range(30).select(
            *[F.when(F.col("id") >= n, 1).alias(f"nulls.{n}") for n in (26, 27, 30)]
        )
        assert profiling.drop_sparse_columns(df).columns == ["nulls.26"]
        assert collect_sorted_tuples(profiling.null_profile(df)) == [
            ("nulls.26", 26, 30),
            ("nulls.27", 27, 30),
            ("nulls.30", 30, 30),
        ]

    def test_constant_columns_treats_null_as_distinct_value(self, spark):
        df = spark.range(2).selectExpr(
            "1 AS same",
            "int(NULL) AS empty",
            "nullif(id, 0) AS mixed",
            "map('a', 1) AS same_map",
            "array(id) AS lists",
        )
        assert {
            name
            for name, is_constant, _ in collect_sorted_tuples(
                profiling.constant_columns(df)
            )
            if is_constant
        } == {"same", "empty", "same_map"}

    def test_summary_statistics_match_numpy(self, spark, as_if_large):
        values = (1e9 + np.random.default_rng(3).normal(size=502).round(1)).tolist()
        rows = [(value, None, None) for value in [*values, math.nan, math.inf]] + [
            (None, 7.0, None)
        ]
        summary = statistics.describe_numeric(
            table(spark, "a double, b double, c double", rows), ["a", "b", "c"]
        )
        multi_value_stats, single_value_stats, empty_stats = (
            row[1:] for row in collect_sorted_tuples(summary)
        )
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        assert multi_value_stats == pytest.approx(
            (502, np.mean(values), np.std(values, ddof=1), *quantiles), rel=0, abs=1e-5
        )
        assert single_value_stats == (1, 7.0, None, *[7.0] * 5)
        assert empty_stats == (0, *[None] * 7)

    @pytest.mark.parametrize("values", [[0, 1, 2, 2.5, 7.99, 8], [3, 3]])
    def test_histogram_matches_numpy(self, spark, values):
        counts, edges = np.histogram(values, bins=4)
        df = table(spark, "v double", [(value,) for value in [*values, None, math.inf]])
        assert collect_sorted_tuples(
            statistics.compute_histogram(df, "v", bins=4)
        ) == list(zip(range(1, 5), edges, edges[1:], counts))


class TestReconcile:
    def test_fallback_replaces_only_sentinel_values(self, spark):
        df = table(
            spark,
            "n int, a int, b int",
            [(0, 0, 9), (1, 5, 9), (2, None, 9), (3, 0, None)],
        )
        assert collect_sorted_tuples(reconcile.fill_from_fallback(df, "a", "b")) == [
            (0, 9),
            (1, 5),
            (2, None),
            (3, None),
        ]

    def test_correlation_is_null_for_constant_column(self, spark):
        df = table(spark, "a double, b double", [(0.1, 0.1), (0.1, 2.0), (0.1, None)])
        assert collect_sorted_tuples(
            reconcile.numeric_agreement(df, {"m": reconcile.ColumnComparison("a", "b")})
        ) == [("m", 3, 0, 1, 0, 1, 1, None)]
