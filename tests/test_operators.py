"""Test the generic operators against brute-force reference results."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc_nulls_first

from marketmart.operators import constraints
from marketmart.operators.clipping import compute_sigma_clip_bounds
from marketmart.operators.components import connected_components
from marketmart.operators.grouping import (
    exact_percentile,
    flag_extremes,
    max_row_per_key,
    top_n_per_group,
)
from marketmart.operators.joins import lookup_join, salted_join, semi_join, anti_join
from marketmart.operators.numbering import number_rows
from marketmart.operators.shaping import (
    add_missing_columns,
    conform_to_schema,
    create_literal_df,
)
from marketmart.operators.updates import (
    apply_scd_type1,
    update_from,
    update_where,
    update_where_exists,
)
from marketmart.operators.versions import END_OF_TIME, ScdType2Spec
from tests.support import assert_rows_equal, make_df, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
JANUARY = dt.date(2024, 1, 1)
MARCH = dt.date(2024, 3, 1)
JUNE = dt.date(2024, 6, 1)


def test_conform_to_schema_casts_adds_and_orders_columns(spark):
    df = make_df(
        spark, "extra int, rate double, n double", [(1, 1.005, 2.5), (1, 1e3, -2.5)]
    )
    result = conform_to_schema(
        df, {"n": "int", "absent": "date", "rate": "decimal(5,2)"}
    )
    assert_rows_equal(result, [(3, None, Decimal("1.01")), (-3, None, None)])


def test_add_missing_columns_preserves_existing_columns(spark):
    df = create_literal_df(spark, {"a": "int", "b": "int"}, [{"a": 1}])
    assert_rows_equal(
        add_missing_columns(df, dict.fromkeys("acd", "int"), a=9, c=3),
        [(1, None, 3, None)],
    )


def test_create_literal_df_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="typo"):
        create_literal_df(spark, {"a": "int"}, [{"typo": 1}])


def test_joins_match_null_keys_only_when_enabled(spark):
    df = make_df(spark, "k int", [(1,), (1,), (2,), (None,)])
    lookup_df = make_df(
        spark, "k bigint, v string", [(1, "one"), (None, "none"), (2**40, "far")]
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["k"]),
        [(1, "one"), (1, "one"), (2, None), (None, None)],
    )
    assert_rows_equal(
        semi_join(df, lookup_df, ["k"], match_nulls=True), [(1,), (1,), (None,)]
    )
    assert_rows_equal(anti_join(df, lookup_df, ["k"]), [(2,), (None,)])


def test_salted_join_matches_inner_join(spark):
    rng = random.Random(3)
    keys = ["hot"] * 5 + ["a", "b", None]
    left = [(rng.choice([*keys, "left only"]), rng.randrange(9)) for _ in range(120)]
    right = [(rng.choice(keys), rng.randrange(9)) for _ in range(60)]
    input_dfs = make_df(spark, "k string, x int", left), make_df(
        spark, "k string, y int", right
    )
    expected = [
        (k, x, y) for k, x in left for right_key, y in right if k and k == right_key
    ]
    assert_rows_equal(salted_join(*input_dfs, ["k"], rows_per_slice=7), expected)


@pytest.mark.parametrize("partitions", [1, 5])
def test_number_rows_follows_sort_order_regardless_of_partitioning(spark, partitions):
    rng = random.Random(4)
    values = [rng.choice([None, 7, 7, rng.randrange(1000)]) for _ in range(2000)]
    df = make_df(spark, "v int", [(value,) for value in values]).repartition(partitions)
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(df, "id", [desc_nulls_first("v")], start=2**40)
    sorted_values = sorted(values, key=lambda value: -1000 if value is None else -value)
    assert_rows_equal(numbered_df, list(enumerate(sorted_values, start=2**40)))


def test_max_row_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", None, "z"), (None, None, None)]
    result = max_row_per_key(
        make_df(spark, "k string, t int, v string", rows), ["k"], ["t"]
    )
    assert_rows_equal(result, [("a", 2, None), (None, None, None)])


def test_top_n_per_group_rejects_n_above_window_group_limit_threshold(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_n_per_group(spark.range(3), ["id"], ["id"], 10**6)


@pytest.mark.parametrize("fraction", [0, 0.5, 0.93, 1])
def test_exact_percentile_matches_numpy(spark, fraction):
    rng = random.Random(5)
    sizes = {"one": 1, "even": 40, "odd": 301, None: 2}
    groups = {
        key: [rng.randrange(50) for _ in range(size)] for key, size in sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, "k string, v bigint", [*rows, ("blank", None)])
    with settings(spark, NO_COALESCE_CONF):
        result = exact_percentile(df, ["k"], "v", fraction, "p")
    assert_rows_equal(
        result, [(key, float(np.quantile(v, fraction))) for key, v in groups.items()]
    )


def test_flag_extremes_includes_ties_and_ignores_nulls(spark):
    result = flag_extremes(make_df(spark, "v int", [(3,), (3,), (1,), (None,)]), "v")
    assert_rows_equal(
        result, [(3, True, False)] * 2 + [(1, False, True), (None, False, False)]
    )


def test_update_where_reads_original_values_and_skips_null_conditions(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (None, 5)])
    swapped_df = update_where(df, col("a") > 0, {"a": col("b"), "b": col("a")})
    assert_rows_equal(swapped_df, [(2, 1), (None, 5)])


def test_update_from_writes_matched_nulls_and_preserves_unmatched_rows(spark):
    target_df = make_df(spark, "k int, v int", [(1, 10), (1, 11), (2, 20), (None, 30)])
    source_df = make_df(spark, "k int, v int", [(1, None), (3, 3), (None, 4)])
    assert_rows_equal(
        update_from(target_df, source_df, ["k"]),
        [(1, None), (1, None), (2, 20), (None, 30)],
    )


def test_update_where_exists_does_not_duplicate_rows(spark):
    target_df = make_df(spark, "k int, v int", [(1, 0), (2, 0)])
    source_df = make_df(spark, "k int", [(1,), (1,)])
    assert_rows_equal(
        update_where_exists(target_df, source_df, ["k"], {"v": 100}), [(1, 100), (2, 0)]
    )


def test_scd_type1_ignores_stale_changes(spark):
    schema = "k int, v string, t int"
    target_df = make_df(spark, schema, [(1, "first", None), (2, "newer", 9)])
    changes_df = make_df(
        spark, schema, [(1, "b", 2), (1, "z", 1), (2, "late", 8), (3, "unknown", 1)]
    )
    assert_rows_equal(
        apply_scd_type1(target_df, changes_df, ["k"], ["t"]),
        [(1, "b", 2), (2, "newer", 9)],
    )


def test_scd_type2_expires_changed_rows_skips_unchanged_and_inserts_new_keys(spark):
    scd_spec = ScdType2Spec("id", ("k",), ("v",))
    dim_df = make_df(
        spark, "id bigint, k string, v int", [(1, "changed", 1), (2, "same", None)]
    )
    changes_df = make_df(
        spark, "k string, v int", [("changed", None), ("same", None), ("new", 3)]
    )
    history_df = scd_spec.apply(
        scd_spec.begin(dim_df, JANUARY), changes_df, JUNE, next_id=3
    )
    expected = [
        (1, "changed", 1, JANUARY, JUNE, False, 1),
        (2, "same", None, JANUARY, END_OF_TIME, True, 1),
        (3, "changed", None, JUNE, END_OF_TIME, True, 2),
        (4, "new", 3, JUNE, END_OF_TIME, True, 1),
    ]
    assert_rows_equal(history_df, expected)
    assert_rows_equal(scd_spec.apply(history_df, changes_df, JUNE, next_id=5), expected)


def test_scd_type2_replay_drops_consecutive_duplicates_but_keeps_reverted_values(spark):
    changes = [
        (1, "a", 5, None, JANUARY),
        (None, "a", 5, 3, JUNE),
        (None, "a", 6, 2, MARCH),
        (None, "a", 6, 2, MARCH),
        (None, "a", 5, 1, MARCH),
        (None, "b", 5, 4, JUNE),
    ]
    changes_df = make_df(
        spark, "id bigint, k string, v int, t int, valid_from date", changes
    )
    with settings(spark, NO_COALESCE_CONF):
        history_df = ScdType2Spec("id", ("k",), ("v",)).replay(
            changes_df, ("t",), next_id=10
        )
    expected = [
        (1, "a", 5, None, JANUARY, MARCH, False, 1),
        (11, "a", 6, 2, MARCH, JUNE, False, 2),
        (12, "a", 5, 3, JUNE, END_OF_TIME, True, 3),
        (13, "b", 5, 4, JUNE, END_OF_TIME, True, 1),
    ]
    assert_rows_equal(history_df, expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(6)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(100)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, n) for n in range(2000, 2050)] + [(5000, 5000)]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a int, b int", edges)), expected
    )


@pytest.mark.parametrize("passes", [10, 2])
def test_sigma_clipping_matches_reference_implementation(spark, passes):
    rng = random.Random(7)
    groups = {
        "single": [1.0],
        "equal": [0.1] * 70,
        "heavy tails": [rng.gauss(0, 1) ** 3 for _ in range(300)],
        "never settles": [rng.random() for _ in range(30)]
        + [10.0**n for n in range(2, 16)],
    }

    def sigma_clip(values: list[float]) -> list[float]:
        for _ in range(passes if len(values) > 1 else 0):
            mean, max_deviation = statistics.mean(values), 3 * statistics.stdev(values)
            values = [value for value in values if abs(value - mean) <= max_deviation]
        return values

    df = make_df(
        spark, "k string, v double", [(k, v) for k in groups for v in groups[k]]
    )
    bounds_df = compute_sigma_clip_bounds(df, "k", "v", 3.0, passes)
    clipped_df = (
        df.join(bounds_df, "k").filter("v BETWEEN low AND high").select("k", "v")
    )
    assert_rows_equal(
        clipped_df,
        [(key, value) for key in groups for value in sigma_clip(groups[key])],
    )


def test_constraint_violations_are_grouped_by_rule_and_value(spark):
    df = make_df(
        spark, "code string", [("long",), ("long",), ("ok",), (None,), (None,)]
    )
    rules = [constraints.not_null("code"), constraints.max_length("code", 2)]
    expected = [
        ("t", "code", "not_null", None, 2),
        ("t", "code", "max_length", "long", 2),
    ]
    assert_rows_equal(constraints.find_invalid_values("t", df, rules), expected)
    duplicates_df = constraints.find_duplicate_values("t", df, "code")
    assert_rows_equal(duplicates_df, [("t", "code", "unique", "long", 2)])
    parent_df = make_df(spark, "id string", [("ok",), (None,)])
    assert_rows_equal(
        constraints.find_orphan_keys(df, "code", parent_df), [("long", 2)]
    )
