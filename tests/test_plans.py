"""Test the distributed primitives against brute-force results and under data skew."""

import random
from collections import Counter
from itertools import product
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from recordloom.plans import contraction, counters
from recordloom.plans.chains import fold_from_roots
from recordloom.plans.graphs import MAX_LOCAL_GRAPH_SETTING, with_depths
from recordloom.plans.joins import (
    MAX_BROADCAST_BYTES_SETTING,
    attach,
    join_many_to_many,
    flag_existing,
    lookup,
)
from recordloom.plans.picking import first_per_key, last_per_key
from recordloom.plans.scans import (
    with_row_number,
    with_preceding_max,
    with_preceding_sum,
)
from recordloom.plans.slices import (
    MIN_SLICE_ROWS_SETTING,
    SLICE_COLUMN,
    SortKey,
    slice_skewed_keys,
)
from recordloom.session import temporary_settings
from recordloom.sources.tables import read_tables
from tests.support.conditions import get_physical_plan
from tests.support.tables import assert_same_rows, frame, collect_tuples


def make_skewed_df(spark, count):
    """Return a DataFrame in which key 0 has a third of the rows and every other key has only a few."""
    return spark.range(count, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 9973)")
    )


def test_only_skewed_key_is_split_into_even_slices(spark):
    with temporary_settings(spark, {MIN_SLICE_ROWS_SETTING: "1000"}):
        sliced = slice_skewed_keys(make_skewed_df(spark, 96_000), ["key"], ["id"])
    slice_sizes = collect_tuples(sliced.rows.groupBy("key", SLICE_COLUMN).count())
    assert len(sliced.split_hashes) == 1
    assert max(size for _, _, size in slice_sizes) < 6000
    assert [
        key
        for key, slice_count in Counter(key for key, _, _ in slice_sizes).items()
        if slice_count > 1
    ] == [0]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    "first_key", [SortKey("text", descending=True), SortKey("text", nulls_first=True)]
)
def test_prefix_scans_match_window_functions(keys, first_key):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 2]), rng.choice([None, "", "a", "B"]), i, rng.random())
        for i in range(400)
    ]
    df = frame("key int, text string, id int, value double", rows)
    order_by = [first_key, "id"]
    window = Window.partitionBy(*keys).orderBy(first_key.column(), "id")
    preceding_max = F.max("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    numbered_df = with_row_number(df, keys, order_by, "n")
    max_df = with_preceding_max(df, keys, order_by, col("value"), "m")
    assert_same_rows(
        collect_tuples(numbered_df),
        collect_tuples(df.select("*", row_number().over(window))),
    )
    assert_same_rows(
        collect_tuples(max_df), collect_tuples(df.select("*", preceding_max))
    )
    preceding_sum = F.sum("id").over(window) - col("id")
    assert_same_rows(
        collect_tuples(with_preceding_sum(df, keys, order_by, "id", "s")),
        collect_tuples(df.select("*", preceding_sum)),
    )


def stock_requests(draw):
    return 4000, [
        (-(units := draw.choice([1, 2, 3, 8, 90])), units, None) for _ in range(3000)
    ]


def version_chain(draw):
    competing_versions = (
        (version, version - (draw.random() < 0.2)) for version in range(1500)
    )
    return 0, [
        (1, expected, expected) for pair in competing_versions for expected in pair
    ]


def version_chain_that_breaks(_):
    return 0, [(1, expected, expected) for expected in range(3000) if expected != 700]


def revisions(draw):
    return 0, [
        (1, draw.choice([None, None, draw.randint(1, 90), 10**6]), None)
        for _ in range(3000)
    ]


def close_rollbacks(draw):
    revision, updates = 0, []
    for _ in range(8000):
        target = draw.choice([None, revision + draw.randint(-3, 3)])
        revision += target is None or target <= revision
        updates.append((1, target, None))
    return 0, updates


@pytest.mark.parametrize(
    "history",
    [
        stock_requests,
        version_chain,
        version_chain_that_breaks,
        revisions,
        close_rollbacks,
    ],
)
def test_guarded_counter_folds_long_history_exactly_in_few_parallel_passes(
    spark, history
):
    start, updates = history(random.Random(2))
    expected, counter = [], start
    for position, (step, at_least, at_most) in enumerate(updates):
        is_applied = (at_least is None or counter >= at_least) and (
            at_most is None or counter <= at_most
        )
        counter += step * is_applied
        expected.append((position, is_applied, counter))

    df = frame(
        "key int, id int, step int, low int, high int",
        [(None, i, *update) for i, update in enumerate(updates)],
    )
    counter_args = {
        "start": lit(start),
        "step": col("step"),
        "at_least": col("low"),
        "at_most": col("high"),
    }
    with (
        temporary_settings(
            spark, {MIN_SLICE_ROWS_SETTING: "100", "spark.sql.shuffle.partitions": "20"}
        ),
        mock.patch.object(
            counters, "_run_trials", wraps=counters._run_trials
        ) as run_trials_spy,
    ):
        folded_df = counters.with_guarded_counter(df, ["key"], ["id"], **counter_args)
    assert_same_rows(
        collect_tuples(folded_df.select("id", "is_applied", "counter_after")), expected
    )
    assert 1 <= run_trials_spy.call_count <= 6


@pytest.mark.parametrize(
    ("limit", "needs_python"), [("65536", False), ("700", False), ("64", True)]
)
def test_guarded_counter_uses_python_only_above_array_size_limit(
    spark, limit, needs_python
):
    rng, updates, expected = random.Random(5), [], []
    for key, length in [
        (None, 2),
        (1, 1),
        (2, 63),
        (3, 64),
        (4, 65),
        (5, 128),
        (6, 700),
    ]:
        counter = 5
        for position in range(length):
            step = rng.choice([None, -3, -1, 2])
            low = rng.choice([None, 0, 4])
            high = rng.choice([None, 9])
            is_applied = (
                step is not None
                and (low is None or low <= counter)
                and (high is None or counter <= high)
            )
            counter += step if is_applied else 0
            updates.append((key, -position, step, low, high))
            expected.append((key, -position, is_applied, counter))

    df = frame(
        "key int, id int, step int, low int, high int",
        rng.sample(updates, len(updates)),
    )
    df = df.withColumn("unsortable", create_map(lit("id"), "id"))
    counter_args = {
        "start": lit(5),
        "step": col("step"),
        "at_least": col("low"),
        "at_most": col("high"),
    }
    with temporary_settings(spark, {counters.MAX_FOLDED_ROWS_SETTING: limit}):
        folded_df = counters.with_guarded_counter(
            df, ["key"], [SortKey("id", descending=True)], **counter_args
        )
    assert ("Arrow" in get_physical_plan(folded_df)) == needs_python
    assert needs_python or get_physical_plan(folded_df).count("Exchange") == 1
    assert_same_rows(
        collect_tuples(
            folded_df.select("key", "unsortable.id", "is_applied", "counter_after")
        ),
        expected,
    )


def test_lookup_against_aggregate_supports_aqe_skew_join(spark):
    df = make_skewed_df(spark, 90_000)
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, skew_join_settings):
        joined_df = lookup(df, df.groupBy("key").agg(F.min("id").alias("first")), "key")
        aggregated_df = joined_df.groupBy("key").agg(F.sum(col("id") - col("first")))
        assert len(aggregated_df.collect()) == 9973
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_lookup_pushes_key_filter_to_both_scans_without_changing_session_conf(
    spark, sample_dir
):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    original_conf = session.conf.getAll
    joined_df = lookup(
        *read_tables(session, sample_dir, "order_lines", "order_headers"), "order_id"
    )
    assert (
        get_physical_plan(joined_df.filter("order_id < 50")).count(
            "LessThan(order_id,50)"
        )
        == 2
    )
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100000", True), ("1000", False)])
def test_attach_broadcasts_only_when_measured_size_is_within_limit(
    spark, as_if_large, limit, is_broadcast
):
    with temporary_settings(spark, {MAX_BROADCAST_BYTES_SETTING: limit}):
        joined_df = attach(spark.range(500), spark.range(100), "id", "anti")
    assert ("Broadcast" in get_physical_plan(joined_df), joined_df.count()) == (
        is_broadcast,
        400,
    )


@pytest.mark.parametrize(("heap_share", "is_broadcast"), [(0.001, True), (0.01, False)])
def test_attach_broadcasts_only_when_small_relative_to_heap(
    spark, heap_share, is_broadcast
):
    row_count = (
        int(heap_share * spark._jvm.java.lang.Runtime.getRuntime().maxMemory()) // 1000
    )
    right_df = spark.range(row_count).withColumn("note", lit("x" * 1000))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = attach(spark.range(row_count + 7), right_df, "id", "anti")
        assert ("Broadcast" in get_physical_plan(joined_df), joined_df.count()) == (
            is_broadcast,
            7,
        )


def test_flag_existing_does_not_duplicate_rows_or_match_nulls():
    flagged_df = flag_existing(
        frame("k int", [(1,), (2,), (None,)]),
        frame("k int", [(1,), (1,), (None,)]),
        "k",
        "found",
    )
    assert_same_rows(collect_tuples(flagged_df), [(1, True), (2, False), (None, False)])


def test_many_to_many_join_spreads_hot_key_across_tasks_without_duplicates():
    left_df = frame("k int, a int", [*((1, a) for a in range(90)), (2, 0), (3, 0)])
    right_df = frame("k int, b int", [*((1, b) for b in range(70)), (2, 0), (4, 0)])
    matches = collect_tuples(
        join_many_to_many(left_df, right_df, ["k"], tile_rows=10).withColumn(
            "task", spark_partition_id()
        )
    )
    assert_same_rows(
        [match[:3] for match in matches], collect_tuples(left_df.join(right_df, "k"))
    )
    assert max(Counter(task for *_, task in matches).values()) < len(matches) / 3


def test_first_and_last_per_key_keep_whole_row_including_nulls():
    df = frame("k int, n int, v string", [(1, 1, "a"), (1, 2, None), (None, 3, "b")])
    assert_same_rows(
        collect_tuples(first_per_key(df, ["k"], ["n"])), [(1, 1, "a"), (None, 3, "b")]
    )
    assert_same_rows(
        collect_tuples(last_per_key(df, ["k"], ["n"], F.count("*"))),
        [(1, 2, None, 2), (None, 3, "b", 1)],
    )


@pytest.mark.parametrize("local_limit", ["1000", "5"])
def test_graph_search_finds_shortest_paths_and_handles_cycles(spark, local_limit):
    nodes = [
        *(
            ("g", 1, [2, 1, None, 99], True),
            ("g", 2, [3, 4, 1], False),
            ("g", 3, [4, 4], None),
        ),
        *(
            ("g", 4, None, False),
            ("g", 5, [1], False),
            ("rootless", 1, [1], False),
            ("small", 2, [], True),
        ),
    ]
    with temporary_settings(spark, {MAX_LOCAL_GRAPH_SETTING: local_limit}):
        depths_df = with_depths(
            frame("g string, n int, to array<int>, root boolean", nodes),
            ["g"],
            "n",
            "to",
            "root",
        )
    assert_same_rows(
        collect_tuples(depths_df),
        [(*node[:2], depth) for node, depth in zip(nodes, [0, 1, 2, 2, None, None, 0])],
    )


@pytest.mark.parametrize(("length", "local_limit"), [(20_000, "250000"), (20, "30")])
def test_graph_search_has_no_depth_limit(spark, length, local_limit):
    chain_df = spark.range(length).selectExpr(
        "1 AS g", "id", "array(id + 1, id - 1) AS to", "id = 0 AS root"
    )
    with temporary_settings(spark, {MAX_LOCAL_GRAPH_SETTING: local_limit}):
        depths_df = with_depths(chain_df, ["g"], "id", "to", "root")
    assert_same_rows(
        collect_tuples(depths_df), [(1, depth, depth) for depth in range(length)]
    )


def test_long_chain_above_local_limit_takes_logarithmic_passes(spark):
    node_ids = random.Random(1).sample(range(10_000), 10_000)
    neighbours = [node_ids[max(level - 1, 0) : level + 2] for level in range(10_000)]
    chain_df = frame(
        "g int, id int, to array<int>", [(1, *row) for row in zip(node_ids, neighbours)]
    )
    materialize_patch = mock.patch.object(
        contraction, "materialize", wraps=contraction.materialize
    )
    with (
        temporary_settings(spark, {MAX_LOCAL_GRAPH_SETTING: "500"}),
        materialize_patch as materialize_spy,
    ):
        depths_df = with_depths(
            chain_df.withColumn("root", col("id") == node_ids[0]),
            ["g"],
            "id",
            "to",
            "root",
        )
    assert_same_rows(
        collect_tuples(depths_df),
        [(1, node, depth) for depth, node in enumerate(node_ids)],
    )
    assert 0 < materialize_spy.call_count <= 25


def test_contraction_is_exact_with_cycles_ladders_hub_and_dense_subgraph():
    rng = random.Random(2)
    edges = [
        (contraction.SOURCE_NODE, 0, 0),
        (5000, 5001, 1),
        (5001, 3, 1),
        *((node, 7, 1) for node in range(0, 100, 4)),
    ]
    edges += [
        (node, node + step, rng.randint(0, 9))
        for node in range(2, 100)
        for step in (-1, 1, rng.randint(0, 2))
    ]
    edges += [
        (0, 2, 1),
        *(
            (src, dst, rng.randint(1, 9))
            for src in range(100, 110)
            for dst in range(100, 110)
        ),
    ]
    expected = {contraction.SOURCE_NODE: 0}
    for _, (src, dst, length) in product(range(110), edges):
        if src in expected:
            expected[dst] = min(expected.get(dst, 10**9), expected[src] + length)
    distances_df = contraction.compute_shortest_distances(
        frame("tail bigint, head bigint, length int", edges), local_limit=10
    )
    assert_same_rows(
        collect_tuples(distances_df),
        [pair for pair in expected.items() if pair[0] != contraction.SOURCE_NODE],
    )


def test_fold_from_roots_accumulates_values_top_down():
    nodes = [
        (1, n, n - 1 if n else None, letter) for n, letter in enumerate("abcdefghij")
    ] + [(1, 99, 3, "X")]
    folded_df = fold_from_roots(
        frame("k int, n int, up int, text string", nodes),
        ["k"],
        "n",
        "up",
        "text",
        concat,
    )
    assert_same_rows(
        collect_tuples(folded_df),
        [*((1, n, "abcdefghij"[: n + 1]) for n in range(10)), (1, 99, "abcdX")],
    )


def test_fold_from_roots_handles_randomly_generated_trees():
    rng, nodes, paths = random.Random(4), [], []
    for node in range(300):
        parent = (
            rng.randrange(max(node - 4, 0), node)
            if node and rng.random() < 0.97
            else None
        )
        nodes.append((1, node, parent, f"{node},"))
        paths.append(("" if parent is None else paths[parent]) + f"{node},")
    folded_df = fold_from_roots(
        frame("k int, n int, up int, text string", nodes),
        ["k"],
        "n",
        "up",
        "text",
        concat,
    )
    assert_same_rows(
        collect_tuples(folded_df), [(1, node, path) for node, path in enumerate(paths)]
    )
