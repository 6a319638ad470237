"""Test the operators against brute-force results on skewed data."""

import random
from collections import defaultdict

import pytest

from marketflow.operators import graphs, joins
from marketflow.operators.keyed import deduplicate_new_records
from marketflow.operators.ordered import Timeline, aggregate_as_of
from marketflow.session import create_literal_df
from tests.support import values

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_timeline_distributes_hot_key_evenly_across_partitions(spark):
    df = spark.range(8000).selectExpr("if(id % 10 = 0, id, -1) AS key", "id AS time")
    result_df = (
        Timeline.of(df, ["key"], "time", span=20).with_earlier(seen=("sum", "1")).rows
    )
    partition_sizes = values(
        result_df.selectExpr("spark_partition_id() AS id").groupBy("id").count(),
        "count",
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1600


def test_running_aggregates_carry_across_time_buckets(spark):
    choice = random.Random(3).choice
    keys = [*"aaaaaab", None]
    amounts = [None, None, 1, -4, 9]
    data = [(choice(keys), time, choice(amounts)) for time in range(-100, 200)]
    df = create_literal_df(
        spark, {"key": "string", "time": "int", "value": "int"}, data
    )
    timeline = (
        Timeline.of(df, ["key"], "time", span=7)
        .with_earlier(total=("sum", "value"), previous=("max", "time"))
        .with_later(next_nine=("min", "if(value = 9, time, NULL)"))
    )
    expected = []
    for key, time, _ in data:
        preceding = [(t, v) for k, t, v in data if k == key and t < time]
        non_null_values = [v for _, v in preceding if v is not None]
        later_nine_times = [t for k, t, v in data if k == key and t > time and v == 9]
        previous_time = preceding[-1][0] if preceding else None
        expected.append(
            (
                time,
                sum(non_null_values) if non_null_values else None,
                previous_time,
                min(later_nine_times, default=None),
            )
        )
    assert (
        sorted(values(timeline.rows, "time", "total", "previous", "next_nine"))
        == expected
    )


def test_aggregate_as_of_includes_all_events_with_equal_timestamp(spark):
    df = spark.range(900).selectExpr(
        "id", "'a' AS key", "if(id < 800, 5, id % 10) AS time"
    )
    counts_df = aggregate_as_of(df, df, ["key"], "time", "time", seen=("sum", "1"))
    expected = {
        (time, 10 * (time + 1) + (800 if time >= 5 else 0)) for time in range(10)
    }
    assert set(values(counts_df, "time", "seen")) == expected
    assert counts_df.count() == 900


def test_lookup_join_uses_skew_join_with_aggregated_lookup_table(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key").groupBy("key").count()
    summary_df = joins.lookup_join(skewed_df, lookup_df, ["key"]).selectExpr(
        "count(count)", "max(id)"
    )
    assert tuple(summary_df.collect()[0]) == (40_034, 59_999)
    assert "skew=true" in summary_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("words", "most_let_through"), [(joins.FILTER_WORDS, 105), (1, 1000)]
)
def test_key_prefilter_is_bounded_and_has_no_false_negatives(
    spark, monkeypatch, words, most_let_through
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    existing_df = spark.range(1000)
    batch_df = spark.range(900, 1100)
    candidate_ids, excluded_ids = (
        set(values(joins.prefilter_by_keys(existing_df, batch_df, ["id"], how), "id"))
        for how in ("left_semi", "left_anti")
    )
    assert (
        set(range(900, 1000)) <= candidate_ids
        and len(candidate_ids) <= most_let_through
    )
    assert excluded_ids == set(range(1000)) - candidate_ids
    new_records_df = deduplicate_new_records(batch_df, existing_df, ["id"], ["id"])
    assert sorted(values(new_records_df, "id")) == list(range(1000, 1100))


def test_new_records_are_deduplicated_before_join(spark):
    batch_df = spark.range(0, 9000, numPartitions=4).selectExpr(
        "id", "least(id, 5) AS key"
    )
    new_records_df = deduplicate_new_records(
        batch_df, spark.range(3).toDF("key"), ["key"], ["id"]
    )
    plan = new_records_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("Exchange") < plan.index("Partial")
    assert values(new_records_df, "id") == [3, 4, 5]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(699, leaf) for leaf in range(400, 700)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    edges_df = create_literal_df(spark, {"node": "int", "neighbour": "int"}, edges)
    actual = values(graphs.connected_components(edges_df), "node", "component")
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sorted(actual) == sorted(expected)


def test_hop_counts_match_brute_force_edge_relaxation(spark):
    rng = random.Random(8)
    edges = [
        (0, None, "0"),
        *((0, str(n), str(n + 1)) for n in range(200)),
        (0, "200", "50"),
    ]
    edges += [
        (0, "20", "90"),
        (0, "x", "y"),
        (0, "y", "z"),
        (0, "z", "x"),
        (0, "z", "7"),
    ]
    nodes = [None, *"abcdefghijkl"]
    edges += [(1 + n % 12, rng.choice(nodes), rng.choice(nodes)) for n in range(300)]

    hops = {(graph, None): 0 for graph, _, _ in edges}
    for step in range(len(edges)):
        for graph, source, target in edges:
            if hops.get((graph, source)) == step:
                hops.setdefault((graph, target), step + 1)
    edges_df = create_literal_df(
        spark, {"graph": "int", "source": "string", "target": "string"}, edges
    )
    actual = values(
        graphs.compute_hop_counts(edges_df, ["graph"]), "graph", "node", "hops"
    )
    assert sorted(actual) == sorted(
        (*node_key, count) for node_key, count in hops.items() if count
    )


def test_hop_counts_on_long_chain_with_back_edges(spark):
    edges_sql = "stack(2, string(nullif(id, 0)), string(id + 1), string(id + 1), string(id div 2))"
    edges_df = spark.range(5000).selectExpr(
        "1 AS graph", f"{edges_sql} AS (source, target)"
    )
    hops_df = graphs.compute_hop_counts(edges_df, ["graph"]).filter("node != '0'")
    assert sorted(values(hops_df, "hops", "node")) == [
        (n, str(n)) for n in range(1, 5001)
    ]
