"""Test skew-handling operators against brute-force results, with hot-key splitting forced."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from playhead.operators.counts import count_trending, count_views, find_alerts
from playhead.operators.dedup import deduplicate_events
from playhead.operators.graphs import connected_components, pagerank
from playhead.operators.joins import (
    lookup,
    filter_new_rows,
    salted_join,
    with_group_totals,
)
from playhead.operators.ordering import RunningAggregate, with_running_aggregates
from playhead.operators.overlap import (
    generate_candidate_pairs,
    find_most_similar_sets,
    find_overlapping_sets,
)
from playhead.operators.windows import SlidingWindows
from playhead.plans.storms.alerts import alert_migration_diff
from playhead.runtime import session_settings
from playhead.sinks.bucketed import BucketedTable
from playhead.sources.tables import SCHEMAS, read_table
from tests.support import at, make_event, make_df, collect_sorted_rows, sent


@pytest.fixture
def as_at_scale(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "12",
    }
    with session_settings(spark, settings):
        yield


def largest_partition_share(df):
    partition_sizes = Counter(
        collect_sorted_rows(df.selectExpr("*", "spark_partition_id() AS part"), "part")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_events_df(spark, rows):
    return make_df(
        spark, SCHEMAS["playback_events"], [tuple(row.values()) for row in rows]
    )


def test_running_aggregates_are_exact_and_balanced_under_key_skew(spark, as_at_scale):
    rng = Random(2)
    keys = ["hot"] * 12 + ["", "a", "b", "c"]
    rows = [(rng.choice(keys), 0, n, rng.choice([None, -3, 1, n])) for n in range(900)]
    result = with_running_aggregates(
        make_df(spark, "key string, time int, tie int, value int", rows),
        ["key"],
        ["time", "tie"],
        number=RunningAggregate("sum", F.lit(1)),
        total=RunningAggregate("sum", "value"),
        highest=RunningAggregate("max", "value", over="before"),
        following=RunningAggregate("min", "tie", over="after"),
    )
    expected = []
    for key, _, tie, _ in rows:
        group_rows = [(t, v) for k, _, t, v in rows if k == key]
        values = [v for t, v in group_rows if t <= tie and v is not None]
        preceding_max = max(
            (v for t, v in group_rows if t < tie and v is not None), default=None
        )
        following_min = min((t for t, _ in group_rows if t > tie), default=None)
        row_number = sum(t <= tie for t, _ in group_rows)
        expected.append(
            (
                tie,
                row_number,
                sum(values) if values else None,
                preceding_max,
                following_min,
            )
        )
    assert (
        collect_sorted_rows(result, "tie", "number", "total", "highest", "following")
        == expected
    )
    assert largest_partition_share(result) < 0.15


def test_lookup_salts_hot_keys_above_broadcast_threshold(spark, as_at_scale):
    rows = [(n, "hot" if n % 2 else f"k{n % 200}") for n in range(2000)] + [(-1, None)]
    names = {"hot": "H", "k2": "two", "k4": None, "unused": "U"}
    fact_df = make_df(spark, "id int, key string", rows)
    dim_df = make_df(spark, "key string, name string", names.items())
    expected = sorted((row_id, key, names.get(key)) for row_id, key in rows)

    salted_df = salted_join(fact_df, dim_df, ["key"], "left", rows_per_salt=20)
    assert collect_sorted_rows(salted_df, "id", "key", "name") == expected
    assert largest_partition_share(salted_df) < 0.2
    fallback_df = lookup(fact_df, dim_df, ["key"], "left", broadcast_bytes=10)
    assert collect_sorted_rows(fallback_df, "id", "key", "name") == expected


def test_filter_new_rows_does_not_shuffle_bucketed_table(
    spark, as_at_scale, capsys, tmp_path
):
    path = str(tmp_path / "it's stored")
    table = BucketedTable(spark, path, "key", buckets=5, merge_factor=2)
    for keys in ([f"k{n}" for n in range(100)], [], [""]):
        table.append(make_df(spark, "key string", [(key,) for key in keys]))
    duplicates = [(f"k{n}", n) for n in range(0, 100, 7)]
    batch_df = make_df(
        spark, "key string, value int", [*duplicates, ("K7", 2), ("", 3), ("new", None)]
    )

    new_rows_df = filter_new_rows(
        batch_df, BucketedTable(spark, path, "key").read(), "key"
    )
    new_rows_df.explain()
    plan_parts = capsys.readouterr().out.partition("LeftSemi")[2].partition("FileScan")
    assert "Exchange" not in plan_parts[0] and "Bucketed: true" in plan_parts[2]
    assert collect_sorted_rows(new_rows_df) == [("K7", 2), ("new", None)]


@pytest.mark.parametrize("minimum", [2, 3])
def test_set_overlaps_are_exact_with_frequent_members(spark, minimum):
    rng = Random(3)
    probs = [1.0, 0.9, 0.8, 0.7] + [0.15] * 25
    pairs = [(s, m) for s in range(30) for m, p in enumerate(probs) if rng.random() < p]
    sets = defaultdict(set)
    for name, member in pairs:
        sets[name].add(member)
    result = find_overlapping_sets(
        make_df(spark, "name int, member int", pairs * 2), minimum, tile_side=4
    )
    actual_df = result.selectExpr(
        "least(name_a, name_b)", "greatest(name_a, name_b)", "shared"
    )
    overlaps = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    ]
    assert collect_sorted_rows(actual_df) == [
        overlap for overlap in overlaps if overlap[2] >= minimum
    ]


def test_set_similarity_is_exact_and_prunes_candidates_with_frequent_members(spark):
    rng = Random(5)
    sets = {
        name: {m for m in range(5) if rng.random() < 0.97}
        | {rng.randrange(5, 300), -name}
        for name in range(1, 801)
    }
    df = make_df(spark, "name int, member int", [(n, m) for n in sets for m in sets[n]])
    expected = []
    for name, members in sets.items():
        candidates = (
            other for other in sets if other != name and len(members & sets[other]) >= 3
        )
        ranked = sorted(
            candidates,
            key=lambda other: -len(members & sets[other]) / len(members | sets[other]),
        )
        expected += [
            (name, rank, other) for rank, other in enumerate(ranked[:4], start=1)
        ]
    assert (
        collect_sorted_rows(find_most_similar_sets(df, 3, 4), "name", "rank", "other")
        == expected
    )
    assert generate_candidate_pairs(df, 3, 4).count() < 0.07 * len(sets) ** 2


def test_group_totals_are_added_to_every_row_without_partition_skew(spark, as_at_scale):
    df = make_df(spark, "id int, key int", [(n, n % 2 and n) for n in range(2000)])
    totals_df = with_group_totals(df, ["key"], "id", size=F.count("*"))
    assert collect_sorted_rows(totals_df, "id", "size") == [
        (n, 1 if n % 2 else 1000) for n in range(2000)
    ]
    assert largest_partition_share(totals_df) < 0.15


def test_connected_components_of_permuted_chain_and_cycle(spark):
    chain = Random(4).sample(range(40), 40)
    edges = [*pairwise(chain), (100, 101), (101, 102), (102, 100), (200, 200)]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 40)),
        (101, 100),
        (102, 100),
    ]


def test_pagerank_is_unchanged_by_splitting_hub_edges(spark):
    num_nodes = 12
    edges = [(0, target, target) for target in range(1, 10)] + [
        (3, 0, 1),
        (4, 3, 2),
        (4, 9, 5),
    ]
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(6):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    nodes_df = make_df(spark, "node int", [(node,) for node in range(num_nodes)])
    edges_df = make_df(spark, "source int, target int, weight int", edges)
    scores = collect_sorted_rows(
        pagerank(nodes_df, edges_df, iterations=6, links_per_part=2)
    )
    np.testing.assert_allclose([score for _, score in scores], expected)


def test_count_views_filters_to_plays_before_deduplicating(spark):
    rows = [
        make_event("PAUSE", at(0), event_id="x"),
        make_event("PLAY", at(1), event_id="x"),
        make_event("PLAY", at(2), event_id="x", content_id="c2"),
    ]
    assert collect_sorted_rows(count_views(make_events_df(spark, rows))) == [("c1", 1)]


def test_deduplicates_by_user_and_event_id(spark):
    rows = [make_event(event_id="x", user_id=user) for user in ("a", "a", "b")]
    deduplicated_df = deduplicate_events(
        make_events_df(spark, rows), keys=("user_id", "event_id")
    )
    assert collect_sorted_rows(deduplicated_df, "seq") == [
        (rows[0]["seq"],),
        (rows[2]["seq"],),
    ]


def test_trending_counts_play_in_ten_windows_and_defaults_only_unmatched_titles(spark):
    plays_df = make_events_df(
        spark, [make_event(time=at(seconds=10), content_id=c) for c in ("c1", "c2")]
    )
    catalog_df = make_df(
        spark, "content_id string, title string, genre string", [("c1", None, "G")]
    )
    assert collect_sorted_rows(count_trending(plays_df, catalog_df)) == [
        (*catalog_fields, at(start), at(start + 10), 1)
        for catalog_fields in (
            ("c1", None, "G"),
            ("c2", "titre inconnu", "genre inconnu"),
        )
        for start in range(-9, 1)
    ]


def test_alert_requires_thirty_distinct_buffering_events_per_minute_and_region(spark):
    def make_burst(content_id, num_events, event_ts=at(), **overrides):
        return [
            make_event("BUFFERING", event_ts, content_id=content_id, **overrides)
            for _ in range(num_events)
        ]

    rows = (
        make_burst("thirty", 30)
        + make_burst("repeat", 28)
        + make_burst("repeat", 2, event_id="twice")
    )
    rows += make_burst("minutes", 15, at(seconds=59)) + make_burst("minutes", 15, at(1))
    rows += make_burst("regions", 15) + make_burst("regions", 15, region="EU-FR")
    events_df = make_events_df(spark, rows)
    assert collect_sorted_rows(find_alerts(events_df)) == [
        ("thirty", "APAC", at(0), at(1), 30)
    ]
    no_dedup_df = find_alerts(events_df, deduplicate=False)
    assert collect_sorted_rows(no_dedup_df, "content_id") == [("repeat",), ("thirty",)]
    assert find_alerts(events_df, threshold=31).isEmpty()


def test_event_time_migration_diff_reflects_duplicate_and_late_events(spark, tables):
    def make_burst(content_id, num_events, **overrides):
        return [
            make_event("BUFFERING", content_id=content_id, **overrides)
            for _ in range(num_events)
        ]

    rows = (
        make_burst("plain", 30)
        + make_burst("echo", 15) * 2
        + make_burst("stale", 30, record_ts=at(3))
    )
    rows += make_burst("split", 15) + make_burst(
        "split", 15, record_ts=at(3, microseconds=-1)
    )
    data_dir = tables(playback_records=[sent(row) for row in rows])
    assert collect_sorted_rows(
        alert_migration_diff(spark, data_dir).drop("region")
    ) == [
        ("echo", at(0), 30, 15, 15, "lost"),
        ("plain", at(0), 30, 0, 30, "kept"),
        ("split", at(0), 15, 0, 30, "gained"),
        ("stale", at(3), 30, 0, 0, "lost"),
    ]


@pytest.mark.parametrize("size, slide", [(10, 3), (1, 2), (1, 0)])
def test_window_size_must_be_multiple_of_slide(size, slide):
    with pytest.raises(ValueError):
        SlidingWindows(timedelta(minutes=size), timedelta(minutes=slide))
