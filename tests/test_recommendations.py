"""Test that recommendations stay exact when candidates are partitioned across many tasks."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from playhead.models.recommendations import SHRINKAGE, recommend
from playhead.operators.transitions import select_viewer_plays
from playhead.sources.tables import read_table
from tests.support import at, make_event, collect_sorted_rows


@pytest.fixture
def plays_of(spark, tables):
    def make_plays_df(histories):
        rows = [
            make_event(time=at(minute), user_id=user, content_id=title)
            for user, titles in histories.items()
            for minute, title in enumerate(titles)
        ]
        return select_viewer_plays(
            read_table(spark, tables(playback_events=rows), "playback_events")
        )

    return make_plays_df


def reference_rankings(histories):
    """Return neighbour scores keyed by title, with popularity scores under the None key."""
    views = Counter(title for titles in histories.values() for title in titles)
    transitions = {title: Counter() for title in views}
    for source, target in (
        pair for titles in histories.values() for pair in pairwise(titles)
    ):
        transitions[source][target] += 1
        transitions[target][source] += 1
    popularity = {title: count / views.total() for title, count in views.items()}
    return {None: popularity} | {
        title: {
            other: popularity[other] + counts[other] / (counts.total() + SHRINKAGE)
            for other in counts
        }
        for title, counts in transitions.items()
    }


def test_partition_count_scales_with_candidates_and_results_are_exact(plays_of, capsys):
    rng = random.Random(1)
    titles = [f"c{n:03d}" for n in range(200)]
    history_sizes = [190, 130, 70, *[25] * 20, *[3] * 20]
    histories = {
        f"u{n:02d}": rng.sample(titles, size) for n, size in enumerate(history_sizes)
    }
    histories |= {f"v{title}": ["hub", title] for title in titles[:150]}
    histories["deep"] = ["hub", *titles[:135]]
    rankings, expected, num_candidates = reference_rankings(histories), [], 0
    for user, seen in sorted(histories.items()):
        user_rankings = [rankings[title] for title in (None, *seen)]
        unseen = rankings[None].keys() - seen
        ranked = sorted(
            (-max(scores.get(title, 0) for scores in user_rankings), title)
            for title in unseen
        )
        expected += [
            (user, n, title, -score) for n, (score, title) in enumerate(ranked[:10], 1)
        ]
        num_candidates += sum(
            min(len(scores), len(seen) + 10) for scores in user_rankings
        )

    result = recommend(plays_of(histories), places_per_task=500)
    assert collect_sorted_rows(result) == expected
    result.explain()
    plan = capsys.readouterr().out
    for last_key in ("_salt", "part"):
        partition_counts = re.findall(
            rf"hashpartitioning\(.*, {last_key}#\w+, (\d+)\), REPARTITION_BY", plan
        )
        assert partition_counts and all(
            num_candidates / int(n) <= 500 for n in partition_counts
        )


def test_null_user_id_gets_unseen_titles_ranked_by_popularity(plays_of):
    result = recommend(plays_of({None: ["a"], "known": ["a", "b", "c"]}))
    assert result.orderBy("rank").collect() == [
        (None, 1, "b", 0.25),
        (None, 2, "c", 0.25),
    ]
