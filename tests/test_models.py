"""Evaluate models on held-out data, against baselines or known ground truth."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playhead.models.churn import viewer_churn_model
from playhead.models.early_exit import early_exit_model
from playhead.models.load_forecast import regional_load_forecast
from playhead.models.recommendations import SHRINKAGE, title_recommendations
from playhead.models.segments import viewer_segments
from playhead.models.storms import storm_classifier
from playhead.models.training import logistic_score
from playhead.sinks.tables import Table
from playhead.sql_specs import build_sql_spec
from tests.support import (
    assert_matches_sql,
    at,
    make_event,
    make_catalog_record,
    collect_sorted_rows,
    run_sql,
)


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_storm_auc_is_at_least_buffering_count_baseline(spark, large_dir):
    result = storm_classifier(spark, large_dir)
    assert_matches_sql(
        result.drop("score"), large_dir, build_sql_spec("held_out_storm_minutes")
    )
    predictions = result.toArrow().to_pandas()
    assert predictions.score.between(0, 1).all()
    baseline_auc = area_under_roc(predictions.buffering_count, predictions.label)
    assert area_under_roc(predictions.score, predictions.label) >= baseline_auc


def test_churn_auc_is_comparable_to_recency_baseline(spark, large_dir):
    result = viewer_churn_model(spark, large_dir)
    assert_matches_sql(
        result.drop("score"), large_dir, build_sql_spec("churn_outcomes")
    )
    predictions = result.toArrow().to_pandas()
    assert predictions.score.between(0, 1).all()
    baseline_auc = 1 - area_under_roc(predictions.last_seen_ts, predictions.churned)
    assert area_under_roc(predictions.score, predictions.churned) >= baseline_auc - 0.02


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    hourly_plays = run_sql(
        large_dir, build_sql_spec("held_out_hourly_plays")
    ).to_pandas()
    result = collect_sorted_rows(regional_load_forecast(spark, large_dir))
    assert [row[:3] for row in result] == [
        row[:3] for row in hourly_plays.itertuples(index=False)
    ]
    hourly_plays["forecast"] = [row[3] for row in result]
    assert (hourly_plays.forecast >= 0).all()
    baseline_error = np.linalg.norm(hourly_plays.week_earlier - hourly_plays.actual)
    assert np.linalg.norm(hourly_plays.forecast - hourly_plays.actual) < baseline_error


def test_recommendations_are_unseen_with_hit_rate_comparable_to_popularity(
    spark, large_dir
):
    plays = run_sql(large_dir, build_sql_spec("viewed_titles")).to_pandas()
    train_plays = plays[plays.past]
    held_out_pairs = set(
        zip(plays.user_id[~plays.past], plays.content_id[~plays.past], strict=True)
    )
    popular_titles = list(train_plays.content_id.value_counts().index)
    result = (
        title_recommendations(spark, large_dir)
        .toArrow()
        .to_pandas()
        .sort_values("rank")
    )
    recs_by_user = dict(list(result.groupby("user_id")))

    hits = baseline_hits = 0
    for user, titles in train_plays.groupby("user_id").content_id:
        seen, recs = set(titles), recs_by_user.pop(user)
        unseen = [title for title in popular_titles if title not in seen]
        assert (
            list(recs["rank"]) == list(range(1, 11))
            and recs.score.is_monotonic_decreasing
        )
        assert recs.content_id.is_unique and set(recs.content_id) <= set(unseen)
        hits += sum((user, title) in held_out_pairs for title in recs.content_id)
        baseline_hits += sum((user, title) in held_out_pairs for title in unseen[:10])
    assert not recs_by_user
    assert hits >= 0.9 * baseline_hits


def test_recommends_remaining_titles_when_few_are_unseen(spark, tables):
    histories = {"most": range(28), "all": range(30)}
    rows = [
        make_event(user_id=u, content_id=f"c{n}")
        for u, title_ids in histories.items()
        for n in title_ids
    ]
    data_dir = tables(
        playback_events=[*rows, make_event(time=at(days=10), content_id="new")]
    )
    result = title_recommendations(spark, data_dir)
    assert collect_sorted_rows(result, "user_id", "content_id") == [
        ("most", "c28"),
        ("most", "c29"),
    ]


@pytest.mark.parametrize(
    "model, keys, learned",
    [
        (storm_classifier, ("content_id", "region", "window_start"), "score"),
        (viewer_churn_model, ("user_id",), "score"),
        (title_recommendations, ("user_id", "rank"), "score"),
        (regional_load_forecast, ("region", "hour_start"), "forecast"),
    ],
)
def test_held_out_labels_do_not_leak_into_model(
    spark, sample_dir, tables, model, keys, learned
):
    events = pq.read_table(f"{sample_dir}/playback_events.parquet").to_pylist()
    incidents = pq.read_table(f"{sample_dir}/incident_log.parquet").to_pylist()
    max_record_ts = max(row["record_ts"] for row in events)
    cutoff_ts = max_record_ts - timedelta(days=6)
    censored_dir = tables(
        playback_events=[
            row
            for row in events
            if row["event_ts"] < cutoff_ts
            or row["event_type"] == "BUFFERING"
            or row["record_ts"] == max_record_ts
        ],
        incident_log=[row for row in incidents if row["started_ts"] < cutoff_ts],
    )
    full, censored = (
        collect_sorted_rows(model(spark, data_dir), *keys, learned)
        for data_dir in (sample_dir, censored_dir)
    )
    assert [row[:-1] for row in full] == [row[:-1] for row in censored]
    np.testing.assert_allclose(
        [row[-1] for row in full], [row[-1] for row in censored], rtol=1e-6
    )


def test_segments_are_compact_with_exact_centroid_distances(spark, large_dir):
    plays = run_sql(large_dir, build_sql_spec("genre_plays")).to_pandas()
    counts = plays.value_counts().unstack(fill_value=0).sort_index()
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = viewer_segments(spark, large_dir).toArrow().to_pandas()
    viewers = result.set_index("user_id").sort_index()
    centroids = profiles.groupby(viewers.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(viewers)), viewers.segment]

    assert list(centroids.index) == list(range(8))
    assert (viewers.plays == counts.sum(axis=1)).all()
    np.testing.assert_allclose(viewers.distance, assigned_distances, atol=1e-7)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.9
    assert (assigned_distances**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_segments_separate_niche_audiences_with_many_genres(spark, tables):
    catalog = [make_catalog_record(f"c{n}", genre=f"g{n:02d}") for n in range(70)]
    plays = [
        make_event(user_id=f"broad{u}", content_id=f"c{n}")
        for u in range(30)
        for n in range(64)
    ]
    plays += [
        make_event(user_id=f"niche{u}", content_id=f"c{64 + u % 6}") for u in range(120)
    ]
    result = viewer_segments(
        spark, tables(playback_events=plays, catalog_records=catalog)
    )
    segments, distances = zip(
        *collect_sorted_rows(result, "segment", "distance"), strict=True
    )
    assert len(set(segments)) == 7 and max(distances) < 1e-6


def test_lowest_ranked_neighbour_keeps_its_transition_score(spark, tables):
    def make_plays(user, *titles):
        return [
            make_event(time=at(n), user_id=user, content_id=c)
            for n, c in enumerate(titles)
        ]

    rows = [play for n in range(25) for play in make_plays(f"u{n}", "hub", f"c{n:02d}")]
    rows += make_plays("keen", "hub", *(f"c{n:02d}" for n in range(24))) + make_plays(
        "loner", "apart"
    )
    data_dir = tables(playback_events=[*rows, make_event(time=at(days=10))])
    result = title_recommendations(spark, data_dir).where("user_id = 'keen'")
    assert collect_sorted_rows(result, "rank", "content_id", "score") == [
        (1, "c24", pytest.approx(1 / 76 + 1 / (26 + SHRINKAGE))),
        (2, "apart", pytest.approx(1 / 76)),
    ]


def test_logistic_score_warns_when_model_cannot_be_trained(spark, caplog):
    logistic_score(
        spark.range(3).selectExpr("true AS churned"), [], "churned", F.lit(0.5)
    )
    assert "not learned" in caplog.text


def test_early_exit_model_converges_to_minimum_loss(spark, sample_dir, target):
    result = early_exit_model(spark, sample_dir, target)
    assert_matches_sql(
        result.drop("probability"), sample_dir, build_sql_spec("early_exit_counts")
    )
    terms, weights = zip(
        *collect_sorted_rows(Table(spark, f"{target}/early_exit_weights").read()),
        strict=True,
    )
    indicators = ("1D" if term == "intercept" else f"double({term})" for term in terms)
    cells = np.array(
        result.selectExpr("plays", "exits", "probability", *indicators).collect()
    )
    (plays, exits, probs), design = cells.T[:3], cells[:, 3:]
    np.testing.assert_allclose(probs, 1 / (1 + np.exp(-design @ weights)))

    penalty_mask = np.array(terms) != "intercept"
    gradient = design.T @ (plays * probs - exits) + penalty_mask * weights
    hessian = (design.T * (plays * probs * (1 - probs))) @ design + np.diag(
        penalty_mask
    )
    assert np.abs(design @ np.linalg.solve(hessian, gradient)).max() < 1e-6


def test_early_exit_probability_is_one_when_every_play_exits(spark, tables):
    result = early_exit_model(
        spark, tables(playback_events=[make_event(), make_event(device="WEB")])
    )
    assert collect_sorted_rows(result, "probability") == [(1.0,), (1.0,)]
