"""Settings for validating each job against its reference SQL."""

# Jobs with approximate or model-based results. These are covered by dedicated tests.
OPEN_ENDED = {
    "approx_genre_overlap",
    "approx_lateness_quantiles",
    "approx_rolling_reach",
    "broker_topics_run",
    "dead_letter_families",
    "early_exit_model",
    "gateway_fault_families",
    "premiere_root_cause",
    "regional_load_forecast",
    "storm_classifier",
    "storm_root_cause",
    "stream_bounded_dedup",
    "stream_live_audience",
    "title_recommendations",
    "viewer_churn_model",
    "viewer_segments",
}
