"""Registry of the jobs available from the CLI, keyed by name."""

from playhead.models.churn import viewer_churn_model
from playhead.models.early_exit import early_exit_model
from playhead.models.load_forecast import regional_load_forecast
from playhead.models.recommendations import title_recommendations
from playhead.models.segments import viewer_segments
from playhead.models.storms import storm_classifier
from playhead.plans.archive.backfill import archive_backfill
from playhead.plans.archive.cleanup import topic_log_cleanup
from playhead.plans.archive.inspection import archive_audit, archive_topic_counts
from playhead.plans.archive.transfer import (
    archive_export,
    archive_replay,
    archive_timeline,
)
from playhead.plans.audience.engagement import (
    audience_retention_curve,
    viewer_cohorts,
    views_cube,
    watch_time_by_content,
)
from playhead.plans.audience.quality import playback_quality_daily
from playhead.plans.audience.reach import (
    approx_genre_overlap,
    approx_heavy_titles,
    approx_rolling_reach,
)
from playhead.plans.catalog.coverage import catalog_misses, plays_catalog_as_of
from playhead.plans.catalog.load import (
    catalog_current,
    catalog_history,
    catalog_strict_load,
)
from playhead.plans.ingestion.families import (
    dead_letter_families,
    gateway_fault_families,
)
from playhead.plans.ingestion.lateness import (
    approx_lateness_quantiles,
    grace_tradeoff,
    past_grace_events,
)
from playhead.plans.ingestion.load import (
    dead_letter_repair,
    events_table_merge,
    ingest_events,
    unique_events,
)
from playhead.plans.ingestion.reports import (
    duplicate_report,
    ingest_reconciliation,
    payload_field_profile,
    reject_report,
    rule_failures_by_device,
)
from playhead.plans.sessions.build import sessions_incremental_merge, viewing_sessions
from playhead.plans.sessions.reports import (
    peak_concurrent_sessions,
    session_summary_daily,
)
from playhead.plans.storms.alerts import (
    alert_migration_diff,
    buffering_alert_updates,
    buffering_alerts,
    buffering_per_minute,
)
from playhead.plans.storms.episodes import outage_clusters, storm_episodes, storm_impact
from playhead.plans.storms.incidents import alert_incident_match, alert_threshold_sweep
from playhead.plans.storms.root_cause import premiere_root_cause, storm_root_cause
from playhead.plans.titles.flow import (
    genre_inference,
    next_title_transitions,
    title_pagerank,
)
from playhead.plans.titles.similarity import co_viewed_titles
from playhead.plans.views.totals import (
    views_at_request_time,
    views_by_content,
    views_changelog,
    views_incremental_merge,
    views_lookup,
)
from playhead.plans.views.trending import (
    top_per_genre,
    trending_late_upsert,
    trending_record_time,
    trending_risers,
    trending_windows,
)
from playhead.streaming.alerts import (
    stream_alerts_final,
    stream_alerts_record_time,
    stream_buffering_alerts,
)
from playhead.streaming.app import (
    playback_app,
    playback_app_record_time,
    playback_app_sessions,
)
from playhead.streaming.audience import stream_live_audience
from playhead.streaming.broker import broker_topics_run
from playhead.streaming.catalog import stream_catalog_upsert
from playhead.streaming.ingest import (
    stream_bounded_dedup,
    stream_dead_letters,
    stream_ingest,
    stream_reject_rate,
)
from playhead.streaming.players import stream_silent_players, stream_startup_stalls
from playhead.streaming.replay import replay_live_run
from playhead.streaming.trending import (
    stream_top_per_genre,
    stream_trending,
    stream_trending_live_catalog,
)
from playhead.streaming.viewers import stream_resume_positions, stream_sessions
from playhead.streaming.views import stream_views, stream_views_lookup

JOBS = {
    job.__name__: job
    for job in (
        viewer_churn_model,
        early_exit_model,
        regional_load_forecast,
        title_recommendations,
        viewer_segments,
        storm_classifier,
        archive_backfill,
        archive_topic_counts,
        archive_audit,
        archive_replay,
        archive_timeline,
        archive_export,
        views_cube,
        watch_time_by_content,
        audience_retention_curve,
        viewer_cohorts,
        playback_quality_daily,
        approx_rolling_reach,
        approx_genre_overlap,
        approx_heavy_titles,
        plays_catalog_as_of,
        catalog_misses,
        catalog_current,
        catalog_strict_load,
        catalog_history,
        dead_letter_families,
        past_grace_events,
        grace_tradeoff,
        approx_lateness_quantiles,
        ingest_events,
        unique_events,
        events_table_merge,
        dead_letter_repair,
        reject_report,
        ingest_reconciliation,
        rule_failures_by_device,
        payload_field_profile,
        duplicate_report,
        viewing_sessions,
        sessions_incremental_merge,
        peak_concurrent_sessions,
        session_summary_daily,
        buffering_alerts,
        buffering_alert_updates,
        buffering_per_minute,
        alert_migration_diff,
        storm_episodes,
        storm_impact,
        outage_clusters,
        alert_incident_match,
        alert_threshold_sweep,
        storm_root_cause,
        next_title_transitions,
        title_pagerank,
        genre_inference,
        co_viewed_titles,
        views_by_content,
        views_lookup,
        views_changelog,
        views_at_request_time,
        views_incremental_merge,
        trending_windows,
        trending_record_time,
        top_per_genre,
        trending_risers,
        trending_late_upsert,
        stream_buffering_alerts,
        stream_alerts_record_time,
        stream_alerts_final,
        playback_app,
        playback_app_record_time,
        playback_app_sessions,
        broker_topics_run,
        stream_live_audience,
        stream_catalog_upsert,
        stream_ingest,
        stream_dead_letters,
        stream_reject_rate,
        stream_bounded_dedup,
        stream_startup_stalls,
        stream_silent_players,
        stream_trending,
        stream_top_per_genre,
        stream_trending_live_catalog,
        stream_sessions,
        stream_resume_positions,
        stream_views,
        stream_views_lookup,
        replay_live_run,
        topic_log_cleanup,
        premiere_root_cause,
        gateway_fault_families,
    )
}
