"""Streaming player health monitoring: startup stalls and heartbeat timeouts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playhead.domain import ARRIVAL_ORDER, HEARTBEAT_INTERVAL, MAX_LATENESS, PLAYER_KEYS
from playhead.functions.times import MINUTE, arrived_within, floor_to, shift_timestamp
from playhead.operators.dedup import (
    deduplicate_events,
    last_per_key,
    deduplicate_per_type,
)
from playhead.operators.players import STARTUP_BLOCKS, find_startup_stalls
from playhead.runtime import cached, collect_timestamp_literal
from playhead.sinks.tables import KeyedTable, Table
from playhead.sources.tables import read_table
from playhead.streaming.feed import DEFAULT_NUM_DELIVERIES, replay_log
from playhead.streaming.job import StreamJob, checkpoint_path
from playhead.streaming.recent import RecentRows
from playhead.streaming.state import PARTITION_LAG

HEARTBEAT_TIMEOUT = 3 * HEARTBEAT_INTERVAL

# Events delayed by more than this are too stale to show that a player is still active.
LIVENESS_EVENT_DELAY = 2 * MINUTE


def startup_stalls_job(events: DataFrame, target: str) -> StreamJob:
    """Build a job that upserts plays that stalled within 30 seconds into `startup_stalls`.

    A play and its buffering events may arrive in any order, up to three hours late, so recent
    events are stored in a table and each batch recomputes the short time blocks it affects.
    """
    deduplicated_df = deduplicate_per_type(
        events, *PLAYER_KEYS, "event_ts", types=("PLAY", "BUFFERING")
    )
    on_time_df = deduplicated_df.filter(arrived_within(MAX_LATENESS)).drop("seq")
    retention = MAX_LATENESS + PARTITION_LAG
    recent_events = RecentRows(
        on_time_df, f"{target}/recent_startups", "event_ts", retention
    )
    stalls_table = KeyedTable(
        events.sparkSession, f"{target}/startup_stalls", ["event_id"]
    )
    join_keys = [*PLAYER_KEYS, "block"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_df = STARTUP_BLOCKS.assign(batch_df)
            previous_df = STARTUP_BLOCKS.assign(
                recent_events.since(
                    collect_timestamp_literal(new_df, F.min("block")), batch_id
                )
            )
            affected_df = previous_df.join(
                new_df.select(*join_keys).distinct(), join_keys, "left_semi"
            )
            stalls_table.upsert(
                find_startup_stalls(affected_df.unionByName(new_df)), batch_id
            )
            recent_events.add(batch_df, batch_id)

    return StreamJob(
        on_time_df,
        process_batch,
        checkpoint_path(target, "startup_stalls"),
        stalls_table.read,
    )


def stream_startup_stalls(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the event history and return all plays that stalled at startup."""
    events = read_table(spark, data_dir, "playback_events")
    return replay_log(startup_stalls_job, events, target, deliveries)


def silent_players_job(
    events: DataFrame, target: str, lag: timedelta = timedelta(0)
) -> StreamJob:
    """Build a job that detects active players that miss three heartbeats.

    The player's last event is appended to `silences` as soon as other arrivals pass its deadline,
    or `lag` later if one input partition can fall behind the others. Only active players that have
    not yet timed out are retained between batches.
    """
    state_table = Table(events.sparkSession, f"{target}/running_players")
    silences_table = Table(events.sparkSession, f"{target}/silences")
    deadline = shift_timestamp("record_ts", HEARTBEAT_TIMEOUT)
    next_arrival = F.lead("first_ts").over(
        Window.partitionBy(*PLAYER_KEYS).orderBy(*ARRIVAL_ORDER)
    )
    no_event_by_deadline = F.isnull("next_ts") | (F.col("next_ts") > deadline)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Gaps within a bucket cannot exceed the timeout, so only its first and last arrival matter.
        bucketed_df = batch_df.withColumn(
            "bucket", floor_to("record_ts", HEARTBEAT_TIMEOUT)
        )
        latest_df = last_per_key(
            bucketed_df,
            [*PLAYER_KEYS, "bucket"],
            ARRIVAL_ORDER,
            first_ts=F.min("record_ts"),
        )
        if batch_id > 0:
            latest_df = state_table.read(before=batch_id).unionByName(latest_df)
        candidates_df = latest_df.withColumn("next_ts", next_arrival).filter(
            no_event_by_deadline
        )
        with cached(candidates_df):
            watermark = collect_timestamp_literal(
                candidates_df, shift_timestamp(F.max("record_ts"), -lag)
            )
            is_timed_out = deadline < F.coalesce("next_ts", watermark)
            active_df = candidates_df.filter(
                "event_type IN ('PLAY', 'HEARTBEAT', 'BUFFERING')"
            )
            state_table.replace(
                active_df.filter(~is_timed_out).drop("next_ts"), batch_id
            )
            columns = ("event_id", *PLAYER_KEYS, "position_seconds", "record_ts")
            silences_table.append(
                active_df.filter(is_timed_out).select(*columns), batch_id
            )

    deduplicated_df = deduplicate_events(
        events, *PLAYER_KEYS, "event_type", "position_seconds", "event_ts"
    )
    liveness_df = deduplicated_df.filter(arrived_within(LIVENESS_EVENT_DELAY)).drop(
        "event_ts"
    )
    return StreamJob(
        liveness_df,
        process_batch,
        checkpoint_path(target, "silences"),
        silences_table.read,
    )


def stream_silent_players(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the event history and return all reported heartbeat timeouts."""
    events = read_table(spark, data_dir, "playback_events")
    return replay_log(silent_players_job, events, target, deliveries)
