"""Analysis of player events that immediately follow a play, such as startup stalls."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playhead.functions.times import shift_timestamp
from playhead.operators.windows import TimeBlocks, player_block_window

# Buffering within this period after a play counts as a startup stall.
STARTUP_PERIOD = timedelta(seconds=30)
STARTUP_BLOCKS = TimeBlocks(reach=STARTUP_PERIOD)


def lookahead_window(time_col: str) -> WindowSpec:
    """Return a window over the rows of a play's player and block at or after its `time_col`."""
    latest_first = player_block_window().orderBy(
        F.desc(time_col), F.col("event_type") == "PLAY"
    )
    return latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def find_startup_stalls(block_events: DataFrame) -> DataFrame:
    """Return the plays that stalled at startup, with their `stalls` count and first stall time.

    Expects play and buffering events assigned to `STARTUP_BLOCKS`. To avoid joining them, `stalls`
    is the buffering count from the play onward minus the count from the end of its startup onward.
    """
    is_play = F.col("event_type") == "PLAY"
    startup_bounds = F.array("event_ts", shift_timestamp("event_ts", STARTUP_PERIOD))
    buffering_time = F.when(~is_play, F.col("time"))
    lookahead = lookahead_window("time")
    running_counts = (
        block_events.filter(F.col("at_home") | ~is_play)
        .withColumn(
            "time",
            F.explode(F.when(is_play, startup_bounds).otherwise(F.array("event_ts"))),
        )
        .withColumn("to_come", F.count(buffering_time).over(lookahead))
        .withColumn("next_ts", F.min(buffering_time).over(lookahead))
    )
    return (
        running_counts.filter(is_play & (F.col("to_come") > 0))
        .groupBy("event_id", "user_id", "content_id", "event_ts")
        .agg(
            F.sum(F.expr("if(time = event_ts, to_come, -to_come)")).alias("stalls"),
            F.min("next_ts").alias("first_stall_ts"),
        )
        .filter("stalls > 0")
    )
