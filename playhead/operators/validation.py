"""Validation of raw player records into valid events and rejected records with a reason."""

from collections.abc import Mapping
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playhead.domain import (
    ALLOWED_VALUES,
    ARRIVAL_ORDER,
    EVENT_COLUMNS,
    EVENT_FIELDS,
    REJECT_LABELS,
    REQUIRED_FIELDS,
)
from playhead.functions.predicates import all_present, at_least, one_of, quoted
from playhead.functions.times import parse_iso_timestamp
from playhead.operators.decoding import decode_payloads

# SQL conditions that detect faults in a readable record. One record may have several faults.
FAULT_CONDITIONS = {
    "missing_field": f"NOT {all_present(REQUIRED_FIELDS)}",
    "bad_position": f"NOT {at_least('position_seconds', 0)}",
    "bad_timestamp": "timestamp IS NOT NULL AND event_ts IS NULL",
    "bad_enum": " OR ".join(
        f"NOT {one_of(*allowed)}" for allowed in ALLOWED_VALUES.items()
    ),
}

# Reject reasons in order of precedence, each with the SQL condition under which it applies.
REJECT_RULES = {
    "unreadable": "NOT readable",
    "missing_field": FAULT_CONDITIONS["missing_field"],
    "out_of_range": f"({FAULT_CONDITIONS['bad_position']}) OR ({FAULT_CONDITIONS['bad_timestamp']})",
    "unknown_enum": FAULT_CONDITIONS["bad_enum"],
}


def decode_events(records: DataFrame) -> DataFrame:
    """Add the decoded payload fields, a `readable` flag and the parsed timestamp `event_ts`."""
    decoded = decode_payloads(records, EVENT_FIELDS)
    return decoded.withColumn("event_ts", parse_iso_timestamp(F.col("timestamp")))


def with_reject_reason(
    decoded: DataFrame, rules: Mapping[str, str] = REJECT_RULES
) -> DataFrame:
    """Add `reason`: the name of the first matching rule, or null for a valid event."""
    cases = " ".join(
        f"WHEN {condition} THEN {quoted(reason)}" for reason, condition in rules.items()
    )
    # As in decoding, the explode blocks predicate pushdown, which would re-evaluate the expression.
    return decoded.withColumn(
        "reason", F.explode_outer(F.array(F.expr(f"CASE {cases} END")))
    )


def classify_records(
    records: DataFrame, rules: Mapping[str, str] = REJECT_RULES
) -> DataFrame:
    """Decode raw records and add their reject reason. Extend `REJECT_RULES` to add checks."""
    return with_reject_reason(decode_events(records), rules)


def route_records(
    records: DataFrame, *extra_cols: str, rules: Mapping[str, str] = REJECT_RULES
) -> DataFrame:
    """Classify records, keeping the raw payload only for rejected ones to reduce storage."""
    return classify_records(records, rules).selectExpr(
        *ARRIVAL_ORDER,
        "record_key",
        "reason",
        *EVENT_COLUMNS,
        "if(reason IS NULL, NULL, record_value) AS record_value",
        *extra_cols,
    )


def select_valid_events(classified: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the valid events from classified records, including any `extra_cols`."""
    return classified.filter("reason IS NULL").selectExpr(
        "seq", "record_ts", *EVENT_COLUMNS, *extra_cols
    )


def dead_letters(classified: DataFrame) -> DataFrame:
    """Return the rejected records with their key, reason, label and raw payload."""
    labels = F.create_map(*map(F.lit, chain.from_iterable(REJECT_LABELS.items())))
    return classified.filter("reason IS NOT NULL").select(
        "seq",
        "record_ts",
        F.col("record_key").alias("key"),
        "reason",
        F.coalesce(F.try_element_at(labels, "reason"), "reason").alias("label"),
        F.col("record_value").alias("raw"),
    )


def parse_valid_events(records: DataFrame, *event_types: str) -> DataFrame:
    """Parse a raw log into valid events, optionally filtered to `event_types`."""
    if not event_types:
        return select_valid_events(classify_records(records))
    # A matching payload must contain either the literal type name or a Unicode escape, so a
    # substring prefilter avoids parsing most other records.
    prefilters = map(F.col("record_value").contains, (*event_types, r"\u"))
    events = select_valid_events(
        classify_records(records.filter(reduce(or_, prefilters)))
    )
    return events.filter(F.col("event_type").isin(*event_types))
