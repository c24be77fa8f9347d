"""Tests that storms and rejected records are attributed to their injected, synthetic faults."""

from itertools import product
from random import Random
from uuid import UUID

import pytest

from playhead.plans.ingestion.families import dead_letter_families
from playhead.plans.storms.root_cause import storm_root_cause
from tests.support import at, make_event, make_payload, record, collect_sorted_rows

DIMENSIONS = ("content_id", "region", "device", "bitrate_kbps")
INJECTED_CAUSES = {
    2: [{"region": "APAC"}],
    4: [{"content_id": "c1"}],
    6: [{"device": "TV"}],
    8: [{"bitrate_kbps": 6500}],
    10: [
        {"content_id": "c2", "region": "APAC"},
        {"content_id": "c3", "region": "APAC"},
    ],
}


@pytest.mark.parametrize("titles", [6, 240])
def test_finds_root_causes_with_uneven_baselines_and_concurrent_storms(
    spark, tables, titles
):
    content_ids = [f"c{n}" for n in range(titles)]
    rows = []
    for minute, *dimension_values in product(
        [0, *INJECTED_CAUSES],
        content_ids,
        ["APAC", "EU-FR"],
        ["TV", "MOBILE"],
        [900, 6500],
    ):
        player = dict(zip(DIMENSIONS, dimension_values, strict=True))
        is_affected = any(
            fault.items() <= player.items() for fault in INJECTED_CAUSES.get(minute, ())
        )
        buffering_count = (3 if player["device"] == "MOBILE" else 1) + 12 * is_affected
        rows += [make_event("HEARTBEAT", at(minute), **player) for _ in range(12)]
        rows += [
            make_event("BUFFERING", at(minute), **player)
            for _ in range(buffering_count)
        ]
    result_df = storm_root_cause(spark, tables(playback_events=rows))
    assert set(
        collect_sorted_rows(result_df, "storm_start", "cause", "cause_value")
    ) == {
        (at(2), "region", "APAC"),
        (at(4), "title", "c1"),
        (at(6), "device", "TV"),
        (at(8), "bitrate", "6500 kbps"),
        (at(10), "title", "c2"),
        (at(10), "title", "c3"),
    }


def test_groups_dead_letters_by_message_template(spark, tables):
    rng = Random(0)
    payloads = [f"upstream error, trace {rng.getrandbits(32):08x}" for _ in range(499)]
    payloads += ["upstream error, trace deadbeef"]
    payloads += [
        f"upstream timeout, trace {UUID(int=rng.getrandbits(128))}" for _ in range(400)
    ]
    payloads += [
        f"no segment for {device} at node={node} after {n}ms{suffix}"
        for device, node, n, suffix in product(
            ("TV", "WEB"), "xyz", range(50), ("", " (retrying)")
        )
    ]
    payloads += [make_payload(position_seconds=-n) for n in range(1, 8)]
    families_df = dead_letter_families(
        spark, tables(playback_records=list(map(record, payloads)))
    )
    assert collect_sorted_rows(families_df, "records", "family", "main_device") == [
        (7, "position_seconds is negative", "TV"),
        (400, "text: upstream timeout trace #", None),
        (500, "text: upstream error trace #", None),
        (600, "text: no segment for # at node # after # retrying", None),
    ]
