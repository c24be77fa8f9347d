"""Tests for filtering and replicating documents."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from playhead.llm.documents import replicate_documents, keep_documents
from playhead.operators.joins import BROADCAST_BYTES, lookup
from playhead.runtime import spill
from tests.llm.support import documents
from tests.support import make_df, collect_sorted_rows

PLAN_SCHEMA = "doc_id bigint, copies bigint"


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_replication_matches_plan_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    patched_lookup = partial(lookup, broadcast_bytes=broadcast_bytes)
    monkeypatch.setattr("playhead.llm.documents.lookup", patched_lookup)
    rows = [
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "d"),
        *[(5, "e"), (6, ""), (7, "g")] * 2,
        (None, ""),
    ]
    extra_columns = {
        "repeated": F.lit("clash"),
        "tags": F.create_map(F.lit("k"), F.lit("v")),
    }
    docs_df = documents(spark, rows).withColumns(extra_columns)
    plan_df = make_df(
        spark,
        PLAN_SCHEMA,
        [(1, 1), (1, 1), (2, 3), (3, 0), (5, 1), (6, 2), (8, 2), (None, 1)],
    )
    replicated_df = replicate_documents(docs_df, plan_df)
    assert replicated_df.dtypes == docs_df.dtypes
    expected = [(1, "a"), *[(2, None)] * 3, (5, "e"), *[(6, "")] * 2]
    assert collect_sorted_rows(replicated_df, "doc_id", "text") == expected


def test_dropping_few_documents_does_not_shuffle_text(spark):
    docs_df = spill(documents(spark, [(n, f"text {n}") for n in range(100)]))
    filtered_df = keep_documents(docs_df, docs_df.filter("doc_id >= 3"))
    assert len(filtered_df.collect()) == 97
    final_plan = (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert "hashpartitioning" not in final_plan and final_plan.count("FileScan") == 1
