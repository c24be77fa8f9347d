"""Tests for exact deduplication."""

from playhead.llm.documents import prefilter_by_ids, select_texts
from playhead.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    filter_shared_length,
    filter_shared_prefix,
)
from playhead.llm.jobs import exact_duplicates
from tests.llm.support import assert_matches_sql_spec, documents
from tests.support import make_df, collect_sorted_rows

LONG_TEXT = "word " * 400_000
EDGE_CASE_DOCUMENTS = [
    (1, "Hello Wörld"),
    (2, "hELLO wörld"),
    (3, "hello wÖrld"),
    (4, None),
    (5, ""),
    (6, " "),
    (7, LONG_TEXT + "a"),
    (8, LONG_TEXT + "b"),
    (9, LONG_TEXT + "A"),
    (10, "twice"),
    (10, "twice"),
    (None, "twice"),
    (-1, "hello wörld"),
]


def test_job_matches_sql_spec_without_python_udfs(spark, sample_dir):
    result_df = exact_duplicates(spark, sample_dir)
    assert_matches_sql_spec(result_df, sample_dir, "exact_duplicates")
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_edge_case_rows(spark):
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, EDGE_CASE_DOCUMENTS))
    ) == [
        (-1, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 9, 2, False),
        (8, 8, 1, True),
        (9, 9, 2, True),
        (10, 10, 1, True),
    ]


def test_removes_duplicates_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "clash") for doc_id in (2, 3, 5, 6, 8, 9, 10)
    ]


def test_candidate_filters_drop_rows_with_unique_length_or_prefix(spark):
    rows = [(1, 5, 70), (2, 5, 70), (3, 5, 71), (4, 6, 70)]
    same_length_df = filter_shared_length(
        make_df(spark, "doc_id bigint, length int, prefix bigint", rows)
    )
    assert collect_sorted_rows(same_length_df, "doc_id") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(filter_shared_prefix(same_length_df), "doc_id") == [
        (1,),
        (2,),
    ]


def test_bitmap_prefilter_drops_unmatched_ids_and_has_no_false_negatives_when_saturated(
    spark,
):
    texts_df = select_texts(documents(spark, [(n, "text") for n in range(-500, 500)]))
    selected_df = texts_df.filter("doc_id % 10 = 0")
    assert collect_sorted_rows(
        prefilter_by_ids(texts_df, selected_df)
    ) == collect_sorted_rows(selected_df)
    assert set(
        collect_sorted_rows(prefilter_by_ids(texts_df, selected_df, words=1))
    ) > set(collect_sorted_rows(selected_df))


def test_empty_input(spark):
    assert collect_sorted_rows(find_exact_duplicates(documents(spark, []))) == []
