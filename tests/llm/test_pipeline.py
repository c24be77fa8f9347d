"""End-to-end tests for the corpus pipeline. All abusive texts are synthetic."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import documents
from tests.support import collect_sorted_rows

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def make_text(suffix: str, num_words: int = 50) -> str:
    return " ".join(f"{n}{suffix}" for n in range(num_words))


def write_corpus(
    spark, data_dir, rows: list[tuple], toxicity_labels: dict[int, int]
) -> str:
    pq.write_table(documents(spark, rows).toArrow(), data_dir / "documents.parquet")
    labels = pa.table(
        [list(toxicity_labels), list(toxicity_labels.values())], schema=LABELS_SCHEMA
    )
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


@pytest.mark.filterwarnings("error:no examples")
def test_each_stage_consumes_previous_stage_output(spark, tmp_path, target):
    rows = [
        (9, "You stupid idiot. I will hurt you.", "a"),
        (2, make_text("x"), "a"),
        (3, make_text("x").upper(), "a"),
        (4, make_text("x", 48), "a"),
        (5, make_text("y"), "a"),
        (5, make_text("y"), "a"),
        (6, make_text("z", 49) + " " + "long" * 250_000, None),
        (7, None, "a"),
        (8, "", None),
        (None, make_text("q"), "a"),
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows, {9: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: None, 7: 0}
    )
    tokens_df = corpus_pipeline.run(spark, data_dir, target)

    *stage_dfs, _ = (
        spark.read.parquet(f"{target}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_dfs)
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [n for (n,) in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    )
    assert non_toxic_ids == [None, 2, 3, 4, 5, 5, 6, 7, 8]
    assert exact_dedup_ids == [3, 4, 5, 6, 8]
    assert near_dedup_ids == [3, 5, 6, 8]
    assert mixed_ids in ([3, 6, 6], [5, 6, 6])
    texts = {doc_id: text for doc_id, text, _ in rows}
    digests = [(n, hashlib.sha256(texts[n].encode()).hexdigest()) for n in mixed_ids]
    assert collect_sorted_rows(tokens_df, "doc_id", "decoded_sha256") == digests


def test_empty_corpus(spark, tmp_path):
    with pytest.warns(UserWarning, match="untrained"):
        assert corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, [], {})
        ).isEmpty()
