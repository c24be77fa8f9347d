"""Builders for small corpus tables, and reference implementations of the operators."""

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.sql_specs import build_sql_spec
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = """
    size count digest length kind spans score found copies kept keep_id document origin toxic word
    bits token_ids node root part speaker conversation paths file _salt
""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text[, source])` tuples, with extra clashing columns."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows]
    return with_clashing_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CLASHING_COLUMNS})


def read_input_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql_spec(
    result_df: DataFrame, data_dir: str, spec_name: str
) -> None:
    """Assert that a result has the same columns and rows as the named SQL spec run in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(build_sql_spec(spec_name)))
    assert result_df.columns == expected.column_names
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
