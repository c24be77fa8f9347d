"""Tests for WARC writing and fixity audits, using synthetic pages and deliberate corruption."""

import gzip
import hashlib
import random
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from playhead.llm.warc import files, fixity
from playhead.llm.warc.files import hash_records, write_warc
from playhead.llm.warc.fixity import MerkleTree, audit_replica, locate_faults
from tests.llm.support import with_clashing_columns
from tests.support import make_df, collect_sorted_rows

CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def make_pages_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def make_warc_record(record_id: int, payload_size: int = 300) -> bytes:
    header = f"WARC/1.0\r\nWARC-Target-URI: u{record_id}\r\nContent-Length: {payload_size}\r\n\r\n"
    return (
        header.encode() + random.Random(record_id).randbytes(payload_size) + b"\r\n\r\n"
    )


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def archive(archive_dir, records_by_file: dict[str, list[bytes]]) -> str:
    for name, records in records_by_file.items():
        (archive_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / name).write_bytes(b"".join(records))
    return str(archive_dir)


def test_writes_valid_records_for_edge_case_pages(spark, tmp_path):
    long_html = "é" * 3_000_000
    rows = [
        (1, "http://a/b c\r\nX: y", long_html),
        (None, None, None),
        *[(2, "http://b/", "")] * 2,
    ]
    archive_dir = tmp_path / "an archive"
    manifest_df = write_warc(
        make_pages_df(spark, rows).coalesce(1), str(archive_dir), CAPTURED_AT
    )
    ((name, record_count, file_size),) = collect_sorted_rows(manifest_df)
    content = (archive_dir / name).read_bytes()
    assert (record_count, file_size) == (4, len(content))
    assert (
        f"Content-Length: 6000000\r\n\r\n{long_html}\r\n\r\n".encode()
        in gzip.decompress(content)
    )
    assert [
        url
        for _, url in collect_sorted_rows(
            hash_records(spark, str(archive_dir)), "offset", "url"
        )
    ] == [
        "http://a/b%20c%0D%0AX:%20y",
        "about:blank",
        "http://b/",
        "http://b/",
    ]
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, rows), str(archive_dir), CAPTURED_AT)


def test_record_hashes_are_independent_of_range_and_window_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "WINDOW_BYTES", 700)
    uncompressed = [
        b"junk before the first record",
        *(make_warc_record(n, 37 * n * n) for n in range(12)),
    ]
    records_by_file = {
        "a.warc": uncompressed,
        "sub/b.warc.gz": [gzip.compress(record) for record in uncompressed[1:]],
    }
    archive_dir = archive(
        tmp_path, records_by_file | {"notes.txt": uncompressed, "empty.warc": []}
    )
    expected = [
        (name, end - len(record), len(record), hashlib.sha256(record).hexdigest())
        for name, records in records_by_file.items()
        for record, end in zip(records, accumulate(map(len, records)), strict=True)
    ]
    for range_bytes in (len(uncompressed[0]) * 50, 1 << 20):
        hashes_df = hash_records(spark, archive_dir, range_bytes)
        assert (
            collect_sorted_rows(hashes_df, "file", "offset", "length", "digest")
            == expected
        )


def test_audit_locates_all_fault_types(spark, tmp_path):
    raw = [make_warc_record(n) for n in range(10)]
    gzipped = [gzip.compress(make_warc_record(n, 3000), mtime=0) for n in range(3)]
    trusted = {
        "same.warc": raw,
        "rot.warc.gz": gzipped,
        "cut.warc": raw[:3],
        "gap.warc": raw[:3],
    }
    trusted |= {"gone.warc": raw[:1], "head.warc": raw[:3]}
    replica = {
        "same.warc": raw,
        "rot.warc.gz": [gzipped[0], flip_bit(gzipped[1], 2000), gzipped[2]],
        "cut.warc": [raw[0], raw[1][:200]],
        "gap.warc": [raw[0], raw[2]],
        "head.warc": [raw[0], flip_bit(raw[1], 0), raw[2]],
        "new.warc": raw[9:],
    }
    archive_dirs = archive(tmp_path / "trusted", trusted), archive(
        tmp_path / "replica", replica
    )
    faults_df = audit_replica(spark, *archive_dirs)
    record_size = len(raw[0])
    assert collect_sorted_rows(
        faults_df, "file", "offset", "url", "fault", "moved_to"
    ) == [
        ("cut.warc", record_size, "u1", "altered", None),
        ("cut.warc", 2 * record_size, "u2", "missing", None),
        ("gap.warc", record_size, "u1", "missing", None),
        ("gap.warc", 2 * record_size, "u2", "moved", record_size),
        ("gone.warc", 0, "u0", "missing", None),
        ("head.warc", 0, "u0", "altered", None),
        ("head.warc", record_size, "u1", "missing", None),
        ("new.warc", 0, "u9", "unexpected", None),
        ("rot.warc.gz", len(gzipped[0]), "u1", "altered", None),
    ]


def test_audit_short_circuits_on_equal_roots_and_traverses_only_differing_branch(
    spark, monkeypatch
):
    node_counts = []
    original_differing = fixity._differing

    def differing_spy(left_df, right_df, depth):
        node_counts.append(left_df.count())
        return original_differing(left_df, right_df, depth)

    def build_tree(digest_expr: str, num_partitions: int) -> MerkleTree:
        records_df = spark.range(50_000, numPartitions=num_partitions).selectExpr(
            "string(id % 10) AS file",
            "id div 10 * 20000 AS offset",
            "20000L AS length",
            f"{digest_expr} AS digest",
            "string(id) AS url",
        )
        return MerkleTree.build(records_df)

    monkeypatch.setattr(fixity, "_differing", differing_spy)
    trusted_tree = build_tree("string(id)", 1)
    assert locate_faults(
        MerkleTree(spark, trusted_tree.folder), build_tree("string(id)", 7)
    ).isEmpty()
    assert not node_counts
    corrupted_tree = build_tree("if(id = 31415, 'rot', string(id))", 3)
    assert collect_sorted_rows(
        locate_faults(trusted_tree, corrupted_tree), "url", "fault"
    ) == [("31415", "altered")]
    assert sum(node_counts) < 300


def test_empty_input_produces_archive_that_passes_audit(spark, target):
    assert write_warc(make_pages_df(spark, []), target, CAPTURED_AT).isEmpty()
    assert audit_replica(spark, target, target).isEmpty()
