"""Test WARC deduplication: SQL parity, lossless round trips and on-disk contents. All pages are synthetic."""

from __future__ import annotations

import gzip
import io

import pytest

from tests.llm.corpus import generate_text, read_table, write_tables
from tests.support import assert_results_equal, rows, run_sql
from wicketworks.llm import queries, sql, warc
from wicketworks.llm.warc_format import REVISIT_PROFILE, parse

# A payload that looks like the end of one record and the start of another.
BODY_WITH_WARC_HEADER = "é" * 60 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
BODIES = [
    BODY_WITH_WARC_HEADER,
    BODY_WITH_WARC_HEADER,
    "x" * 99,
    "x" * 99,
    "é" * 50,
    "é" * 50,
    None,
    "",
    generate_text(1, 200_000),
]
EDGE_CASE_PAGES = [
    *((2000 - i, f"https://example.org/{i}", body) for i, body in enumerate(BODIES)),
    *[(2100, "https://example.org/é a\r\nWARC-Type: revisit", generate_text(2, 50))]
    * 3,
    *((3000 + i, None, generate_text(3, 50)) for i in range(300)),
    (None, "", BODY_WITH_WARC_HEADER),
]


@pytest.mark.parametrize("large", [False, True])
def test_query_matches_sql(request, spark, sample, tmp_path, large):
    if large:
        request.getfixturevalue("nothing_is_small")
    data_dir = write_tables(
        tmp_path, pages=read_table(sample, "pages") + EDGE_CASE_PAGES
    )
    assert_results_equal(
        queries.deduplicated_archives(spark, data_dir),
        run_sql(sql.DEDUPLICATED_ARCHIVES, tmp_path),
    )


def test_payloads_are_deduplicated_and_revisits_reference_original(spark, tmp_path):
    archive_dir = tmp_path / "new 100%"
    payload = BODY_WITH_WARC_HEADER.encode()
    captures = [
        (
            page_id,
            f"https://example.org/{page_id}",
            f"2020-01-0{page_id}T00:00:00Z",
            payload,
        )
        for page_id in (3, 1, 2)
    ]
    records_df = warc.deduplicate(
        spark.createDataFrame(
            captures, "page_id long, url string, date string, payload binary"
        )
    )
    assert warc.write_archives(records_df, str(archive_dir)) == 3

    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.iterdir()
    )
    assert (
        archive_bytes.count(payload) == 1
        and archive_bytes.count(REVISIT_PROFILE.encode()) == 2
    )
    original, *revisits = sorted(
        warc.read_archives(spark, str(archive_dir)).collect(),
        key=lambda record: record.page_id,
    )
    assert (
        original.page_id,
        original.url,
        original.date,
        original.payload,
    ) == captures[1]
    assert {
        (r.original_record_id, r.original_url, r.original_date) for r in revisits
    } == {(original[1], *captures[1][1:3])}
    assert len({record.record_id for record in (original, *revisits)}) == 3

    unresolved_df = warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir)).filter("page_id = 2")
    )
    assert rows(unresolved_df, "record_type", "payload_bytes", "refers_to") == [
        ("revisit", None, None)
    ]


def test_parse_skips_warcinfo_and_rejects_truncated_records():
    warcinfo_record = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    )
    assert list(parse(io.BytesIO(warcinfo_record * 2))) == []
    with pytest.raises(ValueError, match="cut off"):
        list(parse(io.BytesIO(warcinfo_record[:-6])))


def test_empty_input(spark, tmp_path):
    assert (
        rows(queries.deduplicated_archives(spark, write_tables(tmp_path, pages=[])))
        == []
    )
