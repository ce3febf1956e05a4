"""Web archives round-trip, follow the WARC format, and read only the selected byte ranges."""

import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from fwdlake.errors import ConsistencyError, InvalidInputError
from fwdlake.llm import queries, statements
from fwdlake.llm.warc import WebArchive, coalesce_ranges
from fwdlake.llm.warc_records import Record, serialize_record, parse_record
from tests.builders import rows_of
from tests.llm.corpora import create_df, run_sql, with_conflicting_columns
from tests.support import assert_same_rows

SMALL, LARGE = "é" * 499 + "x", "é" * 500
# One page and one URL intentionally contain text that looks like WARC syntax.
PAGES = [
    *(
        (page_id, f"https://example.com/{page_id}", LARGE)
        for page_id in (*range(100, 160), 159, None)
    ),
    (1, "https://example.com/a b\r\nWARC-Type: revisit", SMALL),
    (2, None, SMALL),
    (3, "", None),
    (4, "https://example.com/é", ""),
    (-5, "x", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (0, "x", "long " * 2_000_000),
]


@pytest.fixture
def archive(spark, tmp_path):
    return WebArchive(spark, tmp_path / "web [1] 50%")


def pages(spark, rows=PAGES):
    return with_conflicting_columns(create_df(spark, "pages", rows))


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.archived_pages(spark, corpus).toArrow(),
        run_sql(statements.ARCHIVED_PAGES_SQL, corpus),
    )


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, archive, either_size
):
    archive.write(pages(spark), file_bytes=2000)
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 159
        record_fields = (
            ("revisit", 159, None) if is_revisit else ("response", None, payload)
        )
        expected[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields
        ] += 1
    assert Counter(rows_of(archive.read().drop("target_uri"))) == expected
    assert Counter(rows_of(archive.index(), "page_id", "url")) == Counter(
        page[:2] for page in PAGES
    )
    revisit_df = archive.index().filter("page_id = 100")
    assert set(
        rows_of(archive.read(archive.responses_of(revisit_df)), "page_id", "payload")
    ) == {(159, LARGE.encode())}


def test_writes_standard_warc_and_reads_only_selected_ranges(spark, archive, tmp_path):
    archive.write(
        pages(spark, PAGES[:3] + PAGES[62:64]).coalesce(1),
        captured=datetime(2025, 3, 10, tzinfo=UTC),
    )
    (warc_path,) = tmp_path.rglob("*.warc.gz")
    remaining = gzip.decompress(warc_path.read_bytes())
    headers = []
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        headers.append(
            dict(re.findall(r"\r\n([\w-]+): (.*?)(?=\r|$)", header.decode()))
        )
        length = int(headers[-1]["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        remaining = remaining[length + 4 :]
    assert [header["WARC-Type"] for header in headers] == ["revisit"] * 2 + [
        "response"
    ] * 3
    assert headers[0]["WARC-Refers-To"] == headers[2]["WARC-Record-ID"]
    assert headers[0]["WARC-Date"] == "2025-03-10T00:00:00Z"

    # Intentionally corrupt the first record.
    warc_path.write_bytes(bytes(50) + warc_path.read_bytes()[50:])
    intact_index_df = archive.index().filter(F.col("offset") > 0)
    assert sorted(rows_of(archive.read(intact_index_df), "page_id")) == [
        (1,),
        (2,),
        (101,),
        (102,),
    ]
    with pytest.raises(Exception, match="unreadable"):
        archive.read().collect()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [
        (0, 10),
        (10, 20),
        (25, 30),
        (36, 40),
        (40, 9_000_000),
        (9_000_000, 9_000_001),
    ]
    assert list(coalesce_ranges(ranges, gap_bytes=5)) == [
        ranges[:3],
        ranges[3:4],
        ranges[4:5],
        ranges[5:],
    ]


def test_payload_digest_mismatch_raises():
    record = Record(
        1, 2, hashlib.sha1(b"ab").hexdigest(), "response", None, "about:blank", b"ba"
    )
    with pytest.raises(ConsistencyError, match="contradicts"):
        parse_record(serialize_record(record, "2025-03-10T00:00:00Z", 1))


def test_empty_input_creates_empty_archive_that_cannot_be_overwritten(spark, archive):
    archive.write(pages(spark, []))
    assert rows_of(archive.read()) == []
    with pytest.raises(InvalidInputError):
        archive.write(pages(spark))


def test_failed_write_leaves_no_partial_output(spark, archive, tmp_path):
    failing_exprs = (
        "id AS page_id",
        "if(id < 90, 'x', raise_error('broken')) AS url",
        "'' AS html",
    )
    with pytest.raises(Exception, match="broken"):
        archive.write(spark.range(0, 99, 1, 1).selectExpr(*failing_exprs))
    assert list(tmp_path.iterdir()) == []
