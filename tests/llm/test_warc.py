"""Tests for writing and reading WARC archives. All pages and records are synthetic."""

import gzip
import hashlib
import random
import zlib

import pytest

from tests.compare import assert_matches_sql, bag
from tests.llm.samples import EDGE_CASE_TEXTS, create_df, generate_prose
from tillhouse.llm import queries, warc, warc_format
from tillhouse.llm.statements import ARCHIVED_PAGES_SQL
from tillhouse.sources.scratch import materialize

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_RECORD_HEADERS = {"content-type": "application/http; msgtype=response"}
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def segments(name, payload):
    fields = {
        "WARC-Record-ID": f"<urn:{name}>",
        "WARC-Date": "2025",
        "WARC-Target-URI": name,
    }
    return list(
        warc_format.response_records(fields, payload, segment_bytes=100, chunk_bytes=33)
    )


def test_round_trip_preserves_edge_case_payloads(any_size, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        "\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
        "\r\n" * 700,
    ]
    pages = [
        (page_id, f"http://a.example/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    pages += [
        pages[-3],
        (None, None, generate_prose(1, 400)),
        (99, "a b\r\nWARC-Type: x", generate_prose(1, 400)),
    ]
    pages_df = create_df(
        any_size, pages, PAGES_SCHEMA, clashing=["digest", "payload", "original", "id"]
    )
    write_options = {"segment_bytes": 900, "chunk_bytes": 70, "records_per_file": 40}
    warc.write_archives(pages_df, f"{tmp_path}/w", **write_options)

    records = warc.resolve_revisits(
        materialize(warc.read_archives(any_size, f"{tmp_path}/w"))
    )
    actual = records.collect()
    assert bag((r.page_id, r.payload, r.problem) for r in actual) == bag(
        (None if page_id is None else str(page_id), (text or "").encode(), None)
        for page_id, _, text in pages
    )
    assert max(row.n_segments for row in actual) > 100
    assert {"about:blank", "a%20b%0D%0AWARC-Type:%20x"} <= {
        row.target_uri for row in actual
    }
    assert [(r.page_id, r.original_page_id) for r in actual if r.refers_to] == [
        (None, "99")
    ]

    for path in tmp_path.glob("w/*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            assert (
                len(list(warc_format.parse_archive(decompressor.decompress(remaining))))
                == 1
                and decompressor.eof
            )
            remaining = decompressor.unused_data


def test_duplicate_payloads_of_at_least_1000_bytes_refer_to_max_page_id(
    spark, tmp_path
):
    texts = ["é" * 500] * 3 + ["x" * 999] * 2 + [None, ""]
    pages = [(page_id, None, text) for page_id, text in enumerate(texts)]
    create_df(spark, pages + pages[:3], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result = queries.warc_round_trip(spark, str(tmp_path))
    assert_matches_sql(result, str(tmp_path), ARCHIVED_PAGES_SQL)
    by_id = {row.page_id: row for row in result.collect()}
    assert [by_id[page_id].refers_to for page_id in range(7)] == [2, 2] + [None] * 5
    assert by_id[0][1:4] == (
        1000,
        hashlib.sha1(texts[0].encode()).hexdigest(),
        "revisit",
    )


def test_round_trip_on_sample_data(spark, sample_data):
    assert_matches_sql(
        queries.warc_round_trip(spark, sample_data), sample_data, ARCHIVED_PAGES_SQL
    )


def test_round_trip_on_empty_input(spark, tmp_path):
    create_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, str(tmp_path)).collect() == []


def test_reassembles_out_of_order_segments_and_reports_corruption(spark, tmp_path):
    payload = generate_prose(0).encode()
    names = "sound twice gap headless endless longer altered conflict".split()
    cases = {name: segments(name, payload) for name in names}
    cases["twice"].append(cases["twice"][2])
    del cases["gap"][2], cases["headless"][0], cases["endless"][-1]
    cases["longer"][-1] = cases["longer"][-1].replace(
        b"Total-Length: ", b"Total-Length: 1"
    )
    cases["altered"][1] = cases["altered"][1].replace(payload[40:50], b"?" * 10)
    cases["conflict"].append(cases["conflict"][1].replace(payload[40:50], b"?" * 10))
    records = [record for case_records in cases.values() for record in case_records]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + records[0][:-20])
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))

    actual = warc.read_archives(spark, str(tmp_path)).select(
        "target_uri", "problem", "payload"
    )
    assert bag(actual) == bag(
        [
            ("sound", None, payload),
            ("twice", None, payload),
            ("gap", "missing segment", None),
            ("headless", "missing segment", None),
            ("endless", "missing segment", None),
            ("longer", "wrong total length", None),
            ("altered", "wrong digest", None),
            ("conflict", "conflicting segments", None),
            (None, "archive cut off", None),
        ]
    )


def test_payload_excludes_chunk_extensions_and_trailers():
    body = b"A;name=x\r\n0123\r\n6789\r\n1 \r\n!\r\n0\r\nExpires: never\r\n\r\n"
    assert (
        warc_format.extract_payload(HTTP_RECORD_HEADERS, CHUNKED_RESPONSE_HEADER + body)
        == b"0123\r\n6789!"
    )
    assert (
        warc_format.extract_payload(
            HTTP_RECORD_HEADERS, b"HTTP/1.1 200 OK\r\n\r\n" + body
        )
        == body
    )
    assert (
        warc_format.extract_payload(
            {"content-type": "text/plain"}, CHUNKED_RESPONSE_HEADER
        )
        == CHUNKED_RESPONSE_HEADER
    )


@pytest.mark.parametrize(
    "body", [b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"-3\r\nabc", b"zz"]
)
def test_invalid_chunk_framing_raises(body):
    with pytest.raises(warc_format.CorruptRecordError, match="chunk"):
        warc_format.extract_payload(HTTP_RECORD_HEADERS, CHUNKED_RESPONSE_HEADER + body)


def test_round_trips_record_too_large_for_default_line_separator(spark, tmp_path):
    html_expr = "repeat('ab', 9000000 + id) AS html"
    page_df = spark.range(1).selectExpr("id AS page_id", "'u' AS url", html_expr)
    warc.write_archives(
        page_df, f"{tmp_path}/w", segment_bytes=2**30, chunk_bytes=2**20
    )
    actual = warc.read_archives(spark, f"{tmp_path}/w").selectExpr(
        "length(payload)", "n_segments"
    )
    assert bag(actual) == bag([(18_000_000, 1)])
