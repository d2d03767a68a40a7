"""Write pages to WARC archives, and read archives with support for segmented records."""

import contextlib
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import warc_format
from tillhouse.llm.frames import sanitize_text
from tillhouse.llm.ragged import chunk_texts
from tillhouse.llm.tasks import map_to_rows
from tillhouse.llm.warc_format import CorruptRecordError, parse_int_field
from tillhouse.operators.lookup import lookup
from tillhouse.sources.files import Files
from tillhouse.sources.scratch import materialize

PAGE_ID_FIELD = "Page-ID"

_RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, target_uri string, captured_at string, "
    "page_id string, refers_to string, n_segments long, payload binary, problem string"
)
_SEGMENT_SCHEMA = "origin string, number long, archive string, fields map<string,string>, block binary"
_SEGMENT_NUMBER = "warc-segment-number"
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 2**14,
    chunk_bytes: int = 2**12,
    records_per_file: int = 20_000,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to ``.warc.gz`` files in a new directory, using per-record gzip.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID becomes a response record and the rest become revisit records. Duplicate detection shuffles
    digests, not payloads. Responses use chunked transfer encoding and are split into continuation
    records if they exceed ``segment_bytes``.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. Null IDs sort lowest. Duplicate rows produce duplicate
    records. Empty input produces no records, and other columns are ignored.
    """
    if min(segment_bytes, chunk_bytes) < 1:
        raise ValueError("segments and chunks hold at least one byte")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        F.col(id_col).alias("id"),
        F.make_valid_utf8(F.coalesce(url_col, F.lit("about:blank"))).alias("url"),
        sanitize_text(html_col).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))

    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("id")
    )
    prepared_pages = lookup(
        hashed_pages, materialize(originals, "originals"), ["digest"], "left"
    ).select(
        F.url_encode(F.col("id").cast("string")).alias("id"),
        "url",
        "payload",
        _record_id("id").alias("record_id"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
    )

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for page in _rows(batches, "payload"):
            for record in _page_records(page, warc_date, segment_bytes, chunk_bytes):
                yield {"line": _encode_record_as_line(record)}

    _write_lines(
        map_to_rows(prepared_pages, serialize_pages, "line binary"),
        output_dir,
        records_per_file,
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into one row per logical record.

    The columns are ``archive``, ``record_id``, ``record_type``, ``target_uri``, ``captured_at``,
    ``page_id``, ``refers_to``, ``n_segments``, ``payload`` and ``problem``. The payload is the HTTP
    body without chunk framing, and is null for revisit records (see :func:`resolve_revisits`).

    Segments may be spread across files in any order. Only segments are shuffled: they are grouped
    by origin record ID, sorted by segment number, and validated against the total length declared
    by the last one. Each task holds one compressed archive or one record in memory at a time.

    A corrupt record has a null payload and the reason in ``problem``. A truncated archive yields
    its intact records plus one error row. Duplicate records produce duplicate rows.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(path).select("path", "content")
    unsegmented = map_to_rows(files, _parse_unsegmented_records, _RECORD_SCHEMA)
    segments = map_to_rows(files, _parse_segments, _SEGMENT_SCHEMA)
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return unsegmented.unionByName(
        map_to_rows(sorted_segments, _reassemble_records, _RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy ``inherited_cols`` from each revisit's original response, and add ``original_page_id``.

    A revisit with no matching response keeps its own values and is flagged in ``problem``.
    ``records`` is scanned several times, so it should be materialized.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    originals = (
        records.filter(~is_revisit & F.col("problem").isNull())
        .select(
            F.col("record_id").alias("refers_to"),
            F.struct("page_id", *inherited_cols).alias("_of"),
        )
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    has_original = F.col("_of").isNotNull()
    updates = {
        name: F.when(has_original, F.col("_of")[name]).otherwise(F.col(name))
        for name in inherited_cols
    }
    updates["original_page_id"] = F.col("_of.page_id")
    updates["problem"] = F.when(has_original, F.col("problem")).otherwise(
        "missing original"
    )
    resolved = lookup(
        revisits, materialize(originals, "originals"), ["refers_to"], "left"
    )
    resolved = resolved.withColumns(updates).drop("_of")
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _record_id(id_col: str) -> Column:
    """Derive a record ID from the page ID and digest, so a revisit can compute its original's."""
    id_hash = F.md5(F.concat_ws(":", F.hex("digest"), F.col(id_col).cast("string")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(id_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _rows(batches: Iterator[pa.RecordBatch], large_col: str) -> Iterator[dict]:
    for batch in batches:
        for chunk in chunk_texts(batch[large_col]):
            yield from batch[chunk].to_pylist()


def _page_records(
    page: dict, warc_date: str, segment_bytes: int, chunk_bytes: int
) -> Iterable[bytes]:
    fields = {
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_FIELD_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", page["url"]
        ),
        PAGE_ID_FIELD: page["id"],
    }
    if page["refers_to"]:
        return [warc_format.revisit_record(fields, page["payload"], page["refers_to"])]
    return warc_format.response_records(
        fields, page["payload"], segment_bytes, chunk_bytes
    )


def _encode_record_as_line(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the NUL line separator restores.

    That byte is the most significant byte of the uncompressed size. It can be nonzero for records
    of 16 MB or more, in which case an empty gzip member is appended first.
    """
    member = zlib.compress(record, 1, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _write_lines(lines: DataFrame, output_dir: str, records_per_file: int) -> None:
    """Write via Spark's writer, which supports any file system and discards failed task output."""
    writer = lines.select(F.col("line").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    files = Files(lines.sparkSession)
    for name in files.names_in(output_dir):
        if name.endswith(".txt"):
            fs, text_path = files.locate(f"{output_dir}/{name}")
            _, archive_path = files.locate(
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
            )
            if not fs.rename(text_path, archive_path):
                raise OSError(f"could not give {output_dir}/{name} its extension")


def _parse_unsegmented_records(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for file in _rows(files, "content"):
        try:
            for fields, block in warc_format.parse_archive(file["content"]):
                if _SEGMENT_NUMBER not in fields:
                    yield _record_row(file["path"], fields, block)
        except CorruptRecordError as error:
            yield _record_row(file["path"], {}, b"", 0, str(error))


def _parse_segments(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for file in _rows(files, "content"):
        # Archive corruption is already reported by _parse_unsegmented_records.
        with contextlib.suppress(CorruptRecordError):
            for fields, block in warc_format.parse_archive(file["content"]):
                if _SEGMENT_NUMBER in fields:
                    origin_id = fields.get("warc-segment-origin-id") or fields.get(
                        "warc-record-id"
                    )
                    segment_key = {
                        "origin": origin_id,
                        "number": parse_int_field(fields, _SEGMENT_NUMBER),
                    }
                    yield {
                        **segment_key,
                        "archive": file["path"],
                        "fields": fields,
                        "block": block,
                    }


def _reassemble_records(in_order: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for origin_id, segments in itertools.groupby(
        _rows(in_order, "block"), itemgetter("origin")
    ):
        yield from _reassemble_record(origin_id, segments)


def _reassemble_record(
    origin_id: str | None, segments: Iterator[dict]
) -> Iterator[dict]:
    """Reassemble a record from segments sorted by number, buffering only one copy of each."""
    blocks, problem, n_copies = [], None, 1
    for segment_number, segment_copies in itertools.groupby(
        segments, itemgetter("number")
    ):
        last_segment = next(segment_copies)
        if not blocks:
            first_segment = last_segment
        for duplicate in segment_copies:
            n_copies += segment_number == 1
            if duplicate["block"] != last_segment["block"]:
                problem = "conflicting segments"
        blocks.append(last_segment["block"])
        if segment_number != len(blocks):
            problem = "missing segment"

    total_length = parse_int_field(
        dict(last_segment["fields"]), "warc-segment-total-length"
    )
    if not problem and total_length != sum(map(len, blocks)):
        problem = "missing segment" if total_length is None else "wrong total length"
    fields = {**dict(first_segment["fields"]), "warc-record-id": origin_id}
    row = _record_row(
        first_segment["archive"], fields, b"".join(blocks), len(blocks), problem
    )
    return itertools.repeat(row, n_copies)


def _record_row(
    archive_path: str,
    fields: dict,
    block: bytes,
    n_segments: int = 1,
    problem: str | None = None,
) -> dict:
    payload = None
    page_id = fields.get(PAGE_ID_FIELD.lower())
    if not problem and fields.get("warc-type") != "revisit":
        try:
            payload = warc_format.extract_payload(fields, block)
        except CorruptRecordError as error:
            problem = str(error)
    return {
        "archive": archive_path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "page_id": page_id and unquote_plus(page_id),
        "refers_to": fields.get("warc-refers-to"),
        "n_segments": n_segments,
        "payload": payload,
        "problem": problem,
    }
