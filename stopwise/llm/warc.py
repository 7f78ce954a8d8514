"""Write pages to WARC archives and read archives back, reassembling segmented records."""

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import UUID, uuid3

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    length,
    lit,
    md5,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stopwise.llm.texts import as_text
from stopwise.llm.warc_format import (
    HTTP_RESPONSE_HEADER,
    WarcFormatError,
    encode_chunked,
    extract_http_payload,
    number,
    encode_record,
    records,
)
from stopwise.operators.joins import join_splittable
from stopwise.sources.files import Location
from stopwise.sources.scratch import materialize

# WARC 1.1 revisit profile for a payload that is stored in another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Output columns read directly from WARC header fields.
_HEADER_NAMES = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_HEADER_TYPES = {**dict.fromkeys(_HEADER_NAMES, pa.string()), "page_id": pa.int64()}
_RECORD_SCHEMA = pa.schema(
    {**_HEADER_TYPES, "payload": pa.binary(), "problem": pa.string()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "total": pa.int64(),
        "head": pa.struct(_HEADER_TYPES),
        "block": pa.binary(),
    }
)
_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})
_BATCH_BYTES = 4 << 20

_FILE_PREFIX = "warc"
_FINISHED = "_SUCCESS"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4096,
    min_revisit_bytes: int = 100,
    records_per_file: int = 8192,
    page_id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record per row to gzipped WARC files in `output_dir`, which must not exist yet.

    Each page is stored as an HTTP response with chunked transfer encoding. Blocks longer than
    `segment_bytes` are split into continuation records, which may span files, so file size is bounded by
    roughly `records_per_file * segment_bytes`. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the smallest ID (nulls last) is stored in full and the others become revisit records.

    Spark commits the files, so task retries leave no duplicates. The files keep their Spark-assigned names,
    `warc-<task>.txt`, because renaming them on an object store would copy the archive file by file.

    A null payload is written as empty, a null URL as `about:blank`, and characters not allowed in a URI are
    percent-encoded. Rows tied for the smallest ID are all stored in full, duplicate rows produce duplicate
    records, and empty input produces an empty archive.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    body = coalesce(pages[payload_col].cast("binary"), lit(b""))
    captures = pages.select(
        pages[page_id_col].cast("bigint").alias("page_id"),
        as_text(coalesce(pages[url_col], lit("about:blank"))).alias("url"),
        body.alias("payload"),
        sha2(body, 256).alias("digest"),
    ).withColumn("name", md5(to_json(struct("page_id", "url", "digest", lit(date)))))
    first_capture = F.min(struct(isnull("page_id"), "page_id", "name"))
    originals = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_capture.alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    original_name = when(
        ~col("page_id").eqNullSafe(col("first.page_id")), col("first.name")
    )
    records_df = captures.join(materialize(originals, "originals"), "digest", "left")
    records_df = records_df.select(*captures.columns, original_name.alias("original"))

    encode = partial(
        _encode_page_records,
        date=date,
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )
    # The text writer emits bytes unchanged but appends a line separator to each row. A gzip member ends with
    # the high byte of its uncompressed size, which is 0 below 16 MiB, so a NUL separator supplies that byte.
    members = _flat_map_rows(records_df, encode, _MEMBER_SCHEMA).select(
        col("member").cast("string")
    )
    writer = members.write.option("mapreduce.output.basename", _FILE_PREFIX)
    writer.options(
        lineSep="\0", compression="none", maxRecordsPerFile=records_per_file
    ).text(output_dir)
    (Location(pages.sparkSession, output_dir) / _FINISHED).write_text("")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `.warc`, `.warc.gz` and `write_archives` files in `input_dir` into one row per logical record.

    Columns: record_id, record_type, url, date, content_type, refers_to, stated_digest, page_id, payload
    and problem. The payload is the dechunked body for HTTP messages, null for revisits, and the whole block
    otherwise. Segments may appear in any file and in any order. Only segments are shuffled: they are grouped
    by origin, sorted by segment number, and validated against the total length.

    A record that can't be decoded or reassembled has a null payload and an error message in `problem`. A
    truncated or corrupt file adds one such row. Duplicate records are preserved. Each file must fit in a
    single task's memory. Incomplete `write_archives` output raises `FileNotFoundError`; a directory without
    archives returns no rows.
    """
    glob_pattern = f"{{*.warc,*.warc.gz,{_FILE_PREFIX}-*.txt}}"
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob_pattern)
        .load(input_dir)
    )
    if not (Location(spark, input_dir) / _FINISHED).exists():
        has_part_files = any(name.endswith(".txt") for name in files.inputFiles())
        if has_part_files or (Location(spark, input_dir) / "_temporary").exists():
            raise FileNotFoundError(
                f"{input_dir} lacks {_FINISHED}: its archives were not written to the end"
            )
    files = files.select("path", "content")
    segment_groups = (
        _flat_map_rows(files, _read_segments, _SEGMENT_SCHEMA)
        .groupBy("origin")
        .agg(
            collect_set(struct("number", "total", "head", "block")).alias("segments"),
            count_if(col("number") == 1).alias("stored"),
        )
        .withColumn("segments", sort_array(array_distinct("segments")))
    )
    return _flat_map_rows(files, _read_unsegmented_records, _RECORD_SCHEMA).union(
        _flat_map_rows(segment_groups, _reassemble_segments, _RECORD_SCHEMA)
    )


def build_payload_index(records_df: DataFrame) -> DataFrame:
    """Index `read_archives` output as page_id, record_type, payload_bytes, payload_digest and refers_to.

    Length and SHA-256 are computed from the payloads actually read. A revisit inherits both from the
    referenced record and gets that record's page ID as `refers_to`; all three are null if it is missing.
    Empty input returns no rows.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_stats = records_df.select(
        "page_id",
        "record_type",
        when(is_revisit, col("refers_to")).otherwise(col("record_id")).alias("holder"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    payload_stats = materialize(payload_stats, "payloads")
    originals = payload_stats.where(~is_revisit)
    payload_lookup = originals.selectExpr(
        "holder", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = payload_stats.where(is_revisit).select(
        "page_id", "record_type", "holder"
    )
    resolved = join_splittable(
        revisits, payload_lookup.dropDuplicates(["holder"]), ["holder"], "left"
    )
    return resolved.unionByName(originals, allowMissingColumns=True).drop("holder")


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Flat-map `func` over the rows of `df`, emitting Arrow batches of bounded size."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in chain.from_iterable(
            func(input_row) for batch in batches for input_row in batch.to_pylist()
        ):
            buffer.append(row)
            buffer_bytes += 512 + sum(
                len(value) for value in row.values() if isinstance(value, bytes)
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _encode_page_records(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[dict]:
    """Yield a page's records as gzip members, each with its last byte removed."""
    origin_id = UUID(page["name"], version=3)
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=punctuation),
    }
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": f"<{origin_id.urn}>",
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"]:
        refers_to = UUID(page["original"], version=3)
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{refers_to.urn}>",
        }
        segments = [HTTP_RESPONSE_HEADER]
    else:
        block = HTTP_RESPONSE_HEADER + encode_chunked(page["payload"], chunk_bytes)
        segments = [
            block[start : start + segment_bytes]
            for start in range(0, len(block), segment_bytes)
        ]

    for segment_number, segment in enumerate(segments, start=1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{uuid3(origin_id, str(segment_number)).urn}>",
                **common_fields,
                "WARC-Segment-Origin-ID": f"<{origin_id.urn}>",
                "WARC-Segment-Total-Length": (
                    sum(map(len, segments)) if segment_number == len(segments) else None
                ),
            }
        member = encode_record(
            {
                **fields,
                "WARC-Segment-Number": segment_number if len(segments) > 1 else None,
            },
            segment,
        )
        if member[-1]:
            raise ValueError("a record must stay below 16 MiB; lower segment_bytes")
        yield {"member": member[:-1]}


def _parse_header_fields(fields: dict[str, str]) -> dict:
    header = {column: fields.get(name) for column, name in _HEADER_NAMES.items()}
    return {**header, "page_id": number(fields.get("page-id"))}


def _decode_record(header: dict, block: bytes) -> dict:
    if header["record_type"] == "revisit":
        return header
    is_http = (header["content_type"] or "").lower().startswith("application/http")
    try:
        return {**header, "payload": extract_http_payload(block) if is_http else block}
    except WarcFormatError as error:
        return {**header, "problem": str(error)}


def _read_unsegmented_records(file: dict) -> Iterator[dict]:
    try:
        for fields, block in records(file["content"]):
            if "warc-segment-number" not in fields:
                yield _decode_record(_parse_header_fields(fields), block)
    except WarcFormatError as error:
        yield {"problem": f"{error}: {file['path']}"}


def _read_segments(file: dict) -> Iterator[dict]:
    """Yield a file's segments up to the first format error, which `_read_unsegmented_records` reports."""
    try:
        for fields, block in records(file["content"]):
            if "warc-segment-number" in fields:
                yield {
                    "origin": fields.get(
                        "warc-segment-origin-id", fields.get("warc-record-id")
                    ),
                    "number": number(fields["warc-segment-number"]),
                    "total": number(fields.get("warc-segment-total-length")),
                    "head": _parse_header_fields(fields),
                    "block": block,
                }
    except WarcFormatError:
        return


def _reassemble_segments(group: dict) -> Iterator[dict]:
    segments = group["segments"]
    header = segments[0]["head"] | {"record_id": group["origin"]}
    block = b"".join(segment["block"] for segment in segments)
    segment_numbers = [segment["number"] for segment in segments]
    total_length = segments[-1]["total"]
    if len(set(segment_numbers)) < len(segment_numbers):
        record = {**header, "problem": "conflicting segments"}
    elif (
        segment_numbers != list(range(1, len(segment_numbers) + 1))
        or total_length is None
    ):
        record = {**header, "problem": "missing segments"}
    elif total_length != len(block):
        record = {**header, "problem": "wrong total length"}
    else:
        record = _decode_record(header, block)
    for _ in range(max(group["stored"], 1)):
        yield record
