"""Read and write web pages as WARC archives, deduplicating identical payloads.

Tasks stream the archives through PyArrow filesystems, so the directory must be accessible to both
Spark and PyArrow, for example via file://, hdfs:// or s3://.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopline.llm.warc_records import decode, encode, iter_gzip_members, parse_headers
from stopline.operators.hints import with_join_hint
from stopline.sources.files import Files
from stopline.sources.workspace import scratch_tables, write_table

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Below this size, a payload takes less space than the revisit headers that would reference it.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
SUFFIX, UNPUBLISHED = ".warc.gz", "_"
PLACEHOLDER_URL = "about:blank"
RECORDS_PER_BATCH = 500

CAPTURE_SCHEMA = (
    "page_id long, url string, captured_at timestamp, record_type string, refers_to long,"
    " payload_bytes long, payload_digest string, archive string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: Column,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of `pages` (page_id, url, html) to a new or empty `directory`.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among identical payloads of at
    least MIN_REVISIT_BYTES, the one with the smallest page_id is written as a response and the rest
    as revisits. Duplicate rows each get a record of the same type. A row with a null id is never
    the target of a revisit. Null URLs are written as about:blank, line breaks in URLs as %0D or
    %0A, and null timestamps as the Unix epoch.

    Archives are staged under hidden names and renamed only after all have been written, so output
    from failed or duplicate task attempts stays hidden.
    """
    spark = pages.sparkSession
    files = Files(spark, directory)
    if files.names_in(directory):
        raise FileExistsError(f"{directory} isn't empty")
    files.make_folder(directory)
    directory = files.qualified(directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_rows(batch))
        for name in _write_staged_archives(
            map(_encode_warc_record, rows), directory, archive_bytes
        ):
            yield pa.record_batch({"name": [name]})

    with scratch_tables(spark, "warc") as stage:
        records = _add_header_columns(pages, captured_at)
        dedup_candidates = stage(
            records.where(col("payload_bytes") >= MIN_REVISIT_BYTES).drop("payload")
        )
        original = F.min(struct("page_id", "record_id", "url", "date")).alias(
            "original"
        )
        originals = stage(
            dedup_candidates.dropna(subset="page_id").groupBy("digest").agg(original)
        )
        revisits = (
            dedup_candidates.join(originals, "digest")
            .where(~col("page_id").eqNullSafe(col("original.page_id")))
            .select("record_id", "original")
        )
        records = records.join(
            with_join_hint(stage(revisits.distinct())), "record_id", "left"
        )
        staged_archives = stage(records.mapInArrow(write_partition, "name string"))
        staged_archives.foreach(lambda archive: _publish(directory, archive.name))


def read_archives(
    spark: SparkSession, directory: str, payloads: bool = False
) -> DataFrame:
    """Return one CAPTURE_SCHEMA row per response or revisit in `directory`, skipping other records.

    `archive`, `offset` and `length` locate the compressed record. Payload size and SHA-256 are
    computed from the bytes read for responses, and taken from the headers for revisits. If
    `payloads` is true, an extra `payload` column contains each response's bytes. A corrupt archive
    fails the job with an error that names the file.
    """
    schema = StructType.fromDDL(CAPTURE_SCHEMA + ", payload binary" * payloads)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (archive for batch in batches for archive in batch[0].to_pylist())
        for captures in batched(
            chain.from_iterable(map(_read_captures, archives)), RECORDS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(captures), arrow_schema)

    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(directory)
    )
    return archive_files.select("_metadata.file_path").mapInArrow(
        read_partition, schema
    )


def restore_pages(spark: SparkSession, directory: str) -> DataFrame:
    """Return (page_id, url, captured_at, html) per record, resolving revisits to their payloads.

    Payloads are materialized as a separate table so that Spark can apply its skew join optimization
    to heavily duplicated ones.
    """
    responses = read_archives(spark, directory, payloads=True).where(
        col("record_type") == RESPONSE
    )
    unique_payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    unique_payloads = write_table(unique_payloads).hint("merge")
    pages = read_archives(spark, directory).join(
        unique_payloads, "payload_digest", "left"
    )
    html = col("payload").cast("string").alias("html")
    return pages.select("page_id", "url", "captured_at", html)


def _add_header_columns(pages: DataFrame, captured_at: Column) -> DataFrame:
    """Return each page's payload and WARC header values. The record id depends only on the row."""
    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce("url", lit(PLACEHOLDER_URL))
    url = regexp_replace(regexp_replace(url, "\r", "%0D"), "\n", "%0A")
    timestamp = coalesce(captured_at.cast("timestamp"), timestamp_seconds(lit(0)))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast(
        "string"
    )
    records = pages.select(
        col("page_id").cast("long"),
        url.alias("url"),
        concat(translate(utc_timestamp, " ", "T"), lit("Z")).alias("date"),
        sha2(payload, 256).alias("digest"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    record_key = concat_ws(" ", "page_id", "date", "digest", "url")
    return records.withColumn("record_id", md5(record_key))


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), RECORDS_PER_BATCH):
        yield from batch.slice(start, RECORDS_PER_BATCH).to_pylist()


def _encode_warc_record(row: dict) -> bytes:
    original = row["original"]
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _format_urn(row["record_id"]),
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": row["page_id"],
    }
    if not original:
        return encode(headers, row["payload_bytes"], row["payload"])
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _format_urn(original["record_id"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "Refers-To-Page-ID": original["page_id"],
    }
    return encode(headers | revisit_headers, row["payload_bytes"], b"")


def _format_urn(record_id: str) -> str:
    return f"<{uuid.UUID(record_id, version=3).urn}>"


def _write_staged_archives(
    records: Iterator[bytes], directory: str, archive_bytes: int
) -> Iterator[str]:
    """Write `records` to staged archives of about `archive_bytes` each, and yield their final names."""
    fs, root = FileSystem.from_uri(directory)
    for first_record in records:
        name = f"pages-{uuid.uuid4().hex}{SUFFIX}"
        path = f"{root}/{UNPUBLISHED}{name}"
        with fs.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as archive:
            for record in chain([first_record], records):
                archive.write(record)
                if archive.tell() >= archive_bytes:
                    break
        yield name


def _publish(directory: str, name: str) -> None:
    fs, root = FileSystem.from_uri(directory)
    if fs.get_file_info(f"{root}/{name}").type == FileType.NotFound:
        fs.move(f"{root}/{UNPUBLISHED}{name}", f"{root}/{name}")


def _read_captures(archive: str) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(archive)
    with fs.open_input_stream(path, compression=None) as stream:
        try:
            for offset, length, record in iter_gzip_members(stream):
                headers, block = decode(record)
                if headers["warc-type"] in (RESPONSE, REVISIT):
                    location = {"archive": archive, "offset": offset, "length": length}
                    yield _parse_capture(headers, block) | location
        except (KeyError, ValueError, zlib.error) as error:
            raise ValueError(f"{archive} is damaged: {error!r}") from error


def _parse_capture(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = parse_headers(block)
    if headers["warc-type"] == RESPONSE:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    else:
        algorithm, _, declared_digest = headers.get(
            "warc-payload-digest", ""
        ).partition(":")
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = declared_digest if algorithm == "sha256" else None
        payload = None
    return {
        "page_id": _parse_optional_int(headers.get("page-id")),
        "url": headers["warc-target-uri"],
        "captured_at": datetime.fromisoformat(headers["warc-date"]),
        "record_type": headers["warc-type"],
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
