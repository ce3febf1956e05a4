"""WARC archives with index-based random access.

Writing produces gzip WARC files and a Parquet index with the file, offset, length, URL and digest of every record.
Reading takes any subset of index rows, sorts their byte ranges, coalesces nearby ones and fetches only those ranges.
Tasks access the archive through pyarrow, so it must be on a file system that pyarrow supports.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fwdlake.errors import ConsistencyError
from fwdlake.functions.columns import total
from fwdlake.llm.corpus import coalesce_to_empty
from fwdlake.llm.warc_records import Record, serialize_record, target_uri, parse_record
from fwdlake.llm.workers import Batches, iter_rows, map_batches
from fwdlake.locations import Location
from fwdlake.operators.lineage import ScratchSpace
from fwdlake.operators.skew import lookup_join
from fwdlake.tasks.files import resolve

_COMMON_FIELDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
INDEX_SCHEMA = (
    f"{_COMMON_FIELDS}, url string, file string, offset bigint, length bigint"
)
RECORD_SCHEMA = f"{_COMMON_FIELDS}, target_uri string, payload binary"

_MAX_READ_BYTES = 4 << 20
_READS_PER_TASK = 16


def _write_files(
    batches: Batches, uri: str, date: str, file_bytes: int, level: int
) -> Iterator[tuple]:
    """Write WARC files and yield index batches. File names are unique, so task attempts cannot conflict."""
    fs, folder = resolve(uri)
    pages = iter_rows(batches, "payload")

    def write_records() -> Iterator[tuple]:
        for first_page in pages:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            offset = 0
            with fs.open_output_stream(
                f"{folder}/{file_name}", compression=None, buffer_size=1 << 20
            ) as stream:
                for page_id, url, refers_to, payload in chain([first_page], pages):
                    record_type, body = (
                        ("response", payload)
                        if refers_to is None
                        else ("revisit", None)
                    )
                    metadata = (
                        page_id,
                        len(payload),
                        hashlib.sha1(payload).hexdigest(),
                        record_type,
                        refers_to,
                    )
                    member = serialize_record(
                        Record(*metadata, target_uri(url), body), date, level
                    )
                    stream.write(member)
                    yield *metadata, url, file_name, offset, len(member)
                    offset += len(member)
                    if offset >= file_bytes:
                        break

    for index_rows in batched(write_records(), 10_000):
        yield zip(*index_rows)


def _adopt_files(batches: Batches, source_uri: str, target_uri: str) -> Iterator[tuple]:
    """Move files into the archive and check their sizes. Tolerates files already moved by an earlier attempt."""
    (fs, source), (_, target) = resolve(source_uri), resolve(target_uri)
    for file_name, expected_size in iter_rows(batches, "file"):
        with suppress(FileNotFoundError):
            fs.move(f"{source}/{file_name}", f"{target}/{file_name}")
        yield ([fs.get_file_info(f"{target}/{file_name}").size == expected_size],)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], gap_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, stop) ranges that are at most `gap_bytes` apart into size-limited reads."""
    group: list[tuple[int, int]] = []
    for start, stop in ranges:
        if group and (
            start - group[-1][1] > gap_bytes or stop - group[0][0] > _MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append((start, stop))
    if group:
        yield group


def _read_ranges(batches: Batches, uri: str, gap_bytes: int) -> Iterator[tuple]:
    fs, folder = resolve(uri)
    records, buffered_bytes = [], 0
    for file_name, rows in groupby(iter_rows(batches, "file"), itemgetter(0)):
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            for group in coalesce_ranges((row[1:] for row in rows), gap_bytes):
                base_offset = group[0][0]
                content = file.read_at(group[-1][1] - base_offset, base_offset)
                for start, stop in group:
                    records.append(
                        parse_record(content[start - base_offset : stop - base_offset])
                    )
                    buffered_bytes += stop - start + records[-1].payload_bytes
                    if buffered_bytes > _MAX_READ_BYTES:
                        yield zip(*records)
                        records, buffered_bytes = [], 0
    if records:
        yield zip(*records)


def _deduplicate_payloads(
    pages: DataFrame, revisit_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the pages with their `payload`, setting `refers_to` to the canonical page's id for duplicates."""
    page_id = F.col("page_id")
    payload = F.col("payload")
    # Compare payloads by SHA-256 because SHA-1 is vulnerable to collision attacks.
    content_hash = F.when(
        F.length(payload) >= revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    payloads = pages.select(
        page_id.cast("bigint"),
        "url",
        coalesce_to_empty("html").cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("content", content_hash)
    canonical = payloads.groupBy("content").agg(
        F.max(page_id).alias("holder"), F.count("content").alias("copies")
    )
    duplicates, duplicate_count = scratch.store_counted(
        canonical.filter(F.col("copies") > 1).drop("copies")
    )
    refers_to = F.when(~page_id.eqNullSafe(F.col("holder")), F.col("holder")).alias(
        "refers_to"
    )
    joined = lookup_join(payloads, duplicates, ["content"], "left", duplicate_count)
    return joined.select(page_id, F.col("url").cast("string"), refers_to, payload)


class WebArchive:
    """A directory containing `*.warc.gz` files and their `index` table."""

    def __init__(self, spark: SparkSession, folder: str | PathLike):
        self.spark = spark
        self.folder = Location(spark, folder)

    def write(
        self,
        pages: DataFrame,
        captured: datetime | None = None,
        revisit_bytes: int = 1000,
        file_bytes: int = 1 << 30,
        level: int = 1,
    ) -> None:
        """Atomically create a new archive with one record per (`page_id`, `url`, `html`) row.

        The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least `revisit_bytes` are
        deduplicated: the page with the largest id becomes a response record and the others become revisit records.
        Rows tied for that id are all responses; null ids sort lowest. A null or empty URL is written as about:blank.
        Other columns are ignored, and empty input produces an empty index. Files roll over once they reach
        `file_bytes`; `level` is the gzip compression level.
        """
        self.folder.require_new()
        date = f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        with ScratchSpace(
            self.spark
        ) as scratch, self.folder.parent.staging() as staged:
            attempts = staged.parent / "attempts"
            attempts.make_folder()
            records = _deduplicate_payloads(pages, revisit_bytes, scratch)
            write_options = {
                "uri": attempts.uri,
                "date": date,
                "file_bytes": file_bytes,
                "level": level,
            }
            map_batches(
                records, _write_files, INDEX_SCHEMA, **write_options
            ).write.parquet(str(staged / "index"))
            # Spark commits the index rows of only one attempt per task, so move only the files listed in the index.
            files = (
                WebArchive(self.spark, staged.path)
                .index()
                .groupBy("file")
                .agg(F.sum("length"))
            )
            moved = map_batches(
                files,
                _adopt_files,
                "whole boolean",
                source_uri=attempts.uri,
                target_uri=staged.uri,
            )
            if mismatch_count := moved.filter(~F.col("whole")).count():
                raise ConsistencyError(
                    f"{mismatch_count} WARC files do not have the size that the index gives"
                )
            staged.move_to(self.folder)

    def index(self) -> DataFrame:
        """Return the index, with one row per record and the columns of `INDEX_SCHEMA`."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(
            (self.folder / "index").escaped
        )

    def read(
        self, selection: DataFrame | None = None, gap_bytes: int = 64 << 10
    ) -> DataFrame:
        """Read the records for the selected index rows, or all records by default.

        The result follows `RECORD_SCHEMA`, with every value read from the WARC files. Each response is validated
        against its length and digest, and a corrupt record fails the job. A revisit's `payload` is null; use
        `responses_of` to find the response that stores it.
        """
        selection = self.index() if selection is None else selection
        offset = F.col("offset")
        # Partition by the number of bytes to read; Spark would otherwise size tasks by the much smaller index rows.
        num_reads = selection.agg(total("length")).first()[0] // _MAX_READ_BYTES + 1
        num_partitions = max(
            num_reads // _READS_PER_TASK,
            min(num_reads, self.spark.sparkContext.defaultParallelism),
        )
        ranges = (
            selection.select("file", offset, (offset + F.col("length")).alias("stop"))
            .repartition(num_partitions, "file", F.floor(offset / _MAX_READ_BYTES))
            .sortWithinPartitions("file", offset)
        )
        return map_batches(
            ranges,
            _read_ranges,
            RECORD_SCHEMA,
            uri=self.folder.uri,
            gap_bytes=gap_bytes,
        )

    def responses_of(self, selection: DataFrame) -> DataFrame:
        """Return the index rows of the responses that store the selected records' payloads."""
        join_key = F.struct(F.coalesce("refers_to", "page_id"), "payload_digest").alias(
            "holder"
        )
        responses = (
            self.index()
            .filter(F.col("record_type") == "response")
            .select("*", join_key)
        )
        return responses.join(
            selection.select(join_key).distinct(), "holder", "left_semi"
        ).drop("holder")
