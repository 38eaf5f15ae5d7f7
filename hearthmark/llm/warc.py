"""Deterministic, sharded WARC (web archive) writer and reader.

Records are range-partitioned by URL into evenly sized shards and sorted. One task streams each shard into files that
roll over by compressed size. The same pages and settings produce byte-identical files for any input partitioning.

Each file is written to a temporary path and, once complete, renamed to a name that includes its digest. Task retries
are therefore idempotent and never overwrite a different file. The manifest is committed last, and only the files it
lists belong to the archive. Executors access the folder through Arrow file systems.
"""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmark.llm.ranges import KeyRanges
from hearthmark.llm.tables import null_to_empty
from hearthmark.llm.warc_format import (
    Page,
    build_warcinfo_record,
    page_record,
    read_pages,
)
from hearthmark.llm.workers import BATCH_BYTES, limit_arrow_batch_size
from hearthmark.sources.versions import VersionedFolder
from hearthmark.sources.workspace import materialize, qualified_uri

MANIFEST_SCHEMA = """
    file STRING, shard INT, part INT, n_records LONG, n_bytes LONG, sha256 STRING, first_url STRING, last_url STRING"""
RECORDS_SCHEMA = """
    page_id LONG, payload_bytes LONG, payload_digest STRING, record_type STRING, refers_to LONG, url STRING,
    payload BINARY, file STRING"""

# Approximate header size per record, so that empty pages also count toward shard and batch sizes.
HEADER_BYTES = 600


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive layout settings.

    Each shard holds about ``shard_bytes`` before compression, with a minimum of ``least_shards`` shards if there are
    enough pages. Only a single-page file can exceed ``file_bytes``. Payloads smaller than ``least_revisit_bytes`` are
    never deduplicated.
    """

    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    media_type: str = "text/html; charset=utf-8"
    shard_bytes: int = 1 << 30
    least_shards: int = 16
    file_bytes: int = 128 << 20
    least_revisit_bytes: int = 0
    compression_level: int = 6

    @property
    def date(self) -> str:
        """The capture time in ``WARC-Date`` format."""
        return self.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def member(self, record: bytes) -> bytes:
        """Compress a record as a separate gzip member, so readers can seek to it. The member has no timestamp."""
        return zlib.compress(record, self.compression_level, wbits=31)


def _find_revisits(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages whose payload duplicates a later page's, with the last such page as ``original``."""
    page = struct(*Page._fields)
    last_page = F.max(struct("page_id", "url")).withField("content", col("content"))
    groups = index_df.where(col("n_bytes") >= min_bytes).groupBy("content")
    # Materialize first: AQE only splits a skewed payload key when both sides of the join are plain shuffles.
    originals = materialize(
        groups.agg(last_page.alias("original"), count("*").alias("copies")).where(
            "copies > 1"
        )
    )
    return (
        index_df.join(originals, "content")
        .where(page != col("original"))
        .select(*Page._fields, "original")
    )


def _build_gzip_members(
    rows: Iterable[dict], settings: ArchiveSettings
) -> Iterator[tuple[Page, bytes]]:
    date = settings.date
    for page, page_rows in groupby(rows, lambda row: Page(*map(row.get, Page._fields))):
        payload, original = b"", None
        for row in page_rows:
            payload = row["payload"] or payload
            original = Page(**row["original"]) if row["original"] else original
        yield page, settings.member(
            page_record(page, payload, original, date, settings.media_type)
        )


def _write_shard(
    shard: int, rows: Iterable[dict], uri: str, settings: ArchiveSettings
) -> Iterator[dict]:
    """Write a shard's sorted ``rows``, yielding each file's manifest entry after its final rename."""
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    members = _build_gzip_members(rows, settings)
    part = 0
    page, member = next(members)
    while page:
        temp_path = f"{folder}/_{uuid.uuid4().hex}.open"
        warcinfo = settings.member(build_warcinfo_record(page.record_id, settings.date))
        entry = {"shard": shard, "part": part, "n_records": 0, "first_url": page.url}
        digest = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            size = out.write(warcinfo)
            while page and (
                not entry["n_records"] or size + len(member) <= settings.file_bytes
            ):
                size += out.write(member)
                digest.update(member)
                entry |= {"n_records": entry["n_records"] + 1, "last_url": page.url}
                page, member = next(members, (None, b""))
        name = f"{shard:07d}-{part:05d}-{digest.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{folder}/{name}")
        yield entry | {"file": name, "n_bytes": size, "sha256": digest.hexdigest()}
        part += 1


def _manifest_folder(spark: SparkSession, folder: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{folder}/manifests")


def write_warc(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write ``(page_id, url, payload)`` rows as WARC files in ``folder`` and return the manifest, one row per file.

    Among pages with identical payloads, the one with the largest ``(page_id, url)`` is written as a response and the
    others as revisits of it. Payloads may be binary or UTF-8 text of any length; null is treated as empty. A null URL
    is written as 'about:blank'. A null ID sorts first and reads back as null. Rows that match on all three columns are
    deduplicated, and other columns are ignored. Empty input produces an empty manifest. Writing to the same folder
    again replaces the entire archive.
    """
    spark = pages.sparkSession
    uri = qualified_uri(pages.sparkSession, folder)
    limit_arrow_batch_size(spark)
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    records = pages.select(
        col("page_id").cast("long"),
        null_to_empty("url").alias("url"),
        unhex(sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    index_df = materialize(
        records.select(*Page._fields, octet_length("payload").alias("n_bytes"))
    )
    shard_ranges = KeyRanges.of(
        index_df,
        [col("url"), coalesce("page_id", lit(-(1 << 63)))],
        col("n_bytes") + HEADER_BYTES,
        lambda total_bytes: max(
            settings.least_shards, total_bytes // settings.shard_bytes + 1
        ),
    )
    # Union the revisit markers and sort them next to their pages. A join would shuffle the payloads a second time.
    combined = records.unionByName(
        _find_revisits(index_df, settings.least_revisit_bytes), allowMissingColumns=True
    )
    sharded = combined.withColumn("shard", shard_ranges.number).repartitionById(
        shard_ranges.count, "shard"
    )
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
            yield pa.RecordBatch.from_pylist(
                list(_write_shard(shard, shard_rows, uri, settings)), schema
            )

    manifest = sharded.sortWithinPartitions(
        "shard", "url", "page_id", "content"
    ).mapInArrow(write, MANIFEST_SCHEMA)
    return (
        _manifest_folder(spark, folder)
        .publish(files=manifest)
        .read("files", MANIFEST_SCHEMA)
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive in ``folder`` as one row per page, with schema ``RECORDS_SCHEMA``.

    Revisits have the length and digest of the full payload, but a null ``payload``. Reading fails on a digest mismatch
    or if a file's record count differs from the manifest.
    """
    uri = qualified_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))
    manifest = (
        _manifest_folder(spark, folder)
        .current()
        .read("files", MANIFEST_SCHEMA)
        .select("shard", "file", "n_records")
    )

    def read_file(name: str, remaining: int) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        buffer, size = [], 0
        with fs.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(
            raw
        ) as stream:
            for page in read_pages(stream):
                buffer.append(page | {"file": name})
                size, remaining = (
                    size + page["payload_bytes"] + HEADER_BYTES,
                    remaining - 1,
                )
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, size = [], 0
        if remaining:
            raise ValueError(
                f"{name} does not hold the number of records that the manifest states."
            )
        yield pa.RecordBatch.from_pylist(buffer, schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry["file"], entry["n_records"])

    num_shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    return manifest.repartitionById(num_shards, "shard").mapInArrow(
        read, RECORDS_SCHEMA
    )
