"""Process landed objects: gzip CSV files misnamed ``.tgz``, passed as a DataFrame of ``object_path`` and ``gz_bytes``.

Spark infers the codec from the file extension, applies one header to every CSV file in a scan, and cannot skip a
corrupt file in its entirety. Objects are therefore decompressed inside tasks, as streams, so that a large object is
never fully decompressed in memory.
"""

import codecs
import csv
import gzip
import hashlib
import io
import sys
import uuid
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import count, islice, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from hearthmark.sources.tables import repartition_if_small, shuffle_partition_count
from hearthmark.sources.workspace import qualified_uri

BAD_GZIP = "bad_gzip"
BAD_TEXT = "bad_text"
BAD_CSV = "bad_csv"
RELANDED = "relanded"
LEGACY_SUFFIX, TRUE_SUFFIX = ".tgz", ".csv.gz"

RECORDS_PER_CHUNK = 1024
READ_BUFFER_BYTES = 1 << 20
LARGE_OBJECT_BYTES = 256 << 10
MAX_FILE_NAME_BYTES = 240

CHUNK_METADATA_FIELDS = {
    "object_path": pa.string(),
    "problem": pa.string(),
    "header": pa.list_(pa.string()),
    "first_record_no": pa.int64(),
}
SPLIT_SCHEMA = pa.schema({**CHUNK_METADATA_FIELDS, "gz_bytes": pa.binary()})
CHUNK_SCHEMA = pa.schema(
    {**CHUNK_METADATA_FIELDS, "records": pa.list_(pa.list_(pa.string()))}
)
MANIFEST_SCHEMA = pa.schema(
    {
        "object_path": pa.string(),
        "status": pa.string(),
        "new_path": pa.string(),
        "byte_count": pa.int64(),
        "line_feeds": pa.int64(),
        "content_md5": pa.string(),
    }
)
CORRUPTION_ERRORS = (
    gzip.BadGzipFile,
    EOFError,
    zlib.error,
    UnicodeDecodeError,
    csv.Error,
)

# The csv module returns no fields for a blank line, but in CSV that is a record with one empty field.
BLANK_RECORD = [""]


def read_object_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``<root>/<folder>/<name>`` files of a bucket or directory into the landed-objects table schema."""
    files_df = spark.read.format("binaryFile").load(f"{root}/*/*")
    return files_df.select(
        substring_index("path", "/", -2).alias("object_path"),
        col("modificationTime").alias("modified_at"),
        col("content").alias("gz_bytes"),
    )


def filter_by_folder(objects: DataFrame, folder: str) -> DataFrame:
    """Return the objects under ``folder``."""
    return objects.where(col("object_path").startswith(f"{folder}/"))


def _classify_error(error: Exception) -> str:
    if isinstance(error, UnicodeDecodeError):
        return BAD_TEXT
    return BAD_CSV if isinstance(error, csv.Error) else BAD_GZIP


def _open_gzip(gz_bytes: bytes) -> gzip.GzipFile:
    if not gz_bytes:
        raise EOFError("the object is empty")
    return gzip.GzipFile(fileobj=io.BytesIO(gz_bytes))


def _read_lines(gz_bytes: bytes) -> Iterator[str]:
    return io.TextIOWrapper(_open_gzip(gz_bytes), encoding="utf-8", newline="")


def _iter_validated_chunks(
    gz_bytes: bytes,
) -> Iterator[tuple[list[str], list[list[str]], int]]:
    """Yield ``(header, records, end_line)`` for each chunk of an object, raising on reaching corrupt data."""
    reader = csv.reader(_read_lines(gz_bytes), strict=True)
    header = None
    while chunk := [
        record or BLANK_RECORD for record in islice(reader, RECORDS_PER_CHUNK)
    ]:
        header = header or chunk[0]
        if set(map(len, chunk)) != {len(header)}:
            raise csv.Error("a record is not as wide as the header")
        yield header, chunk, reader.line_num
    if header is None:
        raise csv.Error("the object has no header")


def _split_object(path: str, gz_bytes: bytes) -> Iterator[dict]:
    """Yield a small object unchanged. Validate a large object in full, then yield one gzipped split per chunk."""
    if len(gz_bytes) <= LARGE_OBJECT_BYTES:
        yield {"object_path": path, "first_record_no": 0, "gz_bytes": gz_bytes}
        return
    try:
        (header, *_), end_lines = zip(
            *((header, end) for header, _, end in _iter_validated_chunks(gz_bytes))
        )
    except CORRUPTION_ERRORS as error:
        yield {"object_path": path, "problem": _classify_error(error), "gz_bytes": b""}
        return
    lines = _read_lines(gz_bytes)
    for index, (start, end) in enumerate(pairwise([0, *end_lines])):
        compressed = gzip.compress(
            "".join(islice(lines, end - start)).encode(), compresslevel=1, mtime=0
        )
        yield {
            "object_path": path,
            "header": header,
            "first_record_no": index * RECORDS_PER_CHUNK,
            "gz_bytes": compressed,
        }


def _parse_split(split: dict) -> list[dict]:
    """Parse a split into chunks, or return one error row. Only an unsplit object takes its header from its bytes."""
    if split["problem"]:
        return [{**split, "records": []}]
    try:
        chunks = list(_iter_validated_chunks(split["gz_bytes"]))
    except CORRUPTION_ERRORS as error:
        return [
            {
                "object_path": split["object_path"],
                "problem": _classify_error(error),
                "records": [],
            }
        ]
    return [
        {
            **split,
            "header": split["header"] or header,
            "first_record_no": offset,
            "records": records,
        }
        for offset, (header, records, _) in zip(
            count(split["first_record_no"], RECORDS_PER_CHUNK), chunks
        )
    ]


def _iter_objects(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for path, gz_bytes in zip(batch["object_path"], batch["gz_bytes"], strict=True):
            yield path.as_py(), gz_bytes.as_py() or b""


def _batch_splits(pieces: Iterable[dict]) -> Iterator[list[dict]]:
    """Group consecutive splits into batches small enough to decompress in memory."""
    batch, buffered_bytes = [], 0
    for split in pieces:
        batch.append(split)
        buffered_bytes += len(split["object_path"]) + len(split["gz_bytes"])
        if buffered_bytes >= LARGE_OBJECT_BYTES:
            yield batch
            batch, buffered_bytes = [], 0
    if batch:
        yield batch


def _split_object_batches(
    objects: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for splits in _batch_splits(
        split for obj in _iter_objects(objects) for split in _split_object(*obj)
    ):
        yield pa.RecordBatch.from_pylist(splits, SPLIT_SCHEMA)


def _parse_split_batches(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for splits in _batch_splits(
        split for batch in pieces for split in batch.to_pylist()
    ):
        yield pa.RecordBatch.from_pylist(
            [chunk for split in splits for chunk in _parse_split(split)], CHUNK_SCHEMA
        )


def read_chunks(objects: DataFrame) -> DataFrame:
    """Parse each readable object into chunks of records, each carrying the object's header (see ``CHUNK_SCHEMA``).

    The header is also included as record 0. An unreadable object produces a single row with ``problem`` set. Objects
    are scanned once and shuffled while still compressed, so a small object is decompressed and parsed only once. Gzip
    is not splittable, so the task that scans a large object validates it and rewrites it as independent splits.
    """
    splits_df = objects.select("object_path", "gz_bytes").mapInArrow(
        _split_object_batches, from_arrow_schema(SPLIT_SCHEMA)
    )
    repartitioned_df = splits_df.repartition(
        shuffle_partition_count(objects.sparkSession), "object_path", "first_record_no"
    )
    return repartitioned_df.mapInArrow(
        _parse_split_batches, from_arrow_schema(CHUNK_SCHEMA)
    )


def _compute_content_stats(gz_bytes: bytes) -> dict:
    """Return the size, line feed count and MD5 of the decompressed content.

    Gzip errors take precedence over decoding errors, regardless of which occurs first in the stream.
    """
    stream = _open_gzip(gz_bytes)
    decoder = codecs.getincrementaldecoder("utf-8")()
    digest = hashlib.md5(usedforsecurity=False)
    size = 0
    line_feeds = 0
    blocks = iter(lambda: stream.read(READ_BUFFER_BYTES), b"")
    try:
        for block in blocks:
            decoder.decode(block)
            digest.update(block)
            size, line_feeds = size + len(block), line_feeds + block.count(b"\n")
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        deque(blocks, maxlen=0)
        raise
    return {
        "byte_count": size,
        "line_feeds": line_feeds,
        "content_md5": digest.hexdigest(),
    }


def _sanitize_path(path: str) -> str:
    """Hash any segment of ``path`` that would allow path traversal or is not a valid file name."""

    def sanitize_segment(name: str) -> str:
        is_valid = (
            name not in ("", ".", "..")
            and "\0" not in name
            and len(name.encode()) <= MAX_FILE_NAME_BYTES
        )
        suffix = TRUE_SUFFIX if name.endswith(TRUE_SUFFIX) else ""
        return name if is_valid else hashlib.sha256(name.encode()).hexdigest() + suffix

    return "/".join(sanitize_segment(name) for name in path.split("/"))


def _write_if_absent(filesystem: fs.FileSystem, path: str, gz_bytes: bytes) -> None:
    """Write an object via a temporary file and rename, unless ``path`` already has identical content."""
    if filesystem.get_file_info(path).size == len(gz_bytes):
        with filesystem.open_input_stream(path, compression=None) as existing:
            if existing.read() == gz_bytes:
                return
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_writing-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(gz_bytes)
    filesystem.move(temp_path, path)


def reland_objects(objects: DataFrame, target_dir: str) -> DataFrame:
    """Copy valid objects to ``target_dir`` with the correct extension, and return a manifest of all objects.

    The copies are written as a side effect of computing the manifest (see ``MANIFEST_SCHEMA``). Writes are idempotent,
    so task retries are safe.
    """
    uri = qualified_uri(objects.sparkSession, target_dir)

    def reland_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)

        def reland_object(path: str, gz_bytes: bytes) -> dict:
            try:
                stats = _compute_content_stats(gz_bytes)
            except CORRUPTION_ERRORS as error:
                return {"object_path": path, "status": _classify_error(error)}
            new_path = path.removesuffix(LEGACY_SUFFIX) + TRUE_SUFFIX
            _write_if_absent(filesystem, f"{root}/{_sanitize_path(new_path)}", gz_bytes)
            return {
                "object_path": path,
                "status": RELANDED,
                "new_path": new_path,
                **stats,
            }

        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [reland_object(*obj) for obj in _iter_objects([batch])], MANIFEST_SCHEMA
            )

    return repartition_if_small(objects.select("object_path", "gz_bytes")).mapInArrow(
        reland_partition, from_arrow_schema(MANIFEST_SCHEMA)
    )
