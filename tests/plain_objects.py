"""Pure-Python reference implementations for reading landed objects, used to verify the Spark jobs."""

import csv
import gzip
import io
import math
import re
import zlib

from tests.support import read_input_table

csv.field_size_limit(1 << 30)


def number(text: str | None) -> float | None:
    """Parse a cell as a finite float, returning None if it is not one."""
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def read_valid_objects(data_dir: str, prefix: str = "") -> dict[str, list[list[str]]]:
    """Return the CSV records (header first) of each valid object under ``prefix``, keyed and sorted by path."""
    records_by_path = {}
    for row in read_input_table(data_dir, "landed_objects"):
        try:
            records = list(
                csv.reader(
                    io.StringIO(gzip.decompress(row["gz_bytes"]).decode(), newline=""),
                    strict=True,
                )
            )
        except (OSError, EOFError, zlib.error, UnicodeDecodeError, csv.Error):
            continue
        if len({len(record) for record in records}) == 1 and row[
            "object_path"
        ].startswith(prefix):
            records_by_path[row["object_path"]] = records
    return dict(sorted(records_by_path.items()))


def normalize_record(header: list[str], record: list[str]) -> dict[str, str | None]:
    """Map cleaned column names to cleaned values, keeping the first column when names are duplicated."""
    pairs = [
        [text.replace("?", " ").strip(" ") for text in pair]
        for pair in zip(header, record)
    ]
    return {name: cell or None for name, cell in reversed(pairs)}


def reference_compiled_records(data_dir: str) -> dict[tuple[str, int], dict[str, str]]:
    """Deduplicate sold records and return each first occurrence's non-empty cells, keyed by path and record number."""
    first_occurrences = {}
    for path, (header, *records) in read_valid_objects(data_dir, "sold/").items():
        for record_no, record in enumerate(records, 1):
            first_occurrences.setdefault(
                frozenset(
                    item for item in normalize_record(header, record).items() if item[1]
                ),
                (path, record_no),
            )
    return {location: dict(cells) for cells, location in first_occurrences.items()}
