"""Tests for WARC round trips, the on-disk format and failure recovery. All pages are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pytest
from pyspark import TaskContext

from hearthmark.llm import jobs, jobs_sql, warc
from hearthmark.llm.warc import ArchiveSettings, read_warc, write_warc
from hearthmark.sources.tables import create_small_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, to_sorted_rows

SMALL_FILE_SETTINGS = ArchiveSettings(least_shards=3, file_bytes=4000)
SITE_PAGES = [
    (n, f"https://site.example/{n * 7 % 60:02}", generate_text(n % 40, 100))
    for n in range(60)
]


def make_pages_df(spark, rows, num_partitions: int = 3):
    return create_small_df(
        spark, rows, "page_id LONG, url STRING, payload STRING"
    ).repartition(num_partitions)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_archives(archive_dir) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


def members(data: bytes):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_edge_case_pages_round_trip(spark, nothing_is_small, out_dir):
    special_text = "é\r\n\r\nWARC/1.1\r\n\x00🙂"
    long_text = generate_text(1, 200_000)
    rows = [
        (1, "a", special_text),
        (3, "b é\r\nX: y", special_text),
        (None, "c", special_text),
        (4, None, None),
        (5, "", ""),
        (6, "d", long_text),
    ]
    write_warc(
        with_conflicting_columns(
            make_pages_df(spark, [*rows, rows[0], rows[1], (6, "d", "other")])
        ),
        out_dir,
        SMALL_FILE_SETTINGS,
    )

    def make_record(page_id, url, text, refers_to=None):
        record_type, payload = (
            ("revisit", None) if refers_to else ("response", text.encode())
        )
        return (
            page_id,
            len(text.encode()),
            sha1_base32(text.encode()),
            record_type,
            refers_to,
            url,
            payload,
        )

    expected = [
        *(
            make_record(1, "a", special_text, 3),
            make_record(3, "b%20%C3%A9%0D%0AX:%20y", special_text),
            make_record(None, "c", special_text, 3),
        ),
        *(
            make_record(4, "about:blank", "", 5),
            make_record(5, "about:blank", ""),
            make_record(6, "d", long_text),
            make_record(6, "d", "other"),
        ),
    ]
    assert to_sorted_rows(read_warc(spark, out_dir).drop("file")) == to_sorted_rows(
        expected
    )


def test_files_are_sorted_size_capped_in_manifest_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest = write_warc(
        make_pages_df(spark, SITE_PAGES), str(tmp_path / "one"), SMALL_FILE_SETTINGS
    ).collect()
    write_warc(
        make_pages_df(spark, reversed(SITE_PAGES), 7),
        str(tmp_path / "two"),
        SMALL_FILE_SETTINGS,
    )
    files = read_archives(tmp_path / "one")
    assert (
        files == read_archives(tmp_path / "two")
        and len(files) > 6
        and max(map(len, files.values())) <= 4000
    )
    assert {row.file: row.sha256 for row in manifest} == {
        name: hashlib.sha256(data).hexdigest() for name, data in files.items()
    }
    assert {row.shard for row in manifest} == {0, 1, 2} and not list(
        (tmp_path / "one").glob("*.open")
    )

    target_uris = []
    for member in (member for data in files.values() for member in members(data)):
        header, _, body = member.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(body) - 4
        assert fields["WARC-Block-Digest"] == f"sha1:{sha1_base32(body[:-4])}"
        target_uris += (
            [fields["WARC-Target-URI"]] if fields["WARC-Type"] != "warcinfo" else []
        )
    assert target_uris == sorted(url for _, url, _ in SITE_PAGES)


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, out_dir):
    rows = [(n, "a", "x" * (4 + n % 2)) for n in range(4)]
    write_warc(
        make_pages_df(spark, rows), out_dir, ArchiveSettings(least_revisit_bytes=5)
    )
    assert dict(read_warc(spark, out_dir).select("page_id", "refers_to").collect()) == {
        0: None,
        1: 3,
        2: None,
        3: None,
    }


def test_task_retry_is_idempotent_and_failed_run_preserves_previous_archive(
    spark, tmp_path, monkeypatch
):
    expected_manifest = write_warc(
        make_pages_df(spark, SITE_PAGES), str(tmp_path / "calm"), SMALL_FILE_SETTINGS
    )
    original_page_record = warc.page_record

    def flaky_page_record(page, *args):
        if page.page_id == 99 or (
            page.page_id == 50 and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("made-up failure")
        return original_page_record(page, *args)

    monkeypatch.setattr(warc, "page_record", flaky_page_record)
    archive_dir = str(tmp_path / "troubled")
    assert to_sorted_rows(
        write_warc(make_pages_df(spark, SITE_PAGES), archive_dir, SMALL_FILE_SETTINGS)
    ) == to_sorted_rows(expected_manifest)
    with pytest.raises(Exception, match="made-up failure"):
        write_warc(
            make_pages_df(spark, [*SITE_PAGES[:30], (99, "z", "z")]),
            archive_dir,
            SMALL_FILE_SETTINGS,
        )
    assert sorted(
        row.page_id for row in read_warc(spark, archive_dir).collect()
    ) == list(range(60))


def test_read_detects_corrupted_payload(spark, out_dir):
    path = Path(
        out_dir,
        write_warc(make_pages_df(spark, [(1, "a", "the payload")]), out_dir)
        .first()
        .file,
    )
    # Deliberately corrupt the payload so it no longer matches its digest.
    path.write_bytes(
        gzip.compress(
            re.sub(b"the payload", b"the pAyload", gzip.decompress(path.read_bytes()))
        )
    )
    with pytest.raises(Exception, match="does not match its warc-block-digest"):
        read_warc(spark, out_dir).collect()


def test_handles_empty_input(spark, out_dir):
    assert (
        write_warc(make_pages_df(spark, []), out_dir).collect()
        == read_warc(spark, out_dir).collect()
        == []
    )


def test_job_matches_reference_sql(spark, data_dir):
    records_df = jobs.archive_pages(spark, data_dir).select(
        "page_id", "payload_bytes", "record_type", "refers_to"
    )
    assert_matches_sql(records_df, data_dir, jobs_sql.ARCHIVE_RECORDS)
