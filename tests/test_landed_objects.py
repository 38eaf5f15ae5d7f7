"""Test the landed-object jobs against pure-Python reference implementations, on generated and edge-case data."""

import gzip
import hashlib
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from hearthmark.plans import landing
from hearthmark.plans.common_sql import PAGES
from hearthmark.sources.objects import (
    LARGE_OBJECT_BYTES,
    RECORDS_PER_CHUNK,
    read_chunks,
)
from hearthmark.sources.tables import read_table
from hearthmark.streaming.collection import stream_landed_objects
from tests.plain_objects import (
    normalize_record,
    reference_compiled_records,
    number,
    read_valid_objects,
)
from tests.samples import make_landed_object, make_response, make_sold_body
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    get_published_version,
    to_sorted_rows,
    run_sql,
    read_input_table,
)

# Synthetic test data, some of it deliberately corrupted.
LARGE_CSV = "property_id,remarks\n" + "".join(
    f"{n},{random.Random(n).randbytes(100).hex()}\n" for n in range(3000)
)
UNREADABLE_OBJECTS = {
    "sold/ZZ-Empty.tgz": (b"", "bad_gzip"),
    "sold/ZZ-Plain.tgz": (b"price\n1\n", "bad_gzip"),
    "sold/ZZ-Cut.tgz": (gzip.compress(LARGE_CSV.encode())[:-3], "bad_gzip"),
    "sold/ZZ-Latin.tgz": (
        gzip.compress("address.city\nCañada\n".encode("latin-1")),
        "bad_text",
    ),
    "sold/ZZ-Nothing.tgz": ("", "bad_csv"),
    "sold/ZZ-Ragged.tgz": (LARGE_CSV + "1,2,3\n", "bad_csv"),
    "sold/ZZ-Open.tgz": ('price,remarks\n1,"never closed\n', "bad_csv"),
}
READABLE_OBJECTS = {
    "sold/AA-Elm.tgz": 'price,beds,remarks\r\n100,3,"a ""b"",\r\nc\\"\r\n100,3.0,\r\n?100 ,3.0, ? \r\n,,\r\n',
    "sold/AA-elm.tgz": "beds,garage,price\n3.0,,100\n3.0,1,100\n2d,,1e400",
    "sold/AA-Twin.tgz": "is_new?,is_new,Beds,beds,?,lot_size,lot_size.size\n,yes,1,2,x,,9\n",
    "sold/AA-Header.tgz": "price,only_here\n",
    "sold/AA-Long.tgz": "remarks\n" + "é" * 200_000,
    "sold/AA-Large.tgz": LARGE_CSV,
    "sold/AA-Parts.tgz": gzip.compress(b"price\n7\n") + gzip.compress(b"8\n"),
    "sale/AA-Elm.tgz": "list_price,beds\n5,4\n",
}


@pytest.fixture
def awkward_dir(tables) -> str:
    contents = READABLE_OBJECTS | {
        path: content for path, (content, _) in UNREADABLE_OBJECTS.items()
    }
    assert len(make_landed_object("", LARGE_CSV)["gz_bytes"]) > LARGE_OBJECT_BYTES
    responses = [
        make_response(1, make_sold_body(1, {"price": 1})),
        make_response(2, '{"returned_rows": 1}', "TWIN"),
    ]
    tables.add(
        "api_responses",
        [*responses, make_response(3, make_sold_body(2, {}, {}), "NEW")],
    )
    return tables.add(
        "landed_objects", [make_landed_object(*item) for item in contents.items()]
    ).path


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_verbatim_records_match_reference(spark, any_dir):
    expected = [
        (path, record_no, [cell or None for cell in record])
        for path, records in read_valid_objects(any_dir).items()
        for record_no, record in enumerate(records)
    ]
    assert_same_rows(landing.read_objects_verbatim(spark, any_dir), expected)


def test_read_chunks_scans_once_and_splits_large_object_across_partitions(
    spark, tables
):
    # Use a single synthetic column so that a chunk can start with a blank line or a multiline cell.
    cells = [
        ("", "a\r\nb", random.Random(n).randbytes(100).hex())[n % 3]
        for n in range(12 * RECORDS_PER_CHUNK)
    ]
    large_object = make_landed_object(
        "sold/AA-Large.tgz",
        "remarks\n" + "".join(f'"{cell}"\n' if cell else "\n" for cell in cells),
    )
    chunks = read_chunks(
        read_table(
            spark, tables.add("landed_objects", [large_object]).path, "landed_objects"
        )
    )
    assert (
        len(large_object["gz_bytes"]) > LARGE_OBJECT_BYTES
        and get_physical_plan(chunks).count("FileScan") == 1
    )
    chunk_rows = sorted(
        chunks.select(
            "first_record_no", spark_partition_id(), "header", "records"
        ).collect()
    )
    assert len({partition_id for _, partition_id, _, _ in chunk_rows}) > 3 and all(
        row.header == ["remarks"] for row in chunk_rows
    )
    assert [cell for row in chunk_rows for (cell,) in row.records] == [
        "remarks",
        *cells,
    ]


def test_compiled_records_match_reference(spark, any_dir):
    output_columns = "property_id prop_type price year_built beds lot_size.size address.city address.state_code remarks".split()
    expected = [
        (*key, *map(cells.get, output_columns), len(cells))
        for key, cells in reference_compiled_records(any_dir).items()
    ]
    assert_same_rows(landing.compile_raw_table(spark, any_dir), expected)


def test_compile_keeps_all_columns_and_quarantines_unreadable_objects(
    spark, awkward_dir, out_dir
):
    landing.compile_raw_table(spark, awkward_dir, out_dir)
    version = get_published_version(spark, out_dir)
    row = version.read("compiled").filter("object_path = 'sold/AA-Twin.tgz'").first()
    assert (row.is_new, row.Beds_, row.beds, row.unnamed, row.lot_size_size) == (
        None,
        "1",
        "2",
        "x",
        "9",
    )
    assert row.only_here is None
    assert_same_rows(
        version.read("quarantine"),
        [(path, reason) for path, (_, reason) in UNREADABLE_OBJECTS.items()],
    )


def test_schema_inference_handles_1500_columns(spark, tables, out_dir):
    names = [*(f"extra{n}" for n in range(1500)), "price"]
    tables.add(
        "landed_objects",
        [
            make_landed_object(
                "sold/a",
                f"{','.join(names)},zone\n{','.join(map(str, range(1501)))},x\n",
            )
        ],
    )
    landing.compile_raw_table(spark, tables.path, f"{out_dir}/raw")
    landing.infer_column_types(spark, tables.path, f"{out_dir}/typed")
    raw, typed = (
        get_published_version(spark, f"{out_dir}/{job}").read(name).first()
        for job, name in (("raw", "compiled"), ("typed", "sold"))
    )
    assert [raw[name] for name in names] == list(map(str, range(1501)))
    assert [typed[name] for name in (*names, "zone")] == [*range(1501), "x"]


def test_inferred_column_types_match_reference(spark, any_dir, out_dir):
    columns = {
        (path, name): [
            cell
            for record in records
            if (cell := normalize_record(header, record)[name])
        ]
        for path, (header, *records) in read_valid_objects(any_dir).items()
        for name in normalize_record(header, header)
    }
    non_numeric_counts = {
        key: sum(number(cell) is None for cell in cells)
        for key, cells in columns.items()
    }
    text_columns = {
        (path.split("/")[0], name)
        for (path, name), count in non_numeric_counts.items()
        if count
    }
    expected = []
    for (path, name), cells in columns.items():
        values = (
            [] if non_numeric_counts[path, name] else [number(cell) for cell in cells]
        )
        numeric_flags = (
            not non_numeric_counts[path, name],
            (path.split("/")[0], name) not in text_columns,
        )
        min_max = (min(values, default=None), max(values, default=None))
        expected.append(
            (
                path,
                name,
                len(cells),
                non_numeric_counts[path, name],
                *numeric_flags,
                *min_max,
            )
        )
    assert_same_rows(landing.infer_column_types(spark, any_dir, out_dir), expected)

    sold = get_published_version(spark, out_dir).read("sold")
    assert (dict(sold.dtypes)["property_id"], dict(sold.dtypes)["remarks"]) == (
        "double",
        "string",
    )
    assert sold.count() == sum(
        len(records) - 1 for records in read_valid_objects(any_dir, "sold/").values()
    )


def test_reland_preserves_object_content(spark, any_dir, out_dir):
    expected = []
    for row in read_input_table(any_dir, "landed_objects"):
        path = row["object_path"]
        try:
            content = gzip.decompress(row["gz_bytes"] or b"none")
            content.decode()
        except (OSError, EOFError, UnicodeDecodeError) as error:
            expected.append(
                (
                    path,
                    "bad_text" if isinstance(error, UnicodeError) else "bad_gzip",
                    *[None] * 4,
                )
            )
            continue
        new_path = path.removesuffix(".tgz") + ".csv.gz"
        digest = hashlib.md5(content).hexdigest()
        expected.append(
            (path, "relanded", new_path, len(content), content.count(b"\n"), digest)
        )
    assert_same_rows(landing.reland_legacy_objects(spark, any_dir, out_dir), expected)

    root = Path(out_dir, "objects")
    digests = {
        str(f.relative_to(root)): hashlib.md5(gzip.decompress(f.read_bytes()))
        for f in root.glob("*/*")
    }
    assert {path: digest.hexdigest() for path, digest in digests.items()} == {
        e[2]: e[5] for e in expected if e[2]
    }
    assert get_published_version(spark, out_dir).read("quarantine").count() == len(
        expected
    ) - len(digests)


def test_reland_rerun_rewrites_only_incomplete_files_and_prevents_path_traversal(
    spark, tables, out_dir
):
    tables.add(
        "landed_objects",
        [
            make_landed_object(path, "price\n1\n")
            for path in ("sold/a.tgz", "sold/b.tgz", "../../c.tgz")
        ],
    )
    landing.reland_legacy_objects(spark, tables.path, out_dir)
    intact_file, truncated_file = (
        Path(out_dir, "objects/sold", name) for name in ("a.csv.gz", "b.csv.gz")
    )
    stat_before = intact_file.stat()
    truncated_file.write_bytes(truncated_file.read_bytes()[:5])

    landing.reland_legacy_objects(spark, tables.path, out_dir)
    assert (intact_file.stat().st_ino, intact_file.stat().st_mtime_ns) == (
        stat_before.st_ino,
        stat_before.st_mtime_ns,
    )
    assert gzip.decompress(truncated_file.read_bytes()) == b"price\n1\n"
    assert [
        file.is_relative_to(f"{out_dir}/objects")
        for file in Path(out_dir).parent.rglob("c.csv.gz")
    ] == [True]


def test_replace_recollected_cities_is_idempotent(spark, any_dir, out_dir):
    stored_counts = Counter()
    for path, records in read_valid_objects(any_dir, "sold/").items():
        stored_counts[path.removeprefix("sold/").removesuffix(".tgz").upper()] += (
            len(records) - 1
        )
    counts_sql = "SELECT state_code || '-' || city, sum(len(items))::INT FROM planned_pages WHERE api = 'sold' GROUP BY 1"
    new_counts = dict(to_sorted_rows(run_sql(any_dir, f"WITH {PAGES} {counts_sql}")))
    expected = [
        (city, "kept", count, count)
        for city, count in stored_counts.items()
        if city not in new_counts
    ]
    expected += [
        (
            city,
            "replaced" if city in stored_counts else "added",
            stored_counts[city],
            count,
        )
        for city, count in new_counts.items()
    ]
    for _ in range(2):
        assert_same_rows(
            landing.replace_recollected_cities(spark, any_dir, out_dir), expected
        )


def test_objects_landed_between_runs_are_ingested(spark, tables, out_dir):
    tables.add("api_responses", []).add(
        "landed_objects",
        [make_landed_object(f"sold/AA-{c}.tgz", "price\n1\n") for c in ("Elm", "Oak")],
    )
    landing.replace_recollected_cities(spark, tables.path, out_dir)
    tables.add(
        "landed_objects",
        [
            make_landed_object(f"sold/AA-{city}.tgz", "price\n1\n2\n")
            for city in ("Fir", "elm")
        ],
    )
    expected = [
        ("AA-ELM", "kept", 3, 3),
        ("AA-FIR", "kept", 2, 2),
        ("AA-OAK", "kept", 1, 1),
    ]
    assert_same_rows(
        landing.replace_recollected_cities(spark, tables.path, out_dir), expected
    )


def test_stream_ingests_each_record_exactly_once(spark, any_dir):
    ids_by_group = defaultdict(list)
    for cells in reference_compiled_records(any_dir).values():
        ids_by_group[cells.get("address.state_code"), cells.get("prop_type")].append(
            cells.get("property_id")
        )
    expected = [
        (*group, len(ids), len(set(ids) - {None}))
        for group, ids in ids_by_group.items()
    ]
    assert_same_rows(stream_landed_objects(spark, any_dir), expected)


def test_reads_objects_directly_from_directory(spark, tmp_path):
    path = "sold/AA-St. Elm + 5%.tgz"
    (tmp_path / "sold").mkdir()
    (tmp_path / path).write_bytes(gzip.compress(b"price\n1\n"))
    records = landing.read_objects_verbatim(spark, "", objects_dir=str(tmp_path))
    assert to_sorted_rows(records) == [(path, 0, ("price",)), (path, 1, ("1",))]
