"""Tests that stored data round-trips unchanged and that interrupted writes never publish partial output."""

import gzip
import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from hearthmark.plans import collection, collection_sql, landing, landing_sql
from hearthmark.sources import city_store, csv_folders
from hearthmark.sources.city_store import CityStore, CsvCityStore
from hearthmark.sources.csv_files import read_csv
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.versions import VersionedFolder
from hearthmark.sources.worklist_file import read_worklist, write_worklist
from hearthmark.sources.workspace import get_shared_dir
from tests.samples import make_offer, make_worklist_line
from tests.support import (
    assert_matches_sql,
    parse_utc,
    get_published_version,
    to_sorted_rows,
)


def generate_csv_edge_cases(alphabet: str, count: int) -> list[str]:
    """Generate synthetic strings containing CSV delimiters, quotes, escapes and null markers."""
    rng = random.Random(5)
    tokens = [*alphabet, *" ,\"\\\n\r\t#?'=/%\x00\x85", "\r\n", '""', "null", "\\N"]
    return [
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(count)),
    ]


def test_version_is_published_atomically(spark, out_dir):
    folder = VersionedFolder(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        folder.current()
    folder.publish(numbers=spark.range(2))
    with pytest.raises(InterruptedError), folder.new_version() as version:
        version.write(numbers=spark.range(5))
        raise InterruptedError
    assert folder.current().read("numbers").count() == 2

    folder.publish(numbers=spark.range(3))
    assert [
        (version.number, version.read("numbers").count())
        for version in folder.versions()
    ] == [(0, 2), (1, 3)]


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("kind", [CityStore, CsvCityStore])
def test_replacing_city_preserves_other_cities(spark, out_dir, kind):
    store = kind(VersionedFolder(spark, out_dir), ("state", "city"))
    key_schema = "state STRING, city STRING"
    existing_rows = [
        ("AA", "Elm", 1),
        ("AA", "Elm", 2),
        ("AA", "elm", 3),
        ("AA", "Ash", 4),
        ("BB", "", 5),
    ]
    store.replace(create_small_df(spark, existing_rows, f"{key_schema}, id INT"))
    replacement_df = create_small_df(
        spark, [("AA", "Elm", 6, "new")], f"{key_schema}, id INT, note STRING"
    )
    store.replace(
        replacement_df,
        create_small_df(spark, [("AA", "Elm"), ("AA", "Ash")], key_schema),
    )
    assert to_sorted_rows(store.read()) == [
        ("AA", "Elm", 6, "new"),
        ("AA", "elm", 3, None),
        ("BB", "", 5, None),
    ]


def test_skewed_city_is_written_by_multiple_tasks(spark, out_dir):
    df = spark.range(4000).selectExpr(
        "'AA' AS state", "if(id < 2000, 'Big', string(id % 5)) AS city", "id"
    )
    CsvCityStore(VersionedFolder(spark, out_dir), ("state", "city")).replace(df)
    assert (
        len(list(Path(out_dir).glob("*/listings/by-state=AA/by-city=Big/*.csv.gz"))) > 2
    )


def test_csv_store_reads_without_listing_partition_directories(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(csv_folders, "RECORDS_PER_FILE", 2)
    df = spark.range(100).selectExpr(
        "'AA' AS state", "concat('c', id % 20) AS city", "id", "id / 7 AS share"
    )
    store = CsvCityStore(VersionedFolder(spark, out_dir), ("state", "city"))
    store.replace(df)
    assert not [file for file in store.read().inputFiles() if file.endswith(".csv.gz")]
    spark_csv_df = read_csv(
        spark, store.folder.current().path_of("listings"), df.schema
    )
    assert (
        to_sorted_rows(store.read())
        == to_sorted_rows(spark_csv_df)
        == to_sorted_rows(df)
        and len(spark_csv_df.inputFiles()) >= 60
    )


def test_csv_store_reads_versions_with_and_without_file_manifest(
    spark, out_dir, monkeypatch
):
    store = CsvCityStore(VersionedFolder(spark, out_dir), ("state", "city"))
    schema = "state STRING, city STRING"
    store.replace(create_small_df(spark, [("AA", "Ash")], schema))
    monkeypatch.setattr(city_store, "arrow_reaches", lambda *_: False)
    store.replace(create_small_df(spark, [("AA", "Elm")], schema))
    assert [version.has("files") for version in store.folder.versions()] == [
        True,
        False,
    ]
    assert to_sorted_rows(store.read()) == [("AA", "Ash"), ("AA", "Elm")]


def test_landing_offers_is_lossless_and_idempotent(spark, tables, out_dir):
    edge_cases = generate_csv_edge_cases("aÉł🏡﻿", 80)
    rows = [
        make_offer(i, city=text, prop_type=text[::-1], tags=[text, None, ""])
        for i, text in enumerate(edge_cases)
    ]
    rows += [
        make_offer(
            -1,
            tags=[],
            beds=math.nan,
            list_price=0.1 + 0.2,
            collected_at=parse_utc("1999-12-31 23:59:59.999999"),
        ),
        make_offer(-2, city="x" * 20_000, prop_type="", building_size=None),
        make_offer(-3, city=""),
        make_offer(-4, state=None),
        make_offer(-5, address=None),
    ]
    tables.add("offers", rows * 2)
    for _ in range(2):
        assert_matches_sql(
            landing.land_offers_by_city(spark, tables.path, out_dir),
            tables.path,
            landing_sql.LANDED_OFFERS,
        )
    assert to_sorted_rows(
        get_published_version(spark, f"{out_dir}/quarantine")
        .read("offers")
        .select("offer_id")
    ) == [(-3,), (-4,), (-5,)]
    file = next(Path(out_dir).glob("offers/*/listings/by-state=AA/by-city=a/*.csv.gz"))
    assert gzip.decompress(file.read_bytes()).startswith(b'"offer_id","property_id"')


def test_worklist_round_trips_through_latin1(spark, tables, out_dir):
    edge_cases = [*generate_csv_edge_cases("aÉñÿï»¿", 200), "", None, "Cañada"]
    lines = [
        make_worklist_line(i, text, state=text) for i, text in enumerate(edge_cases)
    ]
    tables.add(
        "city_log",
        [
            *lines,
            make_worklist_line(-1, "Kōł"),
            make_worklist_line(-2, "Elm", "２０２０"),
        ],
    )
    result = collection.city_log_latin1_round_trip(spark, tables.path, out_dir)

    assert len(
        assert_matches_sql(result, tables.path, collection_sql.LATIN1_WORKLIST)
    ) == len(lines)
    assert to_sorted_rows(
        get_published_version(spark, out_dir).read("quarantine").select("line_no")
    ) == [(-1,), (-2,)]
    assert any(
        b"Ca\xf1ada" in file.read_bytes()
        for file in Path(out_dir).glob("*/worklist/*.csv")
    )


def test_failed_overwrite_preserves_previous_worklist(spark, tables, out_dir):
    collection.city_log_latin1_round_trip(
        spark, tables.add("city_log", [make_worklist_line(1, "Elm")]).path, out_dir
    )
    folder = VersionedFolder(spark, out_dir)
    failing_df = read_worklist(folder).selectExpr(
        "* EXCEPT (city)", "string(raise_error('stopped')) AS city"
    )
    with pytest.raises(Exception, match="stopped"):
        write_worklist(failing_df, folder)
    assert to_sorted_rows(read_worklist(folder).select("line_no", "city")) == [
        (1, "Elm")
    ]
