import datetime

import pytest
from pyspark.sql import functions as F

from forecourt.operators import serving as ops
from forecourt.operators.summary import key_violations
from forecourt.plans import serving
from forecourt.schemas import SERVING_SCHEMA
from tests.helpers import assert_same_as_rows

D = datetime.date(2020, 1, 1)


def serving_rows(spark, rows):
    return spark.createDataFrame(rows, SERVING_SCHEMA)


def row(vin, price=1.0, miles=10):
    return (vin, "S", D, D, 2.0, price, miles, 0, 1.5)


def test_folder_table_replaces_only_when_keys_are_clean(spark, tmp_path):
    table = serving.FolderServingTable(spark, str(tmp_path / "cars"))
    table.ensure()
    assert table.read().count() == 0 and table.read().schema == SERVING_SCHEMA
    assert table.replace(serving_rows(spark, [row("a"), row("b")])) == 2
    assert table.replace(serving_rows(spark, [row("c")])) == 1
    assert [r["vin"] for r in table.read().collect()] == ["c"]
    for bad in ([row(None), row("d")], [row("d"), row("d", 2.0)]):
        with pytest.raises(serving.KeyViolationError) as refused:
            table.replace(serving_rows(spark, bad))
        assert refused.value.keys
        assert [r["vin"] for r in table.read().collect()] == ["c"]
    assert table.read().schema == SERVING_SCHEMA


def test_publish_to_folder_leaves_absent_folder_absent(spark, sf001, tmp_path):
    out = serving.publish_to_folder_job(spark, sf001, str(tmp_path))
    assert out.count() == 0 and out.schema == SERVING_SCHEMA
    assert not (tmp_path / "published").exists()


def test_publish_listings_refused_keeps_served_rows(spark, sf001, tmp_path):
    out = serving.publish_listings_job(spark, sf001, str(tmp_path))
    assert_same_as_rows(out, [tuple(r) for r in serving.served(spark, sf001).collect()])


def test_upsert_replaces_incoming_keeps_others_and_is_idempotent(spark):
    existing = serving_rows(spark, [row("a", 1.0), row("b", 1.0)])
    incoming = serving_rows(spark, [row("b", 9.0), row("c", 3.0), row(None, 4.0)])
    merged = ops.upsert_by_key(existing, incoming)
    assert {r["vin"]: r["price"] for r in merged.collect()} == {"a": 1.0, "b": 9.0, "c": 3.0}
    again = ops.upsert_by_key(merged, incoming)
    assert_same_as_rows(again, [tuple(r) for r in merged.collect()])
    assert ops.quarantine_null_keys(incoming).count() == 1


def test_serving_changes(spark):
    old = serving_rows(spark, [row("a"), row("b"), row("d")])
    new = serving_rows(spark, [row("b"), row("c"), row("d", 5.0), row(None)]).withColumn(
        "predicted_price", F.lit(99.0))
    got = {r["vin"]: r["change"] for r in ops.serving_changes(old, new).collect()}
    assert got == {"a": "delete", "c": "insert", "d": "update"}


def test_key_violations(spark):
    df = serving_rows(spark, [row("a"), row("A"), row("b"), row("b"), row(None), row(None)])
    got = {r["vin"]: r["rows"] for r in key_violations(df).collect()}
    assert got == {"b": 2, None: 2}


def test_republish_rows_read_from_the_table_itself(spark, tmp_path):
    table = serving.FolderServingTable(spark, str(tmp_path / "cars"))
    table.replace(serving_rows(spark, [row("a", 1.0), row("b", 2.0)]))
    rescored = table.read().withColumn("predicted_price", F.col("price") * 2)
    assert table.replace(rescored) == 2
    assert {r["vin"]: r["predicted_price"] for r in table.read().collect()} == {"a": 2.0, "b": 4.0}


def test_stage_folder_is_replaced_whole(spark, tmp_path):
    from forecourt.schemas import CLEAN_LISTING_SCHEMA
    from forecourt.sources import read_stage, write_stage

    path = str(tmp_path / "stage")
    first = spark.createDataFrame([("a", "S", D, D, 1.0, 2.0, 3.0, 0)], CLEAN_LISTING_SCHEMA)
    second = spark.createDataFrame([("b", None, None, D, 1.0, 2.0, 3.0, None)], CLEAN_LISTING_SCHEMA)
    write_stage(first, path)
    write_stage(second, path)
    assert [r["vin"] for r in read_stage(spark, path).collect()] == ["b"]
    write_stage(spark.createDataFrame([], CLEAN_LISTING_SCHEMA), path)
    back = read_stage(spark, path)
    assert back.count() == 0 and back.schema == CLEAN_LISTING_SCHEMA


def test_refused_jdbc_publish_never_connects(spark):
    # A made-up URL nothing listens on: reaching it would raise a connection error instead.
    table = serving.JdbcServingTable(spark, "jdbc:postgresql://127.0.0.1:9/none", "cars", {"user": "u"})
    with pytest.raises(serving.KeyViolationError):
        table.replace(serving_rows(spark, [row(None), row("a")]))


def test_publish_command_takes_a_stored_run_and_fails_when_refused(spark, tmp_path):
    from forecourt.__main__ import main
    from forecourt.plans.training import SCORED_STAGE
    from forecourt.sources import write_stage

    run, table = str(tmp_path / "run"), str(tmp_path / "cars")
    with pytest.raises(FileNotFoundError):
        main(["publish", run, table], spark)
    names = {"stocknum": "stock_num", "firstseen": "first_seen", "lastseen": "last_seen", "price": "ask_price"}

    def store(*rows):
        write_stage(serving_rows(spark, list(rows)).withColumnsRenamed(names), f"{run}/{SCORED_STAGE}")

    store(row("a"), row("b"))
    assert main(["publish", run, table], spark) == {"rows_to_publish": 2, "null_keys": 0, "repeated_keys": 0, "published": True, "rows_served": 2}
    for bad in ([row(None), row("c")], [row("c"), row("c", 2.0)]):
        store(*bad)
        with pytest.raises(SystemExit) as refused:
            main(["publish", run, table], spark)
        assert refused.value.code
    assert serving.FolderServingTable(spark, table).read().count() == 2
    store(row(None), row("c"))
    assert main(["publish", run, table, "--skip-null-vins"], spark)["rows_served"] == 1
