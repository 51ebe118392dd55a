"""CSV export round trip, CSV folder ingest, order staging with quarantine, and stored tables."""

from __future__ import annotations

import csv
import datetime
import decimal
import os
import random
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from growthlens import schemas
from growthlens.operators import staging
from growthlens.plans import jobs
from growthlens.sources.raw import read_raw
from growthlens.sources.tables import publish_view, read_table, save_table, save_tables
from tests.conftest import ts
from tests.util import ev, events


def test_stage_orders_quarantines_unparsable_time_text(spark):
    raw = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", "2018-01-17 17:35:41", "", "  ", None, "2018-02-17 00:00:00"),
            ("o2", "c1", "shipped", "2018-02-30 00:00:00", None, None, None, "2018-02-17 00:00:00"),
            ("o3", "c1", "Delivered", "2018-01-17T17:35:41", None, None, None, "2018-02-17 00:00:00"),
        ],
        schemas.SHOP_ORDERS,
    )
    staged, quarantine = staging.split_orders_on_time_text(raw)
    got = staged.collect()
    assert [r.order_id for r in got] == ["o1"]
    assert got[0].approved_at is None and got[0].delivered_carrier_at is None
    assert got[0].purchase_at == datetime.datetime(2018, 1, 17, 17, 35, 41)
    assert sorted(r.order_id for r in quarantine.collect()) == ["o2", "o3"]


def test_save_table_replaces_and_survives_a_new_catalog(spark, scratch):
    df = spark.createDataFrame([(1, decimal.Decimal("1.10"))], "a int, b decimal(10,2)")
    save_table(df, "t_replace", root=f"{scratch}/tables")
    save_table(df.union(df), "t_replace", root=f"{scratch}/tables")
    assert spark.table("t_replace").count() == 2
    spark.sql("DROP TABLE t_replace")
    assert read_table(spark, "t_replace", root=f"{scratch}/tables").count() == 2


def test_earlier_results_stay_readable_after_a_rebuild(spark, scratch):
    first = save_table(spark.range(3), "t_rebuilt", root=f"{scratch}/tables")
    save_table(spark.range(5), "t_rebuilt", root=f"{scratch}/tables")
    assert first.count() == 3 and spark.table("t_rebuilt").count() == 5


def test_event_feeds_are_sorted_together(spark, data_root):
    early = events(spark, [ev("early", ts("1999-01-01 00:00:00"), "u")])
    d = f"{data_root}/sf0.001"
    got = jobs.sort_web_events(spark, d, [early])
    assert got.where("position = 1").first().event_id == "early"
    assert got.count() == read_raw(spark, d, "web_events").count() + 1


def test_a_view_does_not_stand_in_for_the_stored_table(spark):
    publish_view(spark.range(3), "shadowed_numbers")
    save_table(spark.range(5), "shadowed_numbers")
    save_table(spark.range(7), "shadowed_numbers")
    assert read_table(spark, "shadowed_numbers").count() == 7
    assert spark.table("shadowed_numbers").count() == 3
    spark.catalog.dropTempView("shadowed_numbers")


def test_builds_at_the_same_time_all_succeed_and_readers_find_a_complete_one(spark, scratch):
    size, root = 500, f"{scratch}/shared_tables"

    def build(n):
        frame = spark.range(size).select((F.col("id") + 1000 * n).alias("id"), F.lit(n).alias("build"))
        return save_table(frame, "built_together", root).count()

    def read(_):
        rows = read_table(spark, "built_together", root).groupBy("build").count().collect()
        return [r["count"] for r in rows]

    build(0)
    with ThreadPoolExecutor(8) as pool:
        builds, reads = pool.map(build, range(1, 13)), pool.map(read, range(24))
        assert list(builds) == [size] * 12
        assert list(reads) == [[size]] * 24
    assert read(0) == [size]
    # New columns need a new table, also when several jobs bring them.
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: save_table(spark.range(n), "built_together", root), [7] * 4))
    assert read_table(spark, "built_together", root).columns == ["id"]
    spark.sql("DROP TABLE built_together")
    assert read_table(spark, "built_together", root).count() == 7


def test_one_write_serves_several_tables(spark, scratch):
    root = f"{scratch}/divided"
    tables = {"small_numbers": ["id"], "large_numbers": ["id", "note"], "no_numbers": ["note"]}
    rows = spark.range(10).withColumn("note", F.lit("x")).withColumn("_table", F.when(F.col("id") < 4, "small_numbers").otherwise("large_numbers"))
    for _ in range(2):
        stored = save_tables(rows, "_table", tables, root)
        assert {n: (t.count(), t.columns) for n, t in stored.items()} == {
            "small_numbers": (4, ["id"]), "large_numbers": (6, ["id", "note"]), "no_numbers": (0, ["note"])
        }
    for name, columns in tables.items():
        assert spark.table(name).columns == columns and spark.table(name).count() == stored[name].count()
        spark.sql(f"DROP TABLE {name}")
        assert read_table(spark, name, root).columns == columns
        assert read_table(spark, name, root).count() == stored[name].count()
