"""Incremental refresh: late events that merge, split and renumber sessions; redone batches; dimension upserts."""

from __future__ import annotations

import datetime
import pathlib
import tempfile

import pytest

from pyspark.sql import functions as F
from growthlens.functions.keys import packed_id, unpacked_id
from growthlens.operators import sessions
from tests.util import events


def _state(scratch):
    return tempfile.mkdtemp(prefix="state-", dir=scratch)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_packed_ids_are_short_and_stay_different(spark):
    ids = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "0123456789abcdef" * 2 + "\n", "ab", "", "caf\u00e9", "f" * 17, None]
    packed = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", packed_id("id"))
    rows = packed.select("id", unpacked_id("packed").alias("back"), F.length("packed").alias("n"), "packed").collect()
    assert [r.back for r in rows] == [r.id for r in rows]
    assert len({r.packed and bytes(r.packed) for r in rows if r.id is not None}) == len(ids) - 1
    assert next(r.n for r in rows if r.id == ids[0]) == 17
