"""The pooled z-test, its p-value approximation and hash-based arm assignment."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from growthlens.functions.keys import hash_arm
from growthlens.functions.stats import normal_two_sided_p
from growthlens.operators import experiments


def _summary(spark, rows):
    return spark.createDataFrame(rows, "ab_group string, visitors long, conversions long")


def test_worked_example(spark):
    r = experiments.ab_ztest(_summary(spark, [("control", 1000, 100), ("test", 1000, 130)])).collect()[0]
    assert r.difference == pytest.approx(0.03)
    assert r.z_score == pytest.approx(2.102741, abs=1e-6)
    assert r.p_value == pytest.approx(0.035488, abs=1e-6)
    assert r.significant is True


def test_wrong_arm_sets_give_no_row(spark):
    assert experiments.ab_ztest(_summary(spark, [("control", 10, 1)])).count() == 0
    three = [("control", 10, 1), ("test", 10, 2), ("other", 10, 3)]
    assert experiments.ab_ztest(_summary(spark, three)).count() == 0


def test_zero_standard_error(spark):
    r = experiments.ab_ztest(_summary(spark, [("control", 10, 0), ("test", 10, 0)])).collect()[0]
    assert r.z_score is None and r.p_value is None and r.significant is False


def test_p_value_against_erfc(spark):
    zs = [0.0, 0.3, 1.0, 1.96, 2.5, 4.0, 6.0, -2.2]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(normal_two_sided_p(F.col("z"))).collect()]
    for z, p in zip(zs, got):
        assert p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-6)


def test_hash_arms(spark):
    # MD5 prefixes of these ids read as 3833023709, 655104776, 1395293070, 2072863485.
    df = spark.createDataFrame([("u1",), ("u2",), ("u3",), ("u4",), (None,)], "id string")
    got = [r[0] for r in df.select(hash_arm("id")).collect()]
    assert got == ["control", "test", "test", "control", None]


def test_lift(spark):
    r = experiments.conversion_lift(_summary(spark, [("control", 1000, 100), ("test", 1000, 130)])).collect()[0]
    assert r.absolute_lift == pytest.approx(0.03) and r.relative_lift == pytest.approx(0.3)
    r = experiments.conversion_lift(_summary(spark, [("control", 10, 0), ("test", 10, 1)])).collect()[0]
    assert r.relative_lift is None
