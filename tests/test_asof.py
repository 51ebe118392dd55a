"""The bucketed as-of lookup against a brute-force scan, including ties, NULLs and a hot key."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import types as T

from growthlens.operators.asof import asof_latest

LEFT = T.StructType([T.StructField("lid", T.StringType()), T.StructField("k", T.StringType()), T.StructField("t", T.TimestampNTZType())])
RIGHT = T.StructType([T.StructField("rid", T.StringType()), T.StructField("k", T.StringType()), T.StructField("t", T.TimestampNTZType())])


def _brute(left, right):
    out = {}
    for lid, k, t in left:
        best = None
        if k is not None and t is not None:
            for rid, rk, rt in right:
                if rk == k and rt is not None and rt <= t:
                    if best is None or rt > best[1] or (rt == best[1] and rid < best[0]):
                        best = (rid, rt)
        out[lid] = best[0] if best else None
    return out


def test_asof_matches_brute_force(spark):
    rng = random.Random(11)
    base = datetime.datetime(2024, 1, 1)

    def t():
        return base + datetime.timedelta(minutes=rng.randrange(0, 5 * 24 * 60)) if rng.random() > 0.03 else None

    keys = ["hot"] * 8 + ["a", "b", "c", None]
    right = [(f"r{i:03d}", rng.choice(keys), t()) for i in range(300)]
    right += [(f"r9{i:02d}", "hot", right[i][2]) for i in range(10)]  # ties on time, different ids
    left = [(f"l{i:03d}", rng.choice(keys), t()) for i in range(300)]
    expected = _brute(left, right)
    ldf, rdf = spark.createDataFrame(left, LEFT), spark.createDataFrame(right, RIGHT)
    for bucket in (1, 60, 10_000):
        got = asof_latest(
            ldf, rdf, left_key="k", right_key="k", left_time="t", right_time="t", right_tiebreak="rid", bucket_minutes=bucket
        )
        rows = got.collect()
        assert len(rows) == len(left)
        assert {r.lid: (r.match.rid if r.match else None) for r in rows} == expected
