import numpy as np

from growthlens.llm.embedding_neighbours import Forest, near_vectors

from tests.llm.test_simhash import smallest_reachable


def brute(rows):
    def unit(v):
        if v is None or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, "f4").astype("f8")
        return v / np.linalg.norm(v)

    units = {i: unit(v) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}

    def linked(a, b):
        x, y = units[a], units[b]
        return a != b and labels[a] is not None and labels[a] == labels[b] and x is not None and y is not None and len(x) == len(y) and x @ y >= 0.98

    component = smallest_reachable(units, linked)
    return {i: (sum(linked(i, j) for j in units), component[i], component[i] == i) for i in units}


def test_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows, key = [], 1000
    for label in (1, 2, 3):
        for _ in range(25):
            centre = rng.normal(size=32)
            for _ in range(int(rng.integers(1, 7))):
                rows.append((key, (centre + rng.normal(size=32) * 0.09).tolist(), label))
                key -= 1
    hot = rng.normal(size=32).tolist()
    rows += [(2000 + n, hot, 1) for n in range(60)] + [(3000, hot, 2), (3001, (2 * np.array(hot)).tolist(), 1)]
    rows += [(4000, None, 1), (4001, [0.0] * 32, 1), (4002, [float("nan")] * 32, 1), (4003, hot, None), (4004, [None, 1.0], 1)]
    rows += [(4005, [1.0, 2.0], 1), (4006, [2.0, 4.0], 1), (4007, [float("inf")] * 32, 1), (4008, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as node", "2 as leaf")
    expected = brute(rows)
    for settings in (Forest(), Forest(leaf_rows=12), Forest(fit_rows=20, leaf_rows=9)):
        found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(frame, settings=settings).collect()}
        wrong = [k for k in expected if found[k] != expected[k]]
        assert len(found) == len(rows) and len(wrong) <= 0.02 * len(rows), wrong
        assert all(found[k][0] <= expected[k][0] for k in expected)
        if settings == Forest():  # one leaf holds everything
            assert not wrong
    assert near_vectors(frame.limit(0)).count() == 0
