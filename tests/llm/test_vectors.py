"""Links between vectors against all cosines."""

import numpy as np

from pricelake.llm import vector_codes
from pricelake.session import import_on_workers


def test_near_vectors_equal_all_cosines(spark, monkeypatch):
    import_on_workers(spark)
    random = np.random.default_rng(3)
    base = random.standard_normal((40, 16))
    found = np.concatenate([base, base[:20] + 0.05 * random.standard_normal((20, 16)), base[:5]])
    rows = [(i, [float(x) for x in v], i % 2 if i < 40 else (i - 40) % 20 % 2) for i, v in enumerate(found)]
    odd = [(100, None, 1), (101, [], 1), (102, [0.0] * 16, 1), (103, [float("nan")] * 16, 1), (104, rows[0][1], None), (105, [1.0], 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_codes.near_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")).collect()}
    unit = found / np.linalg.norm(found, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    for i in range(len(rows)):
        first = int(np.flatnonzero(near[i])[0])
        assert got[i] == (near[i].sum() - 1, first, first == i)
    assert all(got[i] == (0, i, True) for i, *_ in odd)


def test_smallest_linked():
    assert vector_codes.smallest_linked(5, np.array([4, 3]), np.array([3, 1])).tolist() == [0, 1, 2, 1, 1]
