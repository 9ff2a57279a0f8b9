"""Runs of repeated words against a search through all periods and positions."""

import hashlib
import random

import numpy as np

from pricelake.llm.repeats import collapse_repeats, find_runs, repeat_report
from pricelake.llm.text import mix
from pricelake.session import import_on_workers


def plain_runs(own):
    """(start, end, period) of every run, from its definition."""
    out, n = [], len(own)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and own[j] == own[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and not any(all(own[k] == own[k + p] for k in range(i, j + q - p)) for p in range(1, q)):
                out.append((i, j + q, q))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def made_up(draw, n):
    """Words with repeats of many periods, some broken by another word."""
    own = []
    while len(own) < n:
        unit = [f"w{draw.randrange(draw.choice([2, 3, 50]))}" for _ in range(draw.choice([1, 1, 2, 3, 5, 8, 13, 17, 24, 32, 40, 61]))]
        part = (unit * draw.choice([1, 2, 4, 5, 7]))[: draw.randrange(1, 400)]
        if draw.random() < 0.3:
            part[draw.randrange(len(part))] = "other"
        own += part
    return own[:n]


def test_many_rows_at_once_equal_the_definition():
    draw = random.Random(2)
    rows = [made_up(draw, draw.choice([0, 1, 5, 6, 40, 200, 500])) for _ in range(60)] + [["a"] * 300, ["a", "b"] * 90]
    x = mix(np.array([hash(w) & (1 << 62) - 1 for own in rows for w in own], np.uint64))
    found = find_runs(x, np.cumsum([0, *map(len, rows)]))
    assert [tuple(r) for r in found.tolist()] == sorted((k, *run) for k, own in enumerate(rows) for run in plain_runs(own))


def test_tiles_and_whole_texts_give_the_same(spark):
    import_on_workers(spark)
    draw = random.Random(3)
    texts = [None, "", " \n", "a", " a a\ta a\na  a b"] + [" ".join(made_up(draw, n)) for n in (90, 700, 1500, 1500)]
    texts += ["z " * 900, " ".join([f"v{k}" for k in range(170)] * 5)] * 2
    docs = spark.createDataFrame([(k // 2, t, 0) for k, t in enumerate(texts)], "doc_id int, text string, runs int")
    want = []
    for k, text in enumerate(texts):
        own = (text or "").split()
        runs = plain_runs(own)
        gone = {i for a, b, q in runs for i in range(a + q, b)}
        want.append((k // 2, [(a, b - a, q) for a, b, q in runs], " ".join(w for i, w in enumerate(own) if i not in gone)))
    for tile in (8192, 256):
        got = [(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in collapse_repeats(docs, tile=tile).collect()]
        assert sorted(got) == sorted(want)
    report = {tuple(r)[1:] for r in repeat_report(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (0, None, None, None, None, sha(""), sha("")) in report
    assert (1, 0, 850, 170, 5000, sha("0,850,170\n"), sha(" ".join(f"v{k}" for k in range(170)))) in report
    assert collapse_repeats(docs.limit(0)).count() == 0
