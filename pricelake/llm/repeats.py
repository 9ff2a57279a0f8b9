"""Stretches of a text in which the same words come again and again.

A run is a stretch of consecutive words with smallest period q, at least 4 * q
and at least six words long, that no neighbouring word extends. A text is cut
into overlapping tiles, longer ones for longer periods, so that one very long
text is the work of many tasks. Tiles are solved on their own. What they find
of the same run overlaps by more than a period, so the fragments of each text
and period are put together again by their positions alone.

Within a tile, periods are taken by octaves. A run whose period lies between m
and 2 * m holds one of the boundaries 2 * m words apart, together with the m
words after it and what equals them one period later. Fingerprints of m words,
doubled from octave to octave, show these places; at each, the Z-values of the
boundary, how far the text agrees with itself one period later to the right and
to the left, give the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.stage import staged
from pricelake.llm.text import mix, runs, span_hashes, text_bytes, words

#: A run holds at least so many periods, and so many words.
PERIODS, WORDS = 4, 6
#: Words of the tiles for the shortest periods, and how much longer tiles and periods are in each further class.
TILE, WIDER = 8192, 8
#: Periods below this are compared word by word.
SHORT = 16
RUNS = "array<struct<start: long, length: long, period: long>>"


@cache
def _least_factors(limit: int) -> np.ndarray:
    """The smallest prime factor of every number below `limit`."""
    out = np.arange(limit)
    for k in range(2, int(limit**0.5) + 1):
        if out[k] == k:
            own = out[k * k :: k]
            own[own == np.arange(k * k, limit, k)] = k
    return out


def _agreement(x: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The Z-values of a boundary: the range around `at` in which each word equals the one a period later."""
    last, step = at, 4 * period
    while last + period < len(x):
        own = x[last : last + step]
        other = x[last + period : last + period + step]
        apart = np.flatnonzero(own[: len(other)] != other)
        if len(apart):
            last += int(apart[0])
            break
        last, step = last + len(other), step * 2
    first, step = at, 4 * period
    while first:
        low = max(0, first - step)
        apart = np.flatnonzero(x[low:first] != x[low + period : first + period])
        if len(apart):
            first = low + int(apart[-1]) + 1
            break
        first, step = low, step * 2
    return first, last


def _repeats_within(x: np.ndarray, start: int, period: int) -> bool:
    """True when the first period of a run is itself made of equal parts."""
    factors, rest, own = _least_factors(SHORT), period, x[start : start + period]
    while rest > 1:
        part = period // int(factors[rest])
        rest //= int(factors[rest])
        if np.array_equal(own[part:], own[:-part]):
            return True
    return False


def find_runs(x: np.ndarray, at: np.ndarray, low: int = 1, high: int | None = None) -> np.ndarray:
    """All runs with periods from `low` (a power of two) to below `high` in rows of word hashes.

    Row k is x[at[k] : at[k + 1]]. Returns (row, start, end, period) with
    positions within the row. A value of its own after each row keeps runs
    from crossing into the next.
    """
    sizes = np.diff(at)
    most = int(sizes.max(initial=0)) // PERIODS
    high = most + 1 if high is None else min(high, most + 1)
    rows = np.arange(len(sizes))
    x = np.insert(x, at[1:], mix(np.uint64(1 << 63) + rows.astype(np.uint64)))
    at = at + np.arange(len(at))
    found: list[tuple[int, int, int]] = []
    for period in range(low, min(high, SHORT)):
        edges = np.flatnonzero(np.diff(x[period:] == x[:-period], prepend=False, append=False)).reshape(-1, 2)
        long = edges[:, 1] - edges[:, 0] >= max(WORDS, PERIODS * period) - period
        found += [(a, b + period, period) for a, b in edges[long].tolist() if not _repeats_within(x, a, period)]
    out = [(np.searchsorted(at, a, "right") - 1, a, b, q) for a, b, q in found]
    out = [(int(rows[k]), a - int(at[k]), b - int(at[k]), q) for k, a, b, q in out]

    prints, m = x, 1  # a fingerprint of the m words from each position on
    while m < high:
        if m >= max(low, SHORT):
            use = np.diff(at) > PERIODS * m
            if not use.all():  # go on with those rows that are long enough
                keep = np.repeat(use, np.diff(at))
                sizes = np.diff(at)[use]
                x, prints, rows, at = x[keep], prints[keep], rows[use], np.concatenate(([0], np.cumsum(sizes)))
            for first, last, period in _octave(x, prints, m):
                if period < high and last - first >= PERIODS * period:
                    k = int(np.searchsorted(at, first, "right")) - 1
                    out.append((int(rows[k]), first - int(at[k]), last - int(at[k]), period))
        later = np.concatenate([prints[m:], mix(np.arange(min(m, len(prints)), dtype=np.uint64) + np.uint64(m << 40))])
        prints, m = mix(prints * np.uint64(0x9E3779B97F4A7C15) + later), m * 2
    return np.array(sorted(set(out)), np.int64).reshape(-1, 4)


def _octave(x: np.ndarray, prints: np.ndarray, m: int) -> Iterator[tuple[int, int, int]]:
    """Ranges with a smallest period from m to 2 * m - 1 around the boundaries, which stand 2 * m words apart."""
    spare = 4 * m + -len(x) % (2 * m)
    padded = np.concatenate([prints, mix(np.arange(spare, dtype=np.uint64) + np.uint64(m << 41))])
    table = padded[: len(padded) - 2 * m].reshape(-1, 2 * m)
    block, shift = np.nonzero(table[:, m:] == table[:, :1])
    at, period = block * 2 * m, shift + m
    # A run agrees with itself over three periods, so also over the m words after these, or before.
    before = np.maximum(at - m, 0)
    more = (padded[at + m] == padded[at + m + period]) | ((at >= m) & (padded[before] == padded[before + period]))
    at, period = at[more], period[more]
    factors, rest, smaller = _least_factors(2 * m), period, np.zeros(len(at), bool)
    while (rest > 1).any():
        part = np.where(rest > 1, period // factors[rest], 0)
        end = at + period - m
        smaller |= (part > 0) & (padded[at] == padded[at + part]) & (padded[end] == padded[end + part])
        rest = np.where(rest > 1, rest // np.maximum(factors[rest], 1), 1)
    at, period = at[~smaller], period[~smaller]
    order = np.lexsort((at, period))
    seen, until = 0, 0
    for a, q in zip(at[order].tolist(), period[order].tolist(), strict=True):
        if q == seen and a < until:
            continue
        first, last = _agreement(x, a, q)
        seen, until = q, last
        if last > first:
            yield first, last + q, q


def _hashes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ranges of rows with the hashes of their words, and the words before each row."""
    data, at = text_bytes(column)
    for i, j in runs(at):
        own = data[at[i] : at[j]]
        starts, ends, before = words(own, at[i : j + 1] - at[i])
        yield i, j, span_hashes(own, starts, ends), before


def _collapsed(text: str | None, found: list[tuple[int, int, int]]) -> str:
    """The words of a text joined by one space, without those after the first period of each run (start, end, period)."""
    own = (text or "").encode().split()  # bytes are split at ASCII white space only
    if found:
        keep = np.ones(len(own), bool)
        for start, end, period in found:
            keep[start + period : end] = False
        own = [own[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(own).decode()


def _result(ids: pa.Array, texts: list[str | None], found: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
    every = [[{"start": a, "length": b - a, "period": q} for a, b, q in sorted(own, key=lambda r: (r[0], r[2]))] for own in found]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.RecordBatch.from_arrays([ids, pa.array(every, kind), pa.array(list(map(_collapsed, texts, found)), pa.string())], ["id", "runs", "text"])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve texts that are one tile each, many at once."""
    for batch in batches:
        for i, j, x, at in _hashes(batch.column(1)):
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(i, j)]
            for row, *run in find_runs(x, at).tolist():
                found[row].append(tuple(run))
            yield _result(batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i).to_pylist(), found)


def tiles(n: int, tile: int) -> Iterator[tuple[int, int, int, int]]:
    """Tiles of a text of n words: first and last word, lowest period, and the period that it stays below (0: none).

    Neighbours share a quarter of their words, which is eight times the
    longest period looked for in them. So each word of a run is at least four
    periods away from both ends of some tile.
    """
    low = 1
    while n > tile:
        high = tile // 32
        for first in range(0, n - tile // 4, tile - tile // 4):
            yield first, min(n, first + tile), low, high
        low, tile = high, tile * WIDER
    yield 0, n, low, 0


def _cut(tile: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, x, at in _hashes(batch.column(1)):
                for k in range(i, j):
                    own = x[at[k - i] : at[k - i + 1]]
                    for first, last, low, high in tiles(len(own), tile):
                        yield pa.RecordBatch.from_pylist([{"row": batch.column(0)[k].as_py(), "first": first, "low": low, "high": high, "words": own[first:last].tobytes()}])

    return run


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["row", "start", "end", "period"]
    for batch in batches:
        for tile in batch.to_pylist():
            x = np.frombuffer(tile["words"], np.uint64)
            found = find_runs(x, np.array([0, len(x)]), tile["low"], tile["high"] or None)
            columns = [np.full(len(found), tile["row"]), found[:, 1] + tile["first"], found[:, 2] + tile["first"], found[:, 3]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[(r["start"], r["end"], r["period"]) for r in own or []] for own in batch.column(2).to_pylist()]
        yield _result(batch.column(0), batch.column(1).to_pylist(), found)


def stitched(fragments: DataFrame) -> DataFrame:
    """Whole runs from fragments (row, start, end, period) that overlap by at least their period."""
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") > reach - F.col("period"), F.lit(True)).cast("long")
    parts = fragments.withColumn("new", new).withColumn("number", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy("row", "period", "number").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("number")


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tile: int = TILE) -> DataFrame:
    """Find all runs in every whole text, and leave only the first period of each.

    Returns one row per input row: the id, runs (start and length in words,
    and period, by start and then period) and the text that is left, its words
    joined by one space. Words are compared by 64-bit hashes. A null or blank
    text has no runs and an empty rest; repeated rows count each.

    Texts that may have more than `tile` words are dealt out as tiles.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    long = F.coalesce(F.octet_length("text") >= 2 * tile, F.lit(False))
    short = rows.filter(~long).mapInArrow(_whole, f"id {kind}, runs {RUNS}, text string")

    texts = staged(rows.filter(long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    # Dealt out anew, so that the tiles of one text meet different tasks.
    parts = texts.select("row", "text").mapInArrow(_cut(tile), "row long, first long, low long, high long, words binary").repartition("row", "first", "low")
    found = stitched(parts.mapInArrow(_solve, "row long, start long, end long, period long"))
    found = found.groupBy("row").agg(F.collect_list(F.struct("start", "end", "period")).alias("found"))
    whole = texts.join(found, "row", "left").select("id", "text", "found").mapInArrow(_finish, f"id {kind}, runs {RUNS}, text string")
    return short.unionAll(whole).select(F.col("id").alias(id_col), "runs", F.col("text").alias("text"))


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tile: int = TILE) -> DataFrame:
    """For every text the number of runs, the one with most periods, and checksums.

    Columns: the id, n_runs; start, length, period and exponent_milli (periods
    in thousandths) of the run with the greatest length / period, the first of
    several, null without runs; the SHA-256 of all runs as lines of
    `start,length,period`, and that of the text that is left.
    """
    rows = collapse_repeats(docs, id_col, text_col, tile)
    better = lambda best, x: F.when(x["length"] * best["period"] > best["length"] * x["period"], x).otherwise(best)
    rows = rows.withColumn("best", F.when(F.size("runs") > 0, F.reduce("runs", F.get("runs", F.lit(0)), better)))
    line = lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))
    return rows.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2(F.col("text"), 256).alias("collapsed_sha256"),
    )
