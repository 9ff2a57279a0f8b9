"""Finds documents of nearly equal word sequences, by hashes of bands of their shingles.

A document's shingles are dealt by hash into m bands, and each band keeps the
exclusive or of its shingles' hashes. If the sets of two documents may differ
in d shingles and there are more than d bands, some band is equal in both, so
a join on (band, hash) misses no pair. As d grows with the set, m is fixed for
each class of sizes.

The d shingles fall into bands at random and leave at least a share 1/e of
them equal. Of many bands, the first 64 are therefore enough: all of them
differ for about one pair in 10**12 at the least similarity, and for fewer
above it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.graph import components, roots
from pricelake.llm.stage import staged
from pricelake.llm.text import mix, runs, shingle_sets, text_bytes

#: 64-bit words of the parity sketch of a whole set, by which candidates are compared first.
WORDS = 8
SKETCH = [f"s{i}" for i in range(WORDS)]
#: Long sets flip every bit of that sketch by chance. They are also compared by one such sketch for each of these
#: slices of their shingles: every 8th, 64th and 512th by hash. Each is a part of the one before.
SLICES = (8, 64, 512)
#: Bits of the maps that tell a scan of the texts which documents are to be compared.
MARKS = 1 << 26
#: Bands of a set that are joined, out of however many it has.
JOINED = 64
#: How often a set is dealt into bands at most, while too many stay empty.
DEALS = 8
#: Sizes at which a new class begins.
CLASSES = [1]
while CLASSES[-1] < 1 << 40:
    CLASSES.append(max(CLASSES[-1] + 1, CLASSES[-1] * 3 // 2))


def band_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's bands, for every size class that a similar set may fall in.

    A pair belongs to the class of its larger set. Bands without shingles
    are equal in many documents and are left out. If a set has so many of them
    that all equal bands of a pair might be of that kind, the other set has as
    many, and both are dealt into bands anew; the last deal keeps empty bands.
    """
    out = []
    n = len(found)
    for k in range(bisect_right(CLASSES, n) - 1, bisect_right(CLASSES, 100 * n // percent)):
        most = 2 * (CLASSES[k + 1] - 1) * (100 - percent) // (100 + percent)
        if not most:
            continue  # only equal sets are similar enough
        spare = 1 + most // 16
        bands = most + 1 + spare
        joined = min(bands, JOINED)
        dealt = found
        for deal in range(DEALS):
            own = dealt if joined == bands else dealt[: np.searchsorted(dealt, np.uint64(-(-(joined << 32) // bands) << 32))]
            band = ((own >> np.uint64(32)) * np.uint64(bands)) >> np.uint64(32)
            new = np.ones(len(band), bool)
            np.not_equal(band[1:], band[:-1], out=new[1:])
            first = np.flatnonzero(new)
            enough = joined < bands or bands - len(first) <= spare
            if len(band):
                place, bits = band[first], np.bitwise_xor.reduceat(own, first)
                if not enough and deal == DEALS - 1:
                    empty = np.setdiff1d(np.arange(bands, dtype=np.uint64), place)
                    place, bits = np.concatenate([place, empty]), np.concatenate([bits, np.zeros(len(empty), np.uint64)])
                out.append(mix(bits ^ mix(place + np.uint64((k + 1 << 40) + (deal << 32)))))
            if enough:
                break
            dealt = np.sort(mix(dealt + np.uint64(1)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def parity_bits(found: np.ndarray) -> np.ndarray:
    """The parity sketch of a set of hashes as 64-bit words."""
    odd = np.bincount(((found >> np.uint64(8)) % np.uint64(64 * WORDS)).astype(np.int64), minlength=64 * WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8")


def _sketches(n_words: int, percent: int):
    """For each row: id, set size, a 128-bit print of the set, the parity sketch of the whole set, those of its slices, and the band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, j - i) for b in batches for i, j in runs(text_bytes(b.column(1))[1])):
            sizes, prints, bits, slices, keys = [], [], [], [], []
            for found in shingle_sets(batch.column(1), n_words):
                sizes.append(len(found))
                prints.append((found.sum(), np.bitwise_xor.reduce(mix(found + np.uint64(1)))))
                bits.append(parity_bits(found))
                keys.append(band_keys(found, percent))
                for s in SLICES:
                    found = found[(found >> np.uint64(20)) % np.uint64(s) == 0]
                    slices.append(parity_bits(found))
            ends = np.cumsum([0, *map(len, keys)])
            flat = pa.array(np.concatenate(keys).view(np.int64))
            prints, bits = np.array(prints, np.uint64).view(np.int64), np.array(bits, np.int64)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), *[pa.array(np.ascontiguousarray(x)) for x in (*prints.T, *bits.T)]]
            starts = pa.array(np.arange(len(sizes) + 1) * WORDS * len(SLICES), pa.int32())
            lists = [pa.ListArray.from_arrays(starts, pa.array(np.concatenate(slices))), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)]
            yield pa.RecordBatch.from_arrays([*columns, *lists], ["id", "n", "p0", "p1", *SKETCH, "slices", "keys"])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (key, id) in order, those whose key occurs at least twice, with the key's first id as pivot.

    Reads batch by batch and keeps one row, so a key of any size will do.
    """
    last: tuple[int, int, int, bool] | None = None  # key, pivot, id, and whether that row is still to be given out
    for batch in batches:
        key, own = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(key):
            continue
        pivot = np.full(len(key), 0)
        new = np.diff(key, prepend=key[0]) != 0
        new[0] = last is None or key[0] != last[0]
        first = np.flatnonzero(new)
        if not new[0]:
            pivot[: first[0] if len(first) else len(key)] = last[1]
            if last[3]:
                key, own, pivot = np.append(key, last[0]), np.append(own, last[2]), np.append(pivot, last[1])
                new = np.append(new, False)
        n = batch.num_rows
        pivot[first[0] if len(first) else n : n] = np.repeat(own[first], np.diff(np.append(first, n)))
        alone = new.copy()
        alone[: n - 1] &= new[1:n]
        last = (int(key[n - 1]), int(pivot[n - 1]), int(own[n - 1]), bool(alone[n - 1]))
        keep = ~alone
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (key, own, pivot)], ["key", "id", "pivot"])


def _similar_enough(a: str, b: str, percent: int):
    """What sizes and parity bits alone say about a pair; true for every pair that is similar."""
    size = F.col(f"{a}.n") + F.col(f"{b}.n")
    apart = sum(F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH)
    return (100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n")) & ((100 + percent) * apart <= (100 - percent) * size)


def _slices_agree(a: str, b: str, percent: int):
    """Whether the slices' sketches allow a pair to be similar.

    A slice holds its share of the shingles in which a pair differs, give or
    take; the room left for chance excludes a similar pair about once in 10**12.
    """
    agree = F.lit(True)
    for k, s in enumerate(SLICES):
        words = range(k * WORDS, (k + 1) * WORDS)
        apart = sum(F.bit_count(F.get(f"{a}.slices", F.lit(i)).bitwiseXOR(F.get(f"{b}.slices", F.lit(i)))) for i in words)
        share = (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n")) / (100 + percent) / s
        agree = agree & (apart <= share + 7 * F.sqrt(share) + 10)
    return agree


def _mark(ids: DataFrame) -> np.ndarray:
    """A bitmap of the hashes of ids: at most MARKS / 64 rows reach the driver, whatever the input."""
    bit = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    one = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    found = ids.select(bit.alias("bit")).select(F.floor(F.col("bit") / 64).cast("int").alias("word"), one.alias("one")).groupBy("word").agg(F.bit_or("one").alias("bits")).toPandas()
    out = np.zeros(MARKS // 64, np.int64)
    out[found["word"]] = found["bits"]
    return out


def _links(rows: DataFrame, pairs: DataFrame, sketches: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The rows of `pairs` (a, b and more) whose whole sets are similar enough.

    Pairs that the sketches of the slices rule out are dropped first.
    Sets are made again from the texts, in the tasks that read them, for
    marked documents only. So texts are never shuffled, and sets once for each side.
    """
    a, b = (sketches.select(F.col("id").alias(c), F.struct("n", "slices").alias(f"_{c}")) for c in "ab")
    pairs = staged(pairs.join(a, "a").join(b, "b").filter(_slices_agree("_a", "_b", percent)).select(pairs.columns), "likely-pairs")
    first, second = (_mark(pairs.select(F.col(c).alias("id"))) for c in "ab")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column(2).to_numpy()
            is_a, is_b = ((marks[bit >> 6] >> (bit & 63)) & 1 == 1 for marks in (first, second))
            some = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(is_a), pa.array(is_b)], ["id", "text", "is_a", "is_b"]).filter(pa.array(is_a | is_b))
            for i, j in runs(text_bytes(some.column(1))[1]):  # sets take more room than their texts
                part = some.slice(i, j - i)
                own = list(shingle_sets(part.column(1), n_words))
                ends = pa.array(np.cumsum([0, *map(len, own)]), pa.int32())
                found = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(own).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), found, part.column(2), part.column(3)], ["id", "found", "is_a", "is_b"])

    marked = rows.filter("id is not null").withColumn("bit", F.pmod(F.xxhash64("id"), F.lit(MARKS)))
    found = staged(marked.mapInArrow(sets, "id long, found array<long>, is_a boolean, is_b boolean"), "shingle-sets")
    a = found.filter("is_a").select(F.col("id").alias("a"), F.col("found").alias("x"))
    b = found.filter("is_b").select(F.col("id").alias("b"), F.col("found").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(b, "b").join(a, "a").filter((100 + percent) * common >= percent * (F.size("x") + F.size("y"))).select(pairs.columns).distinct()


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of n-word shingles have a Jaccard similarity of at least percent / 100.

    Returns one row per input row: the id, n_shingles and component_id, the
    smallest id that links reach. Texts without words, null texts and rows
    with a null id link with nothing; a text of fewer words than n is one
    shingle; rows of one id count as one document. Sets are compared by
    64-bit hashes of their shingles.

    Equal sets are merged first. The first member of a shared band is its
    pivot, and every document is compared with the pivot that it shares most
    bands with, which joins most of a group of copies in as many pairs as
    there are members. Only pairs in different components are left to be
    compared after that, so no link between components is missed and large
    groups don't produce all their pairs.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind = ", ".join(f"{c} long" for c in ["id", "n", "p0", "p1", *SKETCH]) + ", slices array<long>, keys array<long>"
    sketches = staged(rows.mapInArrow(_sketches(n_words, percent), kind), "sketches")
    full = sketches.filter("n > 0 and id is not null")
    firsts = staged(full.groupBy("n", "p0", "p1").agg(F.min("id").alias("first")), "equal-sets")
    own = full.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")

    keys = own.select(F.explode("keys").alias("key"), "id").repartition("key").sortWithinPartitions("key", "id")
    shared = staged(keys.mapInArrow(_shared, "key long, id long, pivot long"), "shared-bands")
    small = own.drop("keys", "slices", "p0", "p1").join(shared.select("id").distinct(), "id", "left_semi")

    # Of a document's pivots, the one with which it shares most bands is likeliest to be similar.
    pivots = shared.filter("id != pivot").groupBy("id", "pivot").agg(F.count("*").alias("bands"))
    pairs = pivots.groupBy(F.col("id").alias("b")).agg(F.max(F.struct("bands", (-F.col("pivot")).alias("low"))).alias("best")).select((-F.col("best.low")).alias("a"), "b")
    a, b = (small.select(F.col("id").alias(c), F.struct("n", *SKETCH).alias(f"_{c}")) for c in "ab")
    pairs = pairs.join(a, "a").join(b, "b").filter(_similar_enough("_a", "_b", percent)).select("a", "b")
    near = staged(_links(rows, pairs, own, n_words, percent), "pivot-links")

    # A pivot is smaller than its documents and each has one at most, so these links are a forest.
    trees = roots(near.select(F.col("b").alias("id"), F.col("a").alias("parent")))
    grouped = shared.select("key", "id").join(trees, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("key")
    rest = staged(grouped.join(mixed, "key").join(small, "id"), "mixed-bands")
    meet = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component")) & _similar_enough("x", "y", percent)
    pairs = rest.alias("x").join(rest.alias("y"), meet).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"), F.col("x.component").alias("low"), F.col("y.component").alias("high")).distinct()
    joined = components(_links(rows, pairs, own, n_words, percent).select(F.col("low").alias("a"), F.col("high").alias("b")))
    groups = trees.join(joined.select(F.col("id").alias("component"), F.col("component").alias("least")), "component", "left")
    groups = groups.select("id", F.coalesce("least", "component").alias("component")).unionAll(joined)

    out = sketches.select("id", "n", "p0", "p1").join(firsts, ["n", "p0", "p1"], "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("component", "first")).otherwise(F.col("id")).alias("component_id"))
