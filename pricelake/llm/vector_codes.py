"""Finds nearly parallel vectors by binary codes of randomly rotated vectors.

A vector's code holds the signs of its entries after fixed random rotations.
With it goes a factor, the inner product of the vector and its own code,
which makes the inner product estimated from a code and another vector
unbiased, with a known error. Only pairs whose estimate comes within that
error of the limit are computed exactly. Runs of code bits also serve as keys
that bring the candidates of a pair together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.graph import components
from pricelake.llm.stage import staged

#: Keys per vector and bits per key. At a cosine of 0.93 two vectors share
#: no key in 0.15 % of cases, at 0.97 in 0.001 %.
TABLES, KEY_BITS = 20, 10
#: Bits of a code at least, and standard errors that an estimate may be off.
CODE_BITS, ERRORS = 256, 5.0
#: Vectors of one key that a task compares with each other or with another block.
BLOCK = 1024


@cache
def rotations(size: int) -> np.ndarray:
    """Stacked random rotations of vectors of this size, scaled to keep lengths; enough rows for codes and keys."""
    random = np.random.default_rng(size)
    turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-max(CODE_BITS, TABLES * KEY_BITS) // size))]
    return np.concatenate(turns) / np.sqrt(len(turns))


def _unit(column: pa.Array, size: int) -> np.ndarray:
    found = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of vectors (id, size, vector)."""
    for batch in batches:
        sizes = batch.column(1).to_numpy()
        for size in np.unique(sizes).tolist():
            rows = batch.filter(pa.array(sizes == size))
            bits = (_unit(rows.column(2), size) @ rotations(size).T)[:, : TABLES * KEY_BITS] > 0
            keys = bits.reshape(-1, TABLES, KEY_BITS) @ (1 << np.arange(KEY_BITS))
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * TABLES, pa.int32()), pa.array(keys.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([rows.column(0), flat], ["id", "keys"])


def similar_pairs(x: np.ndarray, y: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of unit vectors of x and y with a cosine of at least `least`."""
    turn = rotations(x.shape[1])
    code = np.where(x @ turn.T > 0, 1.0, -1.0).astype(np.float32) / np.float32(np.sqrt(len(turn)))
    factor = np.einsum("ij,ij->i", code, x @ turn.T)
    error = ERRORS * np.sqrt((1 - factor**2).clip(0) / (len(turn) - 1)) / factor
    estimate = code @ (y @ turn.T).astype(np.float32).T
    i, j = np.nonzero(estimate >= ((least - error) * factor)[:, None])
    near = np.concatenate([np.einsum("ij,ij->i", x[i[k : k + 65536]], y[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)]) >= least
    return i[near], j[near]


def smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node that the links (i, j) reach."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return label


def _compare(least: float):
    """Links within each (group, number) of ordered rows: how many each vector has, and one to each component's first."""

    def block(rows: pa.Table) -> pa.RecordBatch | None:
        size, table = rows["size"][0].as_py(), rows["number"][0].as_py()
        own, second = rows["id"].to_numpy(), rows["second"].to_numpy()
        weight, keys = rows["weight"].to_numpy(), rows["keys"].combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
        unit = _unit(rows["vector"].combine_chunks(), size)
        x = np.flatnonzero(~second)
        y = np.flatnonzero(second) if second.any() else x
        if rows["two"][0].as_py() and not (len(x) and second.any()):
            return None
        i, j = similar_pairs(unit[x], unit[y], least)
        i, j = x[i], y[j]
        once = i < j if y is x else np.full(len(i), True)
        once &= ~(keys[i, :table] == keys[j, :table]).any(axis=1)  # else an earlier table has the pair
        i, j = i[once], j[once]
        if not len(i):
            return None
        links = np.bincount(i, weight[j], len(own)) + np.bincount(j, weight[i], len(own))
        first = own[smallest_linked(len(own), i, j)]
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(own[some]), pa.array(links[some].astype(np.int64)), pa.array(first[some])], ["id", "links", "first"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            group = rows["group"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b - a > 1 and (found := block(rows.slice(a, b - a))):
                    yield found
            rest = rows.slice(cuts[-1])
        if rest is not None and len(rest) > 1 and (found := block(rest)):
            yield found

    return run


def near_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least `least`.

    Returns one row per input row: the id, n_links (other vectors linked
    directly), component_id (the smallest id that links reach) and kept (it
    is that one itself). Vectors that are null, empty, zero or hold a null or
    non-finite component, and those with a null label, link with nothing;
    only vectors of equal length are compared.

    Equal vectors are compared once and counted with their number. A key
    that many vectors share is divided into blocks, and each pair of blocks
    is a unit of work of its own; it gives out counts and one link per vector,
    never all pairs.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), F.coalesce(sound & F.col(label_col).isNotNull(), F.lit(False)).alias("sound"))
    rows = rows.withColumns({"h0": F.xxhash64("vector"), "h1": F.xxhash64("vector", F.lit(1))})
    same = ["label", "h0", "h1"]
    groups = rows.filter("sound").groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector"))
    groups = staged(groups.withColumn("size", F.size("vector")), "vectors")
    keys = groups.select("id", "size", "vector").mapInArrow(_keys, f"id {groups.schema['id'].dataType.simpleString()}, keys array<int>")
    keyed = staged(groups.join(keys, "id"), "vector-keys")

    place = ["label", "size", "number", "key"]
    entries = keyed.select("*", F.posexplode("keys").alias("number", "key"))
    shared = entries.groupBy(*place).agg(F.count("*").alias("many")).filter("many > 1")
    entries = entries.join(shared, place).withColumn("blocks", F.ceil(F.col("many") / BLOCK).cast("int"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    entries = entries.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [F.least("mine", "other"), F.greatest("mine", "other")]
    entries = entries.select("id", "weight", "vector", "keys", "size", "number", F.xxhash64(*place, *pair).alias("group"), (F.col("mine") > F.col("other")).alias("second"), (F.col("mine") != F.col("other")).alias("two"))
    kind = groups.schema["id"].dataType.simpleString()
    found = entries.repartition("group").sortWithinPartitions("group").mapInArrow(_compare(least), f"id {kind}, links long, first {kind}")
    found = staged(found, "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    known = groups.select(*same, F.col("id").alias("first"), "weight").join(links.withColumnRenamed("id", "first"), "first", "left").join(parts.withColumnRenamed("id", "first"), "first", "left")
    out = rows.drop("vector").withColumn("label", F.when(F.col("sound"), F.col("label"))).join(known, same, "left")
    out = out.select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("weight") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "first", "id").alias("component_id"),
    )
    return out.withColumn("kept", F.col(id_col) == F.col("component_id"))
