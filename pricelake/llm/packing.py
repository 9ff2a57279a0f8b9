"""Packs documents into sequences of fixed length by constrained best fit.

Every task packs its own rows, so some of its sequences stay open for want of
documents that other tasks have. Those are taken apart, shuffled and packed
again, until a round saves less than a hundredth of them. From then on a source
may fill a sequence alone, until that helps no more either.

All this is done with ids and sizes. Texts are joined once, to the finished
sequences.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, IntegralType, LongType, StringType, StructType

from pricelake.llm.parity_join import near_duplicates
from pricelake.llm.stage import staged
from pricelake.llm.text import runs, text_bytes, words

#: Bits of a sequence's maps of sources and duplicate clusters. Two that
#: share a bit are kept apart needlessly, never put together wrongly.
SOURCE_BITS, CLUSTER_BITS = 256, 1024
#: Sequences that a task keeps open at most; beyond that it puts the fullest off to the next round.
OPEN = 4096
#: Sequences' worth of words that one task packs.
DEALT = 8192
#: Copies of one text that one task puts into their sequences.
COPIES = 10_000
#: A text is known by two hashes, and a piece of it also by its first word.
TEXT = ["t0", "t1", "first"]
#: What is kept of every piece of a sequence.
PIECE = ("id", *TEXT, "size", "source", "clusters")
WORD = re.compile(r"[^ \t-\r]+")


class _Sequence:
    __slots__ = ("clusters", "free", "pieces", "sources", "words_of")

    def __init__(self, capacity: int):
        self.free, self.sources, self.clusters, self.pieces, self.words_of = capacity, 0, 0, [], {}


class Packer:
    """Open sequences in order of the room they have left."""

    def __init__(self, capacity: int, source_share: float):
        self.capacity, self.most = capacity, max(1, int(capacity * source_share))
        self.order: list[tuple[int, int]] = []
        self.open: dict[int, _Sequence] = {}
        self.made = 0

    def add(self, size: int, source: int, clusters: list[int], piece: tuple) -> None:
        """Put a piece into the tightest sequence that has room and no conflict, or into a new one."""
        source_bit, cluster_bits = 1 << source % SOURCE_BITS, 0
        for cluster in clusters:
            cluster_bits |= 1 << cluster % CLUSTER_BITS
        at = bisect_left(self.order, (size, -1))
        while at < len(self.order):
            found = self.open[self.order[at][1]]
            if not (found.sources & source_bit or found.clusters & cluster_bits):
                number = self.order.pop(at)[1]
                break
            at += 1
        else:
            number, self.made = self.made, self.made + 1
            found = self.open[number] = _Sequence(self.capacity)
        found.free -= size
        found.clusters |= cluster_bits
        found.pieces.append(piece)
        found.words_of[source] = found.words_of.get(source, 0) + size
        if found.words_of[source] >= self.most:
            found.sources |= source_bit
        insort(self.order, (found.free, number))

    def close(self, keep: int) -> Iterator[tuple[int, _Sequence]]:
        """Take out all full sequences, and the fullest others until `keep` are left."""
        n = max(len(self.order) - keep, bisect_left(self.order, (1, -1)))
        for _, number in self.order[:n]:
            yield number, self.open.pop(number)
        del self.order[:n]


def _cut(rows: DataFrame, capacity: int, name: str, kind: DataType) -> DataFrame:
    """Pieces of at most `capacity` words of all texts: a column that each takes from its row, its text's hashes, first word and size, and its words where `name` is 'text'."""
    schema = StructType().add(name, kind)
    for c in (*TEXT, "size"):
        schema = schema.add(c, LongType())
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            for i, j in runs(at):
                sizes = np.diff(words(data[at[i] : at[j]], at[i : j + 1] - at[i])[2])
                many = -(-sizes // capacity)
                row = np.repeat(np.arange(j - i), many)
                first = (np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)) * capacity
                part = batch.slice(i, j - i).take(pa.array(row))
                own = part.column(name)
                if name == "text" and (many > 1).any():
                    own = []
                    for text, n in zip(batch.column(name).slice(i, j - i).to_pylist(), many.tolist(), strict=True):
                        starts = [0] if n == 1 else [m.start() for k, m in enumerate(WORD.finditer(text or "")) if k % capacity == 0]
                        own += [text[a:b] for a, b in zip(starts, [*starts[1:], None], strict=True)] if n else []
                    own = pa.array(own, arrow.field(0).type)
                yield pa.RecordBatch.from_arrays([own.cast(arrow.field(0).type), part.column("t0"), part.column("t1"), pa.array(first), pa.array(np.minimum(sizes[row] - first, capacity))], schema=arrow)

    return rows.mapInArrow(cut, schema)


def _clustered(docs: DataFrame, capacity: int, id_col: str, text_col: str, source_col: str, cluster_col: str | None) -> DataFrame:
    """All pieces to be packed, with a hash of the source and the hashes of all clusters that the document belongs to."""
    whole = isinstance(docs.schema[id_col].dataType, IntegralType)
    key = F.col(id_col).cast("long") if whole else F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col))
    equal = F.xxhash64(F.lower(text_col))
    own = F.lit(None).cast("long") if cluster_col is None else F.when(F.col(cluster_col).isNotNull(), F.xxhash64(cluster_col))
    # Rows without an id are spread over the tasks by a hash of their text.
    row = F.struct(F.coalesce(key, equal).alias("key"), F.col(id_col).alias("id"), F.xxhash64(source_col).alias("source"), F.array_compact(F.array(equal, own)).alias("clusters"))
    rows = docs.select(row.alias("row"), *_hashed(text_col))
    pieces = _cut(rows, capacity, "row", rows.schema["row"].dataType).select("row.*", *TEXT, "size")
    if cluster_col is None:
        found = near_duplicates(docs.select(key.alias("key"), F.col(text_col).alias("text")), id_col="key").filter("key is not null")
        found = found.groupBy("key").agg(F.collect_set(F.xxhash64("component_id")).alias("near"))
        pieces = pieces.join(found, "key", "left").withColumn("clusters", F.concat("clusters", F.coalesce("near", F.array().cast("array<long>"))))
    return pieces


def _hashed(text_col: str) -> list[Column]:
    """A text and its two hashes."""
    return [F.col(text_col).alias("text"), F.xxhash64(text_col).alias("t0"), F.xxhash64(F.lit(1), text_col).alias("t1")]


def _packed(rows: DataFrame, capacity: int, source_share: float, turn: int) -> DataFrame:
    """Sequences of the pieces that each task reads, with the columns of PIECE as arrays."""
    schema = StructType().add("sequence_id", LongType()).add("n_words", LongType())
    for name in PIECE:
        schema = schema.add(name, ArrayType(rows.schema[name].dataType))
    arrow = to_arrow_schema(schema)
    size_at, source_at, clusters_at = (PIECE.index(c) for c in ("size", "source", "clusters"))

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), arrow, strict=True)], schema=arrow)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, source_share)
        start = (turn << 54) + (TaskContext.get().partitionId() << 33)

        def made(keep: int) -> Iterator[pa.RecordBatch]:
            out = []
            for number, found in packer.close(keep):
                out.append((start + number, capacity - found.free, *map(list, zip(*found.pieces, strict=True))))
                if len(out) == 1000:
                    yield batch_of(out)
                    out = []
            if out:
                yield batch_of(out)

        for batch in batches:
            pieces = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            for piece in sorted(pieces, key=lambda p: -p[size_at]):
                packer.add(piece[size_at], piece[source_at], piece[clusters_at], piece)
            yield from made(OPEN)
        yield from made(0)

    return rows.select(*PIECE).mapInArrow(pack, schema)


def _with_texts(sequences: DataFrame, docs: DataFrame, capacity: int, text_col: str) -> DataFrame:
    """Add the pieces' texts to the sequences, an empty line between.

    Each text is joined once, however many copies it has. One with very many
    copies is sent to several tasks, which share its sequences.
    """
    places = sequences.select("sequence_id", F.posexplode(F.arrays_zip(*TEXT)).alias("place", "piece")).select("sequence_id", "place", "piece.*")
    texts = _cut(docs.select(*_hashed(text_col)), capacity, "text", StringType()).drop("size")
    hot = staged(places.groupBy(*TEXT).agg(F.ceil(F.count("*") / COPIES).alias("parts")).filter("parts > 1"), "frequent-texts")
    if hot.isEmpty():
        joined = places.join(texts.dropDuplicates(TEXT), TEXT)
    else:
        joined = places.join(hot, TEXT, "left_anti").join(texts.join(hot, TEXT, "left_anti").dropDuplicates(TEXT), TEXT)
        spread = texts.join(hot, TEXT).dropDuplicates(TEXT).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
        dealt = places.join(hot, TEXT).withColumn("part", F.pmod(F.xxhash64("sequence_id"), "parts")).drop("parts")
        joined = joined.unionByName(dealt.join(spread, [*TEXT, "part"]).drop("part"))
    joined = joined.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("pieces"))
    return sequences.join(joined.select("sequence_id", F.array_join("pieces.text", "\n\n").alias("text")), "sequence_id")


def pack_documents(docs: DataFrame, capacity: int = 2048, source_share: float = 0.5, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", cluster_col: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` words.

    Longer documents are cut: every full piece is a sequence, and the rest is
    packed. A sequence never holds two documents of equal text (letter case
    aside) or of one cluster, and takes no more from a source that fills
    `source_share` of it, as long as other sources can fill the rest. Clusters are the values of `cluster_col`, or else
    the groups of near duplicates that share 80 % of their five-word shingles.

    Returns one row per sequence: sequence_id, n_words, doc_ids, first_words
    (where each piece begins in its document), sizes, and text (the pieces,
    an empty line between). Texts that are null or without words take no
    room and are left out. Repeated rows are packed each.
    """
    rows = staged(_clustered(docs, capacity, id_col, text_col, source_col, cluster_col), "pieces")
    full = F.col("n_words") >= capacity - capacity // 64
    done, rest, before, turn = [], None, 0, 0
    size = words_left = rows.agg(F.sum("size")).first()[0] or 0
    while True:
        tasks = max(1, -(-size // (DEALT * capacity)))
        rows = rows.repartition(tasks, "key") if rest is None else rows.repartition(tasks)
        made = staged(_packed(rows, capacity, source_share, turn), "sequences")
        count, many, size = made.agg(F.count("*"), F.count_if(~full), F.sum(F.when(~full, F.col("n_words")))).first()
        if rest is not None and count >= before:
            made, count, many, size = rest, before, before, words_left
        stalled = rest is not None and (before - count) * 100 < before
        if many <= -(-(size or 0) // capacity) or (stalled and source_share >= 1):
            done.append(made)
            break
        if stalled:
            source_share = 1.0
        done.append(made.filter(full))
        rest, before, words_left, turn = made.filter(~full), many, size, turn + 1
        rows = rest.select(F.inline(F.arrays_zip(*PIECE)))
    found = _with_texts(reduce(DataFrame.unionAll, done), docs, capacity, text_col)
    return found.select("sequence_id", "n_words", F.col("id").alias("doc_ids"), F.col("first").alias("first_words"), F.col("size").alias("sizes"), "text")
