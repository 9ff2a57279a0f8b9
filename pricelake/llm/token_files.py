"""Binary files of token ids, each id in the fewest bits that hold the vocabulary.

A file holds a run of documents: the magic bytes, ten 64-bit integers (see
HEADER), a 64-bit document id each, a byte each that is 1 where the id is
null, the token offset of each document and of the end, and the packed ids.
All integers are little-endian. Id k takes the bits from k * width on,
lowest first, so any range of ids is found by its offset and unpacked with
a few numpy operations. Files end with a newline, which belongs to no field.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.tokens import encoder, load_tokenizer

MAGIC = b"TOKENIDS"
HEADER = ("version", "width", "partition", "sequence", "documents", "tokens")
#: A file is closed once it holds this many ids.
FILE_TOKENS = 1 << 21
#: Ids packed at once; a multiple of 64, so that each such run fills whole words.
PACKED = 1 << 16


def pack(ids: np.ndarray, width: int) -> np.ndarray:
    """Ids below 2**width as 64-bit words, `width` bits each, lowest bits first."""
    out = np.zeros(len(ids) * width // 64 + 2, "<u8")
    for at in range(0, len(ids), PACKED):
        run = ids[at : at + PACKED].astype(np.uint64)
        bit = np.arange(len(run), dtype=np.uint64) * np.uint64(width)
        word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        to = out[at * width // 64 :]
        new = np.flatnonzero(np.diff(word, prepend=-1))
        to[word[new]] = np.bitwise_or.reduceat(run << shift, new)
        over = np.flatnonzero(shift > np.uint64(64 - width))
        to[word[over] + 1] |= run[over] >> (np.uint64(64) - shift[over])
    return out


def unpack(words: np.ndarray, width: int, first: int, last: int) -> np.ndarray:
    """Ids number first to last - 1 of packed words."""
    bit = np.arange(first, last, dtype=np.uint64) * np.uint64(width)
    word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
    low = words[word] >> shift
    high = (words[word + 1] << np.uint64(1)) << (np.uint64(63) - shift)
    return ((low | high) & np.uint64((1 << width) - 1)).astype("<u4")


class TokenFile:
    """One file's documents, from its bytes (or a memory map of them)."""

    def __init__(self, content):
        if bytes(content[:8]) != MAGIC:
            raise ValueError("not a token file")
        for name, value in zip(HEADER, np.frombuffer(content, "<i8", len(HEADER), 8).tolist(), strict=True):
            setattr(self, name, value)
        at, n = 8 + 8 * len(HEADER), self.documents
        self.doc_ids = np.frombuffer(content, "<i8", n, at)
        self.offsets = np.frombuffer(content, "<i8", n + 1, at + 8 * n)
        self.words = np.frombuffer(content, "<u8", self.tokens * self.width // 64 + 2, at + 16 * n + 8)
        self.null = np.frombuffer(content, np.uint8, n, at + 16 * n + 8 + self.words.nbytes).astype(bool)

    def ids(self, document: int) -> np.ndarray:
        """The ids of the file's document number `document`."""
        return unpack(self.words, self.width, int(self.offsets[document]), int(self.offsets[document + 1]))


def file_bytes(doc_ids: list[int | None], ids: list[np.ndarray], width: int, partition: int, sequence: int) -> bytes:
    ends = np.cumsum([0, *map(len, ids)]).astype("<i8")
    head = np.array([1, width, partition, sequence, len(ids), ends[-1]], "<i8")
    own = np.array([x or 0 for x in doc_ids], "<i8")
    null = np.array([x is None for x in doc_ids], np.uint8)
    packed = pack(np.concatenate(ids), width)
    return b"".join([MAGIC, *(x.tobytes() for x in (head, own, ends, packed, null))])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", file_tokens: int = FILE_TOKENS) -> None:
    """Write the ids of every whole text, each followed by `end_id`, in ascending id order.

    Rows are dealt out by ranges of the document id and encoded where they
    are written. Files go through Spark's own committer, so a task that runs
    twice leaves one copy. A null text is an empty document; rows with the
    same id are all kept, ordered by text; null ids come first.
    """
    size = load_tokenizer(tokenizer_path)[0].get_vocab_size(with_added_tokens=True)
    width = max(size - 1, end_id).bit_length()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, sequence, total = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        end = np.array([end_id], np.uint32)

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([file_bytes(doc_ids, ids, width, partition, sequence)], pa.binary())], ["file"])

        for batch in batches:
            for own, found in zip(batch.column(0).to_pylist(), encoder(tokenizer_path).encode(batch.column(1)), strict=True):
                doc_ids.append(own)
                ids.append(np.concatenate([found, end]))
                total += len(found) + 1
                if total >= file_tokens:
                    yield close()
                    doc_ids, ids, total, sequence = [], [], 0, sequence + 1
        if ids:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(encode, "file binary")
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files in `path`: the id, start, n_tokens and ids_crc32.

    `start` counts the ids of all documents before it in all files;
    ids_crc32 is the checksum of its ids as little-endian unsigned 32-bit
    integers.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [TokenFile(x.as_buffer()) for x in batch.column(0)]
            yield pa.RecordBatch.from_pylist([{"partition": f.partition, "sequence": f.sequence, "tokens": f.tokens} for f in found], kinds["totals"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.column(0):
                f = TokenFile(x.as_buffer())
                sums = [zlib.crc32(f.ids(k).tobytes()) for k in range(f.documents)]
                columns = [np.full(f.documents, f.partition), np.full(f.documents, f.sequence), pa.array(f.doc_ids, mask=f.null), f.offsets[:-1], np.diff(f.offsets)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(sums, pa.int64())], schema=kinds["documents"])

    whole = ["partition", "sequence"]
    kinds = {"totals": pa.schema([(c, pa.int64()) for c in (*whole, "tokens")]), "documents": pa.schema([(c, pa.int64()) for c in (*whole, "id", "local", "n_tokens", "ids_crc32")])}
    content = spark.read.format("binaryFile").load(path).select("content")
    ddl = lambda kind: ", ".join(f"{c} long" for c in kinds[kind].names)
    # One row per file: few rows, whatever the input.
    before = F.sum("tokens").over(Window.orderBy(*whole).rowsBetween(Window.unboundedPreceding, -1))
    files = content.mapInArrow(totals, ddl("totals")).select(*whole, F.coalesce(before, F.lit(0)).alias("before"))
    rows = content.mapInArrow(documents, ddl("documents")).join(files, whole)
    return rows.select(F.col("id").alias(id_col), (F.col("before") + F.col("local")).alias("start"), "n_tokens", "ids_crc32")
