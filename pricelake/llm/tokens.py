"""Token ids and token counts of whole texts, with a tokenizer file of the tokenizers library."""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.text import runs, span_hashes, text_bytes

#: Segments whose ids an encoder remembers (a power of two), and the ids kept for them.
SLOTS = 1 << 21
KEPT_IDS = 1 << 23
#: Places that a segment may take in the table, as shifts of its hash.
PLACES = (np.uint64(2), np.uint64(13), np.uint64(24), np.uint64(35))

_ASCII = np.arange(256)
_LETTER = ((_ASCII | 32) >= 97) & ((_ASCII | 32) <= 122)
_DIGIT = (_ASCII >= 48) & (_ASCII <= 57)
_BLANK = (_ASCII <= 32) | (_ASCII == 127)
_SIGN = (_ASCII < 128) & ~_LETTER & ~_DIGIT & ~_BLANK
#: First bytes of characters beyond ASCII that may be white space.
_MAYBE_BLANK = np.isin(_ASCII, [0xC2, 0xE1, 0xE2, 0xE3])


@cache
def load_tokenizer(path: str):
    """The tokenizer in `path`, and whether its texts may be cut by `segments`."""
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        text = f.read()
    parts = json.loads(text)
    before = parts.get("pre_tokenizer") or {}
    level = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space", True)
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in parts.get("added_tokens", []))
    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, bool(level and plain and not parts.get("normalizer") and not parts["model"].get("dropout"))


def segments(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions where byte-level pre-tokenization always starts a new piece.

    These are each row's first byte, a single space or newline between
    characters that are not white space, what follows such a newline, and an
    ASCII sign after an ASCII letter.
    """
    blank = _BLANK[data]
    lead = _MAYBE_BLANK[data]
    wide = blank | lead
    wide[1:] |= lead[:-1]
    wide[2:] |= lead[:-2]
    new = np.zeros(len(data) + 1, bool)
    new[1:-1] = _SIGN[data[1:]] & _LETTER[data[:-1]]
    line = data[1:-1] == 10
    alone = (line | (data[1:-1] == 32)) & ~wide[:-2] & ~wide[2:]
    new[1:-2] |= alone
    new[2:-1] |= alone & line
    new[at] = True
    new[-1] = False
    return np.flatnonzero(new)


class Encoder:
    """Encodes many texts at once; a segment that comes again costs a lookup.

    Texts are cut where the ids cannot change by it. A table holds the ids
    of segments by their 64-bit hash; the tokenizer encodes those it lacks.
    A text that holds an added token's string, and every text of a tokenizer
    that cannot be cut so, is encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer, self.cuts = load_tokenizer(path)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.key = np.zeros(SLOTS, np.uint64)
        self.first = np.zeros(SLOTS, np.int32)
        self.count = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def _add(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts; where their ids begin in `ids`, and how many they are."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        end = self.used + int(count.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(end, 2 * len(self.ids)) - len(self.ids), np.uint32)])
        self.ids[self.used : end] = np.fromiter(itertools.chain.from_iterable(found), np.uint32, end - self.used)
        first = self.used + np.cumsum(count) - count
        self.used = end
        return first, count

    def _run(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segments of a run of rows: where their ids begin, how many; the segments before each row."""
        if self.used > KEPT_IDS:
            self.forget()
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
        raw = data.tobytes()
        starts = segments(data, at) if self.cuts else np.unique(at[:-1][np.diff(at) > 0])
        for found in (m.start() for token in self.added if self.cuts and token in raw for m in re.finditer(re.escape(token), raw)):
            row = np.searchsorted(at, found, "right") - 1
            starts = starts[(starts <= at[row]) | (starts >= at[row + 1])]
        ends = np.append(starts[1:], len(data))
        key = span_hashes(data, starts, ends) | np.uint64(1)
        first, count = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
        lacks = np.arange(len(key))
        for shift in PLACES:
            slot = (key[lacks] >> shift).astype(np.int64) & (SLOTS - 1)
            hit = self.key[slot] == key[lacks]
            first[lacks[hit]], count[lacks[hit]] = self.first[slot[hit]], self.count[slot[hit]]
            lacks = lacks[~hit]
        if len(lacks):
            new, one, back = np.unique(key[lacks], return_index=True, return_inverse=True)
            one = lacks[one]
            where, many = self._add([raw[a:b].decode() for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)])
            first[lacks], count[lacks] = where[back], many[back]
            for shift in PLACES:
                slot = (new >> shift).astype(np.int64) & (SLOTS - 1)
                slot, winner = np.unique(slot, return_index=True)
                free = self.key[slot] == 0
                slot, winner = slot[free], winner[free]
                self.key[slot], self.first[slot], self.count[slot] = new[winner], where[winner], many[winner]
                new, where, many = (np.delete(x, winner) for x in (new, where, many))
        return first, count, np.searchsorted(starts, at)

    def counts(self, column: pa.Array) -> np.ndarray:
        """Number of ids of every row."""
        data, at = text_bytes(column)
        out = [np.zeros(0, np.int64)]
        for a, b in runs(at):
            _, count, before = self._run(data[at[a] : at[b]], at[a : b + 1] - at[a])
            out.append(np.diff(np.concatenate(([0], np.cumsum(count)))[before]))
        return np.concatenate(out)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every row."""
        data, at = text_bytes(column)
        for a, b in runs(at):
            first, count, before = self._run(data[at[a] : at[b]], at[a : b + 1] - at[a])
            end = np.cumsum(count)
            ids = self.ids[np.repeat(first - end + count, count) + np.arange(end[-1] if len(end) else 0)]
            yield from np.split(ids, np.concatenate(([0], end))[before[1:-1]])


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, which keeps what it remembers from task to task."""
    return Encoder(path)


def _boundaries(tokenizer, text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Start of every pre-token in `text`, the tokens before it, and the number of all tokens."""
    found = tokenizer.encode(text, add_special_tokens=False)
    piece = np.array([-1 if x is None else x for x in found.word_ids], np.int64)
    new = np.flatnonzero(np.diff(piece, prepend=-2))
    offsets = found.offsets
    return np.array([offsets[i][0] for i in new.tolist()], np.int64), new, len(piece)


def count_spliced(text: str, path: str, chunk: int = 32_768, overlap: int = 256) -> int:
    """Number of tokens of a long text, from chunks that overlap.

    Neighbouring chunks are joined where both start a pre-token at the same
    character. Splitting into pre-tokens only looks forward, so from a
    common start on both see the same tokens, and the sum equals that of
    the whole text. The common start keeps clear of the left chunk's end,
    where a piece or a special token may be cut. Where the overlap holds no
    common start, it is doubled, at last to the whole left chunk, which then
    grows instead.
    """
    tokenizer, cuts = load_tokenizer(path)
    if not cuts or len(text) <= chunk:
        return len(tokenizer.encode(text, add_special_tokens=False))
    clear = 2 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    total, begin, end = 0, 0, chunk  # tokens before `begin`, which is a proven start
    starts, before, n = _boundaries(tokenizer, text[:end])
    while end < len(text):
        width = overlap
        while True:
            left = max(begin, end - width)
            right = min(len(text), end + chunk)
            if left == begin:  # nothing in common: encode both chunks as one
                starts, before, n = _boundaries(tokenizer, text[begin:right])
                end = right
                break
            new_starts, new_before, new_n = _boundaries(tokenizer, text[left:right])
            common, i, j = np.intersect1d(starts + begin, new_starts + left, return_indices=True)
            good = np.flatnonzero((common > left) & (common < end - clear))
            if len(good):
                k = good[-1]
                total += int(before[i[k]])
                keep = slice(int(j[k]), None)
                starts, before, n = new_starts[keep] + left - int(common[k]), new_before[keep] - new_before[j[k]], new_n - int(new_before[j[k]])
                begin, end = int(common[k]), right
                break
            width *= 2
    return total + n


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512, long_text: int = 65_536) -> DataFrame:
    """Tokens of every whole text, without added special tokens.

    Texts of more than `long_text` characters are encoded in overlapping
    chunks, which bounds the memory of one encoding. Returns one row per
    input row: the id, n_bytes (UTF-8), n_tokens, and over_limit (more than
    `limit` tokens). A null text counts as empty; repeated rows are counted
    each; other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_bytes = batch.column(1), batch.column(2).to_numpy()
            long = pc.fill_null(pc.greater(pc.utf8_length(texts), long_text), False)
            n = encoder(tokenizer_path).counts(pc.if_else(long, "", texts))
            for i in np.flatnonzero(long.to_numpy(zero_copy_only=False)).tolist():
                n[i] = count_spliced(texts[i].as_py(), tokenizer_path)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes), pa.array(n)], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return found.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
