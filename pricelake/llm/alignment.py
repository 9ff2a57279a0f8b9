"""Which tokens of two tokenizers stand for the same text.

Both cut a text into tokens, and the places where both cut divide it into
groups. Within a group every token overlaps a token of the other tokenizer that
goes on further to the right, until the last one. So each token points to the
farthest-right token that it overlaps, and pointers that are followed in
doubling steps end at the last token of the group, which gives it its label.

Both tokenizers always cut before a single space between two other characters.
A text is therefore handled as segments that begin with such a space, and what
is known of a segment is kept for the next time it comes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.stage import staged
from pricelake.llm.text import runs, text_bytes
from pricelake.llm.tokens import load_tokenizer

CUT = re.compile(r"(?<=\S) (?=\S)")
#: Segments that are remembered, and segments that are encoded as one text.
KNOWN = 200_000
JOINED = 1000
#: Pairs of ids made at once for groups of many tokens.
EXPANDED = 1 << 22
#: At most this many pairs of ids are common: those with more than this part of all links between documents and pairs.
COMMON = 1 << 18
#: A pair of ids is one number: a * SHIFT + b.
SHIFT = 1 << 20


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in turn for characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def terminals(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of both cuts of the same bytes, the last token of their group, as a position in `ends_b`."""
    n = len(ends_a)
    over_a = n + np.searchsorted(ends_b, ends_a)
    own = np.arange(len(ends_b))
    right = np.searchsorted(ends_a, ends_b)
    to = np.concatenate([over_a, np.where(ends_a[right] > ends_b, right, n + own)]) if n else n + own
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return to[:n] - n, to[n:] - n
        to = further


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All positions of ranges that begin at `first` and hold `count` each."""
    ends = np.cumsum(count)
    return np.repeat(first - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the weights of each."""
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(weights, first) if len(first) else np.zeros(0, np.int64)


def _edge(segment: str) -> bool:
    """True when white space begins or ends a segment."""
    return segment[:1].isspace() or segment[-1:].isspace()


def _table(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as one array and the offset of each."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _gives(ids: np.ndarray, many: np.ndarray, table: tuple[np.ndarray, np.ndarray], data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each row, whether the bytes of its ids are those of data[at[k] : at[k + 1]]."""
    sizes = np.diff(table[1])[ids]
    ends = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum(many)]
    good = np.diff(ends, prepend=0) == np.diff(at)
    own = ids[np.repeat(good, many)]
    spelled = table[0][_ranges(table[1][own], np.diff(table[1])[own])]
    rows = np.repeat(np.arange(len(good)), np.diff(at))
    wanted = good[rows]
    good[rows[wanted][spelled != data[wanted]]] = False
    return good


class Aligner:
    """Aligns the tokens of a byte-level tokenizer file (a) and a sentencepiece model (b)."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # A copy, as the strings of special tokens are plain text here.
        self.a = Tokenizer.from_str(load_tokenizer(path_a)[0].to_str())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        alphabet = byte_alphabet()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        pieces = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.bytes_a = _table([bytes(alphabet[c] for c in x) if all(c in alphabet for c in x) else x.encode() for x in names])
        self.bytes_b = _table([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else b"" if self.b.is_unknown(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        # How an id is written after each sign that may stand before it.
        self.written = {sign: np.array([f"{sign}{i}" for i in range(max(len(names), len(pieces)))], object) for sign in ",;|"}
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # Of each segment: whether it can be aligned, the tokens of both, groups, links, and where its pairs begin and how many they are.
        self.facts = np.zeros((0, 7), np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode_a(self, segments: list[str], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments, and how many each has; `at` are their offsets in bytes.

        The first `plain` segments neither begin nor end with white space, so
        they are encoded as texts of many segments each, which are cut between
        them in any case.
        """
        plain = sum(1 for s in segments if not _edge(s))
        texts = [" " + " ".join(segments[k : min(k + JOINED, plain)]) for k in range(0, plain, JOINED)] + [" " + s for s in segments[plain:]]
        ids = np.fromiter(chain.from_iterable(e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)), np.int64)
        ends = np.cumsum(np.diff(self.bytes_a[1])[ids])
        return ids, np.diff(np.searchsorted(ends, at[1:], "right"), prepend=0)

    def _learn(self, segments: list[str]) -> None:
        """Align segments that are not known yet, all at once."""
        data, at = text_bytes(pa.array([" " + s for s in segments]))
        a, many_a = self._encode_a(segments, at)
        ids_b = self.b.encode(segments, num_threads=1)
        b, many_b = np.fromiter(chain.from_iterable(ids_b), np.int64), np.fromiter(map(len, ids_b), np.int64, len(ids_b))
        many = np.stack([many_a, many_b], 1)
        good = _gives(a, many[:, 0], self.bytes_a, data, at) & _gives(b, many[:, 1], self.bytes_b, data, at)
        a, b = a[np.repeat(good, many[:, 0])], b[np.repeat(good, many[:, 1])]
        use, many = np.flatnonzero(good), many[good]
        facts = np.zeros((len(segments), 7), np.int64)
        facts[:, 0] = good
        last_a, last_b = terminals(np.cumsum(np.diff(self.bytes_a[1])[a]), np.cumsum(np.diff(self.bytes_b[1])[b]))
        labels, group_b = np.unique(last_b, return_inverse=True)
        group_a = np.searchsorted(labels, last_a)
        n_a, n_b = np.bincount(group_a, minlength=len(labels)), np.bincount(group_b, minlength=len(labels))
        owner = np.repeat(np.arange(len(use)), many[:, 1])[labels]  # the segment of each group
        facts[use, 1:3] = many
        facts[use, 3] = np.bincount(owner, minlength=len(use))
        facts[use, 4] = np.bincount(owner, weights=n_a * n_b, minlength=len(use))

        # Written in order: a group's ids of a, the first after ';', then those of b, the first after '|'.
        parts = np.empty(len(a) + len(b), object)
        place_a = np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]
        place_b = np.arange(len(b)) + np.cumsum(n_a)[group_b]
        first_a, first_b = np.diff(group_a, prepend=-1) > 0, np.diff(group_b, prepend=-1) > 0
        parts[place_a] = np.where(first_a, self.written[";"][a], self.written[","][a])
        parts[place_b] = np.where(first_b, self.written["|"][b], self.written[","][b])
        parts, ends, groups = parts.tolist(), np.cumsum(many.sum(1)).tolist(), [""] * len(segments)
        for i, first, last in zip(use.tolist(), [0, *ends], ends, strict=False):
            groups[i] = "".join(parts[first:last])

        # Equal ids of a group are counted first, so that a long group makes no more pairs than it has different ids.
        own_a, times_a = np.unique(group_a * SHIFT + a, return_counts=True)
        own_b, times_b = np.unique(group_b * SHIFT + b, return_counts=True)
        first = np.searchsorted(own_b, (own_a // SHIFT) * SHIFT)
        count = np.searchsorted(own_b, (own_a // SHIFT + 1) * SHIFT) - first
        place = use[owner[own_a // SHIFT]]
        steps = np.searchsorted(np.cumsum(count), np.arange(0, count.sum() + EXPANDED, EXPANDED), "right")
        found = [(np.zeros((0, 2), np.int64), np.zeros(0, np.int64))]
        for i, j in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            other = _ranges(first[i:j], count[i:j])
            each = np.repeat(np.arange(i, j), count[i:j])
            pair = (own_a[each] % SHIFT) * SHIFT + own_b[other] % SHIFT
            order = np.lexsort((pair, place[each]))
            rows = np.stack([place[each], pair], 1)[order]
            new = np.flatnonzero(np.any(np.diff(rows, axis=0, prepend=-1), axis=1))
            found.append((rows[new], np.add.reduceat((times_a[each] * times_b[other])[order], new) if len(new) else np.zeros(0, np.int64)))
        rows, times = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(rows[:, 0], kind="stable")
        facts[:, 6] = np.bincount(rows[:, 0], minlength=len(segments))
        facts[:, 5] = len(self.pairs) + np.cumsum(facts[:, 6]) - facts[:, 6]
        self.known.update(zip(segments, range(len(self.groups), len(self.groups) + len(segments)), strict=True))
        self.groups += groups
        self.facts = np.concatenate([self.facts, facts])
        self.pairs, self.times = np.concatenate([self.pairs, rows[order, 1]]), np.concatenate([self.times, times[order]])

    def align(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
        """For each text: tokens of both, groups and links; the groups as text; the distinct pairs of ids and the links of each.

        All are empty where a text is, or where the tokens do not give its bytes.
        """
        if len(self.known) > KNOWN:
            self.forget()
        cut = [CUT.split(t) if t else [] for t in texts]
        new = set().union(*cut) - self.known.keys()
        if new:
            self._learn(sorted(new, key=_edge))
        for segments in cut:
            place = list(map(self.known.__getitem__, segments))
            own, times = np.unique(np.array(place, np.int64), return_counts=True)
            facts = self.facts[own]
            if not len(own) or not facts[:, 0].all():
                yield np.zeros(4, np.int64), "", np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            at = _ranges(facts[:, 5], facts[:, 6])
            pairs, links = _summed(self.pairs[at], self.times[at] * np.repeat(times, facts[:, 6]))
            yield times @ facts[:, 1:5], "".join(map(self.groups.__getitem__, place))[1:], pairs, links


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner for each Python worker."""
    return Aligner(path_a, path_b)


def token_groups(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text", with_groups: bool = False) -> DataFrame:
    """The aligned tokens of every text, before anything is counted over all of them.

    Returns one row per input row: id, n_a, n_b, n_groups, n_links,
    groups_sha256, pairs and links (distinct pairs of ids, as one number each,
    and the links of each), and groups with `with_groups`: both tokenizers'
    ids as `a1,a2|b1;a3|b2,b3`.
    """
    names = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(path_a, path_b)
        for batch in batches:
            for i, j in runs(text_bytes(batch.column(1))[1]):
                texts = batch.column(1).slice(i, j - i).to_pylist()
                sums, groups, pairs, links = zip(*tool.align([t or "" for t in texts]), strict=True)
                ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (pairs, links)]
                prints = pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups])
                columns = [batch.column(0).slice(i, j - i), *map(pa.array, np.array(sums).T.copy()), prints, *lists]
                yield pa.RecordBatch.from_arrays([*columns, *([pa.array(groups)] if with_groups else [])], ["id", *names, "groups_sha256", "pairs", "links", *(["groups"] if with_groups else [])])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in names) + ", groups_sha256 string, pairs array<long>, links array<long>"
    return rows.mapInArrow(run, kind + (", groups string" if with_groups else ""))


def pair_counts(groups: DataFrame) -> DataFrame:
    """Pairs of ids that `token_groups` links, with the number of its rows that hold each: pair, a, b, n and best.

    `best` marks the pairs that no other pair of the same id a surpasses.
    """
    counts = staged(groups.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    counts = counts.select("pair", F.floor(F.col("pair") / SHIFT).alias("a"), (F.col("pair") % SHIFT).alias("b"), "n")
    # One row for each id of a vocabulary.
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "a").select("pair", "a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of both tokenizers in every whole text, and weigh the links by all texts.

    `path_a` is a byte-level file of the tokenizers library, which gets a
    space before each text; `path_b` a sentencepiece model, which adds one
    itself. Returns one row per input row: the id, n_a, n_b (tokens),
    n_groups, n_links (pairs of tokens that share a group), n_best (links
    whose pair of ids is in as many texts as any pair of the same id a),
    count_sum (texts that hold a link's pair, summed over the links) and
    groups_sha256.

    Texts that are null or empty, or whose bytes the tokens do not give, have
    zeros and an empty groups_sha256. Repeated rows count each.

    Few pairs are common, such as that of the comma; as no more than COMMON
    pairs can be, their counts are sent to every task. Only the other
    pairs, none of which is in many texts, are shuffled.
    """
    groups = token_groups(docs, path_a, path_b, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    groups = staged(groups, "token-groups")
    counts = staged(pair_counts(groups).select("pair", "n", "best"), "pairs")
    least = (counts.agg(F.sum("n")).first()[0] or 0) / COMMON
    common, others = counts.filter(F.col("n") > least), counts.filter(F.col("n") <= least)
    long = groups.select("row", F.inline(F.arrays_zip("pairs", "links"))).withColumnRenamed("pairs", "pair")
    sums = [F.sum(F.col("links") * F.col("n")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best")]
    near = long.join(F.broadcast(common), "pair").groupBy("row").agg(*sums)
    far = long.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(others, "pair").groupBy("row").agg(*sums)
    total = near.unionAll(far).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    rows = groups.drop("pairs", "links").join(total, "row", "left")
    return rows.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")
