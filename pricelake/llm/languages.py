"""Language of texts, as a mixture over the likelihoods of letter trigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.text import runs, text_bytes, words

#: Trigrams are counted in this many bins, by hash.
BINS = 1 << 15
#: Labelled documents per language that a model is learned from, about.
SAMPLE = 4000
#: Log-likelihood that one more language must add, for each doubling of the words.
PENALTY = 2.0
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bin of the three bytes around every byte; a word's first one has the space before it."""
    wide = np.concatenate([[32], data, [32]]).astype(np.uint32)
    return ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)) >> np.uint32(17)


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of every trigram bin in each, from labelled rows.

    Takes about `sample` rows of each language, chosen by a hash of the text.
    Rows with a null text or language are left out.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).filter("text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("many"))
    drawn = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53) < sample / F.col("many")
    rows = rows.join(F.broadcast(sizes), "lang").filter(drawn).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = LETTERS[np.frombuffer(text.encode(), np.uint8)]
                found = np.bincount(_trigrams(data)[data != 32], minlength=BINS)
                total[lang] = total.get(lang, 0) + found
        for lang, found in total.items():
            some = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some.astype(np.int32)), pa.array(found[some])], ["lang", "bin", "n"])

    # At most BINS rows for each language reach the driver.
    counts = rows.mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BINS, len(names)), 0.5)
    table[counts["bin"], np.searchsorted(names, counts["lang"])] += counts["n"]
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def _fit(likely: np.ndarray, share: np.ndarray, doc: np.ndarray, first: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of every document's language shares; languages with share 0 stay out.

    Returns the shares and the log-likelihood of each document.
    """
    n = np.diff(np.append(first, len(doc)))[:, None]
    for _ in range(steps):
        part = likely * share[doc]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first) / n
    total = np.log((likely * share[doc]).sum(axis=1, dtype=np.float64) + 1e-300)
    return share, np.add.reduceat(total, first)


def mixtures(score: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Language shares of documents from their words' log-likelihoods (words x languages).

    `before` counts the words before each document; documents without words get zeros.
    After a fit with all languages, those with the largest shares are fitted
    alone, one more each time for as long as some document's penalised
    likelihood rises. Each document keeps its best set.
    """
    out = np.zeros((len(before) - 1, score.shape[1]))
    some = np.flatnonzero(np.diff(before))
    if not len(some):
        return out
    first, n = before[some], np.diff(before)[some]
    doc = np.repeat(np.arange(len(some)), n)
    top = score.max(axis=1, keepdims=True)
    likely = np.exp((score - top).clip(-60)).astype(np.float32)
    share, _ = _fit(likely, np.full((len(some), score.shape[1]), 1 / score.shape[1], np.float32), doc, first, 5)
    # One language: the sum of its words decides, which a mixture's shares only approach.
    sums = np.add.reduceat(score - top, first, dtype=np.float64)
    chosen, best = np.eye(score.shape[1])[sums.argmax(axis=1)], sums.max(axis=1)
    rank = (-share).argsort(axis=1).argsort(axis=1)
    for k in range(2, score.shape[1] + 1):
        start = np.where(rank < k, share + 1e-3, 0).astype(np.float32)
        found, value = _fit(likely, start / start.sum(axis=1, keepdims=True), doc, first, 3)
        value = value - PENALTY * (k - 1) * np.log2(n + 1)
        better = value > best
        chosen[better], best[better] = found[better], value[better]
        if not better.any():
            break
    out[some] = chosen
    return out


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The languages of every whole text; one row per input row.

    Returns the id, lang_pred (the language with the largest share), score
    (its share) and mixture (all shares, as lang:share joined by commas). A
    text that is null or has no letter gets `und`, score 0 and an empty
    mixture, as does every text where no language was learned.
    """
    names, table = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            shares = [np.zeros((0, max(1, len(names))))]
            for a, b in runs(at) if names else ():
                own = LETTERS[data[at[a] : at[b]]]
                starts, ends, before = words(own, at[a : b + 1] - at[a])
                if not len(starts):
                    shares.append(np.zeros((b - a, len(names))))
                    continue
                letters = table[_trigrams(own)[own != 32]]
                places = np.cumsum(np.append(0, (ends - starts)[:-1]))
                shares.append(mixtures(np.add.reduceat(letters, places), before))
            found = np.concatenate(shares) if names else np.zeros((len(at) - 1, 1))
            found[~batch.column(2).to_numpy(zero_copy_only=False)] = 0
            top, score = found.argmax(axis=1), found.max(axis=1).clip(0, 1)
            langs = [names[k] if s > 0 else "und" for k, s in zip(top.tolist(), score.tolist(), strict=True)]
            mixed = [",".join(f"{names[k]}:{row[k]:.2f}" for k in np.argsort(-row) if row[k] >= 0.005) for row in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(score), pa.array(mixed, pa.string())], ["id", "lang_pred", "score", "mixture"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, mixture string").withColumnRenamed("id", id_col)
