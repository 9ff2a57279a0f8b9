"""Scores documents by a ranking learned from pairs of a better and a worse one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.stage import staged
from pricelake.llm.text import LOWER, runs, span_hashes, text_bytes, words

FEATURES = ("signs", "capitals", "shouts", "digits", "new_words", "repeated", "word_length", "length")
#: Labelled documents and pairs that a ranking is learned from, at most.
SAMPLE, PAIRS = 20_000, 200_000
#: A document at the threshold gets this score.
PASS = 0.7


def _share(data: np.ndarray, at: np.ndarray, these: bytes) -> np.ndarray:
    is_one = np.zeros(256, bool)
    is_one[list(these)] = True
    before = np.concatenate([[0], np.cumsum(is_one[data])])
    return np.sqrt(np.diff(before[at]) / np.diff(at).clip(1))


def features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and FEATURES of every whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            parts = [np.zeros((0, len(FEATURES)))]
            for a, b in runs(at):
                own, rows = data[at[a] : at[b]], at[a : b + 1] - at[a]
                starts, ends, before = words(own, rows)
                n = np.diff(before)
                found = span_hashes(LOWER[own], starts, ends)
                pairs = found[:-1] * np.uint64(3) + found[1:] if len(found) else found
                cuts = list(zip(before[:-1].tolist(), before[1:].tolist(), strict=True))
                distinct = np.array([len(np.unique(found[i:j])) for i, j in cuts])
                again = np.array([max(j - i - 1, 0) - len(np.unique(pairs[i : max(i, j - 1)])) for i, j in cuts])
                sizes = np.concatenate([[0], np.cumsum(ends - starts)])[before]
                parts.append(
                    np.stack(
                        [
                            *[_share(own, rows, x) for x in (b"#*$%&|<>{}[]=~^", bytes(range(65, 91)), b"!?", b"0123456789")],
                            distinct / n.clip(1) ** 0.8,
                            np.sqrt(again / n.clip(1)),
                            np.log(np.diff(sizes).clip(1) / n.clip(1)),
                            np.log1p(n),
                        ],
                        axis=1,
                    )
                )
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, np.ascontiguousarray(np.concatenate(parts).T))], ["id", *FEATURES])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{c} double" for c in FEATURES))


def fit_ranking(good: np.ndarray, bad: np.ndarray, pairs: int = PAIRS, seed: int = 0) -> np.ndarray:
    """Weights w so that a good document beats a bad one with the odds exp(w . (good - bad)).

    Minimises the logistic loss over random pairs, with a small penalty, by Newton's method.
    """
    random = np.random.default_rng(seed)
    apart = good[random.integers(0, len(good), pairs)] - bad[random.integers(0, len(bad), pairs)]
    w = np.zeros(apart.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(np.clip(apart @ w, -30, 30)))  # of the wrong order
        slope = apart.T @ p / pairs - 1e-3 * w
        step = np.linalg.solve((apart * (p * (1 - p))[:, None]).T @ apart / pairs + 1e-3 * np.eye(len(w)), slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """Score every whole text between 0 and 1; higher means likelier of label 1.

    Learns from labelled documents for which `learn_from`, an expression of
    the column `id`, is true. The weights are fitted to about `sample` of
    them, chosen by a hash of the id. The threshold is the quantile of the
    scores of all of them at the share of label 0; a document there gets 0.7. Returns one row per input row: the
    id, score, and predicted (1 from 0.7 on). Without examples of both
    labels every score is 0.7. A null text counts as empty; labels other than
    0 and 1 are left out.
    """
    rows = staged(features(docs, id_col, text_col), "features")
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("label in (0, 1)").filter(learn_from).distinct()
    known = staged(rows.join(marks, "id"), "labelled")
    count, good = known.agg(F.count("*"), F.avg("label")).first()
    chance = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53)
    drawn = known.filter(chance * count < sample).orderBy("id", "label").toPandas()
    x, y = drawn[list(FEATURES)].to_numpy(float), drawn["label"].to_numpy()
    start = float(np.log(PASS / (1 - PASS)))
    w, threshold = np.zeros(len(FEATURES)), 0.0
    if 0 < y.sum() < len(y):
        spread = x.std(axis=0) + 1e-6
        w = fit_ranking(x[y == 1] / spread, x[y == 0] / spread) / spread
        scores = sum(F.col(c) * float(v) for c, v in zip(FEATURES, w, strict=True))
        threshold = known.agg(F.percentile_approx(scores, 1 - good, 10_000)).first()[0]
    total = sum((F.col(c) * float(v) for c, v in zip(FEATURES, w, strict=True)), F.lit(start - threshold))
    score = F.round(1 / (1 + F.exp(-F.greatest(F.lit(-500.0), total))), 12)
    return rows.select(F.col("id").alias(id_col), score.alias("score")).withColumn("predicted", (F.col("score") >= PASS).cast("int"))
