"""Quality rules: fixed limits, then robust outliers among each language's and source's documents.

Everything is a DataFrame expression. Statistics of the text are turned into
a vector; for every group the minimum-covariance-determinant estimate of its
centre and spread comes from concentration steps, each of which keeps the
three quarters of the group nearest to the last estimate. A document far from
the centre by its Mahalanobis distance is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.stage import staged

WHITE = " \t\n\x0b\f\r"
SPACES = r"[ \t-\r]+"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Entries of the vector and the least spread that each is given. Shares are
#: taken as square roots, which evens out their spread; the least spread is
#: what a short clean text may deviate by.
SPREAD = {"word_length": 0.2, "symbols": 0.05, "capitals": 0.12, "dup_lines": 0.2, "repeats": 0.2}
#: The share of a group that an estimate rests on, and the factor that makes
#: the covariance of that central share unbiased for five normal entries.
CORE, CORE_FACTOR = 0.75, 1.41
#: Chi-square with five degrees of freedom exceeds this once in a million.
FAR = 35.9
STEPS = 4
#: Smaller (language, source) groups are estimated together with the others of their language.
LEAST_ROWS = 100
#: An estimate of fewer rows than this rejects nothing.
LEAST_JUDGED = 10


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def _twice(ordered: str) -> Column:
    """Positions of windows found at least twice, from (hash, position) pairs in order."""
    pairs = F.col(ordered)
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    at = F.transform(pairs, lambda x, i: F.when(same(x, F.get(pairs, i - 1)) | same(x, F.get(pairs, i + 1)), x["i"]))
    return F.array_sort(F.filter(at, lambda i: i.isNotNull()))


def _covered(at: str) -> Column:
    """Words inside the windows that begin at these ascending positions."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    step = lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last"))
    return F.aggregate(at, start, step, lambda a: a["n"])


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the COUNTS, n_chars_all and n_capitals of every whole text; existing columns of these names are replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    rows = docs.withColumns({"_words": words(F.col(text_col)), "_lines": lines})
    rows = rows.withColumns({"_n": F.size("_words"), "_h": F.transform("_words", lambda w: F.xxhash64(w))})
    window = lambda i: F.xxhash64(*[F.get(F.col("_h"), i + k) for k in range(WINDOW)])
    rows = rows.withColumn("_w", F.when(F.col("_n") > WINDOW, F.transform(F.sequence(F.lit(0), F.col("_n") - WINDOW), window)))
    rows = rows.withColumns(
        {
            "n_words": F.col("_n").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
            "_many": F.size(F.array_distinct("_w")) < F.size("_w"),
        }
    )
    # Each step is a column of its own, as an expression inside a lambda is worked out for every element.
    pairs = F.array_sort(F.transform("_w", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_o", F.when(F.col("_many"), pairs)).withColumn("_at", _twice("_o"))
    return rows.withColumn("n_repeat_words", F.coalesce(_covered("_at"), F.lit(0)).cast("long")).drop("_words", "_lines", "_n", "_h", "_w", "_many", "_o", "_at")


def _vector() -> dict[str, Column]:
    n = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    return {
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / n),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
        "dup_lines": F.sqrt(F.least(F.lit(1.0), F.col("n_dup_lines") * 10 / n)),
        "repeats": F.sqrt(F.col("n_repeat_words") / n),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution with the Cholesky factor l_*."""
    z: list[Column] = []
    for i, name in enumerate(SPREAD):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        z.append((rest / F.col(f"l_{i}_{i}")).alias(f"z_{i}"))
    return z


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    names = [c for c in rows.columns if c != "distance"]
    rows = rows.drop("distance").join(estimates, "group", "left")
    for i, z in enumerate(_distance()):
        rows = rows.withColumn(f"z_{i}", z)
    return rows.select(*names, sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(SPREAD))), F.lit(0.0)).alias("distance"))


def _first_estimates(rows: DataFrame) -> DataFrame:
    """Medians, and a diagonal factor from quartile distances."""
    quartiles = rows.groupBy("group").agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(c) for c in SPREAD])
    out = [F.col("group")]
    for i, (c, least) in enumerate(SPREAD.items()):
        out += [F.col(c)[1].alias(f"m_{i}"), *[F.lit(0.0).alias(f"l_{i}_{j}") for j in range(i)]]
        out.append(F.greatest((F.col(c)[2] - F.col(c)[0]) / 1.349, F.lit(least)).alias(f"l_{i}_{i}"))
    return quartiles.select(*out)


def _estimates(core: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's core."""
    names = list(SPREAD)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    out = core.groupBy("group").agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(names)], *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs]
    )
    for i, j in pairs:
        rest = F.col(f"c_{i}_{j}") * CORE_FACTOR + (SPREAD[names[i]] ** 2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        # Rounding can't bring a pivot below the least spread that was added.
        out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(SPREAD[names[i]] ** 2))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return out.drop(*[f"c_{i}_{j}" for i, j in pairs])


def outliers(rows: DataFrame, lang_col: str = "lang", source_col: str = "source", least_rows: int = LEAST_ROWS) -> DataFrame:
    """Add `outlier` to rows that hold the entries of SPREAD.

    Null languages and sources form groups of their own. Groups of fewer
    than `least_rows` rows share one estimate per language. Where these are
    fewer than ten rows in all, they are judged by the estimate of all rows;
    if even that has fewer than ten, none is an outlier.

    Tables with a row for each group are written first, so that Spark knows
    their size and sends them to the tasks as long as they are small.
    """
    key = lambda *cols: F.to_json(F.struct(*[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(f"k{i}") for i, c in enumerate(cols)]))
    rows = rows.withColumns({"_own": key(lang_col, source_col), "_lang": key(lang_col)})
    sizes = rows.groupBy("_own", "_lang").agg(F.count("*").alias("_size"))
    shared = F.sum(F.when(F.col("_size") < least_rows, F.col("_size"))).over(Window.partitionBy("_lang"))
    group = F.when(F.col("_size") >= least_rows, F.col("_own")).when(shared >= LEAST_JUDGED, F.col("_lang")).otherwise("")
    names = staged(sizes.select("_own", group.alias("group")), "outlier-groups")
    rows = staged(rows.join(names, "_own").drop("_own", "_lang"), "outlier-rows")
    vectors = rows.select("group", *SPREAD)
    if not names.filter("group = ''").isEmpty():
        vectors = vectors.filter("group != ''").unionAll(rows.select(F.lit("").alias("group"), *SPREAD))
    estimates = staged(_first_estimates(vectors), "outlier-start")
    for _ in range(STEPS):
        near = _with_distance(vectors, estimates)
        limit = staged(near.groupBy("group").agg(F.percentile_approx("distance", CORE).alias("_limit")), "outlier-limits")
        core = near.join(limit, "group").filter(F.col("distance") <= F.col("_limit"))
        estimates = staged(_estimates(core), "outlier-step")
    sizes = staged(vectors.groupBy("group").agg(F.count("*").alias("_size")), "outlier-sizes")
    found = _with_distance(rows, estimates).join(sizes, "group", "left")
    return found.withColumn("outlier", (F.col("distance") > FAR) & (F.col("_size") >= LEAST_JUDGED)).drop("group", "distance", "_size")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rules' verdict on every document; one row per input row.

    Returns the id, the COUNTS, base_failed (fewer than 20 words, or more
    than 30 % of them in repeated 8-word windows) and kept. A null text has
    no words and fails; documents that fail don't take part in the
    estimates; columns of other names are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    rows = text_statistics(rows).drop("text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = staged(rows.withColumns(_vector()).withColumn("base_failed", failed).drop("n_capitals"), "text-statistics")
    names = ["id", *COUNTS, "base_failed"]
    good = outliers(rows.filter(~F.col("base_failed"))).select(*names, (~F.col("outlier")).alias("kept"))
    bad = rows.filter("base_failed").select(*names, F.lit(False).alias("kept"))
    return good.unionAll(bad).withColumnRenamed("id", id_col)
