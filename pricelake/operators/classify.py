"""Ordered substring rules: product classification and shop tagging.

A rule table stays data: Spark reads it within the query that uses it, as a
scalar subquery that gives all rules in order as one array. A row takes the
first rule of that array whose pattern its text holds, without a join or a
shuffle, and the plan is the same for seven rules and for a hundred thousand.
Rules given as a list in Python become one CASE expression.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_PRODUCT = "Outro Produto"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def load_rules(rules, order: str, fields: Sequence[str]) -> list[tuple]:
    """Rules as a list of ``fields`` tuples sorted by ``order``.

    ``rules`` is a small DataFrame, or a list of dicts, or of tuples laid
    out as (order, *fields).
    """
    if isinstance(rules, DataFrame):
        rows = rules.select(order, *fields).orderBy(order).collect()
        return [tuple(r[f] for f in fields) for r in rows]
    keyed = []
    for r in rules:
        if isinstance(r, dict):
            keyed.append((r[order], tuple(r[f] for f in fields)))
        else:
            keyed.append((r[0], tuple(r[1:1 + len(fields)])))
    return [t for _, t in sorted(keyed, key=lambda kv: kv[0])]


def first_match(text, pairs: Iterable[tuple[str, str]], default) -> Column:
    """Label of the first (pattern, label) whose pattern occurs in text.

    Patterns are literal, case-sensitive substrings ('.', '?', '_' carry no
    special meaning).
    """
    t = _col(text)
    expr = None
    for pattern, label in pairs:
        if pattern is None:
            continue
        cond = t.contains(F.lit(pattern))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def with_first_rule(df: DataFrame, text: str, out: str, rules, order: str, pattern: str, label: str, default: str) -> DataFrame:
    """Add ``out``: the label of the first rule, by ``order``, whose pattern occurs in ``text``.

    ``rules`` is a DataFrame or a list as in ``load_rules``. Rules without a pattern never match.
    """
    if not isinstance(rules, DataFrame):
        return df.withColumn(out, first_match(text, load_rules(rules, order, [pattern, label]), default))
    rows = rules.where(F.col(pattern).isNotNull()).select(F.struct(F.col(order).alias("order"), F.col(pattern).alias("pattern"), F.col(label).alias("label")).alias("rule"))
    ordered = rows.agg(F.array_sort(F.collect_list("rule")).alias("rules")).scalar()
    found = F.filter("_rules", lambda r: F.contains(F.col(text), r["pattern"]))
    first = F.when(F.size(found) > 0, F.get(found, F.lit(0))["label"]).otherwise(F.lit(default))
    return df.withColumn("_rules", ordered).withColumn(out, first).drop("_rules")


def classify_product(df: DataFrame, rules, link: str = "link", out: str = "produto",
                     default: str = DEFAULT_PRODUCT) -> DataFrame:
    """Add the product of each row's link under ordered rules (priority, pattern, produto)."""
    return with_first_rule(df, link, out, rules, "priority", "pattern", "produto", default)


def tag_site(pages: DataFrame, shops, url: str = "url", out: str = "site") -> DataFrame:
    """Add the label of the shop whose host pattern occurs in each URL (lowest site_id; '' for an unknown shop)."""
    return with_first_rule(pages, url, out, shops, "site_id", "host_pattern", "site", "")
