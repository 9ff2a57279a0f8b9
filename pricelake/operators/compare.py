"""Finds offers of the same product in another shop by the words in their URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.prices import any_price
from pricelake.operators.classify import tag_site
from pricelake.operators.extract import AMAZON, MERCADO_LIVRE

#: Links that one task compares with the names that share a word with them.
BLOCK = 10_000


def current_prices(store: DataFrame) -> DataFrame:
    """Per link the price of its highest id that has one; links without a price are left out."""
    rows = store.select("link", "id", any_price("valor").alias("price")).where(F.col("price").isNotNull())
    return rows.groupBy("link").agg(F.max_by("price", "id").alias("price"))


def url_words(text) -> Column:
    """The distinct non-empty parts of a text between '/' and '-', in lower case, in order."""
    return F.array_distinct(F.filter(F.split(F.lower(text), "[/-]"), lambda w: w != ""))


def listing_name(link: str) -> Column:
    """The part of a URL between its first '/dp/' and the nearest '/' before that; null without '/dp/'."""
    return F.when(F.contains(F.col(link), F.lit("/dp/")), F.substring_index(F.substring_index(link, "/dp/", 1), "/", -1))


def compare_shops(store: DataFrame, shops, block: int = BLOCK) -> DataFrame:
    """For each Amazon link, the cheapest current Mercado Livre link of the same product.

    A link matches if its URL has the first word of the listing's name and all
    its words that hold a digit, such as model numbers. A name without a digit
    matches nothing. Columns: link, price, offers (matching links), best_link
    and best_price (the cheapest; the first by code point of several).

    Names that ask for the same words are compared once. They meet only the
    links that hold the rarest of their words, in blocks of about ``block``
    links, so that a word which most URLs share is not one task's work.
    """
    prices = tag_site(current_prices(store), shops, url="link")
    names = prices.where(F.col("site") == AMAZON).withColumn("name", listing_name("link")).where(F.col("name").isNotNull())
    words = url_words(F.col("name"))
    digits = F.filter(words, lambda w: w.rlike("[0-9]"))
    wanted = F.when(F.size(digits) > 0, F.array_sort(F.array_union(F.slice(words, 1, 1), digits)))
    names = names.select("link", "price", wanted.alias("wanted"))

    path = F.substring_index(F.substring_index("link", "?", 1), "#", 1)
    offers = prices.where(F.col("site") == MERCADO_LIVRE).select("link", "price", url_words(path).alias("words"))
    held = offers.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("links"))

    asked = names.where(F.col("wanted").isNotNull()).select("wanted").distinct()
    each = asked.select("wanted", F.explode("wanted").alias("word")).join(held, "word", "left")
    rarest = each.groupBy("wanted").agg(F.min(F.struct(F.coalesce("links", F.lit(0)).alias("links"), "word")).alias("rarest"))
    blocks = F.ceil(F.col("rarest.links") / F.lit(block)).cast("int")
    keys = rarest.where("rarest.links > 0").select("wanted", F.col("rarest.word").alias("word"), blocks.alias("blocks"))
    spread = keys.select("word", "blocks").distinct()
    postings = offers.select("link", "price", "words", F.explode("words").alias("word")).join(spread, "word")
    postings = postings.withColumn("block", F.pmod(F.xxhash64("link"), F.col("blocks")).cast("int"))
    met = keys.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).join(postings, ["word", "block"])
    matches = met.where(F.size(F.array_except("wanted", "words")) == 0).groupBy("wanted").agg(
        F.count(F.lit(1)).alias("offers"), F.min(F.struct("price", "link")).alias("best")
    )
    return names.join(matches, "wanted", "left").select(
        "link", "price", F.coalesce("offers", F.lit(0)).cast("long").alias("offers"), F.col("best.link").alias("best_link"), F.col("best.price").alias("best_price")
    )
