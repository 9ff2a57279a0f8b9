"""Unites all links under which one shop listing is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.prices import any_price
from pricelake.operators.classify import tag_site
from pricelake.operators.extract import AMAZON, MERCADO_LIVRE


def listing_code(site, link) -> Column:
    """What names a listing within its shop, whatever tracking text its link carries.

    The number after '/MLB' or '/MLB-', or what follows '/dp/'; elsewhere, and
    where that is missing, the link up to its first '?' or '#'.
    """
    site, cut = F.col(site), F.regexp_extract(F.col(link), r"^[^?#]*", 0)
    code = F.when(site == MERCADO_LIVRE, F.regexp_extract(cut, r"/MLB-?([0-9]+)", 1)).when(site == AMAZON, F.regexp_extract(cut, r"/dp/([^/]*)", 1))
    return F.when(code != "", code).otherwise(cut)


def listing_catalog(watchlist: DataFrame, pages: DataFrame, store: DataFrame, shops) -> DataFrame:
    """One row per listing that is watched, captured or stored.

    Columns: site, code, links (its distinct links), watched, pages and
    observations (its rows in each table), last_price (of the highest id with
    a price), min_price and max_price. Rows without a link count as a listing
    without a code. Each table is reduced to its links before they meet.
    """
    link, none = F.trim("link").alias("link"), F.lit(0).cast("long")
    price = any_price("valor")
    last = F.max(F.when(F.col("price").isNotNull(), F.struct("id", "price")))
    no_price = [F.lit(None).cast("struct<id:bigint,price:double>").alias("last"), *[F.lit(None).cast("double").alias(c) for c in ("low", "high")]]
    many = F.count(F.lit(1))
    watched = watchlist.withColumnRenamed("url", "link").groupBy(link).agg(many.alias("watched"))
    captured = pages.withColumnRenamed("url", "link").groupBy(link).agg(many.alias("pages"))
    stored = store.select(link, F.col("id").cast("long").alias("id"), price.alias("price")).groupBy("link").agg(
        many.alias("observations"), last.alias("last"), F.min("price").alias("low"), F.max("price").alias("high")
    )
    links = (
        watched.select("link", "watched", none.alias("pages"), none.alias("observations"), *no_price)
        .unionByName(captured.select("link", none.alias("watched"), "pages", none.alias("observations"), *no_price))
        .unionByName(stored.select("link", none.alias("watched"), none.alias("pages"), "observations", "last", "low", "high"))
    )
    counts = ["watched", "pages", "observations"]
    extremes = [F.max("last").alias("last"), F.min("low").alias("low"), F.max("high").alias("high")]
    links = links.groupBy("link").agg(*[F.sum(c).alias(c) for c in counts], *extremes)
    links = tag_site(links, shops, url="link").withColumn("code", listing_code("site", "link"))
    return links.groupBy("site", "code").agg(F.count("link").alias("links"), *[F.sum(c).alias(c) for c in counts], *extremes).select(
        "site", "code", "links", *counts, F.col("last.price").alias("last_price"), F.col("low").alias("min_price"), F.col("high").alias("max_price")
    )
