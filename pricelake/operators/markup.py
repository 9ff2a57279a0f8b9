"""Finds out which CSS class holds the price on pages of shops without known markup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.html import CLASSED_TAG, strip_non_content
from pricelake.functions.prices import normalize_price
from pricelake.functions.times import capture_stamp
from pricelake.operators.classify import tag_site

_SPACE = r"[\s\p{Z}]*"


def url_host(url) -> Column:
    """The host of a URL in lower case."""
    return F.lower(F.regexp_extract(F.col(url), r"^(?:(?s:.*?)://)?([^/?#]*)", 1))


def shown_price(text: Column) -> Column:
    """The plain price in an element's text, without white space and one 'R$' at its ends; null if it is none."""
    return normalize_price(F.regexp_replace(text, rf"^{_SPACE}(?:R\$)?{_SPACE}|{_SPACE}\z", ""))


def class_prices(pages: DataFrame) -> DataFrame:
    """One row per page and class token whose first element on the page shows a price: the page's columns but html, class and valor."""
    own = [c for c in pages.columns if c != "html"]
    tags = F.regexp_extract_all(strip_non_content("html"), F.lit(CLASSED_TAG), F.lit(0))
    found = pages.select(*own, F.posexplode(tags).alias("place", "tag"))
    names = F.concat(F.regexp_extract("tag", CLASSED_TAG, 1), F.regexp_extract("tag", CLASSED_TAG, 2))
    found = found.select(*own, "place", F.regexp_extract("tag", CLASSED_TAG, 3).alias("text"), F.explode(F.array_distinct(F.split(names, r"\s+"))).alias("class"))
    first = found.where("class != ''").groupBy(*own, "class").agg(F.min_by("text", "place").alias("text"))
    return first.select(*own, "class", shown_price(F.col("text")).alias("valor")).where(F.col("valor").isNotNull())


def unknown_shop_pages(pages: DataFrame, shops) -> DataFrame:
    """Pages of no known shop, with their host as ``site``."""
    rows = tag_site(pages.where(F.col("url").isNotNull()), shops, url="url", out="_shop").where("_shop = ''")
    return rows.select("page_id", url_host("url").alias("site"), F.col("url").alias("link"), "fetched_at", "html")


def price_classes(priced: DataFrame) -> DataFrame:
    """(site, class): the class that shows a price on most pages of each site; of equals, the first by name."""
    counts = priced.groupBy("site", "class").agg(F.count(F.lit(1)).alias("pages"))
    return counts.groupBy("site").agg(F.min_by("class", F.struct(-F.col("pages"), F.col("class"))).alias("class"))


def observations_by_class(priced: DataFrame) -> DataFrame:
    """The rows of ``class_prices`` of each site's price class, as observations."""
    data, hora = capture_stamp("fetched_at")
    rows = priced.join(price_classes(priced), ["site", "class"])
    return rows.select("page_id", "site", "class", "link", data.alias("data"), hora.alias("hora"), "valor")
