"""Prices from captured product pages.

Each page's shop comes from its URL (``shop_sites`` host patterns); the
shop's whole-part and cents class tokens select the price elements. The
HTML is cleaned once per page and every selector is a JVM-side regular
expression, so extraction is one projection over the page table.

Three spellings come out of the raw extraction, one per collector and
shop, as the collectors wrote them:

* static Mercado Livre pages: whole part without dots, '.', cents or '00';
* rendered Mercado Livre pages: trimmed parts joined by ',', cents required;
* Amazon pages: whole part with its thousands dots, '.', the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.html import class_text, strip_non_content
from pricelake.functions.times import capture_stamp
from pricelake.operators.classify import first_match, load_rules

MERCADO_LIVRE = "Mercado Livre"
AMAZON = "Amazon"
SPIDER, BROWSER = "spider", "browser"
#: Tasks among which the pages of one URL are divided.
SPREAD = 16
_SHOP_FIELDS = ["site", "host_pattern", "whole_class", "cents_class"]


def _shops(shops) -> list[tuple]:
    return load_rules(shops, "site_id", _SHOP_FIELDS)


def _per_site(site: Column, shops: list[tuple], html: Column, which: int) -> Column:
    out = None
    for row in shops:
        text = class_text(html, row[which], cleaned=True)
        out = F.when(site == F.lit(row[0]), text) if out is None else out.when(site == F.lit(row[0]), text)
    return out if out is not None else F.lit(None).cast("string")


def page_parts(pages: DataFrame, shops) -> DataFrame:
    """Pages with ``site`` ('' when unknown) and the raw ``whole`` and ``cents`` element texts."""
    rows = _shops(shops)
    site = first_match(F.col("url"), [(r[1], r[0]) for r in rows], "")
    tagged = pages.withColumn("site", site).withColumn("_clean", strip_non_content(F.col("html")))
    s, h = F.col("site"), F.col("_clean")
    return tagged.withColumn("whole", _per_site(s, rows, h, 2)).withColumn("cents", _per_site(s, rows, h, 3)).drop(
        "_clean"
    )


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, without a filter.

    A filter on an extracted value is pushed below the projections that
    compute it, which repeats every page regex (and moves the work before
    any repartition). A generator that yields zero or one row per input
    row is not rewritten that way, so each page is parsed once.
    """
    return df.select(F.explode(F.when(cond, F.array(F.struct(*df.columns)))).alias("_r")).select("_r.*")


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _no_dots(c: Column) -> Column:
    return F.regexp_replace(c, r"\.", "")


def static_price(whole: Column, cents: Column) -> Column:
    """'1899.90' from '1.899' and '90'; cents default to '00'; null without a whole part."""
    return F.when(whole.isNotNull(), F.concat(_no_dots(whole), F.lit("."), F.coalesce(cents, F.lit("00"))))


def rendered_price(whole: Column, cents: Column) -> Column:
    """'1899,90' from ' 1.899 ' and '90': trimmed, no dots, comma; both parts required."""
    return F.when(
        whole.isNotNull() & cents.isNotNull(),
        F.concat(_no_dots(_trim_ws(whole)), F.lit(","), _trim_ws(cents)),
    )


def amazon_price(whole: Column, cents: Column) -> Column:
    """'1.899.90' from '1.899' and '90': parts as they are, both required."""
    return F.when(whole.isNotNull() & cents.isNotNull(), F.concat(whole, F.lit("."), cents))


def raw_price(site: Column, collector: Column, whole: Column, cents: Column) -> Column:
    """The collector's own spelling of the price, chosen by shop and collector."""
    return (
        F.when((site == MERCADO_LIVRE) & (collector == SPIDER), static_price(whole, cents))
        .when((site == MERCADO_LIVRE) & (collector == BROWSER), rendered_price(whole, cents))
        .when(site == AMAZON, amazon_price(whole, cents))
    )


def extract_price(pages: DataFrame, shops, site: str, collector: str | None = None) -> DataFrame:
    """(page_id, price) of the pages of one shop (and collector), in that shop's spelling."""
    p = page_parts(pages.where(F.col("url").contains(_host(shops, site))), shops).where(F.col("site") == site)
    if collector is not None:
        p = p.where(F.col("collector") == collector)
    return p.select("page_id", raw_price(F.col("site"), F.col("collector"), F.col("whole"), F.col("cents")).alias("price"))


def _host(shops, site: str) -> str:
    return next((r[1] for r in _shops(shops) if r[0] == site), "")


def extract_class_text(pages: DataFrame, tokens) -> DataFrame:
    """(page_id, text): text of the first element carrying all class tokens; null if none."""
    return pages.select("page_id", class_text(F.col("html"), tokens).alias("text"))


def to_observations(pages: DataFrame, shops) -> DataFrame:
    """One raw observation per page of a known shop whose price is found; rejects excluded."""
    p = page_parts(pages, shops)
    data, hora = capture_stamp("fetched_at")
    price = raw_price(F.col("site"), F.col("collector"), F.col("whole"), F.col("cents"))
    out = p.select(
        "page_id", "site", F.col("url").alias("link"), data.alias("data"), hora.alias("hora"), price.alias("valor")
    )
    return keep_rows(out, F.col("valor").isNotNull() & (F.col("site") != ""))


def collect_rejects(pages: DataFrame, shops) -> DataFrame:
    """Pages that give no observation: 'unknown_site' or 'no_price'."""
    p = page_parts(pages, shops)
    price = raw_price(F.col("site"), F.col("collector"), F.col("whole"), F.col("cents"))
    reason = F.when(F.col("site") == "", F.lit("unknown_site")).when(price.isNull(), F.lit("no_price"))
    out = p.select("page_id", reason.alias("reason"))
    return keep_rows(out, F.col("reason").isNotNull())


def watched_url(url) -> Column:
    """A watchlist URL as compared: trimmed of spaces, cut at its first '#'."""
    return F.substring_index(F.trim(F.col(url) if isinstance(url, str) else url), "#", 1)


def page_url(url) -> Column:
    """A page URL as compared: cut at its first '#' (case-sensitive, no other change)."""
    return F.substring_index(F.col(url) if isinstance(url, str) else url, "#", 1)


def scan_watched_pages(pages: DataFrame, watchlist: DataFrame, spread: int = SPREAD) -> DataFrame:
    """Captured pages of watched URLs, fragments ignored; each page at most once.

    Where the watchlist is too long to be sent to every task, pages are
    shuffled by URL, those of one URL dealt to ``spread`` tasks by their id.
    A watched URL goes only to those tasks that have pages of it. They look
    pages up among their watched URLs, so that pages are never sorted.
    """
    watched = watchlist.select(watched_url("url").alias("_w")).distinct()
    part = F.pmod(F.xxhash64("page_id"), F.lit(spread)).cast("int")
    dealt = pages.select(page_url("url").alias("_w"), part.alias("_part")).distinct().join(watched, "_w", "left_semi")
    own = F.pmod(F.xxhash64(pages["page_id"]), F.lit(spread)).cast("int")
    return pages.join(dealt.hint("shuffle_hash"), (page_url(pages["url"]) == dealt["_w"]) & (own == dealt["_part"]), "left_semi")


def collected_price(site: Column, collector: Column, whole: Column, cents: Column) -> Column:
    """Plain price text for the lake: trimmed whole part without dots, '.', trimmed cents.

    Missing cents become '00' on static Mercado Livre pages; elsewhere a
    missing part gives null (no observation).
    """
    w = _no_dots(_trim_ws(whole))
    c = F.when(cents.isNotNull(), _trim_ws(cents)).when(
        (site == MERCADO_LIVRE) & (collector == SPIDER), F.lit("00")
    )
    return F.when(w.isNotNull() & c.isNotNull(), F.concat(w, F.lit("."), c))


def judge_watched(pages: DataFrame, watchlist: DataFrame, shops) -> DataFrame:
    """Every watched page as an observation, with a ``reason`` where it gives none.

    Columns: page_id, site, link, data, hora, valor, and reason: null,
    'unknown_site' or 'no_price'.
    """
    p = page_parts(scan_watched_pages(pages, watchlist), shops)
    data, hora = capture_stamp("fetched_at")
    valor = collected_price(F.col("site"), F.col("collector"), F.col("whole"), F.col("cents"))
    out = p.select(
        "page_id", "site", F.col("url").alias("link"), data.alias("data"), hora.alias("hora"), valor.alias("valor")
    )
    reason = F.when(F.col("site") == "", F.lit("unknown_site")).when(F.col("valor").isNull(), F.lit("no_price"))
    return out.withColumn("reason", reason)


def collect_observations(pages: DataFrame, watchlist: DataFrame, shops) -> DataFrame:
    """Observations of watched pages ready for the lake: page_id, site, link, data, hora, valor."""
    return keep_rows(judge_watched(pages, watchlist, shops), F.col("reason").isNull()).drop("reason")


def watchlist_unpriced(pages: DataFrame, watchlist: DataFrame, shops) -> DataFrame:
    """Watched URLs that no captured page priced, with their number of captured pages."""
    watched = watchlist.select(watched_url("url").alias("url")).distinct()
    counts = pages.groupBy(page_url("url").alias("url")).agg(F.count(F.lit(1)).alias("pages"))
    priced = collect_observations(pages, watchlist, shops).select(page_url("link").alias("url")).distinct()
    gaps = watched.join(priced, "url", "left_anti")
    return gaps.join(counts, "url", "left").select("url", F.coalesce("pages", F.lit(0)).cast("long").alias("pages"))
