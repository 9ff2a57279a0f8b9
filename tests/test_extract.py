"""Page extraction against a brute-force reading with Python's HTML parser."""

from html.parser import HTMLParser

import duckdb
import pytest

from pricelake.operators.extract import collect_observations, extract_class_text, page_parts, to_observations


class FirstElementText(HTMLParser):
    """Text after the first start tag whose class holds every token, up to the next tag."""

    def __init__(self, tokens):
        super().__init__(convert_charrefs=False)
        self.tokens = tokens
        self.text = None
        self.capturing = False

    def handle_starttag(self, tag, attrs):
        if self.capturing:
            self.capturing = False
        if self.text is None:
            cls = [v for k, v in attrs if k == "class"]
            if cls and cls[0] is not None and all(t in cls[0].split() for t in self.tokens):
                self.text, self.capturing = "", True

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.capturing = False

    def handle_comment(self, data):
        self.capturing = False

    def handle_data(self, data):
        if self.capturing:
            self.text += data

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


def brute(html, tokens):
    if html is None:
        return None
    p = FirstElementText(tokens.split())
    p.feed(html)
    p.close()
    return p.text


def _tables(d):
    con = duckdb.connect()
    pages = con.execute(f"SELECT page_id, url, collector, html FROM '{d}/captured_pages.parquet'").fetchall()
    shops = con.execute(f"SELECT * FROM '{d}/shop_sites.parquet' ORDER BY site_id").fetchall()
    return pages, shops


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_class_text_matches_parser(spark, data_dir, which):
    d = f"{data_dir}/{which}"
    pages, shops = _tables(d)
    df = spark.read.parquet(f"{d}/captured_pages.parquet")
    for _, _, _, whole_cls, cents_cls in shops:
        for tokens in (whole_cls, cents_cls):
            got = {r["page_id"]: r["text"] for r in extract_class_text(df, tokens).collect()}
            exp = {pid: brute(html, tokens) for pid, _, _, html in pages}
            assert got == exp, tokens


def _expected_observations(d, watched_only):
    pages, shops = _tables(d)
    con = duckdb.connect()
    ts = dict(con.execute(f"SELECT page_id, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') "
                          f"FROM '{d}/captured_pages.parquet'").fetchall())
    watch = {u.strip().split("#", 1)[0] for (u,) in con.execute(f"SELECT url FROM '{d}/watchlist.parquet'").fetchall()}
    out = {}
    for pid, url, collector, html in pages:
        if watched_only and url.split("#", 1)[0] not in watch:
            continue
        shop = next((s for s in shops if s[2] in url), None)
        if shop is None:
            continue
        whole, cents = brute(html, shop[3]), brute(html, shop[4])
        spider_ml = shop[1] == "Mercado Livre" and collector == "spider"
        if watched_only:
            if whole is None:
                continue
            if cents is None and not spider_ml:
                continue
            valor = whole.strip().replace(".", "") + "." + (cents.strip() if cents is not None else "00")
        elif spider_ml:
            valor = None if whole is None else whole.replace(".", "") + "." + (cents if cents is not None else "00")
        elif shop[1] == "Mercado Livre":
            valor = None if whole is None or cents is None else whole.strip().replace(".", "") + "," + cents.strip()
        else:
            valor = None if whole is None or cents is None else whole + "." + cents
        if valor is None:
            continue
        day, clock = ts[pid].split(" ")
        out[pid] = (shop[1], url, day, clock, valor)
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_observations_match_parser(spark, data_dir, which):
    d = f"{data_dir}/{which}"
    pages = spark.read.parquet(f"{d}/captured_pages.parquet")
    shops = spark.read.parquet(f"{d}/shop_sites.parquet")
    watch = spark.read.parquet(f"{d}/watchlist.parquet")
    got = {r["page_id"]: tuple(r)[1:] for r in to_observations(pages, shops).collect()}
    assert got == _expected_observations(d, watched_only=False)
    got = {r["page_id"]: tuple(r)[1:] for r in collect_observations(pages, watch, shops).collect()}
    assert got == _expected_observations(d, watched_only=True)


def test_decoys_and_token_matching(spark):
    # Made-up page markup: decoys in comments and scripts, partial token sets, single quotes.
    html = (
        "<html><body><!-- <span class=\"c d\">1</span> --><script>var s='<b class=\"c d\">2</b>';</script>"
        "<style>.c{}</style><span class='c'>3</span><span class=\"d x c\">4<i>5</i></span>"
        "<span class=\"c d\">6</span></body></html>"
    )
    df = spark.createDataFrame([(1, html), (2, None), (3, "<p>no markup</p>")], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in extract_class_text(df, "c d").collect()}
    assert got == {1: "4", 2: None, 3: None}
    assert {r["page_id"]: r["text"] for r in extract_class_text(df, "c").collect()}[1] == "3"


def test_unknown_site_is_empty_label(spark):
    shops = [(1, "Mercado Livre", "mercadolivre.example", "w", "c"), (2, "Amazon", "amazon.example", "w", "c")]
    pages = spark.createDataFrame(
        [(1, "https://MERCADOLIVRE.example/x", "spider", "<b class='w'>1</b>"),
         (2, "https://amazon.example/mercadolivre.example", "spider", "")],
        "page_id long, url string, collector string, html string",
    )
    sites = {r["page_id"]: r["site"] for r in page_parts(pages, shops).collect()}
    assert sites == {1: "", 2: "Mercado Livre"}
