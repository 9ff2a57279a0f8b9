"""Independent SQL statements of what the table jobs in ``jobs`` return.

Written for DuckDB over views named after the tables, as a second,
row-at-a-time-free statement of each result: tests run both and compare
the rows. They follow the same definitions (valid rows, exact cents,
half-up averages) without sharing any code with the Spark plans.
"""

# Valid store rows with exact cents, and each distinct link's product
# (lowest-priority rule whose pattern occurs in the link).
_VALID = r"""
WITH v AS (
  SELECT id, site, link, data, hora,
         CAST(CAST(trim(valor, ' ') AS DECIMAL(20, 2)) * 100 AS BIGINT) AS cents
  FROM price_obs
  WHERE regexp_full_match(trim(valor, ' '), '[0-9]+(\.[0-9]{1,2})?')
    AND len(string_split(data, '-')) = 3 AND len(string_split(hora, ':')) = 3
),
cls AS (
  SELECT l.link, coalesce(arg_min(r.produto, r.priority), 'Outro Produto') AS produto
  FROM (SELECT DISTINCT link FROM v) l
  LEFT JOIN product_rules r ON contains(l.link, r.pattern)
  GROUP BY l.link
),
vc AS (SELECT v.*, cls.produto FROM v JOIN cls USING (link))
"""

_MONEY = "CAST({c} AS DOUBLE) / 100"
_AVG = "CAST(({s} * 2 + {n}) // ({n} * 2) AS DOUBLE) / 100"

PARSE_PRICE_SQL = r"""
SELECT id,
       CASE WHEN regexp_full_match(trim(valor, ' '), '[0-9]+(\.[0-9]{1,2})?')
            THEN CAST(CAST(trim(valor, ' ') AS DECIMAL(20, 2)) AS DOUBLE) END AS price,
       NOT coalesce(regexp_full_match(trim(valor, ' '), '[0-9]+(\.[0-9]{1,2})?'), false) AS bad
FROM price_obs
"""

NORMALIZE_PRICE_SQL = r"""
SELECT id,
       CASE WHEN regexp_full_match(valor, '[0-9][0-9.]*[.,][0-9]{2}')
            THEN replace(left(valor, length(valor) - 3), '.', '') || '.' || right(valor, 2) END AS price
FROM price_obs
"""

FORMAT_DISPLAY_TIME_SQL = r"""
SELECT id,
       CASE WHEN len(string_split(data, '-')) = 3 AND len(string_split(hora, ':')) = 3
            THEN hora || ' - ' || split_part(data, '-', 3) || '/' || split_part(data, '-', 2)
                 || '/' || split_part(data, '-', 1) END AS data_hora
FROM price_obs
"""

FORMAT_ISO_TIME_SQL = r"""
SELECT id,
       CASE WHEN len(string_split(data, '-')) = 3 AND len(string_split(hora, ':')) = 3
            THEN data || ' ' || hora END AS data_hora
FROM price_obs
"""

ZERO_IF_NULL_SQL = """
SELECT id, coalesce(min_valor, 0.0) AS min_valor, coalesce(avg_valor, 0.0) AS avg_valor,
       coalesce(max_valor, 0.0) AS max_valor
FROM mart_snapshot_prev
"""

CLASSIFY_PRODUCT_SQL = """
SELECT l.link, coalesce(arg_min(r.produto, r.priority), 'Outro Produto') AS produto
FROM (SELECT DISTINCT link FROM price_obs) l
LEFT JOIN product_rules r ON contains(l.link, r.pattern)
GROUP BY l.link
"""

MART_REJECTS_SQL = r"""
SELECT id,
       CASE WHEN NOT coalesce(regexp_full_match(trim(valor, ' '), '[0-9]+(\.[0-9]{1,2})?'), false)
            THEN 'bad_price' ELSE 'bad_time' END AS reason
FROM price_obs
WHERE NOT coalesce(regexp_full_match(trim(valor, ' '), '[0-9]+(\.[0-9]{1,2})?'), false)
   OR len(string_split(data, '-')) <> 3 OR len(string_split(hora, ':')) <> 3
"""

KEY_COUNTS_SQL = """
SELECT link, data, hora, count(*) AS n, count(DISTINCT valor) AS prices
FROM price_obs GROUP BY link, data, hora
"""

LINK_STATS_SQL = _VALID + f"""
SELECT link, count(*) AS n, {_MONEY.format(c='min(cents)')} AS min_valor,
       {_AVG.format(s='sum(cents)', n='count(*)')} AS avg_valor, {_MONEY.format(c='max(cents)')} AS max_valor
FROM v GROUP BY link
"""

RUNNING_STATS_SQL = _VALID + f""",
r AS (
  SELECT id, link,
         count(*) OVER w AS n, min(cents) OVER w AS lo, sum(cents) OVER w AS s, max(cents) OVER w AS hi
  FROM v WINDOW w AS (PARTITION BY link ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT id, link, n, {_MONEY.format(c='lo')} AS min_valor, {_AVG.format(s='s', n='n')} AS avg_valor,
       {_MONEY.format(c='hi')} AS max_valor
FROM r
"""

STATS_AS_OF_SQL = _VALID + f""",
p AS (
  SELECT p.id, count(v.id) AS n, min(v.cents) AS lo, sum(v.cents) AS s, max(v.cents) AS hi
  FROM price_obs p LEFT JOIN v ON v.link = p.link AND v.id <= p.id
  GROUP BY p.id
)
SELECT id, coalesce({_MONEY.format(c='lo')}, 0.0) AS min_valor,
       CASE WHEN n > 0 THEN {_AVG.format(s='s', n='n')} ELSE 0.0 END AS avg_valor,
       coalesce({_MONEY.format(c='hi')}, 0.0) AS max_valor
FROM p
"""

ATTACH_LINK_STATS_SQL = _VALID + f""",
st AS (SELECT link, count(*) AS n, min(cents) AS lo, sum(cents) AS s, max(cents) AS hi FROM v GROUP BY link)
SELECT v.id, {_MONEY.format(c='lo')} AS min_valor, {_AVG.format(s='s', n='n')} AS avg_valor,
       {_MONEY.format(c='hi')} AS max_valor
FROM v JOIN st USING (link)
"""

LATEST_PER_LINK_SQL = _VALID + f"""
SELECT link, max(id) AS id, {_MONEY.format(c='arg_max(cents, id)')} AS price,
       arg_max(data, id) AS data, arg_max(hora, id) AS hora,
       {_MONEY.format(c='min(cents)')} AS min_valor, {_MONEY.format(c='max(cents)')} AS max_valor
FROM v GROUP BY link
"""

LATEST_PER_PRODUCT_SQL = _VALID + f"""
SELECT produto, max(id) AS id, arg_max(link, id) AS link, {_MONEY.format(c='arg_max(cents, id)')} AS price,
       arg_max(data, id) AS data, arg_max(hora, id) AS hora
FROM vc GROUP BY produto
"""

ROUND_MONEY_SQL = _VALID + f""",
seq AS (
  SELECT link, id,
         list_reduce(list(CAST(cents AS DOUBLE) / 100) OVER w, lambda a, b: a + b) / count(*) OVER w AS favg
  FROM v WINDOW w AS (PARTITION BY link ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
st AS (SELECT link, count(*) AS n, sum(cents) AS s FROM v GROUP BY link)
SELECT link, CAST(printf('%.2f', arg_max(favg, id)) AS DOUBLE) AS avg_valor,
       {_AVG.format(s='any_value(st.s)', n='any_value(st.n)')} AS avg_exact
FROM seq JOIN st USING (link) GROUP BY link
"""

PRICE_HISTORY_SQL = _VALID + f""",
r AS (
  SELECT id, produto, cents, data, hora,
         count(*) OVER w AS n, min(cents) OVER w AS lo, sum(cents) OVER w AS s, max(cents) OVER w AS hi
  FROM vc WINDOW w AS (PARTITION BY link ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT id, produto, {_MONEY.format(c='cents')} AS valor_atual, data || ' ' || hora AS data_hora,
       {_MONEY.format(c='lo')} AS min_valor, {_AVG.format(s='s', n='n')} AS avg_valor,
       {_MONEY.format(c='hi')} AS max_valor
FROM r
"""

PRICE_HISTORY_FLOAT_SQL = _VALID + f""",
r AS (
  SELECT id, produto, cents, data, hora,
         min(cents) OVER w AS lo, max(cents) OVER w AS hi,
         list_reduce(list(CAST(cents AS DOUBLE) / 100) OVER w, lambda a, b: a + b) / count(*) OVER w AS favg
  FROM vc WINDOW w AS (PARTITION BY link ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT id, produto, {_MONEY.format(c='cents')} AS valor_atual, data || ' ' || hora AS data_hora,
       {_MONEY.format(c='lo')} AS min_valor, CAST(printf('%.2f', favg) AS DOUBLE) AS avg_valor,
       {_MONEY.format(c='hi')} AS max_valor
FROM r
"""


def _snapshot_sql(order: str, avg: str) -> str:
    return _VALID + f""",
last AS (
  SELECT * FROM (
    SELECT vc.*, row_number() OVER (PARTITION BY produto ORDER BY {order}) AS rn,
           min(id) OVER (PARTITION BY produto) AS first_id
    FROM vc) WHERE rn = 1
),
st AS (
  SELECT link, count(*) AS n, min(cents) AS lo, sum(cents) AS s, max(cents) AS hi,
         list_reduce(list(CAST(cents AS DOUBLE) / 100 ORDER BY id), lambda a, b: a + b) / count(*) AS favg
  FROM v WHERE link IN (SELECT link FROM last) GROUP BY link
),
fresh AS (
  SELECT last.produto, {_MONEY.format(c='last.cents')} AS ultimo_valor,
         hora || ' - ' || split_part(data, '-', 3) || '/' || split_part(data, '-', 2) || '/'
           || split_part(data, '-', 1) AS data_hora,
         {_MONEY.format(c='lo')} AS min_valor, {avg} AS avg_valor, {_MONEY.format(c='hi')} AS max_valor,
         first_id
  FROM last JOIN st USING (link)
),
tid AS (SELECT produto, min(id) AS tid FROM mart_snapshot_prev WHERE produto IS NOT NULL GROUP BY produto),
mx AS (SELECT coalesce(max(id), 0) AS m FROM mart_snapshot_prev),
merged AS (
  SELECT CASE WHEN tid.tid IS NOT NULL THEN tid.tid
              ELSE mx.m + row_number() OVER (PARTITION BY tid.tid IS NULL ORDER BY fresh.first_id, fresh.produto)
         END AS id,
         fresh.produto, ultimo_valor, data_hora, min_valor, avg_valor, max_valor
  FROM fresh LEFT JOIN tid USING (produto) CROSS JOIN mx
)
SELECT CAST(id AS BIGINT) AS id, produto, ultimo_valor, data_hora, min_valor, avg_valor, max_valor FROM merged
UNION ALL
SELECT id, produto, ultimo_valor, data_hora, min_valor, avg_valor, max_valor FROM mart_snapshot_prev
WHERE produto IS NULL OR produto NOT IN (SELECT produto FROM fresh)
"""


PRICE_SNAPSHOT_SQL = _snapshot_sql("id DESC", _AVG.format(s="s", n="n"))
PRICE_SNAPSHOT_BY_TIME_SQL = _snapshot_sql("data DESC, hora DESC, id DESC", _AVG.format(s="s", n="n"))
PRICE_SNAPSHOT_FLOAT_SQL = _snapshot_sql("id DESC", "CAST(printf('%.2f', favg) AS DOUBLE)")

UPDATE_MATCHED_LATEST_SQL = _VALID + """,
last AS (
  SELECT produto, arg_max(cents, id) AS cents, arg_max(data, id) AS data, arg_max(hora, id) AS hora
  FROM vc GROUP BY produto
)
SELECT p.id, p.produto,
       CASE WHEN last.produto IS NOT NULL THEN CAST(last.cents AS DOUBLE) / 100 ELSE p.ultimo_valor END
         AS ultimo_valor,
       CASE WHEN last.produto IS NOT NULL
            THEN last.hora || ' - ' || split_part(last.data, '-', 3) || '/' || split_part(last.data, '-', 2)
                 || '/' || split_part(last.data, '-', 1)
            ELSE p.data_hora END AS data_hora,
       p.min_valor, p.avg_valor, p.max_valor
FROM mart_snapshot_prev p LEFT JOIN last USING (produto)
"""


TAG_SITE_SQL = """
SELECT p.page_id, coalesce(arg_min(s.site, s.site_id), '') AS site
FROM captured_pages p LEFT JOIN shop_sites s ON contains(p.url, s.host_pattern)
GROUP BY p.page_id
"""

CAPTURE_STAMP_SQL = """
SELECT page_id, strftime(fetched_at, '%Y-%m-%d') AS data, strftime(fetched_at, '%H:%M:%S') AS hora
FROM captured_pages
"""

SCAN_WATCHED_PAGES_SQL = """
SELECT page_id, url, collector, fetched_at, html FROM captured_pages
WHERE split_part(url, '#', 1) IN (SELECT split_part(trim(url, ' '), '#', 1) FROM watchlist)
"""

ASSIGN_IDS_SQL = """
SELECT line_id, CAST((SELECT max(id) FROM price_obs) + row_number() OVER (ORDER BY line_id) AS BIGINT) AS id
FROM lake_lines
"""

# Every start tag of the cleaned page with the text that follows it; an
# element qualifies when its class attribute's tokens include all wanted ones.
_CLEAN = (
    r"regexp_replace(html, '(?is)<!--.*?(?:-->|$)|<script\b[^>]*>.*?(?:</script\s*>|$)"
    r"|<style\b[^>]*>.*?(?:</style\s*>|$)', '', 'g')"
)
_TAG = r"'<[A-Za-z][A-Za-z0-9]*((?:\s[^>]*)?)>([^<]*)'"
_CLASS = r"""'\sclass\s*=\s*(?:"([^"]*)"|''([^'']*)'')'"""


def _first_text(tokens: str) -> str:
    cls = f"(regexp_extract(a, {_CLASS}, 1) || regexp_extract(a, {_CLASS}, 2))"
    test = (f"regexp_matches(a, {_CLASS}) AND "
            f"list_has_all(string_split_regex({cls}, '\\s+'), string_split({tokens}, ' '))")
    idx = f"list_position(list_transform(attrs, lambda a: {test}), true)"
    return f"CASE WHEN {idx} > 0 THEN texts[{idx}] END"


_PAGES = f"""
WITH shop AS (
  SELECT p.page_id, min(s.site_id) AS site_id
  FROM captured_pages p JOIN shop_sites s ON contains(p.url, s.host_pattern) GROUP BY p.page_id
),
tagged AS (
  SELECT p.page_id, p.url, p.collector, p.fetched_at, coalesce(s.site, '') AS site,
         s.whole_class, s.cents_class,
         regexp_extract_all({_CLEAN.replace('html', 'p.html')}, {_TAG}, 1) AS attrs,
         regexp_extract_all({_CLEAN.replace('html', 'p.html')}, {_TAG}, 2) AS texts
  FROM captured_pages p LEFT JOIN shop USING (page_id) LEFT JOIN shop_sites s USING (site_id)
),
parts AS (
  SELECT page_id, url, collector, fetched_at, site,
         {_first_text('whole_class')} AS whole, {_first_text('cents_class')} AS cents
  FROM tagged
),
priced AS (
  SELECT *,
         CASE WHEN site = 'Mercado Livre' AND collector = 'spider' AND whole IS NOT NULL
                THEN replace(whole, '.', '') || '.' || coalesce(cents, '00')
              WHEN site = 'Mercado Livre' AND collector = 'browser' AND whole IS NOT NULL AND cents IS NOT NULL
                THEN replace(regexp_replace(whole, '^\\s+|\\s+$', '', 'g'), '.', '') || ','
                     || regexp_replace(cents, '^\\s+|\\s+$', '', 'g')
              WHEN site = 'Amazon' AND whole IS NOT NULL AND cents IS NOT NULL THEN whole || '.' || cents
         END AS raw_price,
         CASE WHEN whole IS NOT NULL AND (cents IS NOT NULL OR (site = 'Mercado Livre' AND collector = 'spider'))
              THEN replace(regexp_replace(whole, '^\\s+|\\s+$', '', 'g'), '.', '') || '.'
                   || coalesce(regexp_replace(cents, '^\\s+|\\s+$', '', 'g'), '00')
         END AS plain_price
  FROM parts
)
"""

EXTRACT_CLASS_TEXT_SQL = f"""
WITH t AS (
  SELECT page_id,
         regexp_extract_all({_CLEAN}, {_TAG}, 1) AS attrs, regexp_extract_all({_CLEAN}, {_TAG}, 2) AS texts,
         (SELECT cents_class FROM shop_sites ORDER BY site_id LIMIT 1) AS tokens
  FROM captured_pages
)
SELECT page_id, {_first_text('tokens')} AS text FROM t
"""


def _price_sql(cond: str) -> str:
    return _PAGES + f"SELECT page_id, raw_price AS price FROM priced WHERE {cond}"


EXTRACT_PRICE_STATIC_SQL = _price_sql("site = 'Mercado Livre' AND collector = 'spider'")
EXTRACT_PRICE_RENDERED_SQL = _price_sql("site = 'Mercado Livre' AND collector = 'browser'")
EXTRACT_PRICE_AMAZON_SQL = _price_sql("site = 'Amazon'")

TO_OBSERVATIONS_SQL = _PAGES + """
SELECT page_id, site, url AS link, strftime(fetched_at, '%Y-%m-%d') AS data,
       strftime(fetched_at, '%H:%M:%S') AS hora, raw_price AS valor
FROM priced WHERE site <> '' AND raw_price IS NOT NULL
"""

COLLECT_REJECTS_SQL = _PAGES + """
SELECT page_id, CASE WHEN site = '' THEN 'unknown_site' ELSE 'no_price' END AS reason
FROM priced WHERE site = '' OR raw_price IS NULL
"""

_WATCHED = "split_part(url, '#', 1) IN (SELECT split_part(trim(url, ' '), '#', 1) FROM watchlist)"

COLLECT_OBSERVATIONS_SQL = _PAGES + f"""
SELECT page_id, site, url AS link, strftime(fetched_at, '%Y-%m-%d') AS data,
       strftime(fetched_at, '%H:%M:%S') AS hora, plain_price AS valor
FROM priced WHERE site <> '' AND plain_price IS NOT NULL AND {_WATCHED}
"""

WATCHLIST_UNPRICED_SQL = _PAGES + f""",
watched AS (SELECT DISTINCT split_part(trim(url, ' '), '#', 1) AS url FROM watchlist),
priced_urls AS (
  SELECT DISTINCT split_part(url, '#', 1) AS url FROM priced
  WHERE site <> '' AND plain_price IS NOT NULL AND {_WATCHED}
),
counts AS (SELECT split_part(url, '#', 1) AS url, count(*) AS pages FROM captured_pages GROUP BY 1)
SELECT w.url, CAST(coalesce(c.pages, 0) AS BIGINT) AS pages
FROM watched w LEFT JOIN counts c USING (url)
WHERE w.url NOT IN (SELECT url FROM priced_urls)
"""

PRODUCT_DAILY_RANGE_SQL = _VALID + f"""
SELECT produto, data, count(*) AS n, {_MONEY.format(c='min(cents)')} AS min_valor,
       {_MONEY.format(c='max(cents)')} AS max_valor, {_MONEY.format(c='arg_max(cents, id)')} AS last_valor
FROM vc GROUP BY produto, data
"""

PRICE_DROPS_SQL = _VALID + f""",
r AS (
  SELECT id, link, cents,
         count(*) OVER w AS pn, sum(cents) OVER w AS ps
  FROM v WINDOW w AS (PARTITION BY link ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id, link, {_MONEY.format(c='cents')} AS price, {_AVG.format(s='ps', n='pn')} AS avg_before,
       pn AS n_before
FROM r WHERE pn > 0 AND cents * pn * 100 <= ps * 90
"""

# A price in any spelling, as text with two decimals.
_REPAIRED = r"""
CASE WHEN regexp_full_match(valor, '[0-9][0-9.]*[.,][0-9]{2}')
       THEN replace(left(valor, length(valor) - 3), '.', '') || '.' || right(valor, 2)
     WHEN regexp_full_match(trim(valor, ' '), '[0-9]+') THEN trim(valor, ' ') || '.00'
     WHEN regexp_full_match(trim(valor, ' '), '[0-9]+\.[0-9]') THEN trim(valor, ' ') || '0'
     WHEN regexp_full_match(trim(valor, ' '), '[0-9]+\.[0-9]{2}') THEN trim(valor, ' ') END
"""

REPAIR_STORE_SQL = f"""
WITH sound AS (
  SELECT id, link, data, hora, {_REPAIRED} AS valor FROM price_obs
  WHERE {_REPAIRED} IS NOT NULL AND len(string_split(data, '-')) = 3 AND len(string_split(hora, ':')) = 3
)
SELECT s.id, coalesce((SELECT arg_min(h.site, h.site_id) FROM shop_sites h WHERE contains(s.link, h.host_pattern)), '') AS site,
       s.link, s.data, s.hora, s.valor
FROM sound s
WHERE s.id = (SELECT min(o.id) FROM sound o WHERE o.link = s.link AND o.data = s.data AND o.hora = s.hora)
"""

# Valid rows with a real date and time.
_DATED = r"""
WITH dated AS (
  SELECT id, link, CAST(trim(valor, ' ') AS DECIMAL(20, 2)) AS price, try_cast(data || ' ' || hora AS TIMESTAMP) AS t
  FROM price_obs
  WHERE regexp_full_match(trim(valor, ' '), '[0-9]+(\.[0-9]{1,2})?')
    AND regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(hora, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_cast(data || ' ' || hora AS TIMESTAMP) IS NOT NULL
)
"""

PRICE_PERIODS_SQL = _DATED + """,
marked AS (SELECT *, coalesce(lag(price) OVER w <> price, true) AS new FROM dated WINDOW w AS (PARTITION BY link ORDER BY t, id)),
runs AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY link ORDER BY t, id) AS run FROM marked),
found AS (
  SELECT link, run, arg_min(id, (t, id)) AS first_id, CAST(min(price) AS DOUBLE) AS price, min(t) AS valid_from,
         max(t) AS last_seen, count(*) AS n
  FROM runs GROUP BY link, run
)
SELECT first_id, link, price, valid_from, last_seen, lead(valid_from) OVER (PARTITION BY link ORDER BY run) AS valid_to, n
FROM found
"""

BUILD_COST_DAILY_SQL = _DATED + """,
parts AS (
  SELECT d.*, CAST(d.t AS DATE) AS day,
         (SELECT arg_min(r.produto, r.priority) FROM product_rules r WHERE contains(d.link, r.pattern)) AS produto
  FROM dated d
),
own AS (
  SELECT * FROM parts
  WHERE produto IN ('Processador', 'Gabinete', 'Placa de Vídeo', 'Placa Mãe', 'Memória RAM', 'Water Cooler')
),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS data FROM own),
known AS (
  SELECT data, produto, arg_max(price, (t, id)) AS price, bool_or(day = data) AS today
  FROM days JOIN own ON day <= data GROUP BY data, produto
)
SELECT data, count(*) AS parts, count(*) FILTER (WHERE today) AS observed,
       CASE WHEN count(*) = 6 THEN CAST(sum(price) AS DOUBLE) END AS total
FROM known GROUP BY data
"""

COMPARE_SHOPS_SQL = f"""
WITH priced AS (
  SELECT link, arg_max(CAST(p AS DOUBLE), id) AS price FROM (SELECT link, id, {_REPAIRED} AS p FROM price_obs)
  WHERE p IS NOT NULL GROUP BY link
),
tagged AS (
  SELECT *, (SELECT arg_min(h.site, h.site_id) FROM shop_sites h WHERE contains(link, h.host_pattern)) AS site FROM priced
),
listings AS (
  SELECT link, price, list_filter(string_split_regex(lower(regexp_extract(link, '^(?:.*?/)??([^/]*)/dp/', 1)), '[/-]'), lambda w: w <> '') AS words
  FROM tagged WHERE site = 'Amazon' AND contains(link, '/dp/')
),
offers AS (
  SELECT link, price, string_split_regex(lower(regexp_extract(link, '^[^?#]*')), '[/-]') AS words
  FROM tagged WHERE site = 'Mercado Livre'
),
matches AS (
  SELECT a.link, o.link AS other, o.price
  FROM listings a JOIN offers o ON list_contains(o.words, a.words[1])
   AND len(list_filter(a.words, lambda w: regexp_matches(w, '[0-9]'))) > 0
   AND list_has_all(o.words, list_filter(a.words, lambda w: regexp_matches(w, '[0-9]')))
)
SELECT a.link, a.price, count(m.other) AS offers, arg_min(m.other, (m.price, m.other)) AS best_link, min(m.price) AS best_price
FROM listings a LEFT JOIN matches m ON m.link = a.link GROUP BY a.link, a.price
"""

SUSPECT_PRICES_SQL = _VALID + """,
medians AS (SELECT link, median(CAST(cents AS DOUBLE)) AS m FROM v GROUP BY link HAVING count(*) >= 3)
SELECT id, link, CAST(cents AS DOUBLE) / 100 AS price, m / 100 AS median
FROM v JOIN medians USING (link) WHERE cents > 2 * m OR 2 * cents < m
"""

LISTING_CATALOG_SQL = f"""
WITH rows AS (
  SELECT trim(url, ' ') AS link, 'w' AS kind, NULL AS id, NULL AS price FROM watchlist
  UNION ALL SELECT trim(url, ' '), 'p', NULL, NULL FROM captured_pages
  UNION ALL SELECT trim(link, ' '), 'o', id, CAST({_REPAIRED} AS DOUBLE) FROM price_obs
),
tagged AS (
  SELECT *, coalesce((SELECT arg_min(h.site, h.site_id) FROM shop_sites h WHERE contains(link, h.host_pattern)), '') AS site,
         regexp_extract(link, '^[^?#]*') AS cut
  FROM rows
),
coded AS (
  SELECT *, coalesce(nullif(CASE site WHEN 'Mercado Livre' THEN regexp_extract(cut, '/MLB-?([0-9]+)', 1)
                                      WHEN 'Amazon' THEN split_part(split_part(cut || '/dp/', '/dp/', 2), '/', 1) END, ''), cut) AS code
  FROM tagged
)
SELECT site, code, count(DISTINCT link) AS links, count(*) FILTER (WHERE kind = 'w') AS watched, count(*) FILTER (WHERE kind = 'p') AS pages,
       count(*) FILTER (WHERE kind = 'o') AS observations, arg_max(price, (id, price)) FILTER (WHERE price IS NOT NULL) AS last_price,
       min(price) AS min_price, max(price) AS max_price
FROM coded GROUP BY site, code
"""

COLLECT_UNKNOWN_SHOPS_SQL = f"""
WITH pages AS (
  SELECT page_id, url, fetched_at, lower(regexp_extract(CASE WHEN contains(url, '://') THEN url[instr(url, '://') + 3:] ELSE url END, '^[^/?#]*')) AS site,
         regexp_extract_all({_CLEAN}, {_TAG}, 1) AS attrs, regexp_extract_all({_CLEAN}, {_TAG}, 2) AS texts
  FROM captured_pages WHERE url IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_sites WHERE contains(url, host_pattern))
),
tags AS (SELECT page_id, site, unnest(attrs) AS a, unnest(texts) AS text, generate_subscripts(attrs, 1) AS place FROM pages),
tokens AS (
  SELECT page_id, site, text, place, unnest(string_split_regex(regexp_extract(a, {_CLASS}, 1) || regexp_extract(a, {_CLASS}, 2), '\\s+')) AS class
  FROM tags
),
firsts AS (SELECT page_id, site, class, arg_min(text, place) AS text FROM tokens WHERE class <> '' GROUP BY page_id, site, class),
bare AS (SELECT *, regexp_replace(regexp_replace(text, '^[\\s ]*(R\\$)?[\\s ]*', ''), '[\\s ]+$', '') AS b FROM firsts),
priced AS (
  SELECT page_id, site, class, replace(left(b, length(b) - 3), '.', '') || '.' || right(b, 2) AS valor
  FROM bare WHERE regexp_full_match(b, '[0-9][0-9.]*[.,][0-9]{{2}}')
),
best AS (SELECT site, arg_min(class, (-n, class)) AS class FROM (SELECT site, class, count(*) AS n FROM priced GROUP BY site, class) GROUP BY site)
SELECT page_id, site, class, url AS link, strftime(fetched_at, '%Y-%m-%d') AS data, strftime(fetched_at, '%H:%M:%S') AS hora, valor
FROM priced JOIN best USING (site, class) JOIN (SELECT page_id, url, fetched_at FROM pages) USING (page_id)
"""
