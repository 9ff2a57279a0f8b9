"""Shared helpers for comparing DataFrames with expected rows."""

import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(sf_dir, sql):
    import duckdb

    con = duckdb.connect()
    for t in ["shop_sites", "product_rules", "mart_snapshot_prev", "watchlist", "captured_pages", "lake_lines",
              "price_obs"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()
