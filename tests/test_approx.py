"""Approximate queries against exact answers computed by brute force."""

import math
from collections import defaultdict

from arribo.operators import approx
from arribo.sources.feed import read_feed
from arribo.sources.warehouse import country_continent, star_from_tables


def _facts(spark, folder):
    star = star_from_tables(spark, folder)
    cc = {r["idpais"]: r["idcont"] for r in country_continent(star).collect()}
    return star, [(r["idpais"], r["anio"], r["aerea"] + r["maritima"], cc.get(r["idpais"]))
                  for r in star.facts.collect()]


def _rank_ok(values, est, q, tol=0.01):
    v = sorted(values)
    n = len(v)
    ranks = [i + 1 for i, x in enumerate(v) if x == est]
    lo, hi = math.floor(q * n - tol * n), math.ceil(q * n + tol * n)
    return any(lo <= r <= hi for r in ranks)


def test_median_by_continent_year(spark, small_dir):
    star, facts = _facts(spark, small_dir)
    groups = defaultdict(list)
    for _, y, a, c in facts:
        if c is not None:
            groups[(y, c)].append(a)
    got = approx.approx_median_by_continent_year(star).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["anio"], r["idcont"])]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["median_est"], 0.5)


def test_country_total_percentiles(spark, small_dir):
    star, facts = _facts(spark, small_dir)
    life, cont = defaultdict(int), {}
    for p, _, a, c in facts:
        if c is not None:
            life[p] += a
            cont[p] = c
    per = defaultdict(list)
    for p, v in life.items():
        per[cont[p]].append(v)
    for r in approx.approx_country_total_percentiles(star).collect():
        vals = per[r["idcont"]]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q)


def test_countries_per_continent_year(spark, small_dir):
    star, facts = _facts(spark, small_dir)
    exact = defaultdict(set)
    for p, y, _, c in facts:
        if c is not None:
            exact[(y, c)].add(p)
    got = {(r["anio"], r["idcont"]): r["countries"]
           for r in approx.approx_countries_per_continent_year(star).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        n = len(exact[k])
        assert v == n if n < 100 else abs(v - n) <= 0.05 * n


def test_feed_heavy_hitters(spark, small_dir):
    feed = read_feed(spark, f"{small_dir}/arrival_feed.parquet")
    recs = {}
    for r in feed.collect():
        if r["continente"] is not None and r["region"] is not None and r["pais"] is not None:
            recs[r["src_ord"]] = (r["continente"], r["region"], r["pais"])
    counts = defaultdict(int)
    for path in recs.values():
        counts[path] += 1
    n = len(recs)
    got = {(r["continente"], r["region"], r["pais"]): r["records_est"]
           for r in approx.approx_feed_heavy_hitters(feed).collect()}
    for path, c in counts.items():
        if c >= 0.01 * n:
            assert path in got
    for path, est in got.items():
        assert counts[path] >= 0.005 * n
        assert abs(est - counts[path]) <= 0.005 * n
