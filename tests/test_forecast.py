"""Forecasts and anomaly scores against brute-force versions."""

import math
from collections import defaultdict

import numpy as np

from arribo.operators import forecast
from arribo.operators.quality import passing_records
from arribo.sources.feed import read_feed
from arribo.sources.warehouse import country_continent, star_from_tables


def test_next_year_forecast_matches_a_weighted_fit_of_all_years(spark, small_dir):
    star = star_from_tables(spark, small_dir)
    hist = defaultdict(list)
    for r in star.facts.collect():
        hist[r["idpais"]].append((r["anio"], r["aerea"], r["maritima"]))
    got = {r["idpais"]: r for r in forecast.country_next_year_forecast(star, 0.8).collect()}
    assert set(got) == set(hist)
    for p, rows in hist.items():
        last = max(y for y, _, _ in rows)
        pts = rows
        g = got[p]
        assert (g["last_year"], g["next_year"], g["points"]) == (last, last + 1, len(pts))
        for i, col in ((1, "forecast_aerea"), (2, "forecast_maritima")):
            ys = np.array([float(t[i]) for t in pts])
            if len(pts) > 1 and len({t[0] for t in pts}) > 1:
                xs = np.array([float(t[0]) for t in pts])
                slope, icpt = np.polyfit(xs - last, ys, 1, w=0.8 ** ((last - xs) / 2))
                want = max(0.0, icpt + slope)
            else:
                want = max(0.0, float(ys.mean()))
            assert math.isclose(g[col], want, rel_tol=1e-6, abs_tol=1e-3)


def test_anomaly_scores_match_a_per_cell_z_score(spark, small_dir):
    star = star_from_tables(spark, small_dir)
    cont = {r["idpais"]: r["continente"] for r in country_continent(star).collect()}
    cells = defaultdict(list)
    for r in star.facts.collect():
        if r["idpais"] in cont:
            cells[(cont[r["idpais"]], (r["anio"] // 10) * 10)].append(
                math.log1p(r["aerea"] + r["maritima"]))
    feed = read_feed(spark, f"{small_dir}/arrival_feed.parquet")
    got = {}
    for r in forecast.feed_anomaly_scores(star, feed).collect():
        got.setdefault(r["src_ord"], r)
    for r in passing_records(feed).collect():
        g = got[r["src_ord"]]
        vals = cells.get((r["continente"], (r["anio"] // 10) * 10), [])
        if len(vals) < 2 or np.std(vals, ddof=1) == 0:
            assert g["z_score"] is None
            continue
        z = (math.log1p(r["aerea"] + r["maritima"]) - np.mean(vals)) / np.std(vals, ddof=1)
        assert math.isclose(g["z_score"], z, rel_tol=1e-9, abs_tol=1e-9)
        assert g["anomalous"] == (abs(z) > 3.0)
