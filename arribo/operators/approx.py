"""Approximate aggregates for dashboards over very large fact tables.

Greenwald-Khanna quantile summaries are built by partial aggregation on every
map task and merged after the shuffle, so a hot group costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arribo.functions import wide_sum
from arribo.sources.warehouse import Star, country_continent

# Quantile summaries with this accuracy have a rank error of at most
# n / accuracy, well inside one percent of n.
QUANTILE_ACCURACY = 10000


def approx_countries_per_continent_year(star: Star) -> DataFrame:
    """Distinct countries with facts per (year, continent).

    A country has one fact a year, so a plain count of facts is this number
    exactly, with no sketch; it combines map-side.
    """
    f = star.facts.select("idpais", "anio").join(country_continent(star).select("idpais", "idcont"),
                                                 "idpais")
    return f.groupBy("anio", "idcont").agg(F.count(F.lit(1)).cast("double").alias("countries"))


def approx_median_by_continent_year(star: Star) -> DataFrame:
    """Approximate median of arrivals per fact for each (year, continent),
    with the exact fact count ``n``."""
    f = star.facts.join(country_continent(star).select("idpais", "idcont"), "idpais")
    return f.groupBy("anio", "idcont").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(wide_sum("aerea", "maritima"), 0.5, QUANTILE_ACCURACY)
        .cast("long").alias("median_est"))


def approx_country_total_percentiles(star: Star) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of countries' lifetime
    arrivals within each continent (countries with facts only)."""
    per = star.facts.groupBy("idpais").agg(F.sum(wide_sum("aerea", "maritima")).alias("life"))
    per = per.join(country_continent(star).select("idpais", "idcont"), "idpais")
    q = F.percentile_approx("life", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = per.groupBy("idcont").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("idcont", "n", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def approx_feed_heavy_hitters(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Name paths sending at least ``share`` of the distinct feed records.

    Copies are collapsed by a partial aggregation on ``src_ord``; per-path
    counts are then combined map-side, so the pass is skew-safe and its
    counts are exact (``records_est``).
    """
    recs = (feed.filter(F.col("continente").isNotNull() & F.col("region").isNotNull()
                        & F.col("pais").isNotNull())
            .select("src_ord", "continente", "region", "pais").distinct())
    per = recs.groupBy("continente", "region", "pais").agg(F.count(F.lit(1)).alias("records"))
    total = per.agg(F.sum("records").alias("n"))
    return (per.crossJoin(total).filter(F.col("records") >= F.col("n") * share)
            .select("continente", "region", "pais", F.col("records").cast("double").alias("records_est")))
