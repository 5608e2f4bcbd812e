"""Straight-line trends and next-year forecasts of arrivals.

Least-squares fits use the built-in ``regr_slope`` / ``regr_intercept``
aggregates, which combine partial sums map-side: one pass, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arribo.functions import wide_sum
from arribo.operators.quality import passing_records
from arribo.operators.report import continent_year_summary
from arribo.sources.warehouse import Star, country_continent

# How much a year weighs in a forecast, as a share of the year after it.
YEARLY_WEIGHT = 0.8


def continent_trend_forecast(star: Star, first_year: int = 1990, last_year: int = 2025,
                             target_year: int = 2026) -> DataFrame:
    """Per continent, the least-squares line of yearly totals over
    ``first_year..last_year`` and its value at ``target_year``."""
    s = continent_year_summary(star).filter(F.col("anio").between(first_year, last_year))
    y, x = F.col("total").cast("double"), F.col("anio").cast("double")
    g = s.groupBy("idcont", "continente").agg(
        F.count(F.lit(1)).alias("points"), F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"))
    return g.filter(F.col("points") >= 2).select(
        "idcont", "continente", "points", "slope", "intercept",
        (F.col("intercept") + F.col("slope") * F.lit(float(target_year))).alias(f"forecast_{target_year}"))


def country_next_year_forecast(star: Star, yearly_weight: float = YEARLY_WEIGHT) -> DataFrame:
    """Next-year air and sea forecast per country from its whole history.

    Fits a weighted least-squares line to all of the country's facts, each
    year weighing ``yearly_weight`` times the year after it, and evaluates it
    one year past the latest, floored at zero; with a single point the
    forecast is that point (flat).  ``idpais, last_year, next_year, points,
    forecast_aerea, forecast_maritima``.
    """
    last = star.facts.groupBy("idpais").agg(F.max("anio").alias("last_year"))
    # Years count back from the latest, which keeps the sums small and exact.
    x = (F.col("anio") - F.col("last_year")).cast("double")
    w = F.pow(F.lit(yearly_weight), -x)
    g = star.facts.join(last, "idpais").groupBy("idpais", "last_year").agg(
        F.count(F.lit(1)).alias("points"), F.sum(w).alias("w"), F.sum(w * x).alias("wx"),
        F.sum(w * x * x).alias("wxx"),
        *(F.sum(w * F.col(c)).alias(f"wy_{c}") for c in ("aerea", "maritima")),
        *(F.sum(w * x * F.col(c)).alias(f"wxy_{c}") for c in ("aerea", "maritima")))

    def forecast(c):
        spread = F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")
        slope = F.when(F.col("points") > 1, (F.col("w") * F.col(f"wxy_{c}") - F.col("wx") * F.col(f"wy_{c}"))
                       / spread).otherwise(0.0)
        line = F.col(f"wy_{c}") / F.col("w") + slope * (1 - F.col("wx") / F.col("w"))
        return F.greatest(F.lit(0.0), line).alias(f"forecast_{c}")

    return g.select("idpais", "last_year", (F.col("last_year") + 1).alias("next_year"),
                    F.col("points").cast("long"), forecast("aerea"), forecast("maritima"))


def feed_anomaly_scores(star: Star, feed: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Scores feed records by how far their arrivals sit from what similar
    stored facts show.

    The learned pattern is the mean and standard deviation of
    ``log1p(aerea + maritima)`` per (continent, decade) over the stored
    facts; a record passing the record checks is scored by its z-score
    against its sent continent's pattern for the record's decade, and its
    air share against the same cell.  ``src_ord, continente, anio,
    arrivals, z_score, air_share, expected_air_share, anomalous``.
    """
    arr = wide_sum("aerea", "maritima")
    f = star.facts.join(country_continent(star), "idpais").select(
        "continente", (F.floor(F.col("anio") / 10) * 10).cast("long").alias("decade"),
        F.log1p(arr.cast("double")).alias("la"),
        F.when(arr > 0, F.col("aerea") / arr).alias("share"))
    model = f.groupBy("continente", "decade").agg(
        F.avg("la").alias("mu"), F.stddev_samp("la").alias("sd"), F.count(F.lit(1)).alias("n"),
        F.avg("share").alias("expected_air_share"))
    recs = passing_records(feed).withColumn(
        "decade", (F.floor(F.col("anio") / 10) * 10).cast("long"))
    j = recs.join(model, ["continente", "decade"], "left")
    z = (F.log1p(arr.cast("double")) - F.col("mu")) / F.col("sd")
    z = F.when(F.col("sd") > 0, z)
    share = F.when(arr > 0, F.col("aerea") / arr)
    return j.select("src_ord", "continente", "anio", arr.alias("arrivals"), z.alias("z_score"),
                    share.alias("air_share"), "expected_air_share",
                    F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("anomalous"))


# --- reference SQL (DuckDB) over the tables as views ------------------------

CONTINENT_TREND_1990_2025_SQL = """
WITH s AS (
  SELECT f.anio, c.id AS idcont, c.nombre AS continente, SUM(CAST(f.aerea AS BIGINT) + f.maritima) AS total
  FROM fact_turismo f JOIN dim_pais p ON f.idpais = p.id
  JOIN dim_region r ON p.idregion = r.id JOIN dim_continente c ON r.idcontinente = c.id
  WHERE f.anio BETWEEN 1990 AND 2025 GROUP BY f.anio, c.id, c.nombre)
SELECT idcont, continente, CAST(COUNT(*) AS BIGINT) AS points,
       regr_slope(CAST(total AS DOUBLE), CAST(anio AS DOUBLE)) AS slope,
       regr_intercept(CAST(total AS DOUBLE), CAST(anio AS DOUBLE)) AS intercept,
       regr_intercept(CAST(total AS DOUBLE), CAST(anio AS DOUBLE))
         + regr_slope(CAST(total AS DOUBLE), CAST(anio AS DOUBLE)) * 2026 AS forecast_2026
FROM s GROUP BY idcont, continente HAVING COUNT(*) >= 2
"""
