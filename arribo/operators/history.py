"""Countries' arrivals over their years: slumps, and totals without reporting gaps.

Windows are partitioned by country, so a group holds one row per year at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arribo.functions import wide_sum
from arribo.sources.warehouse import Star, country_continent

#: A slump counts from this percentage below its peak.
DEEP_SLUMP = 30


def country_slumps(star: Star, percent: int = DEEP_SLUMP) -> DataFrame:
    """Runs of fact years below a country's record whose lowest arrivals are ``percent`` below it or more.

    A record year has at least the arrivals of all earlier years.  The record
    before a slump is its peak; the one that ends it is its ``recovered_year``.
    Years without a fact are skipped.
    """
    in_order = Window.partitionBy("idpais").orderBy("anio")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    facts = star.facts.select("idpais", "anio", wide_sum("aerea", "maritima").alias("arrivals"))
    facts = facts.withColumn("peak", F.max("arrivals").over(so_far))
    is_record = F.col("arrivals") == F.col("peak")
    # Each record year begins a stretch, which holds the slump that follows it, if any.
    stretches = (facts.withColumn("stretch", F.count_if(is_record).over(so_far)).groupBy("idpais", "stretch").agg(
        F.min("anio").alias("peak_year"), F.max("peak").alias("peak"), F.min(F.struct("arrivals", "anio")).alias("low"))
        .withColumn("recovered_year", F.lead("peak_year").over(Window.partitionBy("idpais").orderBy("stretch"))))
    deep = stretches.where((F.col("low.arrivals") < F.col("peak"))
                           & ((F.col("peak") - F.col("low.arrivals")) * 100 >= F.col("peak") * percent))
    return deep.join(star.pais.select(F.col("id").alias("idpais"), F.col("nombre").alias("pais")), "idpais").select(
        "idpais", "pais", "peak_year", "peak", F.col("low.anio").alias("low_year"), F.col("low.arrivals").alias("low"),
        "recovered_year")


def completed_series(star: Star) -> DataFrame:
    """Each country's arrivals by year, with its missing years filled in: ``idpais, anio, arrivals, estimated``.

    Missing are registered years between the first and the last fact year.
    Their arrivals lie on the straight line between the nearest fact years.
    """
    in_order = Window.partitionBy("idpais").orderBy("anio")
    facts = star.facts.select("idpais", "anio", wide_sum("aerea", "maritima").alias("arrivals"))
    ahead = facts.select("*", F.lead("anio").over(in_order).alias("next_year"),
                         F.lead("arrivals").over(in_order).alias("next_arrivals"))
    # One row with the registered years: a calendar's worth, whatever the number of facts.
    years = star.anio.agg(F.collect_set("anio").alias("years"))
    missing = (ahead.where("next_year > anio + 1").crossJoin(F.broadcast(years))
               .withColumn("year", F.explode(F.filter("years", lambda y: (y > F.col("anio")) & (y < F.col("next_year"))))))
    slope = (F.col("next_arrivals") - F.col("arrivals")) / (F.col("next_year") - F.col("anio"))
    estimates = missing.select("idpais", F.col("year").alias("anio"),
                               (F.col("arrivals") + slope * (F.col("year") - F.col("anio"))).alias("arrivals"))
    return (facts.withColumn("arrivals", F.col("arrivals").cast("double")).withColumn("estimated", F.lit(False))
            .unionByName(estimates.withColumn("estimated", F.lit(True))))


def gap_filled_continent_totals(star: Star, out_dir: str) -> DataFrame:
    """Reported and estimated arrivals per year and continent, and the countries behind each.

    The completed series per country is written to ``out_dir`` first.
    """
    completed_series(star).write.parquet(out_dir)
    series = star.facts.sparkSession.read.parquet(out_dir).join(country_continent(star), "idpais")
    estimated = F.col("estimated")
    amount = lambda kind: F.coalesce(F.sum(F.when(kind, F.col("arrivals"))), F.lit(0.0))
    whole = F.coalesce(F.sum(F.when(~estimated, F.col("arrivals").cast("long"))), F.lit(0))
    return series.groupBy("anio", "idcont", "continente").agg(
        whole.cast("long").alias("reported"), amount(estimated).alias("estimated"),
        F.count_if(~estimated).alias("countries_reported"), F.count_if(estimated).alias("countries_estimated"))


# --- reference SQL (DuckDB) over the tables as views ------------------------

COUNTRY_SLUMPS_SQL = """
WITH f AS (SELECT idpais, anio, CAST(aerea AS BIGINT) + maritima AS n FROM fact_turismo),
records AS (
  SELECT *, LEAD(anio) OVER (PARTITION BY idpais ORDER BY anio) AS next_record
  FROM f r WHERE NOT EXISTS (SELECT 1 FROM f e WHERE e.idpais = r.idpais AND e.anio < r.anio AND e.n > r.n))
SELECT r.idpais, p.nombre AS pais, r.anio AS peak_year, r.n AS peak, ARG_MIN(s.anio, (s.n, s.anio)) AS low_year,
       MIN(s.n) AS low, r.next_record AS recovered_year
FROM records r JOIN dim_pais p ON p.id = r.idpais
JOIN f s ON s.idpais = r.idpais AND s.anio > r.anio AND (r.next_record IS NULL OR s.anio < r.next_record)
GROUP BY ALL HAVING (r.n - MIN(s.n)) * 10 >= r.n * 3
"""

GAP_FILLED_CONTINENT_TOTALS_SQL = """
WITH f AS (SELECT idpais, anio, CAST(aerea AS BIGINT) + maritima AS n FROM fact_turismo),
steps AS (SELECT *, LEAD(anio) OVER w AS y, LEAD(n) OVER w AS m FROM f WINDOW w AS (PARTITION BY idpais ORDER BY anio)),
series AS (
  SELECT idpais, anio, n AS fact, NULL AS guess FROM f
  UNION ALL
  SELECT s.idpais, a.anio, NULL, s.n + (s.m - s.n) * (a.anio - s.anio) / (s.y - s.anio)
  FROM steps s JOIN dim_anio a ON a.anio > s.anio AND a.anio < s.y)
SELECT s.anio, c.id AS idcont, c.nombre AS continente, CAST(COALESCE(SUM(fact), 0) AS BIGINT) AS reported,
       COALESCE(SUM(guess), 0.0) AS estimated, COUNT(fact) AS countries_reported, COUNT(guess) AS countries_estimated
FROM series s JOIN dim_pais p ON p.id = s.idpais JOIN dim_region r ON r.id = p.idregion
JOIN dim_continente c ON c.id = r.idcontinente GROUP BY s.anio, c.id, c.nombre
"""
