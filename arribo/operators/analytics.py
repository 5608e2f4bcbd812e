"""Analyses of the stored warehouse beyond the consolidated report.

Per-country windows are partitioned by country, so a window group holds at
most one row per year.  Top-k rankings use ``row_number() <= k``, which the
optimizer turns into a per-partition group limit before the shuffle, so a
hot (year, continent) group ships only k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arribo.functions import rounded_mean, wide_sum
from arribo.operators.report import continent_year_summary, year_continent_sums
from arribo.sources.warehouse import Star, country_paths


def _arrivals():
    return wide_sum("aerea", "maritima")


def region_year_summary(star: Star) -> DataFrame:
    """``anio, idregion, region, continente, total, average`` per year and
    region with facts; same-named regions of different continents stay apart."""
    per = (star.facts.join(star.pais.select(F.col("id").alias("idpais"), "idregion"), "idpais")
           .groupBy("anio", "idregion")
           .agg(F.sum(_arrivals()).alias("total"), F.count(F.lit(1)).alias("n")))
    names = (star.region.select(F.col("id").alias("idregion"), F.col("nombre").alias("region"),
                                F.col("idcontinente").alias("idcont"))
             .join(star.continente.select(F.col("id").alias("idcont"),
                                          F.col("nombre").alias("continente")), "idcont"))
    return per.join(names, "idregion").select(
        "anio", "idregion", "region", "continente", F.col("total").cast("long"),
        rounded_mean("total", "n").alias("average"))


def continent_transport_summary(star: Star) -> DataFrame:
    """Air and sea totals and rounded averages per year and continent."""
    s = year_continent_sums(star.facts, star)
    return s.select("anio", "idcont", "continente", F.col("sum_aerea").alias("total_aerea"),
                    F.col("sum_maritima").alias("total_maritima"),
                    rounded_mean("sum_aerea", "facts").alias("avg_aerea"),
                    rounded_mean("sum_maritima", "facts").alias("avg_maritima"))


def region_transport_summary(star: Star) -> DataFrame:
    """Air and sea totals and rounded averages per year and region; same-named
    regions of different continents stay apart."""
    per = (star.facts.join(star.pais.select(F.col("id").alias("idpais"), "idregion"), "idpais")
           .groupBy("anio", "idregion")
           .agg(F.sum("aerea").alias("total_aerea"), F.sum("maritima").alias("total_maritima"),
                F.count(F.lit(1)).alias("n")))
    names = (star.region.select(F.col("id").alias("idregion"), F.col("nombre").alias("region"), "idcontinente")
             .join(star.continente.select(F.col("id").alias("idcontinente"), F.col("nombre").alias("continente")),
                   "idcontinente"))
    return per.join(names, "idregion").select(
        "anio", "idregion", "region", "continente", "total_aerea", "total_maritima",
        rounded_mean("total_aerea", "n").alias("avg_aerea"), rounded_mean("total_maritima", "n").alias("avg_maritima"))


def top_countries_per_continent_year(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` countries with most arrivals per (year, continent); ties go
    to the lower country id."""
    rows = star.facts.join(country_paths(star).select("idpais", "pais", "idcont"), "idpais") \
        .select("anio", "idcont", "idpais", "pais", _arrivals().alias("arrivals"))
    w = Window.partitionBy("anio", "idcont").orderBy(F.col("arrivals").desc(), F.col("idpais"))
    return (rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("anio", "idcont", F.col("rank").cast("int"), "idpais", "pais", "arrivals"))


def continent_year_over_year_change(star: Star) -> DataFrame:
    """Each continent's total against the previous calendar year's (no
    bridging over gaps)."""
    s = continent_year_summary(star).select("anio", "idcont", "total")
    prev = s.select((F.col("anio") + 1).alias("anio"), "idcont", F.col("total").alias("prev_total"))
    j = s.join(prev, ["anio", "idcont"], "left")
    change = F.col("total") - F.col("prev_total")
    return j.select("anio", "idcont", "total", "prev_total", change.alias("change"),
                    F.when(F.col("prev_total") != 0, change / F.col("prev_total")).alias("pct_change"))


def air_share_by_continent_year(star: Star) -> DataFrame:
    """Share of arrivals by air per (year, continent); null when none."""
    s = year_continent_sums(star.facts, star)
    den = F.col("sum_aerea") + F.col("sum_maritima")
    return s.select("anio", "idcont", F.when(den != 0, F.col("sum_aerea") / den).alias("air_share"))


def country_cumulative_arrivals(star: Star) -> DataFrame:
    """Running total of each country's arrivals over its years."""
    w = Window.partitionBy("idpais").orderBy("anio").rowsBetween(Window.unboundedPreceding, 0)
    a = _arrivals()
    return star.facts.select("idpais", "anio", a.alias("arrivals"), F.sum(a).over(w).alias("cumulative"))


def country_lifetime_totals(star: Star) -> DataFrame:
    """All-time air, sea and total arrivals per stored country, with its
    name path; countries without facts get zeros."""
    per = star.facts.groupBy("idpais").agg(
        F.sum("aerea").cast("long").alias("total_aerea"),
        F.sum("maritima").cast("long").alias("total_maritima"),
        F.count(F.lit(1)).alias("years"))
    j = country_paths(star).select("idpais", "pais", "region", "continente").join(per, "idpais", "left")
    ta = F.coalesce("total_aerea", F.lit(0)).cast("long")
    tm = F.coalesce("total_maritima", F.lit(0)).cast("long")
    return j.select("idpais", "pais", "region", "continente", ta.alias("total_aerea"),
                    tm.alias("total_maritima"), (ta + tm).alias("total"),
                    F.coalesce("years", F.lit(0)).cast("long").alias("years"))


def country_year_gaps(star: Star) -> DataFrame:
    """First and last fact year per country and the calendar years between
    them that lack a fact."""
    g = star.facts.groupBy("idpais").agg(F.min("anio").alias("first_year"),
                                         F.max("anio").alias("last_year"),
                                         F.count(F.lit(1)).alias("years_present"))
    g = g.join(star.pais.select(F.col("id").alias("idpais")), "idpais", "left_semi")
    return g.select("idpais", "first_year", "last_year", F.col("years_present").cast("long"),
                    (F.col("last_year") - F.col("first_year") + 1 - F.col("years_present"))
                    .cast("long").alias("missing_years"))


def names_under_many_parents(star: Star) -> DataFrame:
    """Country names stored under more than one region."""
    per = star.pais.groupBy("nombre", "idregion").agg(F.min("id").alias("first_id"))
    return (per.groupBy("nombre").agg(F.count(F.lit(1)).alias("regions"),
                                      F.min("first_id").alias("first_id"))
            .filter(F.col("regions") > 1))


def years_without_facts(star: Star) -> DataFrame:
    """Registered years that no fact uses, with their stored leap flag."""
    used = star.facts.select("anio").distinct()
    return star.anio.join(used, "anio", "left_anti").select("anio", "esbisiesto")


def pre_1903_air_facts(star: Star) -> DataFrame:
    """Stored facts with air arrivals before 1903 (allowed by the keyed
    insert path, forbidden by the flat load), with their name path."""
    f = star.facts.filter((F.col("anio") < 1903) & (F.col("aerea") != 0))
    return f.join(country_paths(star), "idpais").select(
        "idpais", "anio", "aerea", "pais", "region", "continente")


# --- reference SQL (DuckDB) over the tables as views ------------------------

_PATHS = """
FROM fact_turismo f JOIN dim_pais p ON f.idpais = p.id
JOIN dim_region r ON p.idregion = r.id JOIN dim_continente c ON r.idcontinente = c.id
"""
_ARR = "(CAST(f.aerea AS BIGINT) + f.maritima)"

REGION_YEAR_SUMMARY_SQL = f"""
SELECT f.anio, r.id AS idregion, r.nombre AS region, c.nombre AS continente,
       CAST(SUM({_ARR}) AS BIGINT) AS total,
       CAST((2 * SUM({_ARR}) + COUNT(*)) // (2 * COUNT(*)) AS INTEGER) AS average
{_PATHS} GROUP BY f.anio, r.id, r.nombre, c.nombre
"""

CONTINENT_TRANSPORT_SUMMARY_SQL = f"""
SELECT f.anio, c.id AS idcont, c.nombre AS continente,
       CAST(SUM(f.aerea) AS BIGINT) AS total_aerea, CAST(SUM(f.maritima) AS BIGINT) AS total_maritima,
       CAST((2 * SUM(f.aerea) + COUNT(*)) // (2 * COUNT(*)) AS INTEGER) AS avg_aerea,
       CAST((2 * SUM(f.maritima) + COUNT(*)) // (2 * COUNT(*)) AS INTEGER) AS avg_maritima
{_PATHS} GROUP BY f.anio, c.id, c.nombre
"""

REGION_TRANSPORT_SUMMARY_SQL = f"""
SELECT f.anio, r.id AS idregion, r.nombre AS region, c.nombre AS continente,
       CAST(SUM(f.aerea) AS BIGINT) AS total_aerea, CAST(SUM(f.maritima) AS BIGINT) AS total_maritima,
       CAST((2 * SUM(f.aerea) + COUNT(*)) // (2 * COUNT(*)) AS INTEGER) AS avg_aerea,
       CAST((2 * SUM(f.maritima) + COUNT(*)) // (2 * COUNT(*)) AS INTEGER) AS avg_maritima
{_PATHS} GROUP BY f.anio, r.id, r.nombre, c.nombre
"""

TOP_3_COUNTRIES_PER_CONTINENT_YEAR_SQL = f"""
SELECT anio, idcont, CAST(rnk AS INTEGER) AS rank, idpais, pais, arrivals FROM (
  SELECT f.anio, c.id AS idcont, f.idpais, p.nombre AS pais, {_ARR} AS arrivals,
         ROW_NUMBER() OVER (PARTITION BY f.anio, c.id ORDER BY {_ARR} DESC, f.idpais) AS rnk
  {_PATHS}) t WHERE rnk <= 3
"""

_CY = f"""SELECT f.anio, c.id AS idcont, CAST(SUM({_ARR}) AS BIGINT) AS total {_PATHS}
GROUP BY f.anio, c.id"""

CONTINENT_YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH s AS ({_CY})
SELECT a.anio, a.idcont, a.total, b.total AS prev_total, a.total - b.total AS change,
       CASE WHEN b.total <> 0 THEN (a.total - b.total) / b.total END AS pct_change
FROM s a LEFT JOIN s b ON b.idcont = a.idcont AND b.anio = a.anio - 1
"""

AIR_SHARE_BY_CONTINENT_YEAR_SQL = f"""
SELECT f.anio, c.id AS idcont,
       CASE WHEN SUM({_ARR}) <> 0 THEN SUM(f.aerea) / SUM({_ARR}) END AS air_share
{_PATHS} GROUP BY f.anio, c.id
"""

COUNTRY_CUMULATIVE_ARRIVALS_SQL = """
SELECT idpais, anio, CAST(aerea AS BIGINT) + maritima AS arrivals,
       CAST(SUM(CAST(aerea AS BIGINT) + maritima) OVER (PARTITION BY idpais ORDER BY anio
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM fact_turismo
"""

COUNTRY_LIFETIME_TOTALS_SQL = """
SELECT p.id AS idpais, p.nombre AS pais, r.nombre AS region, c.nombre AS continente,
       CAST(COALESCE(SUM(f.aerea), 0) AS BIGINT) AS total_aerea,
       CAST(COALESCE(SUM(f.maritima), 0) AS BIGINT) AS total_maritima,
       CAST(COALESCE(SUM(f.aerea), 0) + COALESCE(SUM(f.maritima), 0) AS BIGINT) AS total,
       CAST(COUNT(f.idpais) AS BIGINT) AS years
FROM dim_pais p JOIN dim_region r ON p.idregion = r.id JOIN dim_continente c ON r.idcontinente = c.id
LEFT JOIN fact_turismo f ON f.idpais = p.id
GROUP BY p.id, p.nombre, r.nombre, c.nombre
"""

COUNTRY_YEAR_GAPS_SQL = """
SELECT idpais, MIN(anio) AS first_year, MAX(anio) AS last_year, CAST(COUNT(*) AS BIGINT) AS years_present,
       CAST(MAX(anio) - MIN(anio) + 1 - COUNT(*) AS BIGINT) AS missing_years
FROM fact_turismo WHERE idpais IN (SELECT id FROM dim_pais) GROUP BY idpais
"""

NAMES_UNDER_MANY_PARENTS_SQL = """
SELECT nombre, CAST(COUNT(DISTINCT idregion) AS BIGINT) AS regions, MIN(id) AS first_id
FROM dim_pais GROUP BY nombre HAVING COUNT(DISTINCT idregion) > 1
"""

YEARS_WITHOUT_FACTS_SQL = """
SELECT anio, esbisiesto FROM dim_anio WHERE anio NOT IN (SELECT anio FROM fact_turismo)
"""

PRE_1903_AIR_FACTS_SQL = f"""
SELECT f.idpais, f.anio, f.aerea, p.nombre AS pais, r.nombre AS region, c.nombre AS continente
{_PATHS} WHERE f.anio < 1903 AND f.aerea <> 0
"""
