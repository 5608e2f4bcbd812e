"""The yearly continent figures as a stored table that loads bring up to date.

The table holds sums and fact counts, so new facts can be added to it; averages
follow from these and are never derived from rounded ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arribo.functions import rounded_mean
from arribo.operators.load import FLAT_LOAD_CTES
from arribo.operators.report import year_continent_sums
from arribo.operators.versions import unshared_facts
from arribo.sources.warehouse import Star

KEY = ["anio", "idcont"]
TABLE = [*KEY, "continente", "total", "average", "facts"]


def _figures(sums: DataFrame) -> DataFrame:
    return sums.select(*KEY, "continente", "total", rounded_mean("total", "facts").alias("average"), "facts")


def _sums(facts: DataFrame, star: Star) -> DataFrame:
    return year_continent_sums(facts, star).select(
        *KEY, "continente", (F.col("sum_aerea") + F.col("sum_maritima")).alias("total"), "facts")


def write_report(star: Star, path: str) -> DataFrame:
    """Stores the figures of all facts in the new folder ``path``: those of the
    continent summary, and the number of facts behind each."""
    _figures(_sums(star.facts, star)).write.parquet(path)
    return star.facts.sparkSession.read.parquet(path)


def refresh_report(report: DataFrame, before: Star, after: Star, path: str) -> tuple[DataFrame, DataFrame]:
    """Brings the stored ``report`` of version ``before`` up to date with ``after``, as a new table ``path``.

    Only facts that the versions don't share on disk are read: new ones are
    added, those that are gone or changed are taken off.  Returns the new
    table and a row for each changed year and continent, with the old figures
    (null if it had none) and the new ones.
    """
    spark = report.sparkSession
    new, gone = _sums(unshared_facts(after, before), after), _sums(unshared_facts(before, after), before)
    change = (new.unionByName(gone.withColumns({"total": -F.col("total"), "facts": -F.col("facts")}))
              .groupBy(*KEY).agg(F.max("continente").alias("new_name"), F.sum("total").alias("more"),
                                 F.sum("facts").alias("more_facts")).where("more != 0 OR more_facts != 0"))
    both = report.withColumnsRenamed({"total": "old_total", "average": "old_average"}).join(change, KEY, "full")
    sums = lambda a, b: F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))
    merged = both.select(*KEY, F.coalesce("continente", "new_name").alias("continente"), "old_total", "old_average",
                         sums("old_total", "more").alias("total"), sums("facts", "more_facts").alias("facts"),
                         F.col("more").isNotNull().alias("changed")).where("facts > 0")
    merged.withColumn("average", rounded_mean("total", "facts")).write.parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(*TABLE), stored.where("changed").select(
        *KEY, "continente", "old_total", "old_average", "total", "average")


# --- reference SQL (DuckDB) over the tables as views ------------------------

REFRESHED_REPORT_SQL = f"""
WITH {FLAT_LOAD_CTES},
named AS (
  SELECT f.anio, c.nombre AS continente, CAST(f.aerea AS BIGINT) + f.maritima AS n, FALSE AS added
  FROM fact_turismo f JOIN dim_pais p ON f.idpais = p.id JOIN dim_region r ON p.idregion = r.id
  JOIN dim_continente c ON r.idcontinente = c.id
  UNION ALL
  SELECT anio, continente, CAST(aerea AS BIGINT) + maritima, TRUE FROM load_rows WHERE outcome = 'accepted'),
new_continents AS (
  SELECT continente, MIN(src_ord) AS fo FROM load_rows
  WHERE outcome = 'accepted' AND continente NOT IN (SELECT nombre FROM dim_continente) GROUP BY continente),
ids AS (
  SELECT nombre AS continente, id AS idcont FROM dim_continente
  UNION ALL
  SELECT continente, (SELECT MAX(id) FROM dim_continente) + ROW_NUMBER() OVER (ORDER BY fo) FROM new_continents)
SELECT anio, idcont, continente, CAST(SUM(n) FILTER (WHERE NOT added) AS BIGINT) AS old_total,
       CAST((2 * SUM(n) FILTER (WHERE NOT added) + COUNT(*) FILTER (WHERE NOT added))
            // NULLIF(2 * COUNT(*) FILTER (WHERE NOT added), 0) AS INTEGER) AS old_average,
       CAST(SUM(n) AS BIGINT) AS total, CAST((2 * SUM(n) + COUNT(*)) // (2 * COUNT(*)) AS INTEGER) AS average
FROM named JOIN ids USING (continente) GROUP BY anio, idcont, continente HAVING BOOL_OR(added)
"""
