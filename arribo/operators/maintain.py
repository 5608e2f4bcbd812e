"""Changes to the stored warehouse: cascading deletes and moving facts.

Deletes cascade from parent to child only: deleting a continent removes its
regions, their countries and those countries' facts; deleting a year removes
its facts.  Ids are never reused, so a delete keeps the issued-id record.
Each change writes a new warehouse folder and leaves the input untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arribo.functions import leap_year
from arribo.sources.warehouse import Star, write_star

LEVELS = ("continente", "region", "pais", "anio")


def _matches(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` holds; a null condition does not match."""
    return df.filter(F.coalesce(cond, F.lit(False)))


def cascade_delete(star: Star, level: str, cond: Column) -> Star:
    """The star without the ``level`` rows matching ``cond`` and their
    descendants.  ``cond`` is evaluated on that level's table columns."""
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}")
    c, r, p, a, f = star.continente, star.region, star.pais, star.anio, star.facts
    if level == "anio":
        gone = _matches(a, cond).select("anio")
        return star.with_tables(anio=a.join(gone, "anio", "left_anti"),
                                facts=f.join(gone, "anio", "left_anti")).with_issued(star.issued_ids())
    gone_c = gone_r = gone_p = None
    if level == "continente":
        gone_c = _matches(c, cond).select("id")
        c = c.join(gone_c, "id", "left_anti")
        gone_r = r.join(gone_c.withColumnRenamed("id", "idcontinente"), "idcontinente", "left_semi") \
            .select("id")
    if level == "region":
        gone_r = _matches(r, cond).select("id")
    if gone_r is not None:
        r = r.join(gone_r, "id", "left_anti")
        gone_p = p.join(gone_r.withColumnRenamed("id", "idregion"), "idregion", "left_semi").select("id")
    if level == "pais":
        gone_p = _matches(p, cond).select("id")
    p = p.join(gone_p, "id", "left_anti")
    f = f.join(gone_p.withColumnRenamed("id", "idpais"), "idpais", "left_anti")
    return star.with_tables(continente=c, region=r, pais=p, facts=f).with_issued(star.issued_ids())


def table_counts(star: Star) -> DataFrame:
    """``tbl, rows`` for the five tables, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows")
             for name, df in star.tables().items()]
    return reduce(DataFrame.unionByName, parts)


def change_counts(before: Star, after: Star) -> DataFrame:
    """``tbl, removed, remaining`` between two versions of the warehouse."""
    b = table_counts(before).withColumnRenamed("rows", "before")
    a = table_counts(after).withColumnRenamed("rows", "remaining")
    return b.join(a, "tbl").select("tbl", (F.col("before") - F.col("remaining")).alias("removed"),
                                   "remaining")


def delete_and_write(star: Star, level: str, cond: Column, out_dir: str) -> tuple[Star, DataFrame]:
    """Cascading delete written to ``out_dir``; returns the new star and the
    per-table ``tbl, removed, remaining`` counts.  Deleting years writes no
    facts; the new version just leaves them out."""
    after = cascade_delete(star, level, cond)
    if level == "anio":
        years = [r["anio"] for r in _matches(star.anio, cond).select("anio").distinct().collect()]
        written = write_star(after, out_dir, base=star, changed_years=years)
    else:
        written = write_star(after, out_dir)
    return written, change_counts(star, written)


def facts_of_years(facts: DataFrame, years: list) -> DataFrame:
    """The facts of ``years``; the filter reaches the scan, which skips the others."""
    return facts.where(F.col("anio").isin(*years) if years else F.lit(False))


class KeyCollision(Exception):
    """Moving facts would give two facts the same (country, year)."""


def move_fact_year(star: Star, cond: Column, new_year: int, out_dir: str):
    """Moves facts matching ``cond`` to ``new_year`` and registers the year.

    The old year stays in the year dimension.  When the change would make
    two facts share a key, nothing is written and :class:`KeyCollision` is
    raised.  Returns ``(new star, moved rows)`` with ``idpais, anio_before,
    anio_after, aerea, maritima``.
    """
    if new_year is None or new_year <= 0:
        raise ValueError("the new year must be positive")
    spark = star.facts.sparkSession
    y = F.lit(int(new_year)).cast("long")
    hit = F.coalesce(cond, F.lit(False))
    f = star.facts.withColumn("_hit", hit)
    moved = f.filter("_hit").drop("_hit")
    # a collision: a moved country already has a fact in the new year that
    # stays, or two moved facts of one country land on the same year
    staying = f.filter(~F.col("_hit") & (F.col("anio") == y)).select("idpais")
    clash = (moved.groupBy("idpais").count().filter(F.col("count") > 1).select("idpais")
             .unionByName(moved.select("idpais").join(staying, "idpais", "left_semi")))
    if clash.limit(1).count() > 0:
        raise KeyCollision(f"moving facts to {new_year} repeats a (country, year) key")
    facts = f.select("idpais", F.when(F.col("_hit"), y).otherwise(F.col("anio")).alias("anio"),
                     "aerea", "maritima")
    years = star.anio.unionByName(
        spark.range(1).select(y.alias("anio"), leap_year(y).alias("esbisiesto"))
        .join(star.anio.select("anio"), "anio", "left_anti"))
    # Only the years that facts leave or reach are written.
    changed = [r["anio"] for r in moved.select("anio").distinct().collect()] + [int(new_year)]
    written = write_star(star.with_tables(facts=facts, anio=years).with_issued(star.issued_ids()),
                         f"{out_dir.rstrip('/')}/star", base=star, changed_years=changed,
                         new_facts=facts_of_years(f, changed).select(
                             "idpais", F.when(F.col("_hit"), y).otherwise(F.col("anio")).alias("anio"), "aerea", "maritima"))
    moved.select("idpais", F.col("anio").alias("anio_before"), y.alias("anio_after"),
                 "aerea", "maritima").write.parquet(f"{out_dir.rstrip('/')}/moved")
    return written, spark.read.parquet(f"{out_dir.rstrip('/')}/moved")


def delete_impact_preview(star: Star) -> DataFrame:
    """Per continent, what a cascading delete of it would remove:
    ``id, nombre, regions, countries, facts, arrivals``."""
    reg = star.region.groupBy(F.col("idcontinente").alias("id")).agg(
        F.count(F.lit(1)).alias("regions"))
    cty = (star.pais.select("idregion").join(star.region.select(F.col("id").alias("idregion"),
                                             F.col("idcontinente").alias("id")), "idregion")
           .groupBy("id").agg(F.count(F.lit(1)).alias("countries")))
    per_country = star.facts.groupBy("idpais").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum(F.col("aerea").cast("long") + F.col("maritima")).alias("arrivals"))
    fac = (per_country.join(star.pais.select(F.col("id").alias("idpais"), "idregion"), "idpais")
           .join(star.region.select(F.col("id").alias("idregion"), F.col("idcontinente").alias("id")),
                 "idregion")
           .groupBy("id").agg(F.sum("facts").alias("facts"), F.sum("arrivals").alias("arrivals")))
    out = star.continente.join(reg, "id", "left").join(cty, "id", "left").join(fac, "id", "left")
    return out.select("id", "nombre",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("regions", "countries", "facts", "arrivals")])


# --- reference SQL (DuckDB) over the tables as views ------------------------

def _counts_sql(removed: dict) -> str:
    """``tbl, removed, remaining`` given a removed-row predicate per table."""
    parts = []
    for tbl in ("dim_continente", "dim_region", "dim_pais", "dim_anio", "fact_turismo"):
        cond = removed.get(tbl, "FALSE")
        parts.append(f"SELECT '{tbl}' AS tbl, CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS removed, "
                     f"CAST(COUNT(*) FILTER (WHERE NOT ({cond})) AS BIGINT) AS remaining FROM {tbl}")
    return "\nUNION ALL\n".join(parts)


def _cascade_sql(country_cond: str, region_cond: str = "FALSE", continent_cond: str = "FALSE") -> dict:
    gone_c = f"(SELECT id FROM dim_continente WHERE COALESCE({continent_cond}, FALSE))"
    gone_r = (f"(SELECT id FROM dim_region WHERE COALESCE({region_cond}, FALSE) "
              f"OR idcontinente IN {gone_c})")
    gone_p = (f"(SELECT id FROM dim_pais WHERE COALESCE({country_cond}, FALSE) "
              f"OR idregion IN {gone_r})")
    return {"dim_continente": f"id IN {gone_c}", "dim_region": f"id IN {gone_r}",
            "dim_pais": f"id IN {gone_p}", "fact_turismo": f"idpais IN {gone_p}"}


DELETE_BORALIA_SQL = _counts_sql(_cascade_sql("FALSE", "FALSE", "nombre = 'Boralia'"))
DELETE_REGIONS_NAMED_SUR_SQL = _counts_sql(_cascade_sql("FALSE", "nombre = 'Sur'"))
DELETE_COUNTRIES_STARTING_KA_SQL = _counts_sql(_cascade_sql("starts_with(nombre, 'Ka')"))
DELETE_YEARS_BEFORE_1950_SQL = _counts_sql({"dim_anio": "anio < 1950", "fact_turismo": "anio < 1950"})

MOVE_2025_FACTS_TO_2026_SQL = """
SELECT idpais, anio AS anio_before, CAST(2026 AS BIGINT) AS anio_after, aerea, maritima
FROM fact_turismo
WHERE anio = 2025
  AND NOT EXISTS (SELECT 1 FROM fact_turismo a JOIN fact_turismo b ON a.idpais = b.idpais
                  WHERE a.anio = 2025 AND b.anio = 2026)
"""

DELETE_IMPACT_PREVIEW_SQL = """
SELECT c.id, c.nombre,
  CAST((SELECT COUNT(*) FROM dim_region r WHERE r.idcontinente = c.id) AS BIGINT) AS regions,
  CAST((SELECT COUNT(*) FROM dim_pais p JOIN dim_region r ON p.idregion = r.id
        WHERE r.idcontinente = c.id) AS BIGINT) AS countries,
  CAST((SELECT COUNT(*) FROM fact_turismo f JOIN dim_pais p ON f.idpais = p.id
        JOIN dim_region r ON p.idregion = r.id WHERE r.idcontinente = c.id) AS BIGINT) AS facts,
  CAST((SELECT COALESCE(SUM(CAST(f.aerea AS BIGINT) + f.maritima), 0) FROM fact_turismo f
        JOIN dim_pais p ON f.idpais = p.id JOIN dim_region r ON p.idregion = r.id
        WHERE r.idcontinente = c.id) AS BIGINT) AS arrivals
FROM dim_continente c
"""


def _report_after_year_delete_sql() -> str:
    from arribo.operators.report import consolidated_report_sql
    return consolidated_report_sql(facts="(SELECT * FROM fact_turismo WHERE anio >= 1950)",
                                   years="(SELECT * FROM dim_anio WHERE anio >= 1950)", n=40)


REPORT_AFTER_DELETING_YEARS_BEFORE_1950_SQL = _report_after_year_delete_sql()
