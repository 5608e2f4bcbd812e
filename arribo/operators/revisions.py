"""Figures that were sent again: corrections of stored facts, and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arribo.functions import wide_sum
from arribo.operators.dimensions import PASSING_FEED_SQL, stored_path_ids
from arribo.operators.load import colliding_facts
from arribo.operators.maintain import facts_of_years
from arribo.operators.quality import passing_records
from arribo.schema import FEED_KEY, PATH
from arribo.session import stage, staging_scope
from arribo.sources.warehouse import Star, write_star

MEASURES = ["aerea", "maritima"]


def revise_facts(star: Star, feed: DataFrame, out_dir: str) -> tuple[Star, DataFrame]:
    """Gives stored facts the figures that ``feed`` sent last for them.

    Only records that pass the record checks and name a stored country and
    year count; of those, the one with the latest ``sent_at`` wins, then the
    highest ``src_ord``.  No fact, member or year is added.  The years with a
    changed fact are written anew, the others are shared with ``star``.
    Returns the new star and the changes, one row for each fact whose figures
    differ: ``idpais, anio``, old and new measures, and the record's ``src_ord``.
    """
    spark = star.facts.sparkSession
    out_dir = out_dir.rstrip("/")
    with staging_scope(spark):
        # One record per key is left before names are compared, however often a country was sent.
        sent = passing_records(feed).groupBy(*FEED_KEY).agg(F.max(F.struct("sent_at", "src_ord", *MEASURES)).alias("new"))
        latest = stage(sent.join(stored_path_ids(star), PATH).select("idpais", "anio", "new"), "latest_figures")
        changes = colliding_facts(star, latest, *MEASURES).join(latest, ["idpais", "anio"]).where("aerea != new.aerea OR maritima != new.maritima").select(
            "idpais", "anio", *[F.col(m).alias(f"old_{m}") for m in MEASURES],
            *[F.col(f"new.{m}").alias(f"new_{m}") for m in MEASURES], "new.src_ord")
        changes.write.parquet(f"{out_dir}/changes")
        changes = spark.read.parquet(f"{out_dir}/changes")
        years = [r["anio"] for r in changes.select("anio").distinct().collect()]
        new = changes.select("idpais", "anio", *[f"new_{m}" for m in MEASURES])
        corrected = facts_of_years(star.facts, years).join(new, ["idpais", "anio"], "left").select(
            "idpais", "anio", *[F.coalesce(f"new_{m}", m).alias(m) for m in MEASURES])
        written = write_star(star.with_issued(star.issued_ids()), f"{out_dir}/star", base=star, changed_years=years,
                             new_facts=corrected if years else None)
    return written, changes


def revision_history(feed: DataFrame) -> DataFrame:
    """Every version of the figures sent for a country and year, with the time it was current.

    Records that pass the record checks follow each other by ``sent_at``; of
    several sent at once the highest ``src_ord`` counts.  A version begins
    when the figures differ from the record before, so figures that return to
    earlier values begin a new one.  ``valid_to`` is null for the last.
    Copies and records sent at once are collapsed before the shuffle.
    """
    sent = (passing_records(feed).groupBy(*FEED_KEY, "sent_at")
            .agg(F.max(F.struct("src_ord", *MEASURES)).alias("r")).select(*FEED_KEY, "sent_at", "r.*"))
    in_order = Window.partitionBy(*FEED_KEY).orderBy("sent_at")
    figures = F.struct(*MEASURES)
    begins = sent.withColumn("same", figures.eqNullSafe(F.lag(figures).over(in_order))).where("NOT same")
    return begins.select(*FEED_KEY[:3], "anio", F.row_number().over(in_order).alias("version"), *MEASURES,
                         F.col("sent_at").alias("valid_from"), F.lead("sent_at").over(in_order).alias("valid_to"))


def total_vintages(feed: DataFrame) -> DataFrame:
    """Totals per continent and year as they stood at each publication that changed them.

    Totals are published every Monday at 00:00 UTC from the records sent
    before; of a country and year, the record sent last counts, then the
    highest ``src_ord``.  ``added`` sums figures that are new, ``revised`` the
    changes to earlier ones.  Each week's records of a key are collapsed
    before the shuffle, so a source that resends its history costs little.
    """
    published = F.date_trunc("week", "sent_at") + F.expr("INTERVAL 7 DAYS")
    last = F.max(F.struct("sent_at", "src_ord", wide_sum(*MEASURES).alias("arrivals")))["arrivals"]
    figures = passing_records(feed).groupBy(*FEED_KEY, published.alias("published")).agg(last.alias("figure"))
    before = F.lag("figure").over(Window.partitionBy(*FEED_KEY).orderBy("published"))
    changes = (figures.withColumn("before", before).where("before IS NULL OR before != figure")
               .groupBy("published", "continente", "anio").agg(
                   F.count_if(F.col("before").isNull()).alias("new"),
                   F.sum(F.when(F.col("before").isNull(), F.col("figure")).otherwise(0)).alias("added"),
                   F.sum(F.coalesce(F.col("figure") - F.col("before"), F.lit(0))).alias("revised")))
    so_far = (Window.partitionBy("continente", "anio").orderBy("published")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return changes.select("published", "continente", "anio", F.sum("new").over(so_far).alias("countries"),
                          F.sum(F.col("added") + F.col("revised")).over(so_far).alias("total"), "added", "revised")


# --- reference SQL (DuckDB) over the tables as views ------------------------

REVISED_FACTS_SQL = f"""
WITH sent AS (
  SELECT p.id AS idpais, v.anio, v.aerea, v.maritima, v.src_ord,
         ROW_NUMBER() OVER (PARTITION BY p.id, v.anio ORDER BY v.sent_at DESC, v.src_ord DESC) AS k
  FROM ({PASSING_FEED_SQL}) v JOIN dim_continente c ON c.nombre = v.continente
  JOIN dim_region r ON r.idcontinente = c.id AND r.nombre = v.region
  JOIN dim_pais p ON p.idregion = r.id AND p.nombre = v.pais)
SELECT f.idpais, f.anio, f.aerea AS old_aerea, f.maritima AS old_maritima, s.aerea AS new_aerea,
       s.maritima AS new_maritima, s.src_ord
FROM fact_turismo f JOIN sent s ON s.idpais = f.idpais AND s.anio = f.anio AND s.k = 1
WHERE f.aerea <> s.aerea OR f.maritima <> s.maritima
"""

REVISION_HISTORY_SQL = f"""
WITH sent AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY continente, region, pais, anio, sent_at ORDER BY src_ord DESC) AS k
  FROM ({PASSING_FEED_SQL}) v),
steps AS (
  SELECT *, LAG(aerea) OVER w AS a, LAG(maritima) OVER w AS m FROM sent WHERE k = 1
  WINDOW w AS (PARTITION BY continente, region, pais, anio ORDER BY sent_at))
SELECT continente, region, pais, anio, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, aerea, maritima,
       sent_at AS valid_from, LEAD(sent_at) OVER w AS valid_to
FROM steps WHERE a IS DISTINCT FROM aerea OR m IS DISTINCT FROM maritima
WINDOW w AS (PARTITION BY continente, region, pais, anio ORDER BY sent_at)
"""

TOTAL_VINTAGES_SQL = f"""
WITH v AS (SELECT *, CAST(aerea AS BIGINT) + maritima AS n FROM ({PASSING_FEED_SQL})),
mondays AS (SELECT DISTINCT DATE_TRUNC('week', sent_at) + INTERVAL 7 DAY AS published FROM v),
known AS (
  SELECT m.published, continente, region, pais, anio, ARG_MAX(n, (sent_at, src_ord)) AS n
  FROM mondays m JOIN v ON v.sent_at < m.published GROUP BY ALL),
steps AS (SELECT *, LAG(n) OVER (PARTITION BY continente, region, pais, anio ORDER BY published) AS old FROM known)
SELECT CAST(published AS TIMESTAMP) AS published, continente, anio, COUNT(*) AS countries, CAST(SUM(n) AS BIGINT) AS total,
       CAST(COALESCE(SUM(n) FILTER (WHERE old IS NULL), 0) AS BIGINT) AS added,
       CAST(COALESCE(SUM(n - old), 0) AS BIGINT) AS revised
FROM steps GROUP BY published, continente, anio HAVING BOOL_OR(n IS DISTINCT FROM old)
"""
