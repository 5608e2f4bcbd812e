"""Yearly summaries and the consolidated report.

Everything is derived from one aggregation of the facts to (year, continent)
with the air sum, the sea sum and the fact count: continent rows, transport
rows and the footer are re-aggregations of that small table, so the facts are
scanned and shuffled once per report instead of once per year.

Averages are means per fact row rounded to the nearest integer, halves up,
computed with exact integer arithmetic (:func:`rounded_mean`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arribo.functions import rounded_mean
from arribo.sources.warehouse import Star, country_continent

HEADER = [
    "-" * 44,
    "-------CONSOLIDATED TOURIST REPORT----------",
    "-" * 44,
    "Year---Category--------------Total---Average",
    "-" * 44,
]


def min_year(star: Star) -> DataFrame:
    """Earliest registered year (``min_anio``), null when none."""
    return star.anio.agg(F.min("anio").cast("long").alias("min_anio"))


def min_year_value(star: Star):
    """The earliest registered year as a Python int (None when empty).

    One tiny aggregate over the year dimension; returning a literal lets the
    year filter reach the Parquet scan and prune year partitions.
    """
    v = min_year(star).first()["min_anio"]
    return None if v is None else int(v)


def first_years(star: Star, n: int | None) -> DataFrame:
    """Facts of the first ``n`` calendar years from the earliest registered
    year; none when ``n`` is null or not positive."""
    if n is None or n <= 0:
        return star.facts.limit(0)
    start = min_year_value(star)
    if start is None:
        return star.facts.limit(0)
    return star.facts.filter(F.col("anio") < F.lit(start + int(n)))


def year_continent_sums(facts: DataFrame, star: Star) -> DataFrame:
    """``anio, idcont, continente, sum_aerea, sum_maritima, facts`` per
    (year, continent) with facts."""
    return (facts.join(country_continent(star), "idpais")
            .groupBy("anio", "idcont", "continente")
            .agg(F.sum("aerea").cast("long").alias("sum_aerea"),
                 F.sum("maritima").cast("long").alias("sum_maritima"),
                 F.count(F.lit(1)).alias("facts")))


def continent_year_summary(star: Star, facts: DataFrame | None = None) -> DataFrame:
    """``anio, idcont, continente, total, average`` per (year, continent)."""
    s = year_continent_sums(star.facts if facts is None else facts, star)
    total = F.col("sum_aerea") + F.col("sum_maritima")
    return s.select("anio", "idcont", "continente", total.alias("total"),
                    rounded_mean(total, "facts").alias("average"))


def _transport(s: DataFrame) -> DataFrame:
    return s.select("anio", F.col("sum_aerea").alias("total_aerea"),
                    F.col("sum_maritima").alias("total_maritima"),
                    rounded_mean("sum_aerea", "facts").alias("avg_aerea"),
                    rounded_mean("sum_maritima", "facts").alias("avg_maritima"))


def year_sums(facts: DataFrame) -> DataFrame:
    return facts.groupBy("anio").agg(F.sum("aerea").cast("long").alias("sum_aerea"),
                                     F.sum("maritima").cast("long").alias("sum_maritima"),
                                     F.count(F.lit(1)).alias("facts"))


def transport_year_summary(star: Star) -> DataFrame:
    """Per year, air and sea totals and rounded averages over all facts.

    Reads only the fact table: the joins to the hierarchy drop nothing when
    every reference resolves.
    """
    return _transport(year_sums(star.facts))


def transport_summary_one_year(star: Star, year: int) -> DataFrame:
    """The transport record of one year: always one row, null measures when
    no fact has that year.  With facts stored by year, only that year's
    files are read."""
    agg = (star.facts.filter(F.col("anio") == F.lit(year).cast("long"))
           .agg(F.sum("aerea").cast("long").alias("sum_aerea"),
                F.sum("maritima").cast("long").alias("sum_maritima"),
                F.count(F.lit(1)).alias("facts")))
    return _transport(agg.withColumn("anio", F.lit(year).cast("long")))


def year_total_summary(star: Star) -> DataFrame:
    """Report footer per year: air total + sea total, and rounded air mean +
    rounded sea mean (not the rounded mean of the sums)."""
    t = transport_year_summary(star)
    return t.select("anio", (F.col("total_aerea") + F.col("total_maritima")).alias("total"),
                    (F.col("avg_aerea") + F.col("avg_maritima")).cast("int").alias("average"))


def consolidated_report(star: Star, n: int | None) -> DataFrame:
    """Rows of the consolidated report for the first ``n`` calendar years.

    ``anio, seq, kind, categoria, total, average``: per year, the continents
    by name, then ``Aereo`` and ``Maritimo``, then the footer.
    """
    cy = year_continent_sums(first_years(star, n), star)
    by_name = Window.partitionBy("anio").orderBy("continente")
    cont = cy.select(
        "anio", F.row_number().over(by_name).alias("seq"), F.lit("continent").alias("kind"),
        F.col("continente").alias("categoria"),
        (F.col("sum_aerea") + F.col("sum_maritima")).alias("total"),
        rounded_mean(F.col("sum_aerea") + F.col("sum_maritima"), "facts").alias("average"))
    y = cy.groupBy("anio").agg(F.sum("sum_aerea").alias("sa"), F.sum("sum_maritima").alias("sm"),
                               F.sum("facts").alias("n"), F.count(F.lit(1)).alias("k"))
    air_avg = rounded_mean("sa", "n")
    sea_avg = rounded_mean("sm", "n")
    tail = y.select("anio", F.explode(F.array(
        F.struct(F.lit(1).alias("o"), F.lit("transport").alias("kind"), F.lit("Aereo").alias("categoria"),
                 F.col("sa").alias("total"), air_avg.alias("average")),
        F.struct(F.lit(2).alias("o"), F.lit("transport").alias("kind"), F.lit("Maritimo").alias("categoria"),
                 F.col("sm").alias("total"), sea_avg.alias("average")),
        F.struct(F.lit(3).alias("o"), F.lit("total").alias("kind"), F.lit(None).cast("string").alias("categoria"),
                 (F.col("sa") + F.col("sm")).alias("total"), (air_avg + sea_avg).alias("average")),
    )).alias("r"), "k")
    tail = tail.select("anio", (F.col("k") + F.col("r.o")).cast("int").alias("seq"), "r.kind",
                       "r.categoria", "r.total", "r.average")
    return cont.select("anio", F.col("seq").cast("int"), "kind", "categoria",
                       F.col("total").cast("long"), F.col("average").cast("int")) \
        .unionByName(tail.select("anio", "seq", "kind", "categoria", F.col("total").cast("long"),
                                 F.col("average").cast("int")))


def _fmt(c) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("<NULL>"))


def report_lines(star: Star, n: int | None) -> DataFrame:
    """The consolidated report as numbered text lines (``line_no, line``).

    Five header lines, then per year its rows and a separator; the year is
    printed on the first line of its block and ``----`` on the others.
    Nothing at all when ``n`` is not positive; the header alone when no
    year qualifies.
    """
    spark = star.facts.sparkSession
    if n is None or n <= 0:
        if n is None:
            return spark.createDataFrame([(i + 1, h) for i, h in enumerate(HEADER)],
                                         "line_no int, line string")
        return spark.createDataFrame([], "line_no int, line string")
    rows = consolidated_report(star, n)
    years = rows.groupBy("anio").agg(F.max("seq").alias("last"))
    before = Window.orderBy("anio").rowsBetween(Window.unboundedPreceding, -1)
    # each year block has its rows plus one separator line
    years = years.select("anio", "last", (F.lit(len(HEADER)) + F.coalesce(
        F.sum(F.col("last") + 1).over(before), F.lit(0))).alias("base"))
    r = rows.join(years, "anio")
    lead = F.when(F.col("seq") == 1, F.col("anio").cast("string")).otherwise(F.lit("----"))
    text = (F.when(F.col("kind") == "continent",
                   F.concat(lead, F.lit("   Continente: "), F.col("categoria"), F.lit("   "),
                            _fmt("total"), F.lit("   "), _fmt("average")))
            .when(F.col("kind") == "transport",
                  F.concat(F.lit("----   Transporte:   "), F.col("categoria"), F.lit("   "),
                           _fmt("total"), F.lit("   "), _fmt("average")))
            .otherwise(F.concat(F.lit("-" * 28 + "  "), _fmt("total"), F.lit("   "), _fmt("average"))))
    body = r.select((F.col("base") + F.col("seq")).cast("int").alias("line_no"), text.alias("line"))
    seps = years.select((F.col("base") + F.col("last") + 1).cast("int").alias("line_no"),
                        F.lit("-" * 44).alias("line"))
    head = spark.createDataFrame([(i + 1, h) for i, h in enumerate(HEADER)], "line_no int, line string")
    return head.unionByName(body).unionByName(seps)


# --- reference SQL (DuckDB) over the tables as views ------------------------

_FACT_CONTINENT = """
FROM fact_turismo f JOIN dim_pais p ON f.idpais = p.id
JOIN dim_region r ON p.idregion = r.id JOIN dim_continente c ON r.idcontinente = c.id
"""


def _rounded_sql(total: str, count: str) -> str:
    return f"CAST((2 * ({total}) + ({count})) // (2 * ({count})) AS INTEGER)"


MIN_YEAR_SQL = "SELECT MIN(anio) AS min_anio FROM dim_anio"

FIRST_40_YEARS_SQL = """
SELECT idpais, anio, aerea, maritima FROM fact_turismo
WHERE anio < (SELECT MIN(anio) FROM dim_anio) + 40
"""

CONTINENT_YEAR_SUMMARY_SQL = f"""
SELECT f.anio, c.id AS idcont, c.nombre AS continente,
       CAST(SUM(CAST(f.aerea AS BIGINT) + f.maritima) AS BIGINT) AS total,
       {_rounded_sql("SUM(CAST(f.aerea AS BIGINT) + f.maritima)", "COUNT(*)")} AS average
{_FACT_CONTINENT}
GROUP BY f.anio, c.id, c.nombre
"""

TRANSPORT_YEAR_SUMMARY_SQL = f"""
SELECT anio, CAST(SUM(aerea) AS BIGINT) AS total_aerea, CAST(SUM(maritima) AS BIGINT) AS total_maritima,
       {_rounded_sql("SUM(aerea)", "COUNT(*)")} AS avg_aerea,
       {_rounded_sql("SUM(maritima)", "COUNT(*)")} AS avg_maritima
FROM fact_turismo GROUP BY anio
"""

TRANSPORT_SUMMARY_1917_SQL = f"""
SELECT CAST(1917 AS BIGINT) AS anio, CAST(SUM(aerea) AS BIGINT) AS total_aerea,
       CAST(SUM(maritima) AS BIGINT) AS total_maritima,
       CASE WHEN COUNT(*) > 0 THEN {_rounded_sql("SUM(aerea)", "COUNT(*)")} END AS avg_aerea,
       CASE WHEN COUNT(*) > 0 THEN {_rounded_sql("SUM(maritima)", "COUNT(*)")} END AS avg_maritima
FROM fact_turismo WHERE anio = 1917
"""

YEAR_TOTAL_SUMMARY_SQL = f"""
SELECT anio, CAST(SUM(aerea) + SUM(maritima) AS BIGINT) AS total,
       CAST({_rounded_sql("SUM(aerea)", "COUNT(*)")} + {_rounded_sql("SUM(maritima)", "COUNT(*)")}
            AS INTEGER) AS average
FROM fact_turismo GROUP BY anio
"""


def consolidated_report_sql(facts: str = "fact_turismo", years: str = "dim_anio",
                            n: int = 40, flat: str | None = None) -> str:
    """Reference SQL of the consolidated report over the named relations.

    ``flat``, when given, is a relation of ``continente, anio, aerea,
    maritima`` rows used instead of joining ``facts`` to the hierarchy.
    """
    if flat is None:
        flat = (f"(SELECT c.nombre AS continente, f.anio, f.aerea, f.maritima FROM {facts} f "
                "JOIN dim_pais p ON f.idpais = p.id JOIN dim_region r ON p.idregion = r.id "
                "JOIN dim_continente c ON r.idcontinente = c.id)")
    return f"""
WITH w AS (SELECT * FROM {flat} x WHERE anio < (SELECT MIN(anio) FROM {years}) + {int(n)}),
cy AS (SELECT anio, continente, CAST(SUM(aerea) AS BIGINT) AS sa, CAST(SUM(maritima) AS BIGINT) AS sm,
              COUNT(*) AS n FROM w GROUP BY anio, continente),
y AS (SELECT anio, CAST(SUM(sa) AS BIGINT) AS sa, CAST(SUM(sm) AS BIGINT) AS sm,
             CAST(SUM(n) AS BIGINT) AS n, COUNT(*) AS k FROM cy GROUP BY anio)
SELECT anio, CAST(ROW_NUMBER() OVER (PARTITION BY anio ORDER BY continente) AS INTEGER) AS seq,
       'continent' AS kind, continente AS categoria, sa + sm AS total, {_rounded_sql("sa + sm", "n")} AS average
FROM cy
UNION ALL SELECT anio, CAST(k + 1 AS INTEGER), 'transport', 'Aereo', sa, {_rounded_sql("sa", "n")} FROM y
UNION ALL SELECT anio, CAST(k + 2 AS INTEGER), 'transport', 'Maritimo', sm, {_rounded_sql("sm", "n")} FROM y
UNION ALL SELECT anio, CAST(k + 3 AS INTEGER), 'total', NULL, sa + sm,
       CAST({_rounded_sql("sa", "n")} + {_rounded_sql("sm", "n")} AS INTEGER) FROM y
"""


CONSOLIDATED_REPORT_40_YEARS_SQL = consolidated_report_sql(n=40)


def report_lines_sql(report_sql: str) -> str:
    """Reference SQL rendering report rows as numbered lines."""
    dash44 = "-" * 44
    header = " UNION ALL ".join(f"SELECT {i + 1} AS line_no, '{h}' AS line" for i, h in enumerate(HEADER))
    return f"""
WITH r AS ({report_sql}),
yrs AS (SELECT anio, MAX(seq) AS last FROM r GROUP BY anio),
b AS (SELECT anio, last,
             5 + COALESCE(SUM(last + 1) OVER (ORDER BY anio ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS base FROM yrs)
SELECT CAST(line_no AS INTEGER) AS line_no, line FROM (
  {header}
  UNION ALL
  SELECT b.base + r.seq,
         CASE WHEN kind = 'continent'
              THEN (CASE WHEN seq = 1 THEN CAST(r.anio AS VARCHAR) ELSE '----' END)
                   || '   Continente: ' || categoria || '   ' || CAST(total AS VARCHAR) || '   ' || CAST(average AS VARCHAR)
              WHEN kind = 'transport'
              THEN '----   Transporte:   ' || categoria || '   ' || CAST(total AS VARCHAR) || '   ' || CAST(average AS VARCHAR)
              ELSE '----------------------------  ' || CAST(total AS VARCHAR) || '   ' || CAST(average AS VARCHAR) END
  FROM r JOIN b USING (anio)
  UNION ALL
  SELECT base + last + 1, '{dash44}' FROM b
) t
"""


REPORT_LINES_40_YEARS_SQL = report_lines_sql(CONSOLIDATED_REPORT_40_YEARS_SQL)
