"""Get-or-create of dimension members, id assignment and key resolution.

Members are created in the order of the first qualifying record that names
them (its ``src_ord``), continuing after the highest id the dimension has
issued.  Ids are assigned without a global single-partition window: members
are bucketed by ranges of their first ``src_ord``, each bucket is numbered by
a window partitioned on the bucket, and a running sum over the small table of
bucket sizes gives each bucket's offset.  The result does not depend on how
the input is partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arribo.functions import int_sum_or_null, int_div, leap_year
from arribo.schema import PATH
from arribo.session import stage
from arribo.sources.warehouse import Star, country_paths

# Width of the src_ord ranges that are numbered independently.
ID_BUCKET_WIDTH = 1 << 20


def assign_ids(members: DataFrame, order_col: str, start_after, id_col: str = "id",
               bucket_width: int = ID_BUCKET_WIDTH, group: str | None = None) -> DataFrame:
    """Numbers ``members`` start_after+1, start_after+2, ... by ``order_col``.

    ``order_col`` must be unique among members (within ``group`` when
    given; each group is numbered on its own, and ``start_after`` may then
    be a column).  One shuffle on the bucket; the table of bucket sizes
    holds one row per non-empty range.
    """
    g = [group] if group else []
    m = members.withColumn("_bucket", int_div(F.col(order_col), F.lit(bucket_width)))
    sizes = m.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*g, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    in_bucket = Window.partitionBy(*g, "_bucket").orderBy(order_col)
    start = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    return (m.join(offsets, g + ["_bucket"])
            .withColumn(id_col, (start + F.col("_off") + F.row_number().over(in_bucket)).cast("long"))
            .drop("_bucket", "_off"))


@dataclass(frozen=True)
class NewMembers:
    """Members a load adds, each with the first src_ord that named it."""
    continents: DataFrame   # id, nombre, first_ord
    regions: DataFrame      # id, idcontinente, nombre, continente, first_ord
    countries: DataFrame    # id, idregion, nombre, continente, region, pais, first_ord
    years: DataFrame        # anio, esbisiesto
    staged: DataFrame       # all new members: _g, continente, region, pais, id


def continent_ids(star: Star, new: DataFrame | None = None) -> DataFrame:
    """``continente -> idcont`` for stored and, optionally, new continents."""
    c = star.continente.select(F.col("id").alias("idcont"), F.col("nombre").alias("continente"))
    if new is not None:
        c = c.unionByName(new.select(F.col("id").alias("idcont"), F.col("nombre").alias("continente")))
    return c


# grouping_id() of rollup(continente, region, pais) per member level
COUNTRY_LEVEL, REGION_LEVEL, CONTINENT_LEVEL = 0, 1, 3


def stored_member_names(star: Star, countries: bool = True) -> DataFrame:
    """Name paths of stored members, with or without ``countries``: ``_g,
    continente, region, pais`` with the names below the member's level null."""
    c = star.continente.select(F.lit(CONTINENT_LEVEL).alias("_g"), F.col("nombre").alias("continente"),
                               F.lit(None).cast("string").alias("region"),
                               F.lit(None).cast("string").alias("pais"))
    r = (star.region.join(star.continente.select(F.col("id").alias("idcontinente"),
                                                 F.col("nombre").alias("continente")), "idcontinente")
         .select(F.lit(REGION_LEVEL).alias("_g"), "continente", F.col("nombre").alias("region"),
                 F.lit(None).cast("string").alias("pais")))
    if not countries:
        return c.unionByName(r)
    p = country_paths(star).select(F.lit(COUNTRY_LEVEL).alias("_g"), *PATH)
    return c.unionByName(r).unionByName(p)


def plan_members(star: Star, records: DataFrame, issued: dict | None = None,
                 unknown: DataFrame | None = None) -> NewMembers:
    """New continents, regions, countries and years named by ``records``.

    ``records`` are rows that pass the record checks; ``unknown``, when given,
    are those of countries that aren't stored.  Members already stored are matched by exact name within their parent.  The first
    ``src_ord`` of every continent, (continent, region) and full path comes
    from one ``rollup`` aggregation; new members of all three levels are
    numbered together and staged as one table, from which the level tables
    are derived with joins to the small parent tables.
    """
    issued = issued or star.issued_ids()
    naming = records if unknown is None else unknown
    firsts = (naming.select(*PATH, "src_ord").rollup(*PATH).agg(F.min("src_ord").alias("first_ord"), F.grouping_id().alias("_g"))
              .filter(F.col("_g") != 7))
    # The countries of unknown records are new by definition, so only their parents are looked up.
    known = stored_member_names(star, countries=unknown is None).select(*[F.col(c).alias(f"s_{c}") for c in ["_g"] + PATH])
    cond = (F.col("_g") == F.col("s__g"))
    for c in PATH:
        cond = cond & F.col(c).eqNullSafe(F.col(f"s_{c}"))
    new = stage(firsts.join(known, cond, "left_anti"), "new_names")
    start = (F.when(F.col("_g") == CONTINENT_LEVEL, F.lit(issued["dim_continente"]))
             .when(F.col("_g") == REGION_LEVEL, F.lit(issued["dim_region"]))
             .otherwise(F.lit(issued["dim_pais"])))
    members = stage(assign_ids(new, "first_ord", start, group="_g"), "new_members")

    continents = members.filter(F.col("_g") == CONTINENT_LEVEL).select(
        "id", F.col("continente").alias("nombre"), "first_ord")
    cont_all = continent_ids(star, continents)
    regions = (members.filter(F.col("_g") == REGION_LEVEL).join(cont_all, "continente")
               .select("id", F.col("idcont").alias("idcontinente"), F.col("region").alias("nombre"),
                       "continente", "first_ord"))
    reg_all = (star.region.select(F.col("id").alias("idregion"), F.col("idcontinente").alias("idcont"),
                                  F.col("nombre").alias("region"))
               .join(cont_all, "idcont").select("idregion", "continente", "region")
               .unionByName(regions.select(F.col("id").alias("idregion"), "continente",
                                           F.col("nombre").alias("region"))))
    countries = (members.filter(F.col("_g") == COUNTRY_LEVEL).join(reg_all, ["continente", "region"])
                 .select("id", "idregion", F.col("pais").alias("nombre"), "continente", "region",
                         "pais", "first_ord"))
    return NewMembers(continents, regions, countries, new_years(star, records), members)


def new_years(star: Star, records: DataFrame) -> DataFrame:
    """Years of ``records`` that aren't registered, with their leap-year flag."""
    return (records.select("anio").distinct()
            .join(star.anio.select("anio"), "anio", "left_anti")
            .select("anio", leap_year("anio").alias("esbisiesto")))


def add_members(star: Star, new: NewMembers, issued: dict) -> Star:
    """The star with ``new`` members appended; facts unchanged."""
    return star.with_tables(
        continente=star.continente.unionByName(new.continents.select("id", "nombre")),
        region=star.region.unionByName(new.regions.select("id", "idcontinente", "nombre")),
        pais=star.pais.unionByName(new.countries.select("id", "idregion", "nombre")),
        anio=star.anio.unionByName(new.years),
    ).with_issued(issued)


def issued_after(new: NewMembers, issued: dict) -> dict:
    """Issued-id high-water marks after ``new`` is added (one small action
    over the staged member table)."""
    got = {r["_g"]: r["m"] for r in new.staged.groupBy("_g").agg(F.max("id").alias("m")).collect()}
    c, r, p = got.get(CONTINENT_LEVEL), got.get(REGION_LEVEL), got.get(COUNTRY_LEVEL)
    return {"dim_continente": max(issued["dim_continente"], int(c or 0)),
            "dim_region": max(issued["dim_region"], int(r or 0)),
            "dim_pais": max(issued["dim_pais"], int(p or 0))}


def stored_path_ids(star: Star) -> DataFrame:
    """``continente, region, pais, idpais`` of every stored country."""
    return country_paths(star).select(*PATH, "idpais")


def resolve_fact_keys(star: Star, records: DataFrame) -> DataFrame:
    """Fact-shaped rows ``src_ord, idpais, anio, aerea, maritima`` for records
    whose exact name path is stored.  Records naming an unknown path drop."""
    return records.join(stored_path_ids(star), PATH).select(
        "src_ord", "idpais", "anio", "aerea", "maritima")


def flat_view(star: Star) -> DataFrame:
    """The warehouse as flat rows: country, total, air, sea, region, continent, year.

    Inner joins fact -> country -> region -> continent.  The two small
    dimensions are broadcast by the planner's size check; the country join
    is left to adaptive execution.  A keyed append may store measures whose
    sum leaves the 32-bit range; their total is null.
    """
    return (star.facts.join(country_paths(star), "idpais")
            .select("pais", int_sum_or_null("aerea", "maritima").alias("total"),
                    "aerea", "maritima", "region", "continente", "anio"))


# --- reference SQL (DuckDB) over the tables as views ------------------------

# Feed rows that pass the record checks.
PASSING_FEED_SQL = """
SELECT * FROM arrival_feed
WHERE NOT COALESCE(aerea < 0 OR maritima < 0, FALSE)
  AND NOT COALESCE(CAST(aerea AS BIGINT) + maritima > 2147483647, FALSE)
  AND NOT COALESCE(anio <= 0, FALSE)
  AND NOT COALESCE(anio < 1903 AND aerea <> 0, FALSE)
  AND continente IS NOT NULL AND region IS NOT NULL AND pais IS NOT NULL AND anio IS NOT NULL
  AND aerea IS NOT NULL AND maritima IS NOT NULL
"""

_MEMBER_CTES = f"""
v AS ({PASSING_FEED_SQL}),
nc AS (
  SELECT continente AS nombre, MIN(src_ord) AS fo FROM v
  WHERE continente NOT IN (SELECT nombre FROM dim_continente) GROUP BY continente),
nc_id AS (SELECT (SELECT COALESCE(MAX(id), 0) FROM dim_continente) + ROW_NUMBER() OVER (ORDER BY fo) AS id,
                 nombre FROM nc),
c_all AS (SELECT id, nombre FROM dim_continente UNION ALL SELECT id, nombre FROM nc_id),
nr AS (
  SELECT c.id AS idcontinente, v.region AS nombre, MIN(v.src_ord) AS fo FROM v JOIN c_all c ON v.continente = c.nombre
  WHERE NOT EXISTS (SELECT 1 FROM dim_region r WHERE r.idcontinente = c.id AND r.nombre = v.region)
  GROUP BY ALL),
nr_id AS (SELECT (SELECT COALESCE(MAX(id), 0) FROM dim_region) + ROW_NUMBER() OVER (ORDER BY fo) AS id,
                 idcontinente, nombre FROM nr),
r_all AS (SELECT id, idcontinente, nombre FROM dim_region UNION ALL SELECT id, idcontinente, nombre FROM nr_id),
np AS (
  SELECT r.id AS idregion, v.pais AS nombre, MIN(v.src_ord) AS fo
  FROM v JOIN c_all c ON v.continente = c.nombre JOIN r_all r ON r.idcontinente = c.id AND r.nombre = v.region
  WHERE NOT EXISTS (SELECT 1 FROM dim_pais p WHERE p.idregion = r.id AND p.nombre = v.pais)
  GROUP BY ALL),
np_id AS (SELECT (SELECT COALESCE(MAX(id), 0) FROM dim_pais) + ROW_NUMBER() OVER (ORDER BY fo) AS id,
                 idregion, nombre FROM np)
"""

UPSERT_CONTINENTS_SQL = f"WITH {_MEMBER_CTES} SELECT id, nombre FROM c_all"
UPSERT_REGIONS_SQL = f"WITH {_MEMBER_CTES} SELECT id, idcontinente, nombre FROM r_all"
UPSERT_COUNTRIES_SQL = f"""WITH {_MEMBER_CTES}
SELECT id, idregion, nombre FROM dim_pais UNION ALL SELECT id, idregion, nombre FROM np_id"""
UPSERT_YEARS_SQL = f"""WITH {_MEMBER_CTES}
SELECT anio, esbisiesto FROM dim_anio
UNION ALL
SELECT DISTINCT anio, (anio % 4 = 0) AND (anio % 100 <> 0 OR anio % 400 = 0) FROM v
WHERE anio NOT IN (SELECT anio FROM dim_anio)"""

FEED_NEW_MEMBER_COUNTS_SQL = f"""WITH {_MEMBER_CTES}
SELECT 'continente' AS level, CAST(COUNT(*) AS BIGINT) AS new_members FROM nc
UNION ALL SELECT 'region', COUNT(*) FROM nr
UNION ALL SELECT 'pais', COUNT(*) FROM np
UNION ALL SELECT 'anio', COUNT(DISTINCT anio) FROM v WHERE anio NOT IN (SELECT anio FROM dim_anio)"""

LEAP_YEAR_FLAGS_SQL = """
SELECT anio, (anio % 4 = 0) AND (anio % 100 <> 0 OR anio % 400 = 0) AS esbisiesto
FROM (SELECT anio FROM arrival_feed UNION SELECT anio FROM fact_inserts) WHERE anio > 0
"""

RESOLVE_FACT_KEYS_SQL = f"""
SELECT v.src_ord, p.id AS idpais, v.anio, v.aerea, v.maritima
FROM ({PASSING_FEED_SQL}) v
JOIN dim_continente c ON c.nombre = v.continente
JOIN dim_region r ON r.idcontinente = c.id AND r.nombre = v.region
JOIN dim_pais p ON p.idregion = r.id AND p.nombre = v.pais
"""

FLAT_VIEW_SQL = """
SELECT p.nombre AS pais, CAST(f.aerea + f.maritima AS INTEGER) AS total, f.aerea, f.maritima,
       r.nombre AS region, c.nombre AS continente, f.anio
FROM fact_turismo f JOIN dim_pais p ON f.idpais = p.id
JOIN dim_region r ON p.idregion = r.id JOIN dim_continente c ON r.idcontinente = c.id
"""
