"""Record checks of the flat load and the key, reference and check rules of
the stored schema.

The record checks run in a fixed order and the first one that fires decides a
record's outcome.  A check on a null value never fires, as in SQL's
three-valued logic.  All checks are narrow projections (no shuffle).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arribo.functions import int_sum_or_null, leap_year, wide_sum
from arribo.schema import FIRST_AIR_YEAR, INT_MAX
from arribo.sources.warehouse import Star

NEGATIVE_COUNT = "negative_count"
TOTAL_OVERFLOW = "total_overflow"
NONPOSITIVE_YEAR = "nonpositive_year"
AIR_BEFORE_1903 = "air_before_1903"
NULL_VALUE = "null_value"
DUPLICATE_KEY = "duplicate_key"
MISSING_PARENT = "missing_parent"
ACCEPTED = "accepted"

# Outcomes of a flat load, in the order the rules are tried.
RECORD_RULES = [NEGATIVE_COUNT, TOTAL_OVERFLOW, NONPOSITIVE_YEAR, AIR_BEFORE_1903, NULL_VALUE]
LOAD_OUTCOMES = [ACCEPTED] + RECORD_RULES + [DUPLICATE_KEY]

# Columns whose null makes a flat record unloadable, in reporting order.
STORED_COLUMNS = ["continente", "region", "pais", "anio", "aerea", "maritima"]


def _fires(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_negative() -> Column:
    return _fires((F.col("aerea") < 0) | (F.col("maritima") < 0))


def is_overflow() -> Column:
    return _fires(wide_sum("aerea", "maritima") > INT_MAX)


def is_nonpositive_year() -> Column:
    return _fires(F.col("anio") <= 0)


def is_air_before_1903() -> Column:
    return _fires((F.col("anio") < FIRST_AIR_YEAR) & (F.col("aerea") != 0))


def has_null() -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in STORED_COLUMNS])


def first_null() -> Column:
    """Name of the first null stored column, in reporting order."""
    e = None
    for c in STORED_COLUMNS:
        e = F.when(F.col(c).isNull(), F.lit(c)) if e is None else e.when(F.col(c).isNull(), F.lit(c))
    return e


def record_outcome() -> Column:
    """First record rule that fires, or null when the record passes them all."""
    return (F.when(is_negative(), F.lit(NEGATIVE_COUNT))
            .when(is_overflow(), F.lit(TOTAL_OVERFLOW))
            .when(is_nonpositive_year(), F.lit(NONPOSITIVE_YEAR))
            .when(is_air_before_1903(), F.lit(AIR_BEFORE_1903))
            .when(has_null(), F.lit(NULL_VALUE)))


def total_mismatch() -> Column:
    """Warning flag: the supplied total differs from air + sea.

    Raised only when the first two rules did not fire and total, air and sea
    are all present; the record still loads with the corrected total.
    """
    return (~is_negative() & ~is_overflow()
            & F.col("total").isNotNull() & F.col("aerea").isNotNull()
            & F.col("maritima").isNotNull()
            & (wide_sum("aerea", "maritima") != F.col("total").cast("long")))


def with_checks(feed: DataFrame) -> DataFrame:
    """Adds ``rule_outcome`` (null when the record checks pass) and ``warned``."""
    return feed.withColumn("rule_outcome", record_outcome()).withColumn("warned", total_mismatch())


def passing_records(feed: DataFrame) -> DataFrame:
    """Feed rows that pass every record check (repeats kept)."""
    return feed.filter(record_outcome().isNull())


# --- single-rule finders over the feed --------------------------------------

def derived_total(feed: DataFrame) -> DataFrame:
    """``src_ord, total, derived``: air + sea as a 32-bit value, null when a
    measure is null or the sum leaves the 32-bit range."""
    return feed.select("src_ord", "total",
                       int_sum_or_null("aerea", "maritima").alias("derived"))


def reject_negative_counts(feed: DataFrame) -> DataFrame:
    return feed.filter(is_negative()).select(
        "src_ord", "aerea", "maritima", F.lit(NEGATIVE_COUNT).alias("reason"))


def reject_total_overflow(feed: DataFrame) -> DataFrame:
    return feed.filter(is_overflow()).select(
        "src_ord", wide_sum("aerea", "maritima").alias("wide_sum"),
        F.lit(TOTAL_OVERFLOW).alias("reason"))


def reject_nonpositive_year(feed: DataFrame) -> DataFrame:
    return feed.filter(is_nonpositive_year()).select(
        "src_ord", "anio", F.lit(NONPOSITIVE_YEAR).alias("reason"))


def reject_air_before_1903(feed: DataFrame) -> DataFrame:
    return feed.filter(is_air_before_1903()).select(
        "src_ord", "anio", "aerea", F.lit(AIR_BEFORE_1903).alias("reason"))


def reject_nulls(feed: DataFrame) -> DataFrame:
    return feed.filter(has_null()).select(
        "src_ord", first_null().alias("first_null"), F.lit(NULL_VALUE).alias("reason"))


def warn_total_mismatch(feed: DataFrame) -> DataFrame:
    """Rows whose supplied total differs from an in-range air + sea.

    This rule alone: rows it lists may still be rejected by other rules.
    """
    corrected = int_sum_or_null("aerea", "maritima")
    return feed.filter(F.col("total").isNotNull() & corrected.isNotNull()
                       & (corrected != F.col("total"))) \
        .select("src_ord", F.col("total").alias("supplied"), corrected.alias("corrected"))


# --- keyed inserts ----------------------------------------------------------

def check_foreign_keys(inserts: DataFrame, star: Star) -> DataFrame:
    """Keyed inserts whose country or year has no parent row.

    One row per missing reference: ``ins_ord, fk_column, missing_value, code``.
    Null keys give no row.
    """
    no_country = (inserts.filter(F.col("idpais").isNotNull())
                  .join(star.pais.select(F.col("id").alias("idpais")), "idpais", "left_anti")
                  .select("ins_ord", F.lit("idpais").alias("fk_column"),
                          F.col("idpais").alias("missing_value")))
    no_year = (inserts.filter(F.col("anio").isNotNull())
               .join(star.anio.select("anio"), "anio", "left_anti")
               .select("ins_ord", F.lit("anio").alias("fk_column"),
                       F.col("anio").alias("missing_value")))
    return no_country.unionByName(no_year).withColumn("code", F.lit(MISSING_PARENT))


def check_unique_keys(inserts: DataFrame, facts: DataFrame) -> DataFrame:
    """Country-year keys that would repeat if the inserts joined the facts.

    ``idpais, anio, stored, inserts, first_ins_ord`` per repeated key.  One
    aggregation over the pooled keys; partial aggregation absorbs hot keys.
    """
    stored = facts.select("idpais", "anio", F.lit(1).alias("s"), F.lit(0).alias("i"),
                          F.lit(None).cast("long").alias("ins_ord"))
    new = inserts.filter(F.col("idpais").isNotNull() & F.col("anio").isNotNull()) \
        .select("idpais", "anio", F.lit(0).alias("s"), F.lit(1).alias("i"), "ins_ord")
    pooled = stored.unionByName(new).groupBy("idpais", "anio").agg(
        F.sum("s").alias("s"), F.sum("i").alias("inserts"), F.min("ins_ord").alias("first_ins_ord"))
    return pooled.filter(F.col("s") + F.col("inserts") > 1).select(
        "idpais", "anio", F.when(F.col("s") > 0, 1).otherwise(0).cast("int").alias("stored"),
        F.col("inserts").cast("long").alias("inserts"), "first_ins_ord")


# --- audit of the stored tables ---------------------------------------------

def integrity_audit(star: Star) -> DataFrame:
    """Violations per table and rule of the stored schema, zero rows included.

    Row-level rules of a table (nulls, non-positive years, leap flags,
    negative counts) come from one aggregate pass over it; each key rule is
    one grouping with partial aggregation, each reference rule one anti
    join.  Repeated keys count every row carrying them.  Names compare
    exactly.
    """
    parts = []

    def dup_rows(df: DataFrame, keys: list[str]) -> DataFrame:
        nonnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        return (df.filter(nonnull).groupBy(*keys).count().filter(F.col("count") > 1)
                .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("v")))

    def nulls(df: DataFrame) -> Column:
        return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])

    def missing(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
        return (child.filter(F.col(fk).isNotNull())
                .join(parent.select(F.col(pk).alias(fk)).distinct(), fk, "left_anti")
                .agg(F.count(F.lit(1)).cast("long").alias("v")))

    def add(tbl: str, rule: str, v: DataFrame):
        parts.append(v.select(F.lit(tbl).alias("tbl"), F.lit(rule).alias("rule"),
                              F.col("v").alias("violations")))

    def row_rules(tbl: str, df: DataFrame, rules: dict):
        counts = df.agg(*[F.count(F.when(cond, 1)).cast("long").alias(name)
                          for name, cond in rules.items()])
        stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations"))
                                      for name in rules]))
        parts.append(counts.select(stacked.alias("r")).select(
            F.lit(tbl).alias("tbl"), "r.rule", "r.violations"))

    c, r, p, a, f = star.continente, star.region, star.pais, star.anio, star.facts
    row_rules("dim_continente", c, {"null_value": nulls(c)})
    add("dim_continente", "duplicate_key", dup_rows(c, ["id"]))
    add("dim_continente", "duplicate_name", dup_rows(c, ["nombre"]))
    row_rules("dim_region", r, {"null_value": nulls(r)})
    add("dim_region", "duplicate_key", dup_rows(r, ["id"]))
    add("dim_region", "duplicate_name", dup_rows(r, ["idcontinente", "nombre"]))
    add("dim_region", "missing_parent", missing(r, "idcontinente", c, "id"))
    row_rules("dim_pais", p, {"null_value": nulls(p)})
    add("dim_pais", "duplicate_key", dup_rows(p, ["id"]))
    add("dim_pais", "duplicate_name", dup_rows(p, ["idregion", "nombre"]))
    add("dim_pais", "missing_parent", missing(p, "idregion", r, "id"))
    row_rules("dim_anio", a, {"null_value": nulls(a), "nonpositive_year": F.col("anio") <= 0,
                              "wrong_leap_flag": F.col("esbisiesto") != leap_year("anio")})
    add("dim_anio", "duplicate_key", dup_rows(a, ["anio"]))
    row_rules("fact_turismo", f, {"null_value": nulls(f),
                                  "negative_count": (F.col("aerea") < 0) | (F.col("maritima") < 0)})
    add("fact_turismo", "duplicate_key", dup_rows(f, ["idpais", "anio"]))
    add("fact_turismo", "missing_parent", missing(f, "idpais", p, "id"))
    add("fact_turismo", "missing_year", missing(f, "anio", a, "anio"))
    return reduce(DataFrame.unionByName, parts)


# --- reference SQL (DuckDB) over the tables as views ------------------------
# Each statement states what the operator of the same name returns; the
# tests compare the two on the sample tables.

_WIDE = "(CAST(aerea AS BIGINT) + maritima)"

DERIVED_TOTAL_SQL = f"""
SELECT src_ord, total,
       CASE WHEN {_WIDE} BETWEEN -2147483648 AND 2147483647 THEN CAST({_WIDE} AS INTEGER) END AS derived
FROM arrival_feed
"""

REJECT_NEGATIVE_COUNTS_SQL = """
SELECT src_ord, aerea, maritima, 'negative_count' AS reason
FROM arrival_feed WHERE aerea < 0 OR maritima < 0
"""

REJECT_TOTAL_OVERFLOW_SQL = f"""
SELECT src_ord, {_WIDE} AS wide_sum, 'total_overflow' AS reason
FROM arrival_feed WHERE {_WIDE} > 2147483647
"""

REJECT_NONPOSITIVE_YEAR_SQL = """
SELECT src_ord, anio, 'nonpositive_year' AS reason FROM arrival_feed WHERE anio <= 0
"""

REJECT_AIR_BEFORE_1903_SQL = """
SELECT src_ord, anio, aerea, 'air_before_1903' AS reason
FROM arrival_feed WHERE anio < 1903 AND aerea <> 0
"""

REJECT_NULLS_SQL = """
SELECT src_ord,
       CASE WHEN continente IS NULL THEN 'continente' WHEN region IS NULL THEN 'region'
            WHEN pais IS NULL THEN 'pais' WHEN anio IS NULL THEN 'anio'
            WHEN aerea IS NULL THEN 'aerea' ELSE 'maritima' END AS first_null,
       'null_value' AS reason
FROM arrival_feed
WHERE continente IS NULL OR region IS NULL OR pais IS NULL OR anio IS NULL
   OR aerea IS NULL OR maritima IS NULL
"""

WARN_TOTAL_MISMATCH_SQL = f"""
SELECT src_ord, total AS supplied, CAST({_WIDE} AS INTEGER) AS corrected
FROM arrival_feed
WHERE total IS NOT NULL AND {_WIDE} BETWEEN -2147483648 AND 2147483647 AND {_WIDE} <> total
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT ins_ord, 'idpais' AS fk_column, idpais AS missing_value, 'missing_parent' AS code
FROM fact_inserts i WHERE idpais IS NOT NULL AND idpais NOT IN (SELECT id FROM dim_pais)
UNION ALL
SELECT ins_ord, 'anio', anio, 'missing_parent'
FROM fact_inserts i WHERE anio IS NOT NULL AND anio NOT IN (SELECT anio FROM dim_anio)
"""

CHECK_UNIQUE_KEYS_SQL = """
WITH pool AS (
  SELECT idpais, anio, 1 AS s, 0 AS i, CAST(NULL AS BIGINT) AS ins_ord FROM fact_turismo
  UNION ALL
  SELECT idpais, anio, 0, 1, ins_ord FROM fact_inserts WHERE idpais IS NOT NULL AND anio IS NOT NULL
)
SELECT idpais, anio, CAST(CASE WHEN SUM(s) > 0 THEN 1 ELSE 0 END AS INTEGER) AS stored,
       CAST(SUM(i) AS BIGINT) AS inserts, MIN(ins_ord) AS first_ins_ord
FROM pool GROUP BY idpais, anio HAVING COUNT(*) > 1
"""

INTEGRITY_AUDIT_SQL = """
WITH
c_dup AS (SELECT id, COUNT(*) n FROM dim_continente WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1),
c_dn AS (SELECT nombre, COUNT(*) n FROM dim_continente WHERE nombre IS NOT NULL GROUP BY nombre HAVING COUNT(*) > 1),
r_dup AS (SELECT id, COUNT(*) n FROM dim_region WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1),
r_dn AS (SELECT idcontinente, nombre, COUNT(*) n FROM dim_region
         WHERE idcontinente IS NOT NULL AND nombre IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1),
p_dup AS (SELECT id, COUNT(*) n FROM dim_pais WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1),
p_dn AS (SELECT idregion, nombre, COUNT(*) n FROM dim_pais
         WHERE idregion IS NOT NULL AND nombre IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1),
a_dup AS (SELECT anio, COUNT(*) n FROM dim_anio WHERE anio IS NOT NULL GROUP BY anio HAVING COUNT(*) > 1),
f_dup AS (SELECT idpais, anio, COUNT(*) n FROM fact_turismo
          WHERE idpais IS NOT NULL AND anio IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
SELECT 'dim_continente' AS tbl, 'null_value' AS rule,
       (SELECT COUNT(*) FROM dim_continente WHERE id IS NULL OR nombre IS NULL) AS violations
UNION ALL SELECT 'dim_continente', 'duplicate_key', (SELECT COALESCE(SUM(n), 0) FROM c_dup)
UNION ALL SELECT 'dim_continente', 'duplicate_name', (SELECT COALESCE(SUM(n), 0) FROM c_dn)
UNION ALL SELECT 'dim_region', 'null_value',
       (SELECT COUNT(*) FROM dim_region WHERE id IS NULL OR idcontinente IS NULL OR nombre IS NULL)
UNION ALL SELECT 'dim_region', 'duplicate_key', (SELECT COALESCE(SUM(n), 0) FROM r_dup)
UNION ALL SELECT 'dim_region', 'duplicate_name', (SELECT COALESCE(SUM(n), 0) FROM r_dn)
UNION ALL SELECT 'dim_region', 'missing_parent',
       (SELECT COUNT(*) FROM dim_region WHERE idcontinente IS NOT NULL
          AND idcontinente NOT IN (SELECT id FROM dim_continente WHERE id IS NOT NULL))
UNION ALL SELECT 'dim_pais', 'null_value',
       (SELECT COUNT(*) FROM dim_pais WHERE id IS NULL OR idregion IS NULL OR nombre IS NULL)
UNION ALL SELECT 'dim_pais', 'duplicate_key', (SELECT COALESCE(SUM(n), 0) FROM p_dup)
UNION ALL SELECT 'dim_pais', 'duplicate_name', (SELECT COALESCE(SUM(n), 0) FROM p_dn)
UNION ALL SELECT 'dim_pais', 'missing_parent',
       (SELECT COUNT(*) FROM dim_pais WHERE idregion IS NOT NULL
          AND idregion NOT IN (SELECT id FROM dim_region WHERE id IS NOT NULL))
UNION ALL SELECT 'dim_anio', 'null_value',
       (SELECT COUNT(*) FROM dim_anio WHERE anio IS NULL OR esbisiesto IS NULL)
UNION ALL SELECT 'dim_anio', 'duplicate_key', (SELECT COALESCE(SUM(n), 0) FROM a_dup)
UNION ALL SELECT 'dim_anio', 'nonpositive_year', (SELECT COUNT(*) FROM dim_anio WHERE anio <= 0)
UNION ALL SELECT 'dim_anio', 'wrong_leap_flag',
       (SELECT COUNT(*) FROM dim_anio
        WHERE esbisiesto <> ((anio % 4 = 0) AND (anio % 100 <> 0 OR anio % 400 = 0)))
UNION ALL SELECT 'fact_turismo', 'null_value',
       (SELECT COUNT(*) FROM fact_turismo
        WHERE idpais IS NULL OR anio IS NULL OR aerea IS NULL OR maritima IS NULL)
UNION ALL SELECT 'fact_turismo', 'duplicate_key', (SELECT COALESCE(SUM(n), 0) FROM f_dup)
UNION ALL SELECT 'fact_turismo', 'missing_parent',
       (SELECT COUNT(*) FROM fact_turismo WHERE idpais IS NOT NULL
          AND idpais NOT IN (SELECT id FROM dim_pais WHERE id IS NOT NULL))
UNION ALL SELECT 'fact_turismo', 'missing_year',
       (SELECT COUNT(*) FROM fact_turismo WHERE anio IS NOT NULL
          AND anio NOT IN (SELECT anio FROM dim_anio WHERE anio IS NOT NULL))
UNION ALL SELECT 'fact_turismo', 'negative_count',
       (SELECT COUNT(*) FROM fact_turismo WHERE aerea < 0 OR maritima < 0)
"""
