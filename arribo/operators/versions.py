"""Whole versions of the warehouse: their differences, and rebuilding one from flat rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arribo.functions import int_div, int_sum_or_null
from arribo.operators.load import load_flat
from arribo.operators.maintain import facts_of_years
from arribo.operators.quality import ACCEPTED
from arribo.schema import ARRIVAL_FEED, INT_MAX
from arribo.sources.warehouse import Star, country_paths, empty_star, read_facts

#: The columns of a difference, and what each table calls them.
VALUES = {"id": "long", "parent_id": "long", "nombre": "string", "anio": "long", "esbisiesto": "boolean",
          "aerea": "int", "maritima": "int"}
CALLED = {"idcontinente": "parent_id", "idregion": "parent_id", "idpais": "id"}


def unshared_facts(star: Star, other: Star) -> DataFrame:
    """Facts of ``star`` that don't lie in stored segments and years that ``other`` also takes."""
    if not star.fact_segments or not other.fact_segments:
        return star.facts
    spark = star.facts.sparkSession
    left_out = {s.path: set(s.without) for s in other.fact_segments}
    own = [s for s in star.fact_segments if s.path not in left_out]
    parts = [read_facts(spark, own)] if own else []
    for s in star.fact_segments:
        years = sorted(left_out.get(s.path, set()) - set(s.without))
        if years:
            parts.append(facts_of_years(read_facts(spark, [s]), years))
    return reduce(DataFrame.unionByName, parts) if parts else star.facts.where(F.lit(False))


def diff_versions(before: Star, after: Star) -> DataFrame:
    """The rows that only one of two versions holds, all columns compared.

    ``tbl, change`` ('added' or 'removed') and the row's values.  A changed row
    gives one of each; repeated rows count as often as they occur.  Facts that
    both versions share on disk aren't read.
    """
    def rows(star: Star, facts: DataFrame, sign: int) -> list[DataFrame]:
        out = []
        for name, df in (star.tables() | {"fact_turismo": facts}).items():
            df = df.withColumnsRenamed({c: CALLED[c] for c in df.columns if c in CALLED})
            values = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in VALUES.items()]
            out.append(df.select(F.lit(name).alias("tbl"), *values, F.lit(sign).alias("sign")))
        return out

    both = reduce(DataFrame.unionByName, rows(before, unshared_facts(before, after), -1)
                  + rows(after, unshared_facts(after, before), 1))
    net = both.groupBy("tbl", *VALUES).agg(F.sum("sign").alias("net")).where("net != 0")
    change = F.when(F.col("net") > 0, "added").otherwise("removed")
    return net.select("tbl", F.explode(F.array_repeat(change, F.abs("net").cast("int"))).alias("change"), *VALUES)


def rebuild(star: Star, out_dir: str) -> tuple[Star, DataFrame]:
    """Moves the warehouse to a fresh one: exports it as flat rows and loads them into empty tables.

    The rows are loaded by the rules of a flat load, in order of stored
    country id and year.  Written to ``out_dir``: ``export/``, and the load's
    new star, outcomes and quarantine under ``load/``.  Returns the new star
    and, for each country with facts, ``idpais, new_idpais, loaded, rejected``;
    ``new_idpais`` is null if none of its facts loads.
    """
    spark = star.facts.sparkSession
    out_dir = out_dir.rstrip("/")
    span = star.facts.agg(F.min("anio").alias("first"), (F.max("anio") - F.min("anio") + 1).alias("years")).first()
    first, years = span["first"] or 0, span["years"] or 1
    # Country id and year as one number keep the order without sorting all rows.
    flat = star.facts.join(country_paths(star), "idpais").select(
        "*", (F.col("idpais") * years + F.col("anio") - first).alias("src_ord"),
        int_sum_or_null("aerea", "maritima").alias("total"), F.lit(None).alias("sent_at"))
    flat.select([F.col(f.name).cast(f.dataType) for f in ARRIVAL_FEED.fields]).write.parquet(f"{out_dir}/export")
    loaded = load_flat(empty_star(spark), spark.read.schema(ARRIVAL_FEED).parquet(f"{out_dir}/export"), f"{out_dir}/load")
    ids = loaded.outcomes.groupBy(int_div(F.col("src_ord"), F.lit(years)).alias("idpais")).agg(
        F.max("idpais").alias("new_idpais"), F.count_if(F.col("outcome") == ACCEPTED).alias("loaded"),
        F.count_if(F.col("outcome") != ACCEPTED).alias("rejected"))
    return loaded.star, ids


# --- reference SQL (DuckDB) over the tables as views ------------------------

REBUILT_COUNTRIES_SQL = f"""
WITH judged AS (
  SELECT idpais, CAST(aerea AS BIGINT) + maritima <= {INT_MAX} AND (anio >= 1903 OR aerea = 0) AS loads
  FROM fact_turismo),
counts AS (
  SELECT idpais, COUNT(*) FILTER (WHERE loads) AS loaded, COUNT(*) FILTER (WHERE NOT loads) AS rejected
  FROM judged GROUP BY idpais)
SELECT idpais, CASE WHEN loaded > 0 THEN COUNT(*) FILTER (WHERE loaded > 0) OVER (ORDER BY idpais) END AS new_idpais,
       loaded, rejected
FROM counts
"""
