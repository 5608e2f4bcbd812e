"""Corrections after a load: taking back what a source sent in error, and
loading records whose missing values can be told from the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arribo.operators.dimensions import stored_path_ids
from arribo.operators.load import FEED_VALUES, LoadResult, load_flat
from arribo.operators.maintain import facts_of_years
from arribo.operators.quality import ACCEPTED, DUPLICATE_KEY, NULL_VALUE, passing_records
from arribo.schema import ARRIVAL_FEED, FEED_KEY, INT_MAX, PATH
from arribo.session import stage, staging_scope
from arribo.sources.warehouse import Star, write_star

MEASURES = ["aerea", "maritima"]


def retract_records(before: Star, loaded: LoadResult, feed: DataFrame, void: Column,
                    out_dir: str) -> tuple[Star, DataFrame]:
    """Takes the ``void`` records of ``feed`` back out of the warehouse that it was loaded into.

    ``loaded`` is the result of loading ``feed`` into ``before``.  A fact that
    came from a void record gets the figures of the first other record that
    passes the checks for its country and year, or goes if there is none.
    Members and years that came with the load and have no fact left go too;
    all other ids stay.  Only the years of such facts are written anew.

    Returns the corrected star and a row for each such fact: ``src_ord,
    idpais, anio`` and the replacement's ``new_src_ord, new_aerea, new_maritima``.
    """
    spark = feed.sparkSession
    out_dir = out_dir.rstrip("/")
    after, issued = loaded.star, before.issued_ids()
    void = F.coalesce(void, F.lit(False))
    with staging_scope(spark):
        # The other records of an accepted one's key were all held back as duplicates.
        accepted = loaded.outcomes.where(F.col("outcome") == ACCEPTED).select("src_ord", "idpais")
        taken_back = passing_records(feed).where(void).select("src_ord", *FEED_KEY).distinct().join(accepted, "src_ord")
        others = loaded.quarantine.where((F.col("outcome") == DUPLICATE_KEY) & ~void).groupBy(*FEED_KEY).agg(
            F.min(F.struct("src_ord", *MEASURES)).alias("new"))
        taken_back.join(others, FEED_KEY, "left").select(
            "src_ord", "idpais", "anio", F.col("new.src_ord").alias("new_src_ord"),
            *[F.col(f"new.{m}").alias(f"new_{m}") for m in MEASURES]).write.parquet(f"{out_dir}/retracted")
        changes = spark.read.parquet(f"{out_dir}/retracted")

        years = [r["anio"] for r in changes.select("anio").distinct().collect()]
        kept = stage(facts_of_years(after.facts, years).join(changes.withColumn("void", F.lit(True)), ["idpais", "anio"], "left")
                     .where("void IS NULL OR new_src_ord IS NOT NULL")
                     .select("idpais", "anio", *[F.coalesce(f"new_{m}", m).alias(m) for m in MEASURES]), "kept_facts")
        facts = kept.unionByName(after.facts.where(~F.col("anio").isin(*years)) if years else after.facts)

        # Each new member came with a fact, so only those that lost one can be left without.
        lost = changes.where("new_src_ord IS NULL")
        bare = (lost.where(F.col("idpais") > issued["dim_pais"]).select("idpais").distinct()
                .join(facts.where(F.col("idpais") > issued["dim_pais"]), "idpais", "left_anti"))
        pais = stage(after.pais.join(bare.withColumnRenamed("idpais", "id"), "id", "left_anti"), "kept_countries")
        region = _with_children(after.region, pais, "idregion", issued["dim_region"])
        continente = _with_children(after.continente, region, "idcontinente", issued["dim_continente"])
        unused = (lost.select("anio").distinct().join(before.anio, "anio", "left_anti")
                  .join(kept.select("anio").distinct(), "anio", "left_anti"))
        corrected = after.with_tables(continente=continente, region=region, pais=pais,
                                      anio=after.anio.join(unused, "anio", "left_anti"), facts=facts)
        written = write_star(corrected.with_issued(after.issued_ids()), f"{out_dir}/star", base=after,
                             changed_years=years, new_facts=kept if years else None)
    return written, changes


def _with_children(members: DataFrame, children: DataFrame, parent: str, last_before: int) -> DataFrame:
    """``members`` known before the load, and new ones that still have a child."""
    has_child = members.join(children.select(F.col(parent).alias("id")), "id", "left_semi")
    return members.where(F.col("id") <= last_before).unionByName(has_child.where(F.col("id") > last_before))


def repaired_records(star: Star, records: DataFrame) -> DataFrame:
    """``records`` with those missing values filled in that the others tell.

    A missing measure is the total less the other one, unless that is negative.
    Missing names of a continent or region are those of the only stored country
    with the record's country name and its other names.  Given values stay.
    """
    given = [F.col(name).alias(f"given_{name}") for name in PATH]
    gaps = records.where("pais IS NOT NULL AND (continente IS NULL OR region IS NULL)").select(*given).distinct()
    fits = (F.col("pais") == F.col("given_pais"))
    for name in ("continente", "region"):
        fits &= F.col(f"given_{name}").isNull() | (F.col(name) == F.col(f"given_{name}"))
    known = (gaps.join(stored_path_ids(star), fits).groupBy(*[f"given_{name}" for name in PATH])
             .agg(F.count("*").alias("countries"), *[F.first(name).alias(f"known_{name}") for name in ("continente", "region")])
             .where("countries = 1"))
    same = F.lit(True)
    for name in PATH:
        same &= F.col(name).eqNullSafe(F.col(f"given_{name}"))
    rest = {m: F.col("total").cast("long") - F.col(other) for m, other in zip(MEASURES, reversed(MEASURES))}
    filled = {m: F.coalesce(F.col(m), F.when(r.between(0, INT_MAX), r.cast("int"))) for m, r in rest.items()}
    filled |= {name: F.coalesce(name, f"known_{name}") for name in ("continente", "region")}
    return records.join(known, same, "left").withColumns(filled).select(*records.columns)


def load_repaired(loaded: LoadResult, out_dir: str) -> tuple[LoadResult, DataFrame]:
    """Repairs the records that a load rejected for missing values, and loads them into its warehouse.

    Copies count once.  Records that still fail go to this load's quarantine.
    Returns its result and a row for each record: ``src_ord``, the values
    after the repair and the outcome.
    """
    spark = loaded.star.facts.sparkSession
    out_dir = out_dir.rstrip("/")
    rejected = loaded.quarantine.where(F.col("outcome") == NULL_VALUE).select("src_ord", *FEED_VALUES).distinct()
    repaired_records(loaded.star, rejected).select(ARRIVAL_FEED.fieldNames()).write.parquet(f"{out_dir}/repaired")
    records = spark.read.parquet(f"{out_dir}/repaired")
    again = load_flat(loaded.star, records, f"{out_dir}/load")
    return again, records.join(again.outcomes.select("src_ord", "outcome"), "src_ord").select(
        "src_ord", *FEED_KEY, *MEASURES, "outcome")
