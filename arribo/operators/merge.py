"""Merging members whose names are written differently, from the top of the hierarchy down."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arribo.functions.names import canonical_name
from arribo.operators.maintain import facts_of_years
from arribo.session import stage, staging_scope
from arribo.sources.warehouse import Star, write_star


def _merged(members: DataFrame, level: str) -> DataFrame:
    """``id, parent, nombre, kept_id``: members of one parent with the same canonical name keep the lowest id."""
    alike = Window.partitionBy("parent", "name")
    return stage(members.withColumn("name", canonical_name("nombre")).select(
        "id", "parent", "nombre", F.min("id").over(alike).alias("kept_id")), f"merged_{level}")


def _under(members: DataFrame, parent: str, parents: DataFrame) -> DataFrame:
    """Members with the id that their parent keeps."""
    return members.join(parents.select(F.col("id").alias(parent), F.col("kept_id").alias("parent")), parent)


def merge_variants(star: Star, out_dir: str) -> tuple[Star, DataFrame]:
    """Merges continents, then regions of a merged continent, then countries of a merged region,
    whose names differ only by case, outer white space or Unicode form.

    The lowest id stays, with its name.  Facts move to the country that stays;
    of those for one year, the one from the lowest old id stays and the others
    go to ``quarantine/`` with their old id.  Only years with moved facts are
    written anew.  Merging again changes nothing.

    Returns the new star and a row for each member merged away: ``level, id,
    kept_id`` and, for countries, ``facts_moved`` and ``facts_aside``.
    """
    spark = star.facts.sparkSession
    out_dir = out_dir.rstrip("/")
    with staging_scope(spark):
        continents = _merged(star.continente.withColumn("parent", F.lit(0)), "continente")
        regions = _merged(_under(star.region, "idcontinente", continents), "region")
        countries = _merged(_under(star.pais, "idregion", regions), "pais")

        away = countries.where("id != kept_id").select(F.col("id").alias("idpais"), "kept_id")
        # Of the facts of alike countries for one year, the lowest old id's stays, which is the kept country's own if it has one.
        alike = away.unionByName(away.select(F.col("kept_id").alias("idpais"), "kept_id").distinct())
        first = F.min("idpais").over(Window.partitionBy("kept_id", "anio"))
        moving = stage(star.facts.join(alike, "idpais").withColumn("moves", F.col("idpais") == first).where("idpais != kept_id").select(
            "idpais", "kept_id", "anio", "aerea", "maritima", "moves"), "moving_facts")
        moving.where("NOT moves").drop("moves").write.parquet(f"{out_dir}/quarantine")

        years = [r["anio"] for r in moving.select("anio").distinct().collect()]
        facts = (facts_of_years(star.facts, years).join(away, "idpais", "left_anti")
                 .unionByName(moving.where("moves").select(F.col("kept_id").alias("idpais"), "anio", "aerea", "maritima")))
        stays = lambda level: level.where("id = kept_id")
        merged = star.with_tables(
            continente=stays(continents).select("id", "nombre"),
            region=stays(regions).select("id", F.col("parent").alias("idcontinente"), "nombre"),
            pais=stays(countries).select("id", F.col("parent").alias("idregion"), "nombre")).with_issued(star.issued_ids())
        written = write_star(merged, f"{out_dir}/star", base=star, changed_years=years, new_facts=facts if years else None)

        counts = moving.groupBy(F.col("idpais").alias("id")).agg(
            F.count_if("moves").alias("facts_moved"), F.count_if(~F.col("moves")).alias("facts_aside"))
        rows = []
        for name, level in (("continente", continents), ("region", regions), ("pais", countries)):
            gone = level.where("id != kept_id").select(F.lit(name).alias("level"), "id", "kept_id")
            if name == "pais":
                gone = gone.join(counts, "id", "left").fillna(0, ["facts_moved", "facts_aside"])
            rows.append(gone)
        report = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reversed(rows))
        report.select("level", "id", "kept_id", "facts_moved", "facts_aside").write.parquet(f"{out_dir}/merged")
    return written, spark.read.parquet(f"{out_dir}/merged")
