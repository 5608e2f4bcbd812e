"""Continuous flat load: the arrival feed streamed into the warehouse.

Each micro-batch is judged like a flat load, with one difference that a
stream forces: a record may arrive after a record with a higher ``src_ord``
for the same natural key, and then it must win.  A stored fact row therefore
keeps the rest of its record.  A micro-batch reads the dimensions and, of the
stored facts, those of the years and country ids that it names.  It writes:

* ``facts/epoch=<e>``: new fact rows, each with the ``src_ord`` of its record.
* ``replaced/epoch=<e>``: keys of earlier fact rows that a lower record displaced.
* ``members/<level>/epoch=<e>``: continents, regions, countries and years
  first named by a fact of epoch ``e``, with ids after those issued before.
* ``quarantine/epoch=<e>``: feed rows rejected in epoch ``e`` with their outcome, and
  the records of displaced facts.

Every epoch reads earlier epochs only and writes its own ``epoch=<e>`` folders
(replaced if the epoch is replayed after a failure), so a restart from the
checkpoint neither loses nor repeats a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arribo.operators.dimensions import plan_members, stored_path_ids
from arribo.operators.load import FEED_VALUES, colliding_facts
from arribo.operators.quality import DUPLICATE_KEY, record_outcome
from arribo.schema import FEED_KEY, PATH
from arribo.session import stage, staging_scope
from arribo.sources.feed import stream_feed
from arribo.sources.warehouse import Star, country_paths
from arribo.streaming.feed_stream import _read_or_empty, _run

FACT_KEY = ["idpais", "anio", "src_ord"]
#: What a stored fact keeps of its record, the lowest ``src_ord`` first.
RECORD = ["src_ord", "aerea", "maritima", "total", "sent_at"]
STORED = "idpais long, anio long, src_ord long, aerea int, maritima int, total int, sent_at timestamp"


def streamed_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Fact rows that the stream has stored and not replaced: ``idpais, anio, aerea, maritima, src_ord``."""
    facts = _read_or_empty(spark, f"{out_dir}/facts", STORED)
    replaced = _read_or_empty(spark, f"{out_dir}/replaced", "idpais long, anio long, src_ord long")
    return (facts.join(replaced.select(*FACT_KEY), FACT_KEY, "left_anti")
            .select("idpais", "anio", "aerea", "maritima", "src_ord"))


def _with_members(base: Star, out_dir: str, epoch: int | None = None) -> Star:
    """``base`` with the members that the stream added (before ``epoch`` when given)."""
    spark = base.facts.sparkSession

    def level(name, schema):
        df = _read_or_empty(spark, f"{out_dir}/members/{name}", f"{schema}, epoch int")
        return (df if epoch is None else df.where(F.col("epoch") < epoch)).drop("epoch")

    star = base.with_tables(
        continente=base.continente.unionByName(level("continents", "id long, nombre string")),
        region=base.region.unionByName(level("regions", "id long, idcontinente long, nombre string")),
        pais=base.pais.unionByName(level("countries", "id long, idregion long, nombre string")),
        anio=base.anio.unionByName(level("years", "anio long, esbisiesto boolean")))
    before, now = base.issued_ids(), star.with_tables(issued=None).issued_ids()
    return star.with_issued({name: max(before[name], now[name]) for name in before})


def stream_star(base: Star, out_dir: str) -> Star:
    """The warehouse as loaded so far: ``base`` plus the members and facts that the stream stored."""
    star = _with_members(base, out_dir)
    facts = streamed_facts(base.facts.sparkSession, out_dir).drop("src_ord")
    return star.with_tables(facts=base.facts.unionByName(facts))


def _judged_keys(base: Star, so_far: Star, valid: DataFrame, out_dir: str, epoch: int) -> DataFrame:
    """The natural keys of a micro-batch: ``won``, its lowest record, where that is the fact now; ``lost``,
    the record of the fact that it displaces; and ``idpais`` of a known country."""
    firsts = stage(valid.groupBy(*FEED_KEY).agg(F.min(F.struct(*RECORD)).alias("won"))
                   .join(stored_path_ids(so_far), PATH, "left"), "keys")
    keys = firsts.select("idpais", "anio").where("idpais IS NOT NULL")
    in_base = colliding_facts(base, keys).distinct().withColumn("in_base", F.lit(True))
    streamed = _read_or_empty(base.facts.sparkSession, f"{out_dir}/facts", f"{STORED}, epoch int").where(F.col("epoch") < epoch)
    earlier = (colliding_facts(so_far.with_tables(facts=streamed), keys, *RECORD)
               .groupBy("idpais", "anio").agg(F.min(F.struct(*RECORD)).alias("lost")))
    wins = F.col("in_base").isNull() & (F.col("lost").isNull() | (F.col("won.src_ord") < F.col("lost.src_ord")))
    return (firsts.join(in_base, ["idpais", "anio"], "left").join(earlier, ["idpais", "anio"], "left")
            .where(wins).select(*FEED_KEY, "idpais", "won", "lost"))


def _store(base: Star, batch: DataFrame, out_dir: str, epoch: int) -> None:
    """Judges the records of one micro-batch and writes what they change."""

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}/epoch={epoch}")

    so_far = _with_members(base, out_dir, epoch)
    judged = batch.withColumn("outcome", record_outcome())
    valid = judged.where(F.col("outcome").isNull())
    won = stage(_judged_keys(base, so_far, valid, out_dir, epoch), "won")
    displaced = won.where(F.col("lost").isNotNull())

    # Of all copies of a fact's record one row is the fact.
    copy = F.row_number().over(Window.partitionBy("src_ord").orderBy("src_ord"))
    repeated = (valid.join(won.select("won.src_ord", F.lit(True).alias("is_fact")), "src_ord", "left")
                .withColumn("copy", copy).where(F.col("is_fact").isNull() | (F.col("copy") > 1)))
    rejected = ["src_ord", *FEED_VALUES]
    duplicates = repeated.select(*rejected).unionByName(displaced.select(*FEED_KEY, "lost.*").select(*rejected))
    write(judged.where(F.col("outcome").isNotNull()).select(*rejected, "outcome")
          .unionByName(duplicates.withColumn("outcome", F.lit(DUPLICATE_KEY))), "quarantine")

    new = plan_members(so_far, won.select(*FEED_KEY, "won.src_ord"), so_far.issued)
    write(new.continents.select("id", "nombre"), "members/continents")
    write(new.regions.select("id", "idcontinente", "nombre"), "members/regions")
    write(new.countries.select("id", "idregion", "nombre"), "members/countries")
    write(new.years, "members/years")
    named = won.where(F.col("idpais").isNull()).drop("idpais").join(
        new.countries.select(*PATH, F.col("id").alias("idpais")), PATH)
    write(won.where(F.col("idpais").isNotNull()).unionByName(named).select("idpais", "anio", "won.*"), "facts")
    write(displaced.select("idpais", "anio", "lost.src_ord"), "replaced")


def stream_flat_load(base: Star, source_dir: str, out_dir: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Streams the feed folder ``source_dir`` into the warehouse ``base``.

    Returns the accepted records after the stream has drained:
    ``continente, region, pais, anio, aerea, maritima, src_ord``.
    """
    spark = base.facts.sparkSession
    out_dir = out_dir.rstrip("/")

    def process(batch: DataFrame, epoch: int):
        with staging_scope(spark):
            _store(base, batch, out_dir, epoch)

    _run(stream_feed(spark, source_dir, files_per_trigger).writeStream.foreachBatch(process), f"{out_dir}/_checkpoint")
    paths = country_paths(_with_members(base, out_dir)).select("idpais", *PATH)
    return streamed_facts(spark, out_dir).join(paths, "idpais").select(
        *PATH, "anio", "aerea", "maritima", "src_ord")
