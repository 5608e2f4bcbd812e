"""Warehouse versions: completeness, file sizes, and readers of odd facts."""

import glob

import pytest
from pyspark.sql import functions as F

from arribo.operators.components import connected_components
from arribo.operators.dimensions import flat_view
from arribo.operators.load import append_facts
from arribo.schema import FACT_INSERTS
from arribo.sources import warehouse
from arribo.sources.warehouse import IncompleteVersion, read_star, star_from_tables, write_star


def test_a_version_without_its_manifest_is_incomplete(spark, small_dir, out_dir, monkeypatch):
    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(warehouse, "_write_facts", stop)
    with pytest.raises(KeyboardInterrupt):
        write_star(star_from_tables(spark, small_dir), out_dir + "/star")
    with pytest.raises(IncompleteVersion):
        read_star(spark, out_dir + "/star")


def test_a_dominant_year_is_split_over_files(spark, small_dir, out_dir):
    star = star_from_tables(spark, small_dir)
    hot = spark.range(400_000).select(
        "id", F.lit(2000).cast("long"), F.hash("id"), F.hash("id", F.lit(1))).toDF(
        "idpais", "anio", "aerea", "maritima")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
        write_star(star.with_tables(facts=star.facts.unionByName(hot)), out_dir + "/star")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(glob.glob(out_dir + "/star/fact_turismo/load=*/anio=2000/*.parquet")) > 3


def test_flat_view_reads_huge_measures(spark, small_dir, out_dir):
    star = star_from_tables(spark, small_dir)
    country = star.pais.agg(F.min("id")).first()[0]
    row = spark.createDataFrame([(1, country, 2222, 2_000_000_000, 2_000_000_000)], FACT_INSERTS)
    written, outcomes = append_facts(star, row, out_dir + "/load")
    assert [r.outcome for r in outcomes.collect()] == ["accepted"]
    flat = flat_view(written)
    assert flat.count() == star.facts.count() + 1
    assert [r.total for r in flat.where("anio = 2222").collect()] == [None]


def test_long_chains_are_one_component(spark):
    chain = [(k, k + 1) for k in range(150)] + [(201, 200), (201, 201), (None, 7)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {**{k: 0 for k in range(151)}, 200: 200, 201: 200}
