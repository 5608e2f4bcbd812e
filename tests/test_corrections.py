"""Corrections after a load and compaction, against plain versions and a load without the faulty records."""

import glob
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from arribo.operators import compaction, corrections, dimensions, load
from arribo.plans.batches import chunk_size_for, resumable_load
from arribo.schema import ARRIVAL_FEED
from arribo.sources.feed import read_feed
from arribo.sources.warehouse import IncompleteVersion, drop_versions, read_star, star_from_tables, write_segment, written_versions


def rows(df, *columns):
    return Counter(tuple(r) for r in (df.select(*columns) if columns else df).collect())


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return star_from_tables(spark, small_dir)


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    return read_feed(spark, f"{small_dir}/arrival_feed.parquet")


@pytest.fixture(scope="module")
def loaded(star, feed, tmp_path_factory):
    return load.load_flat(star, feed, str(tmp_path_factory.mktemp("run") / "load"))


@pytest.mark.parametrize("void", ["sent_at >= '2026-02-02' AND sent_at < '2026-02-09'", "src_ord % 3 != 0", "true", "false"])
def test_retracted_load_equals_one_without_the_void_records(star, feed, loaded, out_dir, void):
    corrected, changes = corrections.retract_records(star, loaded, feed, F.expr(void), f"{out_dir}/a")
    clean = load.load_flat(star, feed.where(f"NOT ({void})"), f"{out_dir}/b").star
    assert rows(dimensions.flat_view(corrected)) == rows(dimensions.flat_view(clean))
    for level in ("continente", "region", "pais"):
        assert rows(getattr(corrected, level), "nombre") == rows(getattr(clean, level), "nombre")
        assert not rows(getattr(corrected, level)) - rows(getattr(loaded.star, level))
    assert rows(corrected.anio) == rows(clean.anio)
    assert corrected.issued_ids() == loaded.star.issued_ids()
    assert (changes.count() == 0) == (void == "false")


def test_repairs_equal_a_plain_version(star, feed, loaded, out_dir):
    known = [tuple(r) for r in dimensions.stored_path_ids(loaded.star).select("continente", "region", "pais").collect()]
    by_country = defaultdict(list)
    for path in known:
        by_country[path[2]].append(path)
    want = {}
    for r in loaded.quarantine.where("outcome = 'null_value'").collect():
        continent, region, air, sea = r.continente, r.region, r.aerea, r.maritima
        fits = [p for p in by_country[r.pais] if continent in (None, p[0]) and region in (None, p[1])]
        if len(fits) == 1:
            continent, region = fits[0][:2]
        if r.total is not None and air is None and sea is not None and r.total >= sea:
            air = r.total - sea
        elif r.total is not None and sea is None and air is not None and r.total >= air:
            sea = r.total - air
        want[r.src_ord] = (continent, region, r.pais, r.anio, air, sea)
    again, got = corrections.load_repaired(loaded, out_dir)
    got = {r[0]: r[1:] for r in map(tuple, got.collect())}
    assert {k: v[:-1] for k, v in got.items()} == want
    outcomes = Counter(v[-1] for v in got.values())
    assert outcomes["accepted"] and outcomes["null_value"]
    assert all((v[-1] == "null_value") <= (None in v[:-1]) for v in got.values())
    assert again.star.facts.count() == loaded.star.facts.count() + outcomes["accepted"]
    assert again.quarantine.count() == len(got) - outcomes["accepted"]


def test_names_are_only_repaired_when_one_country_fits(spark, star):
    path = dimensions.stored_path_ids(star).first()
    records = [(1, path.pais, -5, None, 1, path.region, None, 2001, None), (2, None, 9, None, 4, None, None, 2001, None),
               (3, "nowhere", None, None, None, None, None, None, None)]
    got = {r.src_ord: r for r in corrections.repaired_records(star, spark.createDataFrame(records, ARRIVAL_FEED)).collect()}
    assert (got[1].continente, got[1].aerea) == (path.continente, None)
    assert (got[2].continente, got[2].pais, got[2].aerea) == (None, None, 5)
    assert got[3].continente is None and len(got) == 3


def test_compacted_version_has_the_same_rows_in_few_files(spark, star, feed, out_dir):
    with written_versions() as written:
        resumable_load(star, feed, f"{out_dir}/load", chunk_size_for(feed, 4))
    last = read_star(spark, written[-1][0])
    before = {name: rows(df) for name, df in last.tables().items()}
    compacted, files = compaction.compact(last, f"{out_dir}/compacted", facts_per_file=20)
    drop_versions(spark, written[:-1], keep=[last, compacted])
    for version in (read_star(spark, written[-1][0]), read_star(spark, f"{out_dir}/compacted/star")):
        assert {name: rows(df) for name, df in version.tables().items()} == before
    stored = Counter(int(f.split("anio=")[1].split("/")[0]) for f in glob.glob(f"{out_dir}/compacted/star/*/*/anio=*/*.parquet"))
    facts = Counter(year for _, year, *_ in before["fact_turismo"])
    got = files.collect()
    assert {r.anio: r.files_after for r in got} == stored
    assert {r.anio: r.facts for r in got} == facts
    assert all(n <= 1 + facts[year] // 20 for year, n in stored.items())
    assert sum(r.files_before for r in got) > sum(stored.values()) / 2
    with pytest.raises(IncompleteVersion):
        read_star(spark, written[0][0])


def test_compaction_stops_when_rows_differ(spark, star, out_dir, monkeypatch):
    monkeypatch.setattr(compaction, "write_segment", lambda facts, folder: write_segment(facts.where("anio != 2000"), folder))
    with pytest.raises(compaction.RowsDiffer):
        compaction.compact(star, out_dir)
    with pytest.raises(IncompleteVersion):
        read_star(spark, f"{out_dir}/star")
