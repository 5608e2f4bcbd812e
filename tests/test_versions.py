"""Changes between warehouse versions: revised, merged, compared and rebuilt ones."""

import glob
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from arribo.operators import dimensions, load, maintain, merge, report, report_table, revisions, versions
from arribo.schema import ARRIVAL_FEED
from arribo.sources.feed import read_feed
from arribo.sources.warehouse import read_star, star_from_tables, write_star

FACTS = ["idpais", "anio", "aerea", "maritima"]


def rows(df, *columns):
    return Counter(tuple(r) for r in (df.select(*columns) if columns else df).collect())


@pytest.fixture
def star(spark, small_dir, out_dir):
    return write_star(star_from_tables(spark, small_dir), f"{out_dir}/first")


@pytest.fixture
def feed(spark, small_dir):
    return read_feed(spark, f"{small_dir}/arrival_feed.parquet")


@pytest.fixture(scope="module")
def loaded(spark, small_dir, tmp_path_factory):
    star = write_star(star_from_tables(spark, small_dir), str(tmp_path_factory.mktemp("run") / "first"))
    return load.load_flat(star, read_feed(spark, f"{small_dir}/arrival_feed.parquet"),
                          str(tmp_path_factory.mktemp("run") / "load")).star


def written_years(before, after):
    new = {s.path for s in after.fact_segments} - {s.path for s in before.fact_segments}
    return {int(f.split("anio=")[1].split("/")[0]) for path in new for f in glob.glob(f"{path.removeprefix('file:')}/anio=*/*.parquet")}


def test_revised_facts_are_stored_and_stay(star, feed, out_dir):
    revised, changes = revisions.revise_facts(star, feed, f"{out_dir}/a")
    facts = {r[:2]: r[2:] for r in rows(star.facts, *FACTS)}
    new = {(r.idpais, r.anio): (r.new_aerea, r.new_maritima) for r in changes.collect()}
    assert new and {r[:2]: r[2:] for r in rows(revised.facts, *FACTS)} == facts | new
    assert written_years(star, revised) == {year for _, year in new}
    assert rows(revised.pais) == rows(star.pais)
    assert revisions.revise_facts(revised, feed.orderBy(F.rand(1)), f"{out_dir}/b")[1].count() == 0


def test_year_changes_write_only_their_years(star, out_dir):
    moved, _ = maintain.move_fact_year(star, F.col("anio") == 2025, 2026, f"{out_dir}/move")
    assert written_years(star, moved) == {2026}
    reduced, _ = maintain.delete_and_write(moved, "anio", F.col("anio") < 1950, f"{out_dir}/delete")
    assert written_years(moved, reduced) == set()
    want = Counter((p, 2026 if y == 2025 else y, a, m) for p, y, a, m in rows(star.facts, *FACTS) if y >= 1950)
    assert rows(reduced.facts, *FACTS) == want == rows(read_star(star.facts.sparkSession, f"{out_dir}/delete").facts, *FACTS)


def test_small_loads_read_few_stored_facts(spark, star, feed):
    country = star.pais.agg(F.min("id")).first()[0]
    path = dimensions.stored_path_ids(star).where(F.col("idpais") == country).first()
    batch = spark.createDataFrame([(1, path.pais, 2, 1, 1, path.region, path.continente, 2001, None)], ARRIVAL_FEED)
    plan = load.judge_records(star, batch)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "load=" in line and "anio=" in line or "fact_turismo" in line]
    assert any("2001" in s.split("PartitionFilters")[1] and f"GreaterThanOrEqual(idpais,{country})" in s for s in scans)


def test_loads_shuffle_whole_records_once(spark, star, feed):
    query = load.judge_records(star, feed)._jdf.queryExecution()
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(query, "formatted")
    shuffles = [step for step in plan.split("\n\n") if ") Exchange" in step.lstrip().split("\n")[0]]
    assert sum("sent_at" in step.split("Arguments")[0] for step in shuffles) == 1


def test_loads_deal_out_records_once(spark, star, feed):
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = load.judge_records(star, feed)._jdf.queryExecution()
        plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(query, "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    shuffles = [step for step in plan.split("\n\n") if ") Exchange" in step.lstrip().split("\n")[0]]
    assert sum("src_ord" in step.split("Arguments")[0] for step in shuffles) == 1


def test_large_countries_are_judged_like_others(star, feed):
    columns = ["src_ord", "outcome", "idpais", "copies"]
    assert rows(load.judge_records(star, feed, large=1), *columns) == rows(load.judge_records(star, feed), *columns)


def test_difference_equals_that_of_whole_tables(star, loaded, out_dir):
    for before, after in ((star, star), (loaded, maintain.delete_and_write(loaded, "anio", F.col("anio") < 1950, f"{out_dir}/d")[0]),
                          (star, loaded)):
        want = Counter()
        for name, old in before.tables().items():
            old, new = rows(old), rows(after.tables()[name])
            want[name, "added"], want[name, "removed"] = (new - old).total(), (old - new).total()
        got = Counter((r.tbl, r.change) for r in versions.diff_versions(before, after).collect())
        back = Counter((r.tbl, r.change) for r in versions.diff_versions(after, before).collect())
        assert got == +want and {(t, c): n for (t, c), n in back.items()} == {
            (t, "removed" if c == "added" else "added"): n for (t, c), n in got.items()}


def test_refreshed_report_equals_a_new_one(star, loaded, out_dir):
    reduced = maintain.delete_and_write(loaded, "pais", F.col("id") % 3 == 0, f"{out_dir}/less")[0]
    stored, before = report_table.write_report(star, f"{out_dir}/r0"), star
    for k, after in enumerate((loaded, reduced, reduced)):
        stored, changed = report_table.refresh_report(stored, before, after, f"{out_dir}/r{k + 1}")
        fresh = report.continent_year_summary(after)
        assert rows(stored, *fresh.columns) == rows(fresh)
        assert (changed.count() == 0) == (before is after)
        before = after


def test_a_changed_row_is_removed_and_added(spark, star):
    other = star.with_tables(anio=star.anio.select("anio", (F.col("esbisiesto") != (F.col("anio") == 2000)).alias("esbisiesto")))
    assert {(r.tbl, r.change, r.anio, r.esbisiesto) for r in versions.diff_versions(star, other).collect()} == {
        ("dim_anio", "removed", 2000, True), ("dim_anio", "added", 2000, False)}


def test_merged_members_equal_a_plain_merge(loaded, out_dir):
    merged, report = merge.merge_variants(loaded, f"{out_dir}/a")
    plain = lambda name: unicodedata.normalize("NFC", name).strip().casefold()
    kept, level_kept = {0: 0}, {}
    want = set()
    for level, table in (("continente", loaded.continente.select("id", F.lit(0), "nombre")), ("region", loaded.region), ("pais", loaded.pais)):
        groups = defaultdict(list)
        for member, parent, name in table.collect():
            groups[kept[parent], plain(name)].append(member)
        kept = {m: min(ids) for ids in groups.values() for m in ids}
        want |= {(level, m, k) for m, k in kept.items() if m != k}
    facts, moved, aside = {}, Counter(), Counter()
    for country, year, *figures in sorted(rows(loaded.facts, *FACTS)):
        taken = (kept[country], year) in facts
        if kept[country] != country:
            (aside if taken else moved)[country] += 1
        if not taken:
            facts[kept[country], year] = tuple(figures)
    got = report.collect()
    assert {r[:3] for r in map(tuple, got)} == want and want
    assert all((r.facts_moved, r.facts_aside) == ((moved[r.id], aside[r.id]) if r.level == "pais" else (None, None)) for r in got)
    assert {r[:2]: r[2:] for r in rows(merged.facts, *FACTS)} == facts
    assert dimensions.flat_view(merged).count() == len(facts)
    assert merge.merge_variants(merged, f"{out_dir}/b")[1].count() == 0


def test_merging_reads_each_stored_fact_twice_at_most(spark, star, out_dir, monkeypatch):
    """Once to find the facts of alike countries, and once to write the changed years."""
    plans, stage = [], merge.stage
    monkeypatch.setattr(merge, "stage", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stage(df, name))
    merge.merge_variants(star, f"{out_dir}/merged")
    assert sum(line.count("FileScan parquet") for line in plans[-1].splitlines() if "maritima" in line or "load=" in line) == 1


def test_rebuilt_warehouse_has_the_same_flat_rows(star, out_dir):
    rebuilt, ids = versions.rebuild(star, out_dir)
    fails = (F.col("anio") < 1903) & (F.col("aerea") != 0)
    assert rows(dimensions.flat_view(rebuilt)) == rows(dimensions.flat_view(star).where(~fails))
    new = [r.new_idpais for r in ids.orderBy("idpais").collect() if r.new_idpais]
    assert new == list(range(1, len(new) + 1)) and new
