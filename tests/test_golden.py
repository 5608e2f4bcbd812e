"""The seven-row fixture: load, read back, report, and its edge cases."""

import pytest
from pyspark.sql import functions as F

from arribo.operators import load, maintain, report
from arribo.operators.dimensions import flat_view, plan_members
from arribo.operators.quality import passing_records
from tests.fixtures import GOLDEN, GOLDEN_REPORT_N2, empty, feed, inserts, rows


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("golden"))
    return load.load_flat(empty(spark), feed(spark, GOLDEN), out + "/load")


def test_dimensions_and_facts(loaded):
    s = loaded.star
    assert rows(s.continente, "id", "nombre") == [(1, "America"), (2, "Europa"), (3, "Asia")]
    assert rows(s.region, "id", "idcontinente", "nombre") == [
        (1, 1, "Sur"), (2, 2, "Sur"), (3, 2, "Este"), (4, 3, "Oeste")]
    assert rows(s.pais, "id", "idregion", "nombre") == [
        (1, 1, "Argentina"), (2, 1, "Chile"), (3, 2, "Italia"), (4, 3, "Georgia"), (5, 4, "Georgia")]
    assert rows(s.anio, "anio", "esbisiesto") == [(2000, True), (2001, False), (2004, True)]
    assert rows(s.facts, "idpais", "anio", "aerea", "maritima") == sorted([
        (1, 2000, 2, 1), (2, 2000, 3, 4), (3, 2001, 10, 0), (1, 2001, 5, 5), (4, 2001, 0, 1),
        (5, 2004, 8, 0), (2, 2004, 0, 0)])


def test_outcomes_and_warning(loaded):
    out = loaded.outcomes.collect()
    assert {r["outcome"] for r in out} == {"accepted"}
    assert [r["src_ord"] for r in out if r["warned"]] == [3]
    assert rows(loaded.warnings, "src_ord", "supplied", "corrected") == [(3, 99, 10)]
    assert loaded.quarantine.count() == 0


def test_view_reads_back_the_input_with_corrected_totals(loaded):
    got = rows(flat_view(loaded.star), "pais", "total", "aerea", "maritima", "region", "continente", "anio")
    want = sorted((p, a + m, a, m, r, c, y) for _, p, _, a, m, r, c, y in GOLDEN)
    assert got == want


@pytest.mark.parametrize("n", [2, 3, 4])
def test_report_lines(loaded, n):
    lines = [r["line"] for r in report.report_lines(loaded.star, n).orderBy("line_no").collect()]
    assert lines == GOLDEN_REPORT_N2


def test_report_five_years_adds_2004(loaded):
    r = report.consolidated_report(loaded.star, 5).filter("anio = 2004").orderBy("seq")
    got = [(x["kind"], x["categoria"], x["total"], x["average"]) for x in r.collect()]
    assert got == [("continent", "America", 0, 0), ("continent", "Asia", 8, 8),
                   ("transport", "Aereo", 8, 4), ("transport", "Maritimo", 0, 0), ("total", None, 8, 4)]


def test_report_empty_cases(loaded):
    assert report.report_lines(loaded.star, 0).count() == 0
    assert report.report_lines(loaded.star, -1).count() == 0
    assert report.report_lines(loaded.star, None).count() == 5


def test_transport_summary_for_a_year_without_facts(loaded):
    r = report.transport_summary_one_year(loaded.star, 2002).collect()
    assert [tuple(x) for x in r] == [(2002, None, None, None, None)]


EDGE = [
    # (row without src_ord, expected outcome, warned)
    (("Nuevo", 5, -1, 6, "Sur", "America", 0), "negative_count", False),
    (("Nuevo", None, None, -1, "Sur", "America", 2000), "negative_count", False),
    (("Nuevo", None, 2147483647, 1, "Sur", "America", 2000), "total_overflow", False),
    (("Nuevo", 5, 1, 1, "Sur", "America", 0), "nonpositive_year", True),
    (("Nuevo", 1, 1, 0, "Sur", "America", 1902), "air_before_1903", False),
    (("Nuevo", 1, 1, 0, "Sur", "America", 1903), "accepted", False),
    (("Nuevo", 1, 0, 1, "Sur", "America", 1900), "accepted", False),
    (("Nuevo", 1, 0, 1, None, "Atlantida", 2000), "null_value", False),
    (("Argentina", 3, 2, 1, "Sur", "America", 2000), "duplicate_key", False),
    (("Nuevo", 1, 0, 1, "Sur", "america", 2000), "accepted", False),
]


@pytest.mark.parametrize("row,expected,warned", EDGE)
def test_edge_outcomes(spark, loaded, row, expected, warned):
    f = feed(spark, [(100,) + row])
    judged = load.judge_records(loaded.star, f)
    out = load.row_outcomes(judged, None).collect()
    assert [(r["outcome"], r["warned"]) for r in out] == [(expected, warned)]


def test_rejected_rows_create_no_members(spark, loaded):
    f = feed(spark, [(100, "Nuevo", 1, 0, 1, None, "Atlantida", 2000)])
    new = plan_members(loaded.star, passing_records(f))
    assert new.continents.count() == 0 and new.regions.count() == 0


def test_new_year_gets_its_leap_flag(spark, loaded):
    f = feed(spark, [(100, "Nuevo", 1, 0, 1, "Sur", "America", 1900)])
    new = plan_members(loaded.star, passing_records(f))
    assert rows(new.years, "anio", "esbisiesto") == [(1900, False)]


def test_case_variant_is_a_new_continent(spark, loaded):
    f = feed(spark, [(100, "Nuevo", 1, 0, 1, "Sur", "america", 2000)])
    new = plan_members(loaded.star, passing_records(f))
    assert rows(new.continents, "id", "nombre") == [(4, "america")]


def test_keyed_facts(spark, loaded):
    j = load.judge_keyed_facts(loaded.star, inserts(spark, [(1, 1, 1900, 5, 0), (2, 99, 2000, 1, 1)]))
    assert rows(j, "ins_ord", "outcome", "new_year") == [(1, "accepted", True), (2, "missing_parent", False)]


def test_move_fact_year(loaded, out_dir):
    star, moved = maintain.move_fact_year(
        loaded.star, (F.col("idpais") == 3) & (F.col("anio") == 2001), 2002, out_dir)
    assert rows(moved, "idpais", "anio_before", "anio_after") == [(3, 2001, 2002)]
    assert (2002, False) in rows(star.anio, "anio", "esbisiesto")
    assert (2001, False) in rows(star.anio, "anio", "esbisiesto")


def test_move_fact_year_collision_writes_nothing(loaded, out_dir):
    with pytest.raises(maintain.KeyCollision):
        maintain.move_fact_year(loaded.star, (F.col("idpais") == 1) & (F.col("anio") == 2000), 2001,
                                out_dir + "/x")
    import os
    assert not os.path.exists(out_dir + "/x")


def test_delete_continent(loaded):
    s = maintain.cascade_delete(loaded.star, "continente", F.col("nombre") == "America")
    assert (s.region.count(), s.pais.count(), s.facts.count(), s.anio.count()) == (3, 3, 3, 3)
    assert report.report_lines(s, 1).count() == 5


def test_delete_region(loaded):
    s = maintain.cascade_delete(loaded.star, "region", F.col("id") == 2)
    assert (s.pais.count(), s.facts.count()) == (4, 6)
    assert rows(s.region.filter("nombre = 'Sur'"), "id") == [(1,)]


def test_deleted_ids_are_not_reused(spark, loaded):
    s = maintain.cascade_delete(loaded.star, "pais", F.col("id") == 5)
    f = feed(spark, [(100, "Nuevo", 1, 0, 1, "Sur", "America", 2000)])
    new = plan_members(s, passing_records(f), s.issued_ids())
    assert rows(new.countries, "id") == [(6,)]


def test_delete_year(loaded):
    s = maintain.cascade_delete(loaded.star, "anio", F.col("anio") == 2000)
    assert s.facts.count() == 5
    assert {r["anio"] for r in report.consolidated_report(s, 1).collect()} == {2001}


def test_null_condition_deletes_nothing(loaded):
    s = maintain.cascade_delete(loaded.star, "pais", F.lit(None).cast("boolean"))
    assert s.pais.count() == 5 and s.facts.count() == 7


def test_strict_load_rejects_first_failure(spark, loaded, out_dir):
    f = feed(spark, [(200, "Nuevo", 1, 0, 1, "Sur", "America", 2000),
                     (201, "Argentina", 3, 2, 1, "Sur", "America", 2000),
                     (202, "Otro", 1, -1, 1, "Sur", "America", 2000)])
    with pytest.raises(load.LoadRejected) as e:
        load.load_flat(loaded.star, f, out_dir + "/strict", on_error="fail")
    assert (e.value.src_ord, e.value.outcome) == (201, "duplicate_key")
    import os
    assert not os.path.exists(out_dir + "/strict")


def test_second_load_appends_a_fact_segment(spark, loaded, out_dir):
    more = feed(spark, [(100, "Nuevo", 1, 0, 1, "Sur", "America", 2000),
                        (101, "Argentina", 3, 2, 1, "Sur", "America", 2000)])
    res = load.load_flat(loaded.star, more, out_dir + "/second")
    assert len(res.star.fact_segments) == len(loaded.star.fact_segments) + 1
    assert res.star.fact_segments[:-1] == loaded.star.fact_segments
    assert res.star.facts.count() == 8
    assert rows(res.star.pais.filter("nombre = 'Nuevo'"), "id", "idregion") == [(6, 1)]


def test_strict_load_writes_a_clean_feed_whole(spark, loaded, out_dir):
    strict = load.load_flat(empty(spark), feed(spark, GOLDEN), out_dir + "/strict", on_error="fail")
    for name, table in strict.star.tables().items():
        assert rows(table, *table.columns) == rows(loaded.star.tables()[name], *table.columns), name
    assert rows(strict.warnings, "src_ord", "supplied", "corrected") == [(3, 99, 10)]
