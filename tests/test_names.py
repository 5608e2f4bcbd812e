"""Name variants: canonical forms and transitive near-match clusters."""

from arribo.operators.feed_audit import _variant_edges, name_variant_audit, name_variant_clusters
from arribo.schema import ARRIVAL_FEED
from arribo.sources.warehouse import Star, empty_star
from tests.fixtures import SENT


def _star(spark):
    e = empty_star(spark)
    cont = spark.createDataFrame([(1, "Europa")], "id long, nombre string")
    reg = spark.createDataFrame([(1, 1, "Sur")], "id long, idcontinente long, nombre string")
    pais = spark.createDataFrame([(1, 1, "Italia"), (2, 1, "Malta"), (3, 1, "Grecia")],
                                 "id long, idregion long, nombre string")
    return Star(cont, reg, pais, e.anio, e.facts)


def _feed(spark, paths):
    rows = [(i + 1, p, 1, 0, 1, r, c, 2000, SENT) for i, (c, r, p) in enumerate(paths)]
    return spark.createDataFrame(rows, ARRIVAL_FEED)


def test_audit_finds_case_space_and_unicode_variants(spark):
    # made-up variants of stored names for the test
    feed = _feed(spark, [("Europa", "Sur", "italia"), ("Europa", "Sur", " Malta"),
                         ("Europa", "Sur", "Grécia"), ("Europa", "Sur", "Italia"),
                         ("europa", "Sur", "Italia"), ("Europa", "sur", "Italia")])
    got = sorted(tuple(r) for r in name_variant_audit(_star(spark), feed).collect())
    assert got == [("continente", "europa", "Europa", 1), ("pais", " Malta", "Malta", 1),
                   ("pais", "italia", "Italia", 1), ("region", "sur", "Sur", 1)]


def test_clusters_link_one_edit_transitively(spark):
    # made-up near-duplicate names for the test
    feed = _feed(spark, [("Europa", "Sur", "Italya"), ("Europa", "Sur", "Itlya"),
                         ("Europa", "Sur", "Maltas"), ("Europa", "Sur", "Grezzia"),
                         ("EUROPA", " Sur", "ITALIA")])
    got = {(r["pais"], r["cluster"], r["stored"])
           for r in name_variant_clusters(_star(spark), feed).collect()}
    italia = "EUROPA| Sur|ITALIA"
    assert got == {("ITALIA", italia, False), ("Italia", italia, True), ("Italya", italia, False),
                   ("Itlya", italia, False), ("Malta", "Europa|Sur|Malta", True),
                   ("Maltas", "Europa|Sur|Malta", False)}


def test_paths_are_linked_by_number(spark):
    """An insertion, a replacement, and a name two edits away; only numbers go from step to step."""
    names = ["italia", "itala", "malta", "molta", "mulda"]
    edges = _variant_edges(spark.createDataFrame(
        [(i, "europa", "sur", name) for i, name in enumerate(names)] + [(9, "europa", "norte", "malta")],
        "id long, k_continente string, k_region string, k_pais string"))
    assert edges.dtypes == [("a", "bigint"), ("b", "bigint")]
    assert {frozenset(r) for r in edges.collect()} == {frozenset((0, 1)), frozenset((2, 3))}
