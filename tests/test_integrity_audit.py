"""The integrity audit on a warehouse that breaks every rule it checks."""

from arribo import schema
from arribo.operators.quality import integrity_audit
from arribo.sources.warehouse import Star

# Made-up rows, damaged on purpose.
CONTINENTS = [(1, "America"), (1, "Europa"), (2, "Asia"), (3, "Asia"), (None, "Africa")]
REGIONS = [(1, 1, "Sur"), (1, 1, "Norte"), (2, 2, "Este"), (3, 2, "Este"), (4, 9, "Oeste"), (5, None, "Centro")]
COUNTRIES = [(1, 1, "Chile"), (1, 1, "Peru"), (1, 2, "Cuba"), (2, 3, "Italia"), (3, 3, "Italia"),
             (4, 8, "Malta"), (5, 8, "Togo"), (6, 1, None)]
YEARS = [(2000, True), (2000, True), (2001, True), (-1, False), (2004, None)]
FACTS = [(1, 2000, 5, 5), (1, 2000, 6, 6), (2, 2001, -1, 0), (3, 2001, 0, -2), (9, 2004, 1, 1),
         (2, 1950, 1, 1), (3, 1950, 1, 1), (2, 1951, 1, 1), (4, 2000, None, 1)]

VIOLATIONS = {
    "dim_continente": {"null_value": 1, "duplicate_key": 2, "duplicate_name": 2},
    "dim_region": {"null_value": 1, "duplicate_key": 2, "duplicate_name": 2, "missing_parent": 1},
    "dim_pais": {"null_value": 1, "duplicate_key": 3, "duplicate_name": 2, "missing_parent": 2},
    "dim_anio": {"null_value": 1, "nonpositive_year": 1, "wrong_leap_flag": 1, "duplicate_key": 2},
    "fact_turismo": {"null_value": 1, "negative_count": 2, "duplicate_key": 2, "missing_parent": 1,
                     "missing_year": 3},
}


def test_every_rule_counts_its_violations(spark):
    star = Star(
        spark.createDataFrame(CONTINENTS, schema.DIM_CONTINENTE), spark.createDataFrame(REGIONS, schema.DIM_REGION),
        spark.createDataFrame(COUNTRIES, schema.DIM_PAIS), spark.createDataFrame(YEARS, schema.DIM_ANIO),
        spark.createDataFrame(FACTS, schema.FACT_TURISMO))
    found = {}
    for row in integrity_audit(star).collect():
        found.setdefault(row["tbl"], {})[row["rule"]] = row["violations"]
    assert found == VIOLATIONS
