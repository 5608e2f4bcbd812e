"""Small inputs built by the tests, with odd rows on purpose."""

from datetime import datetime

from pyspark.sql import functions as F

from arribo.schema import ARRIVAL_FEED, FACT_INSERTS
from arribo.sources.warehouse import empty_star

SENT = datetime(2026, 1, 5, 0, 0, 0)

# Made-up arrival figures for the tests.
# src_ord, pais, total, aerea, maritima, region, continente, anio
GOLDEN = [
    (1, "Argentina", 3, 2, 1, "Sur", "America", 2000),
    (2, "Chile", 7, 3, 4, "Sur", "America", 2000),
    (3, "Italia", 99, 10, 0, "Sur", "Europa", 2001),
    (4, "Argentina", None, 5, 5, "Sur", "America", 2001),
    (5, "Georgia", 1, 0, 1, "Este", "Europa", 2001),
    (6, "Georgia", 8, 8, 0, "Oeste", "Asia", 2004),
    (7, "Chile", 0, 0, 0, "Sur", "America", 2004),
]

GOLDEN_REPORT_N2 = [
    "-" * 44,
    "-------CONSOLIDATED TOURIST REPORT----------",
    "-" * 44,
    "Year---Category--------------Total---Average",
    "-" * 44,
    "2000   Continente: America   10   5",
    "----   Transporte:   Aereo   5   3",
    "----   Transporte:   Maritimo   5   3",
    "----------------------------  10   6",
    "-" * 44,
    "2001   Continente: America   10   10",
    "----   Continente: Europa   11   6",
    "----   Transporte:   Aereo   15   5",
    "----   Transporte:   Maritimo   6   2",
    "----------------------------  21   7",
    "-" * 44,
]


def feed(spark, rows):
    """Flat records as a feed DataFrame; every row gets the same send time."""
    full = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], SENT) for r in rows]
    return spark.createDataFrame(full, ARRIVAL_FEED)


def inserts(spark, rows):
    return spark.createDataFrame(rows, FACT_INSERTS)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def empty(spark):
    return empty_star(spark)
