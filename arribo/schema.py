"""Declared schemas of the warehouse tables and of their raw inputs.

Table and column names are Spanish: ``continente`` continent,
``pais`` country, ``anio`` year, ``nombre`` name, ``esbisiesto`` leap year,
``aerea`` arrivals by air and ``maritima`` arrivals by sea.
"""

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()

DIM_CONTINENTE = T.StructType([
    T.StructField("id", LONG),
    T.StructField("nombre", STR),
])

DIM_REGION = T.StructType([
    T.StructField("id", LONG),
    T.StructField("idcontinente", LONG),
    T.StructField("nombre", STR),
])

DIM_PAIS = T.StructType([
    T.StructField("id", LONG),
    T.StructField("idregion", LONG),
    T.StructField("nombre", STR),
])

DIM_ANIO = T.StructType([
    T.StructField("anio", LONG),
    T.StructField("esbisiesto", T.BooleanType()),
])

FACT_TURISMO = T.StructType([
    T.StructField("idpais", LONG),
    T.StructField("anio", LONG),
    T.StructField("aerea", INT),
    T.StructField("maritima", INT),
])

# Flat arrival records as a source sends them: the shape of the flat view plus
# the arrival sequence number and the send time.
ARRIVAL_FEED = T.StructType([
    T.StructField("src_ord", LONG),
    T.StructField("pais", STR),
    T.StructField("total", INT),
    T.StructField("aerea", INT),
    T.StructField("maritima", INT),
    T.StructField("region", STR),
    T.StructField("continente", STR),
    T.StructField("anio", LONG),
    T.StructField("sent_at", T.TimestampType()),
])

# Keyed facts written straight to the fact table, in insert order.
FACT_INSERTS = T.StructType([
    T.StructField("ins_ord", LONG),
    T.StructField("idpais", LONG),
    T.StructField("anio", LONG),
    T.StructField("aerea", INT),
    T.StructField("maritima", INT),
])

STAR_TABLES = {
    "dim_continente": DIM_CONTINENTE,
    "dim_region": DIM_REGION,
    "dim_pais": DIM_PAIS,
    "dim_anio": DIM_ANIO,
    "fact_turismo": FACT_TURISMO,
}

INPUT_TABLES = {
    "arrival_feed": ARRIVAL_FEED,
    "fact_inserts": FACT_INSERTS,
}

ALL_TABLES = {**STAR_TABLES, **INPUT_TABLES}

# The natural key of a flat record: the country's name path plus the year.
PATH = ["continente", "region", "pais"]
FEED_KEY = PATH + ["anio"]

# Range of the 32-bit integer measures.
INT_MAX = 2147483647
INT_MIN = -2147483648

# The first year in which air arrivals are possible.
FIRST_AIR_YEAR = 1903
