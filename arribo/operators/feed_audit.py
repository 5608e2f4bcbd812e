"""Audits of the raw arrival feed before (or instead of) loading it.

Redelivered copies share a ``src_ord``; most audits first collapse them with
a partial aggregation on ``src_ord``, which keeps a hot group of copies to
one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arribo.functions import int_div, wide_sum
from arribo.functions.names import canonical_name
from arribo.operators.components import connected_components
from arribo.operators.load import collapse_copies
from arribo.operators.quality import passing_records
from arribo.schema import FEED_KEY, PATH
from arribo.session import stage
from arribo.sources.warehouse import Star, country_paths

HIGH_WATER_BUCKET = 1 << 16


def redelivery_dedup(feed: DataFrame) -> DataFrame:
    """One row per distinct ``src_ord`` with its values and ``copies``."""
    return collapse_copies(feed).select(
        "src_ord", "pais", "total", "aerea", "maritima", "region", "continente", "anio",
        "sent_at", "copies")


def _named(df: DataFrame) -> DataFrame:
    return df.filter(F.col("continente").isNotNull() & F.col("region").isNotNull()
                     & F.col("pais").isNotNull())


def busiest_feed_countries(feed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` name paths sending the most distinct records.

    ``rank, continente, region, pais, records, share, distinct_years``.
    """
    recs = feed.select("src_ord", *PATH, "anio").distinct()
    total = recs.agg(F.count(F.lit(1)).alias("all_records"))
    per = _named(recs).groupBy(*PATH).agg(F.count(F.lit(1)).alias("records"),
                                          F.countDistinct("anio").alias("distinct_years"))
    top = per.orderBy(F.col("records").desc(), *[F.col(c).asc() for c in PATH]).limit(k)
    w = Window.orderBy(F.col("records").desc(), *[F.col(c).asc() for c in PATH])
    return top.crossJoin(total).select(
        F.row_number().over(w).cast("int").alias("rank"), *PATH, "records",
        (F.col("records") / F.col("all_records")).alias("share"),
        F.col("distinct_years").cast("long"))


def high_water_marks(recs: DataFrame, bucket_width: int = HIGH_WATER_BUCKET) -> DataFrame:
    """Adds ``high_water``: the latest ``sent_at`` among lower ``src_ord``.

    A prefix maximum in arrival order without a global window: records are
    bucketed by ``src_ord`` range, each bucket takes a running maximum in its
    own window, and a running maximum over the small per-bucket table gives
    what came before each bucket.
    """
    r = recs.withColumn("_b", int_div(F.col("src_ord"), F.lit(bucket_width)))
    per = r.groupBy("_b").agg(F.max("sent_at").alias("_bmax"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select("_b", F.max("_bmax").over(before).alias("_prev"))
    inside = Window.partitionBy("_b").orderBy("src_ord").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_in", F.max("sent_at").over(inside)).join(per, "_b")
    hw = F.when(F.col("_prev").isNull(), F.col("_in")).when(F.col("_in").isNull(), F.col("_prev")) \
        .otherwise(F.greatest("_prev", "_in"))
    return r.withColumn("high_water", hw).drop("_b", "_in", "_prev")


def late_feed_rows(feed: DataFrame, tolerance_seconds: int = 3600) -> DataFrame:
    """Records sent more than ``tolerance_seconds`` before the latest record
    that arrived ahead of them: ``src_ord, sent_at, high_water, lag_seconds``."""
    recs = feed.select("src_ord", "sent_at").distinct()
    hw = high_water_marks(recs)
    lag = F.unix_micros("high_water") - F.unix_micros("sent_at")
    return (hw.filter(lag > F.lit(tolerance_seconds * 1_000_000))
            .select("src_ord", "sent_at", "high_water",
                    F.floor(lag / F.lit(1_000_000)).cast("long").alias("lag_seconds")))


def feed_key_conflicts(feed: DataFrame) -> DataFrame:
    """Natural keys sent under more than one ``src_ord``, and whether the
    sends disagree on (aerea, maritima), nulls comparing equal."""
    recs = collapse_copies(feed.filter(
        F.col("continente").isNotNull() & F.col("region").isNotNull()
        & F.col("pais").isNotNull() & F.col("anio").isNotNull()))
    pair = F.struct("aerea", "maritima")
    g = recs.groupBy(*FEED_KEY).agg(F.count(F.lit(1)).alias("sends"),
                                    F.min("src_ord").alias("first_src_ord"),
                                    F.min(pair).alias("_lo"), F.max(pair).alias("_hi"))
    return g.filter(F.col("sends") > 1).select(
        *FEED_KEY, F.col("sends").cast("long"), "first_src_ord",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"))


def feed_new_member_counts(star: Star, feed: DataFrame) -> DataFrame:
    """How many continents, regions, countries and years loading ``feed``
    would add (``level, new_members``), names compared exactly."""
    valid = passing_records(feed).select(*PATH, "anio")
    paths = country_paths(star)
    cont = valid.select("continente").distinct().join(
        star.continente.select(F.col("nombre").alias("continente")), "continente", "left_anti")
    stored_pairs = star.region.join(
        star.continente.select(F.col("id").alias("idcontinente"), F.col("nombre").alias("continente")),
        "idcontinente").select("continente", F.col("nombre").alias("region"))
    reg = valid.select("continente", "region").distinct().join(
        stored_pairs, ["continente", "region"], "left_anti")
    pais = valid.select(*PATH).distinct().join(paths.select(*PATH), PATH, "left_anti")
    years = valid.select("anio").distinct().join(star.anio.select("anio"), "anio", "left_anti")
    parts = [(n, d) for n, d in (("continente", cont), ("region", reg), ("pais", pais),
                                 ("anio", years))]
    out = None
    for name, d in parts:
        x = d.agg(F.count(F.lit(1)).alias("new_members")).select(F.lit(name).alias("level"),
                                                                  "new_members")
        out = x if out is None else out.unionByName(x)
    return out


def name_variant_audit(star: Star, feed: DataFrame) -> DataFrame:
    """Feed names that are not stored exactly but equal a stored name in
    canonical form (NFC, trimmed, case-folded), so loading them would
    create a new member.  ``level, feed_name, stored_name, rows``.

    Names are canonicalised once per distinct name, then joined.
    """
    f = feed.groupBy(*PATH).agg(F.count(F.lit(1)).alias("rows"))
    cont = star.continente.select(F.col("id").alias("idcont"), F.col("nombre").alias("stored_name"))
    reg = star.region.select(F.col("id").alias("idregion"), F.col("idcontinente").alias("idcont"),
                             F.col("nombre").alias("stored_name"))
    pai = star.pais.select("idregion", F.col("nombre").alias("stored_name"))
    cont_exact = star.continente.select(F.col("id").alias("idcont"), F.col("nombre").alias("continente"))
    reg_exact = reg.select("idregion", "idcont", F.col("stored_name").alias("region"))

    def canon(df: DataFrame, col: str, out: str) -> DataFrame:
        names = df.select(col).distinct().filter(F.col(col).isNotNull())
        return names.withColumn(out, canonical_name(col))

    # continent level
    fc = f.groupBy("continente").agg(F.sum("rows").alias("rows")) \
        .join(cont_exact.select("continente"), "continente", "left_anti")
    fc = fc.join(canon(fc, "continente", "_k"), "continente")
    sc = canon(cont, "stored_name", "_k")
    lvl_c = fc.join(sc, "_k").select(F.lit("continente").alias("level"),
                                     F.col("continente").alias("feed_name"), "stored_name", "rows")
    # region level: continent stored exactly, region not stored under it
    fr = f.join(cont_exact, "continente").groupBy("idcont", "region").agg(F.sum("rows").alias("rows")) \
        .join(reg_exact.select("idcont", "region"), ["idcont", "region"], "left_anti")
    fr = fr.join(canon(fr, "region", "_k"), "region")
    sr = reg.join(canon(reg, "stored_name", "_k"), "stored_name")
    lvl_r = fr.join(sr, ["idcont", "_k"]).select(F.lit("region").alias("level"),
                                                 F.col("region").alias("feed_name"), "stored_name", "rows")
    # country level: continent and region stored exactly, country not
    fp = (f.join(cont_exact, "continente").join(reg_exact, ["idcont", "region"])
          .groupBy("idregion", "pais").agg(F.sum("rows").alias("rows"))
          .join(pai.select("idregion", F.col("stored_name").alias("pais")), ["idregion", "pais"],
                "left_anti"))
    fp = fp.join(canon(fp, "pais", "_k"), "pais")
    sp = pai.join(canon(pai, "stored_name", "_k"), "stored_name")
    lvl_p = fp.join(sp, ["idregion", "_k"]).select(F.lit("pais").alias("level"),
                                                   F.col("pais").alias("feed_name"), "stored_name", "rows")
    return (lvl_c.unionByName(lvl_r).unionByName(lvl_p)
            .groupBy("level", "feed_name", "stored_name").agg(F.sum("rows").cast("long").alias("rows")))


def suspicious_feed_rows(star: Star, feed: DataFrame, factor: float = 10.0,
                         min_facts: int = 3) -> DataFrame:
    """Feed records of stored countries whose arrivals are more than
    ``factor`` times above or below the median of the country's facts.

    ``src_ord, idpais, anio, arrivals, median, ratio``.  A country's facts
    hold at most one row per year, so the exact median is per-group work
    bounded by the year span.
    """
    hist = (star.facts.groupBy("idpais")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile(wide_sum("aerea", "maritima"), F.lit(0.5)).alias("median"))
            .filter(F.col("n") >= min_facts))
    recs = passing_records(feed).join(country_paths(star).select(*PATH, "idpais"), PATH) \
        .join(hist, "idpais")
    arr = wide_sum("aerea", "maritima")
    med = F.col("median")
    flag = F.when(med == 0, arr > 0).otherwise((arr > med * factor) | (arr < med / factor))
    return recs.filter(flag).select(
        "src_ord", "idpais", "anio", arr.alias("arrivals"), med.alias("median"),
        F.when(med != 0, arr / med).alias("ratio"))


def _variant_edges(names: DataFrame) -> DataFrame:
    """Links ``a, b`` between ``names`` (``id, k_continente, k_region, k_pais``, all different) whose
    country names are one edit apart, within one continent and region.

    No pairs are enumerated.  Each name emits itself and, for each position,
    the name with that code point removed.  Equal remainders of one position
    are one replacement apart; a name equal to another's remainder is one
    insertion apart.  Every such group links to its smallest id, which keeps
    the same connected components with at most two links per key.  Keys are
    96-bit fingerprints, so neither names nor their remainders are shuffled.
    """
    rest = F.expr("concat(substring(k_pais, 1, pos - 1), substring(k_pais, pos + 1))")
    parts = ["k_continente", "k_region", "rest"]
    # A few small files make many keys.
    spread = names.repartition(4 * names.sparkSession.sparkContext.defaultParallelism, "id")
    keys = (spread.withColumn("pos", F.explode(F.expr("sequence(0, length(k_pais))"))).withColumn("rest", rest)
            .select("id", "pos", F.xxhash64(*parts).alias("h1"), F.hash(*parts).alias("h2")))
    same_rest = Window.partitionBy("h1", "h2")
    whole = F.min(F.when(F.col("pos") == 0, F.col("id"))).over(same_rest)
    found = keys.select("id", F.array(whole, F.min("id").over(Window.partitionBy("h1", "h2", "pos"))).alias("to"))
    return found.select(F.col("id").alias("a"), F.explode("to").alias("b")).where("a != b").distinct()


def name_variant_clusters(star: Star, feed: DataFrame) -> DataFrame:
    """Groups stored and sent country paths that are probably one country
    written differently: canonical continent and region equal, canonical
    country names equal or one edit apart, taken transitively.

    ``continente, region, pais, cluster, stored`` for nodes in clusters of
    two or more; ``cluster`` is the component's smallest path joined by '|'.
    Paths of one canonical form are compared as one, by number.
    """
    stored = country_paths(star).select(*PATH).distinct().withColumn("stored", F.lit(True))
    sent = _named(feed).select(*PATH).distinct().withColumn("stored", F.lit(False))
    nodes = stage(stored.unionByName(sent).groupBy(*PATH).agg(F.max("stored").alias("stored")),
                  "variant_paths")
    names = (nodes.select(F.explode(F.array(*PATH)).alias("name")).distinct()
             .withColumn("k", canonical_name("name")))
    names = stage(names, "canonical_names")
    for c in PATH:
        nodes = nodes.join(names.select(F.col("name").alias(c), F.col("k").alias(f"k_{c}")), c)
    keys = [f"k_{c}" for c in PATH]
    nodes = stage(nodes, "variant_nodes")
    canonical = stage(nodes.select(*keys).distinct().withColumn("id", F.monotonically_increasing_id()), "canonical_paths")
    linked = connected_components(_variant_edges(canonical)).withColumnRenamed("node", "id")
    paths = stage(nodes.join(canonical.join(linked, "id", "left"), keys)
                  .select(*PATH, "stored", F.coalesce("component", "id").alias("label")), "labelled_paths")
    clusters = (paths.groupBy("label").agg(F.min(F.struct(*PATH)).alias("first"), F.count("*").alias("paths"))
                .where("paths > 1"))
    return paths.join(clusters, "label").select(
        *PATH, F.concat_ws("|", *[f"first.{c}" for c in PATH]).alias("cluster"), "stored")


# --- reference SQL (DuckDB) over the tables as views ------------------------

REDELIVERY_DEDUP_SQL = """
SELECT src_ord, ANY_VALUE(pais) AS pais, ANY_VALUE(total) AS total, ANY_VALUE(aerea) AS aerea,
       ANY_VALUE(maritima) AS maritima, ANY_VALUE(region) AS region, ANY_VALUE(continente) AS continente,
       ANY_VALUE(anio) AS anio, ANY_VALUE(sent_at) AS sent_at, CAST(COUNT(*) AS BIGINT) AS copies
FROM arrival_feed GROUP BY src_ord
"""

BUSIEST_10_FEED_COUNTRIES_SQL = """
WITH recs AS (SELECT src_ord, ANY_VALUE(continente) AS continente, ANY_VALUE(region) AS region,
                     ANY_VALUE(pais) AS pais, ANY_VALUE(anio) AS anio FROM arrival_feed GROUP BY src_ord),
per AS (SELECT continente, region, pais, COUNT(*) AS records, COUNT(DISTINCT anio) AS distinct_years
        FROM recs WHERE continente IS NOT NULL AND region IS NOT NULL AND pais IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY records DESC, continente, region, pais) AS rnk FROM per)
SELECT CAST(rnk AS INTEGER) AS rank, continente, region, pais, CAST(records AS BIGINT) AS records,
       records / (SELECT COUNT(*) FROM recs) AS share, CAST(distinct_years AS BIGINT) AS distinct_years
FROM ranked WHERE rnk <= 10
"""

LATE_FEED_ROWS_SQL = """
WITH recs AS (SELECT src_ord, ANY_VALUE(sent_at) AS sent_at FROM arrival_feed GROUP BY src_ord),
hw AS (SELECT src_ord, sent_at, MAX(sent_at) OVER (ORDER BY src_ord ROWS BETWEEN UNBOUNDED PRECEDING
                                                   AND 1 PRECEDING) AS high_water FROM recs)
SELECT src_ord, sent_at, high_water,
       CAST(floor((epoch_us(high_water) - epoch_us(sent_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM hw WHERE epoch_us(high_water) - epoch_us(sent_at) > CAST(3600000000 AS BIGINT)
"""

FEED_KEY_CONFLICTS_SQL = """
WITH recs AS (SELECT src_ord, ANY_VALUE(continente) AS continente, ANY_VALUE(region) AS region,
                     ANY_VALUE(pais) AS pais, ANY_VALUE(anio) AS anio, ANY_VALUE(aerea) AS aerea,
                     ANY_VALUE(maritima) AS maritima
              FROM arrival_feed
              WHERE continente IS NOT NULL AND region IS NOT NULL AND pais IS NOT NULL AND anio IS NOT NULL
              GROUP BY src_ord)
SELECT continente, region, pais, anio, CAST(COUNT(*) AS BIGINT) AS sends, MIN(src_ord) AS first_src_ord,
       COUNT(DISTINCT (COALESCE(CAST(aerea AS VARCHAR), '~'), COALESCE(CAST(maritima AS VARCHAR), '~'))) > 1
         AS conflicting
FROM recs GROUP BY continente, region, pais, anio HAVING COUNT(*) > 1
"""


def _suspicious_sql() -> str:
    from arribo.operators.dimensions import PASSING_FEED_SQL
    return f"""
WITH hist AS (SELECT idpais, COUNT(*) AS n,
                     quantile_cont(CAST(aerea AS BIGINT) + maritima, 0.5) AS median
              FROM fact_turismo GROUP BY idpais HAVING COUNT(*) >= 3),
v AS (SELECT x.*, p.id AS idpais, CAST(x.aerea AS BIGINT) + x.maritima AS arrivals
      FROM ({PASSING_FEED_SQL}) x
      JOIN dim_continente c ON c.nombre = x.continente
      JOIN dim_region r ON r.idcontinente = c.id AND r.nombre = x.region
      JOIN dim_pais p ON p.idregion = r.id AND p.nombre = x.pais)
SELECT v.src_ord, v.idpais, v.anio, v.arrivals, CAST(h.median AS DOUBLE) AS median,
       CASE WHEN h.median <> 0 THEN v.arrivals / h.median END AS ratio
FROM v JOIN hist h USING (idpais)
WHERE CASE WHEN h.median = 0 THEN v.arrivals > 0
           ELSE v.arrivals > 10 * h.median OR v.arrivals < h.median / 10 END
"""


SUSPICIOUS_FEED_ROWS_SQL = _suspicious_sql()
