"""Loading the warehouse: flat records through the checks, and keyed facts.

A flat load judges every record in ``src_ord`` order, with the outcome a
row-at-a-time load would give, but as a handful of set operations:

1. Run the record checks, a narrow projection.  Records that fail go no further.
2. Group the passing records by country path (partial aggregation, so a hot
   country costs one row per map task) and compare these names with the stored
   ones.  New members get their ids here.
3. Bring the records of each country together with its id and the years that
   have stored facts: the one shuffle of whole records.  A country with very
   many records is dealt out by year.
4. There, collapse redelivered copies, one record per ``src_ord`` with its number
   of copies.  The lowest record of a key that is not stored is accepted, every other is
   a duplicate.  Only one copy of an accepted record is accepted.

The judged records are staged once (written and read back), then feed the new
facts, the quarantine and the per-row outcomes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arribo.functions import int_div, int_sum_or_null, leap_year
from arribo.operators.dimensions import (
    COUNTRY_LEVEL, NewMembers, add_members, issued_after, new_years, plan_members, stored_path_ids,
)
from arribo.operators.quality import (
    ACCEPTED, DUPLICATE_KEY, MISSING_PARENT, NEGATIVE_COUNT, NONPOSITIVE_YEAR, NULL_VALUE,
    passing_records, with_checks,
)
from arribo.schema import ARRIVAL_FEED, FEED_KEY, PATH
from arribo.session import stage, staging_scope, timed
from arribo.sources.warehouse import Star, write_star

FEED_VALUES = [f.name for f in ARRIVAL_FEED.fields if f.name != "src_ord"]


class LoadRejected(Exception):
    """Raised by a strict load: the first failing record and its outcome."""

    def __init__(self, src_ord: int, outcome: str):
        super().__init__(f"record {src_ord} rejected: {outcome}")
        self.src_ord = src_ord
        self.outcome = outcome


def collapse_copies(feed: DataFrame) -> DataFrame:
    """One row per ``src_ord`` with its values and ``copies``.

    Rows sharing a ``src_ord`` are redelivered copies with identical values,
    so grouping on every column is grouping on ``src_ord`` (a hash
    aggregation with partial combining, which absorbs a hot group of copies).
    """
    return feed.groupBy("src_ord", *FEED_VALUES).agg(F.count(F.lit(1)).alias("copies"))


def colliding_facts(star: Star, keys: DataFrame, *columns: str) -> DataFrame:
    """``idpais, anio`` and ``columns`` of the stored facts that ``keys`` (``idpais, anio``) can meet.

    The years and the range of country ids in ``keys`` become filters of the
    scan, so a small batch doesn't read the keys of all stored facts.  Facts
    have registered years only, which bounds the list of years.
    """
    years = keys.join(star.anio.select("anio"), "anio", "left_semi")
    found = years.agg(F.min("idpais").alias("lo"), F.max("idpais").alias("hi"), F.collect_set("anio").alias("years")).first()
    facts = star.facts.select("idpais", "anio", *columns)
    if not found.years or found.lo is None:
        return facts.where(F.lit(False))
    return facts.where(F.col("anio").isin(*sorted(found.years)) & F.col("idpais").between(found.lo, found.hi))


def sent_countries(star: Star, feed: DataFrame) -> DataFrame:
    """Every country path that passing records name, compared with the stored names once.

    ``continente, region, pais``, the first ``src_ord`` and the range of years sent for it, its
    number of ``records``, and ``idpais`` if it is stored.
    """
    return stage(passing_records(feed).groupBy(*PATH).agg(
        F.min("src_ord").alias("src_ord"), F.min("anio").alias("first_year"), F.max("anio").alias("last_year"),
        F.count(F.lit(1)).alias("records")).join(stored_path_ids(star), PATH, "left"), "sent_countries")


def stored_years(star: Star, countries: DataFrame) -> DataFrame:
    """``idpais`` and the ``years`` that have a stored fact, for ``countries`` as a load names them.

    The range of ids and years becomes a filter of the scan, so a small batch doesn't read
    the keys of all stored facts.
    """
    ends = countries.where(F.col("idpais").isNotNull()).agg(
        F.min("idpais").alias("lo"), F.max("idpais").alias("hi"), F.min("first_year").alias("first"),
        F.max("last_year").alias("last")).first()
    met = F.col("idpais").between(ends.lo, ends.hi) & F.col("anio").between(ends["first"], ends["last"])
    return (star.facts.where(met if ends.lo is not None else F.lit(False))
            .groupBy("idpais").agg(F.collect_set("anio").alias("years")))


# Countries with more records are dealt out by year, into this many slices at most.
LARGE_COUNTRY = 100_000
SLICES = 64


def judge_records(star: Star, feed: DataFrame, countries: DataFrame | None = None,
                  large: int = LARGE_COUNTRY) -> DataFrame:
    """Record-level outcomes of a flat load of ``feed`` into ``star``.

    One row per record: the feed values, ``copies``, ``rule_outcome``, ``warned``,
    ``outcome`` (of the first copy) and ``idpais`` (of an accepted record, the id that
    ``countries`` has for its path; by default that of a stored one).  Copies of a record that
    fails the record checks stay rows of their own.
    """
    if countries is None:
        countries = sent_countries(star, feed)
    checked = with_checks(feed)
    failed = checked.where(F.col("rule_outcome").isNotNull()).select(
        "*", F.lit(1).cast("long").alias("copies"), F.col("rule_outcome").alias("outcome"), F.lit(None).cast("long").alias("idpais"))

    # All records of a country meet in one shuffle: its id and stored years, copies and repeated keys.
    is_large = F.col("records") > large
    hot = countries.where(is_large).select(*PATH, F.lit(True).alias("hot"))
    passing = (checked.where(F.col("rule_outcome").isNull()).join(F.broadcast(hot), PATH, "left")
               .withColumn("slice", F.when(F.col("hot"), F.pmod("anio", F.lit(SLICES)).cast("int")).otherwise(0)).drop("hot"))
    slices = F.when(is_large, F.sequence(F.lit(0), F.lit(SLICES - 1))).otherwise(F.array(F.lit(0)))
    known = countries.join(stored_years(star, countries), "idpais", "left").select(
        *PATH, F.explode(slices).alias("slice"), "idpais", "years")
    values = ["src_ord", *FEED_VALUES, "rule_outcome", "warned"]
    stored = F.coalesce(F.array_contains("years", F.col("anio")), F.lit(False))
    records = passing.join(known.hint("shuffle_hash"), [*PATH, "slice"]).select(*values, "slice", "idpais", stored.alias("stored"))
    # One sort serves both windows: copies lie next to each other, and a key's lowest record comes first.
    same_record = Window.partitionBy(*FEED_KEY, "slice", "src_ord").orderBy("src_ord")
    all_copies = same_record.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    records = records.select("*", F.count(F.lit(1)).over(all_copies).alias("copies"),
                             F.row_number().over(same_record).alias("_copy")).where("_copy = 1").drop("_copy")
    first = F.row_number().over(Window.partitionBy(*FEED_KEY, "slice").orderBy("src_ord")) == 1
    judged = records.withColumn("outcome", F.when(first & ~F.col("stored"), F.lit(ACCEPTED)).otherwise(F.lit(DUPLICATE_KEY)))
    return failed.unionByName(judged.withColumn("idpais", F.when(F.col("outcome") == ACCEPTED, F.col("idpais"))).drop("slice", "stored"))


# Copies expanded by one task at most; larger groups are split first.
COPIES_PER_TASK = 1 << 20


def expand_copies(df: DataFrame, first: int = 1, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """One row per copy: adds ``_copy`` = first..copies to each record.

    A record with more than ``per_task`` copies is first cut into chunks
    that a shuffle spreads over tasks, so a hot group of copies is never
    expanded by a single task.
    """
    c = F.col("copies").cast("long")
    small = df.filter((c <= per_task) & (c >= first)).withColumn(
        "_copy", F.explode(F.sequence(F.lit(first).cast("long"), c)))
    big = (df.filter(c > per_task)
           .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                      int_div(c - 1, F.lit(per_task)))))
           .repartition("src_ord", "_chunk"))
    lo = F.greatest(F.lit(first).cast("long"), F.col("_chunk") * per_task + 1)
    hi = F.least(c, (F.col("_chunk") + 1) * per_task)
    big = big.filter(lo <= hi).withColumn("_copy", F.explode(F.sequence(lo, hi))).drop("_chunk")
    return small.unionByName(big)


def without_settled_values(judged: DataFrame) -> DataFrame:
    """``judged`` less the values that no later step of a load reads, which are most of what it would write.

    Only records that are set aside go on whole.  Of an accepted one, the country's id
    stands for the names, and the supplied total matters if it is wrong.
    """
    settled = (F.col("outcome") == ACCEPTED) & (F.col("copies") == 1)
    unread = {c: settled for c in PATH}
    unread |= {"sent_at": settled, "total": settled & ~F.col("warned")}
    return judged.withColumns({c: F.when(~done, F.col(c)) for c, done in unread.items()})


def row_outcomes(judged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per-feed-row outcomes ``src_ord, outcome, warned, idpais, total``, or only ``columns`` of them.

    Copies are expanded back; only the first copy of an accepted record is
    accepted, the others are duplicates.
    """
    rows = expand_copies(judged.select("src_ord", "outcome", "warned", "idpais", "aerea", "maritima", "copies")).drop("copies")
    out = F.when((F.col("outcome") == ACCEPTED) & (F.col("_copy") > 1), F.lit(DUPLICATE_KEY)) \
        .otherwise(F.col("outcome"))
    rows = rows.withColumn("outcome", out)
    acc = F.col("outcome") == ACCEPTED
    outcomes = rows.select(
        "src_ord", "outcome", F.col("warned").cast("boolean").alias("warned"),
        F.when(acc, F.col("idpais")).cast("long").alias("idpais"),
        F.when(acc, int_sum_or_null("aerea", "maritima")).alias("total"))
    return outcomes.select(*columns) if columns else outcomes


def preview_load(star: Star, feed: DataFrame) -> DataFrame:
    """What a flat load of ``feed`` would do, without writing a version: ``src_ord, outcome,
    idpais`` for each feed row, with the ids that new countries would get."""
    return row_outcomes(judge_load(star, feed, star.issued_ids())[0], ["src_ord", "outcome", "idpais"])


def judge_load(star: Star, feed: DataFrame, issued: dict) -> tuple[DataFrame, NewMembers]:
    """The judged records of a load, staged with the ids of all their countries, and the members that it adds.

    The first passing record of a country that isn't stored is always accepted, so its
    id is known before any record is judged.
    """
    sent = sent_countries(star, feed)
    unknown = sent.where(F.col("idpais").isNull())
    new = plan_members(star, passing_records(feed), issued, unknown)
    ids = new.staged.where(F.col("_g") == COUNTRY_LEVEL).select(*PATH, F.col("id").alias("idpais"))
    countries = sent.where(F.col("idpais").isNotNull()).unionByName(unknown.drop("idpais").join(ids, PATH))
    judged = stage(without_settled_values(judge_records(star, feed, countries)), "judged_records")
    return judged, replace(new, years=new_years(star, judged.where(F.col("outcome") == ACCEPTED)))


def first_failure(judged: DataFrame) -> DataFrame:
    """The lowest failing feed row as ``src_ord, outcome`` (empty when none).

    A second copy of an accepted record is a duplicate, so it fails too.
    """
    fail = judged.filter((F.col("outcome") != ACCEPTED) | (F.col("copies") > 1)).select(
        "src_ord", F.when(F.col("outcome") == ACCEPTED, F.lit(DUPLICATE_KEY))
        .otherwise(F.col("outcome")).alias("outcome"))
    return fail.orderBy("src_ord").limit(1)


@dataclass(frozen=True)
class LoadResult:
    star: Star
    outcomes: DataFrame     # src_ord, outcome, warned, idpais, total
    quarantine: DataFrame   # feed columns + outcome, one row per rejected feed row
    warnings: DataFrame     # src_ord, supplied, corrected


def load_flat(star: Star, feed: DataFrame, out_dir: str, on_error: str = "quarantine") -> LoadResult:
    """Load ``feed`` into ``star`` and write the result under ``out_dir``.

    ``on_error='quarantine'`` loads the good records and quarantines the
    rest, like one statement per record.  ``on_error='fail'`` writes nothing
    and raises :class:`LoadRejected` for the lowest failing record.

    Written: ``star/`` (the new warehouse), ``outcomes/``, ``quarantine/``,
    ``warnings/``; all in the new folder ``out_dir``.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    spark = feed.sparkSession
    with staging_scope(spark):
        return _load_flat(star, feed, out_dir, on_error)


def _load_flat(star: Star, feed: DataFrame, out_dir: str, on_error: str) -> LoadResult:
    spark = feed.sparkSession
    issued = star.issued_ids()
    with timed("judge"):
        judged, new = judge_load(star, feed, issued)
    if on_error == "fail":
        bad = first_failure(judged).collect()
        if bad:
            raise LoadRejected(int(bad[0]["src_ord"]), bad[0]["outcome"])
    accepted = judged.where(F.col("outcome") == ACCEPTED)
    new_facts = accepted.select("idpais", "anio", "aerea", "maritima")
    outcomes = row_outcomes(judged)
    quarantine = (expand_copies(judged.filter(F.col("outcome") != ACCEPTED).select(
        "src_ord", *FEED_VALUES, "outcome", "copies"))
        .unionByName(expand_copies(accepted.filter(F.col("copies") > 1).select(
            "src_ord", *FEED_VALUES, F.lit(DUPLICATE_KEY).alias("outcome"), "copies"), first=2))
        .drop("_copy", "copies"))
    warnings = judged.filter(F.col("warned")).select(
        "src_ord", F.col("total").alias("supplied"),
        int_sum_or_null("aerea", "maritima").alias("corrected"))
    issued2 = issued_after(new, issued)
    loaded = add_members(star, new, issued2)
    loaded = loaded.with_tables(facts=star.facts.unionByName(new_facts))
    out_dir = out_dir.rstrip("/")
    with timed("write star"):
        written = write_star(loaded, f"{out_dir}/star", base=star, new_facts=new_facts)
    with timed("write outcomes"):
        outcomes.write.mode("errorifexists").parquet(f"{out_dir}/outcomes")
        quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
        warnings.write.mode("errorifexists").parquet(f"{out_dir}/warnings")
    return LoadResult(written,
                      spark.read.parquet(f"{out_dir}/outcomes"),
                      spark.read.parquet(f"{out_dir}/quarantine"),
                      spark.read.parquet(f"{out_dir}/warnings"))


# --- keyed facts ------------------------------------------------------------

def judge_keyed_facts(star: Star, inserts: DataFrame) -> DataFrame:
    """Outcomes of appending keyed facts, judged in ``ins_ord`` order.

    ``ins_ord, idpais, anio, aerea, maritima, outcome, new_year``.  Only the
    table's own constraints apply (no total, overflow or 1903 rule).  Within
    a key, the lowest row that survives the row checks is the one that can be
    accepted; a missing country rejects every row of its keys.
    """
    a, p, m = F.col("anio"), F.col("idpais"), F.col("aerea")
    row_rule = (F.when(F.coalesce(a <= 0, F.lit(False)), F.lit(NONPOSITIVE_YEAR))
                .when(p.isNull() | a.isNull() | m.isNull() | F.col("maritima").isNull(),
                      F.lit(NULL_VALUE))
                .when(F.coalesce((m < 0) | (F.col("maritima") < 0), F.lit(False)),
                      F.lit(NEGATIVE_COUNT)))
    rows = inserts.withColumn("rule", row_rule)
    keys = (rows.filter(F.col("rule").isNull()).groupBy("idpais", "anio")
            .agg(F.min("ins_ord").alias("first_ord"))
            .join(colliding_facts(star, rows.filter(F.col("rule").isNull()).select("idpais", "anio"))
                  .withColumn("stored", F.lit(True)), ["idpais", "anio"], "left")
            .join(star.pais.select(F.col("id").alias("idpais"), F.lit(True).alias("has_parent")),
                  "idpais", "left"))
    j = rows.join(keys, ["idpais", "anio"], "left")
    outcome = (F.when(F.col("rule").isNotNull(), F.col("rule"))
               .when(F.coalesce("stored", F.lit(False)), F.lit(DUPLICATE_KEY))
               .when(F.col("has_parent").isNull(), F.lit(MISSING_PARENT))
               .when(F.col("ins_ord") == F.col("first_ord"), F.lit(ACCEPTED))
               .otherwise(F.lit(DUPLICATE_KEY)))
    j = stage(j.select("ins_ord", "idpais", "anio", "aerea", "maritima", outcome.alias("outcome")), "judged_inserts")
    first_in_year = (j.filter(F.col("outcome") == ACCEPTED).groupBy("anio")
                     .agg(F.min("ins_ord").alias("year_first"))
                     .join(star.anio.select("anio", F.lit(True).alias("year_stored")), "anio", "left"))
    j = j.join(first_in_year, "anio", "left")
    new_year = ((F.col("outcome") == ACCEPTED) & F.col("year_stored").isNull()
                & (F.col("ins_ord") == F.col("year_first")))
    return j.select("ins_ord", "idpais", "anio", "aerea", "maritima", "outcome",
                    F.coalesce(new_year, F.lit(False)).alias("new_year"))


def append_facts(star: Star, inserts: DataFrame, out_dir: str):
    """Append keyed facts to ``star`` and write the result under ``out_dir``.

    Accepted rows join the fact table, their unseen years join the year
    dimension with the leap flag, rejected rows go to ``quarantine/``.
    Returns ``(new star, outcomes)``.
    """
    spark = inserts.sparkSession
    with staging_scope(spark):
        return _append_facts(star, inserts, out_dir)


def _append_facts(star: Star, inserts: DataFrame, out_dir: str):
    spark = inserts.sparkSession
    judged = judge_keyed_facts(star, inserts)
    acc = judged.filter(F.col("outcome") == ACCEPTED)
    years = acc.filter("new_year").select("anio", leap_year("anio").alias("esbisiesto"))
    appended = acc.select("idpais", "anio", "aerea", "maritima")
    loaded = star.with_tables(
        facts=star.facts.unionByName(appended),
        anio=star.anio.unionByName(years)).with_issued(star.issued_ids())
    out_dir = out_dir.rstrip("/")
    written = write_star(loaded, f"{out_dir}/star", base=star, new_facts=appended)
    judged.filter(F.col("outcome") != ACCEPTED).drop("new_year") \
        .write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    judged.select("ins_ord", "outcome", "new_year").write.mode("errorifexists") \
        .parquet(f"{out_dir}/outcomes")
    return written, spark.read.parquet(f"{out_dir}/outcomes")


def channel_conflicts(star: Star, feed: DataFrame, inserts: DataFrame) -> DataFrame:
    """Country-years that both the flat feed and the keyed inserts would add to ``star``.

    Each input is judged on its own; whichever loads second would be rejected
    there.  ``agree`` tells whether both bring the same figures.
    """
    measures = ("aerea", "maritima")
    sent = judge_records(star, feed).filter((F.col("outcome") == ACCEPTED) & F.col("idpais").isNotNull()).select(
        "idpais", "anio", "src_ord", *[F.col(m).alias(f"feed_{m}") for m in measures])
    keyed = judge_keyed_facts(star, inserts).filter(F.col("outcome") == ACCEPTED).select(
        "idpais", "anio", "ins_ord", *[F.col(m).alias(f"keyed_{m}") for m in measures])
    return sent.join(keyed, ["idpais", "anio"]).withColumn(
        "agree", (F.col("feed_aerea") == F.col("keyed_aerea")) & (F.col("feed_maritima") == F.col("keyed_maritima")))


# --- reference SQL (DuckDB) over the tables as views ------------------------

_W = "(CAST(aerea AS BIGINT) + maritima)"

# Judged records of a flat load of arrival_feed into the stored tables, and
# the per-feed-row outcomes (relation ``load_rows``).
FLAT_LOAD_CTES = f"""
recs AS (
  SELECT src_ord, ANY_VALUE(pais) AS pais, ANY_VALUE(total) AS total, ANY_VALUE(aerea) AS aerea,
         ANY_VALUE(maritima) AS maritima, ANY_VALUE(region) AS region,
         ANY_VALUE(continente) AS continente, ANY_VALUE(anio) AS anio, COUNT(*) AS copies
  FROM arrival_feed GROUP BY src_ord),
chk AS (
  SELECT *,
    CASE WHEN aerea < 0 OR maritima < 0 THEN 'negative_count'
         WHEN {_W} > 2147483647 THEN 'total_overflow'
         WHEN anio <= 0 THEN 'nonpositive_year'
         WHEN anio < 1903 AND aerea <> 0 THEN 'air_before_1903'
         WHEN continente IS NULL OR region IS NULL OR pais IS NULL OR anio IS NULL
              OR aerea IS NULL OR maritima IS NULL THEN 'null_value' END AS rule,
    COALESCE(NOT (aerea < 0 OR maritima < 0), TRUE) AND COALESCE(NOT ({_W} > 2147483647), TRUE)
      AND total IS NOT NULL AND aerea IS NOT NULL AND maritima IS NOT NULL AND {_W} <> total AS warned
  FROM recs),
paths AS (
  SELECT c.nombre AS continente, r.nombre AS region, p.nombre AS pais, p.id AS idpais
  FROM dim_pais p JOIN dim_region r ON p.idregion = r.id JOIN dim_continente c ON r.idcontinente = c.id),
valid AS (SELECT * FROM chk WHERE rule IS NULL),
firsts AS (SELECT continente, region, pais, anio, MIN(src_ord) AS first_ord FROM valid GROUP BY ALL),
keyed AS (
  SELECT k.*, p.idpais AS idpais_stored,
         EXISTS (SELECT 1 FROM fact_turismo f WHERE f.idpais = p.idpais AND f.anio = k.anio) AS stored
  FROM firsts k LEFT JOIN paths p USING (continente, region, pais)),
judged AS (
  SELECT c.*, k.idpais_stored,
         CASE WHEN c.rule IS NOT NULL THEN c.rule WHEN k.stored THEN 'duplicate_key'
              WHEN c.src_ord = k.first_ord THEN 'accepted' ELSE 'duplicate_key' END AS outcome
  FROM chk c LEFT JOIN keyed k USING (continente, region, pais, anio)),
new_paths AS (
  SELECT continente, region, pais, MIN(src_ord) AS fo FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM paths p WHERE p.continente = v.continente AND p.region = v.region
                    AND p.pais = v.pais)
  GROUP BY ALL),
new_ids AS (
  SELECT *, (SELECT COALESCE(MAX(id), 0) FROM dim_pais) + ROW_NUMBER() OVER (ORDER BY fo) AS new_id
  FROM new_paths),
expanded AS (
  SELECT j.*, COALESCE(j.idpais_stored, n.new_id) AS idp, UNNEST(generate_series(1, j.copies)) AS copy_no
  FROM judged j LEFT JOIN new_ids n USING (continente, region, pais)),
load_rows AS (
  SELECT src_ord,
         CASE WHEN outcome = 'accepted' AND copy_no > 1 THEN 'duplicate_key' ELSE outcome END AS outcome,
         warned, idp, aerea, maritima, continente, region, pais, anio
  FROM expanded)
"""

LOAD_FLAT_BATCH_SQL = f"""
WITH {FLAT_LOAD_CTES}
SELECT src_ord, outcome, warned,
       CASE WHEN outcome = 'accepted' THEN idp END AS idpais,
       CASE WHEN outcome = 'accepted' THEN CAST({_W} AS INTEGER) END AS total
FROM load_rows
"""

LOAD_FLAT_BATCH_STRICT_SQL = f"""
WITH {FLAT_LOAD_CTES}
SELECT src_ord, outcome FROM load_rows WHERE outcome <> 'accepted' ORDER BY src_ord LIMIT 1
"""

VALIDATION_OUTCOME_COUNTS_SQL = f"""
WITH {FLAT_LOAD_CTES},
names AS (SELECT * FROM (VALUES ('accepted'), ('negative_count'), ('total_overflow'),
          ('nonpositive_year'), ('air_before_1903'), ('null_value'), ('duplicate_key')) t(outcome))
SELECT n.outcome, CAST(COUNT(l.src_ord) AS BIGINT) AS rows,
       CAST(COUNT(CASE WHEN l.warned THEN 1 END) AS BIGINT) AS warned
FROM names n LEFT JOIN load_rows l USING (outcome) GROUP BY n.outcome
"""

INCREMENTAL_FLAT_LOAD_SQL = f"""
WITH {FLAT_LOAD_CTES},
d AS (SELECT DISTINCT src_ord FROM arrival_feed),
b AS (SELECT src_ord AS split FROM (SELECT src_ord, ROW_NUMBER() OVER (ORDER BY src_ord) AS rn,
                                           COUNT(*) OVER () AS m FROM d) WHERE rn = (m + 1) // 2)
SELECT src_ord, CASE WHEN src_ord <= (SELECT split FROM b) THEN 1 ELSE 2 END AS batch, outcome,
       CASE WHEN outcome = 'accepted' THEN idp END AS idpais
FROM load_rows
"""

ACCEPTED_FEED_ROWS_SQL = f"""
WITH {FLAT_LOAD_CTES}
SELECT continente, region, pais, anio, aerea, maritima, src_ord FROM load_rows WHERE outcome = 'accepted'
"""

RESUME_FLAT_LOAD_SQL = f"""
WITH {FLAT_LOAD_CTES}
SELECT src_ord, outcome, CASE WHEN outcome = 'accepted' THEN idp END AS idpais FROM load_rows
"""


def load_then_report_sql(n: int = 2) -> str:
    """Reference SQL: the consolidated report over the warehouse after the
    flat load (stored facts plus accepted feed rows, which keep their names)."""
    from arribo.operators.report import consolidated_report_sql
    body = consolidated_report_sql(flat="loaded_flat", years="loaded_years", n=n)
    body = body.strip()
    assert body.startswith("WITH ")
    return f"""
WITH {FLAT_LOAD_CTES},
loaded_flat AS (
  SELECT c.nombre AS continente, f.anio, f.aerea, f.maritima FROM fact_turismo f
  JOIN dim_pais p ON f.idpais = p.id JOIN dim_region r ON p.idregion = r.id
  JOIN dim_continente c ON r.idcontinente = c.id
  UNION ALL
  SELECT continente, anio, aerea, maritima FROM load_rows WHERE outcome = 'accepted'),
loaded_years AS (
  SELECT anio FROM dim_anio UNION SELECT anio FROM load_rows WHERE outcome = 'accepted'),
{body[len("WITH "):]}
"""


LOAD_THEN_REPORT_SQL = load_then_report_sql(2)

_KEYED_CTES = """
rows AS (
  SELECT *, CASE WHEN anio <= 0 THEN 'nonpositive_year'
                 WHEN idpais IS NULL OR anio IS NULL OR aerea IS NULL OR maritima IS NULL THEN 'null_value'
                 WHEN aerea < 0 OR maritima < 0 THEN 'negative_count' END AS rule
  FROM fact_inserts),
keys AS (SELECT idpais, anio, MIN(ins_ord) AS first_ord FROM rows WHERE rule IS NULL GROUP BY ALL),
j AS (
  SELECT r.*, CASE WHEN r.rule IS NOT NULL THEN r.rule
     WHEN EXISTS (SELECT 1 FROM fact_turismo f WHERE f.idpais = r.idpais AND f.anio = r.anio) THEN 'duplicate_key'
     WHEN r.idpais NOT IN (SELECT id FROM dim_pais) THEN 'missing_parent'
     WHEN r.ins_ord = k.first_ord THEN 'accepted' ELSE 'duplicate_key' END AS outcome
  FROM rows r LEFT JOIN keys k USING (idpais, anio)),
yr AS (SELECT anio, MIN(ins_ord) AS year_first FROM j WHERE outcome = 'accepted'
       AND anio NOT IN (SELECT anio FROM dim_anio) GROUP BY anio),
judged AS (
  SELECT j.ins_ord, j.outcome, COALESCE(j.outcome = 'accepted' AND j.ins_ord = yr.year_first, FALSE) AS new_year
  FROM j LEFT JOIN yr USING (anio))
"""

APPEND_KEYED_FACTS_SQL = f"WITH {_KEYED_CTES} SELECT ins_ord, outcome, new_year FROM judged"

KEYED_INSERT_OUTCOME_COUNTS_SQL = f"""
WITH {_KEYED_CTES},
names AS (SELECT * FROM (VALUES ('accepted'), ('nonpositive_year'), ('null_value'), ('negative_count'),
          ('duplicate_key'), ('missing_parent')) t(outcome))
SELECT n.outcome, CAST(COUNT(j.ins_ord) AS BIGINT) AS rows,
       CAST(COUNT(CASE WHEN j.new_year THEN 1 END) AS BIGINT) AS new_years
FROM names n LEFT JOIN judged j USING (outcome) GROUP BY n.outcome
"""

CHANNEL_CONFLICTS_SQL = f"""
WITH {FLAT_LOAD_CTES},
keyed_rows AS (WITH {_KEYED_CTES} SELECT i.* FROM fact_inserts i JOIN judged j USING (ins_ord) WHERE j.outcome = 'accepted')
SELECT k.idpais, k.anio, l.src_ord, l.aerea AS feed_aerea, l.maritima AS feed_maritima, k.ins_ord,
       k.aerea AS keyed_aerea, k.maritima AS keyed_maritima, l.aerea = k.aerea AND l.maritima = k.maritima AS agree
FROM load_rows l JOIN keyed_rows k ON l.idp = k.idpais AND l.anio = k.anio WHERE l.outcome = 'accepted'
"""
