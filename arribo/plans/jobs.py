"""One job per query: ``job(spark, tables_dir)`` -> DataFrame.

``tables_dir`` holds the warehouse tables and raw inputs as
``<name>.parquet``.  Jobs that change the warehouse write a new version into
a fresh folder under the session's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back; the input folder is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arribo.functions import leap_year
from arribo.operators import (
    analytics, approx, compaction, corrections, dimensions, feed_audit, forecast, history, load, maintain, merge,
    quality, report, report_table, revisions, versions,
)
from arribo.operators.load import LoadRejected
from arribo.plans.batches import MAX_CHUNKS, chunk_size_for, resumable_load, two_batch_load
import functools

from arribo.session import configure, new_output_dir, staging_scope
from arribo.sources.feed import read_fact_inserts, read_feed
from arribo.sources.warehouse import drop_versions, read_star, star_from_tables, write_star, written_versions

def job(fn):
    """Marks a runnable job: applies the job settings before it runs."""
    @functools.wraps(fn)
    def run(spark: SparkSession, d: str, *args, **kwargs) -> DataFrame:
        configure(spark)
        return fn(spark, d, *args, **kwargs)
    return run


# Report window of the standard reports, in calendar years from the earliest
# registered year.
REPORT_YEARS = 40
# Window of the short end-to-end run: the first two calendar years.
SOURCE_REPORT_YEARS = 2


def _star(spark, d):
    return star_from_tables(spark, d)


def _feed(spark, d):
    return read_feed(spark, f"{d.rstrip('/')}/arrival_feed.parquet")


def _inserts(spark, d):
    return read_fact_inserts(spark, f"{d.rstrip('/')}/fact_inserts.parquet")


# --- storage and loads ------------------------------------------------------

@job
def star_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Writes the five tables (facts split by year) to a new folder and
    returns the fact table as read back with its declared schema."""
    written = write_star(_star(spark, d), new_output_dir(spark, "star"))
    return written.facts.select("idpais", "anio", "aerea", "maritima")


@job
def load_flat_batch(spark: SparkSession, d: str) -> DataFrame:
    """Loads the feed into the stored warehouse; per-row outcomes."""
    res = load.load_flat(_star(spark, d), _feed(spark, d), new_output_dir(spark, "load"))
    return res.outcomes


@job
def load_flat_batch_strict(spark: SparkSession, d: str) -> DataFrame:
    """All-or-nothing load: empty when every row loads, otherwise the first
    failing row and its outcome (and nothing written)."""
    try:
        load.load_flat(_star(spark, d), _feed(spark, d), new_output_dir(spark, "load-strict"),
                       on_error="fail")
        rows = []
    except LoadRejected as e:
        rows = [(e.src_ord, e.outcome)]
    return spark.createDataFrame(rows, "src_ord long, outcome string")


@job
def append_keyed_facts(spark: SparkSession, d: str) -> DataFrame:
    """Appends keyed facts; outcome and new-year flag per insert."""
    _, outcomes = load.append_facts(_star(spark, d), _inserts(spark, d),
                                    new_output_dir(spark, "append"))
    return outcomes


@job
def keyed_insert_outcome_counts(spark: SparkSession, d: str) -> DataFrame:
    """Keyed inserts per outcome, and the years the accepted ones add."""
    j = load.judge_keyed_facts(_star(spark, d), _inserts(spark, d))
    g = j.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"),
                                 F.count(F.when(F.col("new_year"), 1)).alias("new_years"))
    names = spark.createDataFrame([(o,) for o in ["accepted", "nonpositive_year", "null_value",
                                                  "negative_count", "duplicate_key",
                                                  "missing_parent"]], "outcome string")
    return names.join(g, "outcome", "left").select(
        "outcome", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("new_years", F.lit(0)).cast("long").alias("new_years"))


@job
def incremental_flat_load(spark: SparkSession, d: str) -> DataFrame:
    """Loads the feed as two batches split at the lower median src_ord."""
    return two_batch_load(_star(spark, d), _feed(spark, d), new_output_dir(spark, "incremental"))


@job
def resume_flat_load(spark: SparkSession, d: str) -> DataFrame:
    """Loads the feed in committed chunks of 100000 src_ord values, or more for a large feed."""
    feed = _feed(spark, d)
    size = max(100_000, chunk_size_for(feed, MAX_CHUNKS))
    return resumable_load(_star(spark, d), feed, new_output_dir(spark, "resume"), size)


@job
def compact_warehouse(spark: SparkSession, d: str) -> DataFrame:
    """Loads the feed in ten chunks, then rewrites the facts into few files; files per year before and after.

    The last version of the load and the compacted one stay, the others go.
    """
    out, feed = new_output_dir(spark, "compact"), _feed(spark, d)
    with written_versions() as written:
        resumable_load(_star(spark, d), feed, f"{out}/load", chunk_size_for(feed, 10))
    last = read_star(spark, written[-1][0]) if written else _star(spark, d)
    compacted, files = compaction.compact(last, f"{out}/compacted")
    drop_versions(spark, written[:-1], keep=[last, compacted])
    return files


@job
def validation_outcome_counts(spark: SparkSession, d: str) -> DataFrame:
    """Feed rows per load outcome, with how many of them carry a warning.

    Counts copies arithmetically from the judged records (the first copy of
    an accepted record is accepted, the others are duplicates) instead of
    expanding them back to rows.
    """
    judged = load.judge_records(_star(spark, d), _feed(spark, d))
    acc = F.col("outcome") == quality.ACCEPTED
    n = F.col("copies")
    w = F.when(F.col("warned"), 1).otherwise(0)
    parts = F.array(
        F.struct(F.col("outcome").alias("o"), F.when(acc, 1).otherwise(n).alias("n"),
                 (F.when(acc, 1).otherwise(n) * w).alias("w")),
        F.struct(F.lit(quality.DUPLICATE_KEY).alias("o"), F.when(acc, n - 1).otherwise(0).alias("n"),
                 (F.when(acc, n - 1).otherwise(0) * w).alias("w")))
    g = (judged.select(F.explode(parts).alias("p"))
         .groupBy(F.col("p.o").alias("outcome"))
         .agg(F.sum("p.n").alias("rows"), F.sum("p.w").alias("warned")))
    names = spark.createDataFrame([(o,) for o in quality.LOAD_OUTCOMES], "outcome string")
    return names.join(g, "outcome", "left").select(
        "outcome", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("warned", F.lit(0)).cast("long").alias("warned"))


@job
def feed_load_preview(spark: SparkSession, d: str) -> DataFrame:
    """Outcome and country id that each feed row would get; nothing is loaded."""
    return load.preview_load(_star(spark, d), _feed(spark, d))


@job
def input_channel_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Country-years that the feed and the keyed inserts both bring."""
    return load.channel_conflicts(_star(spark, d), _feed(spark, d), _inserts(spark, d))


@job
def refresh_report_after_load(spark: SparkSession, d: str) -> DataFrame:
    """Stores the continent figures, loads the feed, and brings them up to date; the changed ones."""
    out, star = new_output_dir(spark, "report-table"), _star(spark, d)
    stored = report_table.write_report(star, f"{out}/before")
    loaded = load.load_flat(star, _feed(spark, d), f"{out}/load").star
    return report_table.refresh_report(stored, star, loaded, f"{out}/after")[1]


# --- dimensions -------------------------------------------------------------

def _members(spark, d):
    star, feed = _star(spark, d), _feed(spark, d)
    valid = quality.passing_records(feed)
    return star, dimensions.plan_members(star, valid)


def _write_dim(spark, df: DataFrame, job: str) -> DataFrame:
    path = new_output_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _upsert(spark, d, pick, job: str) -> DataFrame:
    with staging_scope(spark):
        star, new = _members(spark, d)
        return _write_dim(spark, pick(star, new), job)


@job
def upsert_continents(spark: SparkSession, d: str) -> DataFrame:
    """The continent table after loading the feed (stored + new names)."""
    return _upsert(spark, d, lambda star, new: star.continente.unionByName(
        new.continents.select("id", "nombre")), "dim_continente")


@job
def upsert_regions(spark: SparkSession, d: str) -> DataFrame:
    """The region table after loading the feed."""
    return _upsert(spark, d, lambda star, new: star.region.unionByName(
        new.regions.select("id", "idcontinente", "nombre")), "dim_region")


@job
def upsert_countries(spark: SparkSession, d: str) -> DataFrame:
    """The country table after loading the feed."""
    return _upsert(spark, d, lambda star, new: star.pais.unionByName(
        new.countries.select("id", "idregion", "nombre")), "dim_pais")


@job
def upsert_years(spark: SparkSession, d: str) -> DataFrame:
    """The year table after loading the feed, new years with leap flags."""
    return _upsert(spark, d, lambda star, new: star.anio.unionByName(new.years), "dim_anio")


@job
def leap_year_flags(spark: SparkSession, d: str) -> DataFrame:
    """Leap flag of every positive year the feed and the inserts mention."""
    years = _feed(spark, d).select("anio").unionByName(_inserts(spark, d).select("anio"))
    return (years.filter(F.col("anio") > 0).distinct()
            .select("anio", leap_year("anio").alias("esbisiesto")))


@job
def resolve_fact_keys(spark: SparkSession, d: str) -> DataFrame:
    """Fact-shaped rows for checked feed records naming a stored path."""
    return dimensions.resolve_fact_keys(_star(spark, d), quality.passing_records(_feed(spark, d)))


@job
def feed_new_member_counts(spark: SparkSession, d: str) -> DataFrame:
    return feed_audit.feed_new_member_counts(_star(spark, d), _feed(spark, d))


# --- checks -----------------------------------------------------------------

@job
def check_foreign_keys(spark: SparkSession, d: str) -> DataFrame:
    return quality.check_foreign_keys(_inserts(spark, d), _star(spark, d))


@job
def check_unique_keys(spark: SparkSession, d: str) -> DataFrame:
    return quality.check_unique_keys(_inserts(spark, d), _star(spark, d).facts)


@job
def integrity_audit(spark: SparkSession, d: str) -> DataFrame:
    return quality.integrity_audit(_star(spark, d))


@job
def derived_total(spark: SparkSession, d: str) -> DataFrame:
    return quality.derived_total(_feed(spark, d))


@job
def reject_negative_counts(spark: SparkSession, d: str) -> DataFrame:
    return quality.reject_negative_counts(_feed(spark, d))


@job
def reject_total_overflow(spark: SparkSession, d: str) -> DataFrame:
    return quality.reject_total_overflow(_feed(spark, d))


@job
def reject_nonpositive_year(spark: SparkSession, d: str) -> DataFrame:
    return quality.reject_nonpositive_year(_feed(spark, d))


@job
def reject_air_before_1903(spark: SparkSession, d: str) -> DataFrame:
    return quality.reject_air_before_1903(_feed(spark, d))


@job
def reject_nulls(spark: SparkSession, d: str) -> DataFrame:
    return quality.reject_nulls(_feed(spark, d))


@job
def warn_total_mismatch(spark: SparkSession, d: str) -> DataFrame:
    return quality.warn_total_mismatch(_feed(spark, d))


# --- reads and reports ------------------------------------------------------

@job
def flat_view(spark: SparkSession, d: str) -> DataFrame:
    return dimensions.flat_view(_star(spark, d))


@job
def min_year(spark: SparkSession, d: str) -> DataFrame:
    return report.min_year(_star(spark, d))


@job
def first_years_window(spark: SparkSession, d: str) -> DataFrame:
    return report.first_years(_star(spark, d), REPORT_YEARS)


@job
def continent_year_summary(spark: SparkSession, d: str) -> DataFrame:
    return report.continent_year_summary(_star(spark, d))


@job
def transport_year_summary(spark: SparkSession, d: str) -> DataFrame:
    return report.transport_year_summary(_star(spark, d))


@job
def transport_summary_one_year(spark: SparkSession, d: str, year: int = 1917) -> DataFrame:
    return report.transport_summary_one_year(_star(spark, d), year)


@job
def year_total_summary(spark: SparkSession, d: str) -> DataFrame:
    return report.year_total_summary(_star(spark, d))


@job
def consolidated_report(spark: SparkSession, d: str) -> DataFrame:
    return report.consolidated_report(_star(spark, d), REPORT_YEARS)


@job
def report_lines(spark: SparkSession, d: str) -> DataFrame:
    return report.report_lines(_star(spark, d), REPORT_YEARS)


@job
def load_then_report(spark: SparkSession, d: str) -> DataFrame:
    """Loads the feed, writes the warehouse, then reports its first two
    calendar years: the short end-to-end run of the warehouse."""
    res = load.load_flat(_star(spark, d), _feed(spark, d), new_output_dir(spark, "load-report"))
    return report.consolidated_report(res.star, SOURCE_REPORT_YEARS)


# --- changes ----------------------------------------------------------------

def _delete(spark, d, level, cond, job):
    _, counts = maintain.delete_and_write(_star(spark, d), level, cond, new_output_dir(spark, job))
    return counts


@job
def delete_continents(spark: SparkSession, d: str) -> DataFrame:
    """Deletes the continent named 'Boralia' with everything under it."""
    return _delete(spark, d, "continente", F.col("nombre") == "Boralia", "delete-continents")


@job
def delete_regions(spark: SparkSession, d: str) -> DataFrame:
    """Deletes every region named 'Sur' with its countries and facts."""
    return _delete(spark, d, "region", F.col("nombre") == "Sur", "delete-regions")


@job
def delete_countries(spark: SparkSession, d: str) -> DataFrame:
    """Deletes countries whose name starts with 'Ka', with their facts."""
    return _delete(spark, d, "pais", F.col("nombre").startswith("Ka"), "delete-countries")


@job
def delete_years(spark: SparkSession, d: str) -> DataFrame:
    """Deletes years before 1950 with their facts."""
    return _delete(spark, d, "anio", F.col("anio") < 1950, "delete-years")


@job
def report_after_year_delete(spark: SparkSession, d: str) -> DataFrame:
    """Deletes years before 1950, writes the warehouse, then reports."""
    written, _ = maintain.delete_and_write(_star(spark, d), "anio", F.col("anio") < 1950,
                                           new_output_dir(spark, "delete-report"))
    return report.consolidated_report(written, REPORT_YEARS)


@job
def move_fact_year(spark: SparkSession, d: str) -> DataFrame:
    """Moves the 2025 facts to 2026; empty (and nothing written) when that
    would repeat a (country, year) key."""
    try:
        _, moved = maintain.move_fact_year(_star(spark, d), F.col("anio") == 2025, 2026,
                                           new_output_dir(spark, "move-year"))
        return moved
    except maintain.KeyCollision:
        return spark.createDataFrame(
            [], "idpais long, anio_before long, anio_after long, aerea int, maritima int")


@job
def revise_stored_facts(spark: SparkSession, d: str) -> DataFrame:
    """Corrects stored facts by the figures the feed sent last; the changed facts."""
    return revisions.revise_facts(_star(spark, d), _feed(spark, d), new_output_dir(spark, "revise"))[1]


@job
def retract_feed_window(spark: SparkSession, d: str) -> DataFrame:
    """Loads the feed, then takes back what was sent in the week of 2 February 2026; the facts concerned."""
    out, star, feed = new_output_dir(spark, "retract"), _star(spark, d), _feed(spark, d)
    loaded = load.load_flat(star, feed, f"{out}/load")
    faulty = (F.col("sent_at") >= F.lit("2026-02-02").cast("timestamp")) & (F.col("sent_at") < F.lit("2026-02-09").cast("timestamp"))
    return corrections.retract_records(star, loaded, feed, faulty, f"{out}/corrected")[1]


@job
def recover_incomplete_rows(spark: SparkSession, d: str) -> DataFrame:
    """Loads the feed, then repairs and loads the records rejected for missing values; those records."""
    out = new_output_dir(spark, "recover")
    loaded = load.load_flat(_star(spark, d), _feed(spark, d), f"{out}/load")
    return corrections.load_repaired(loaded, f"{out}/recovered")[1]


@job
def merge_variant_members(spark: SparkSession, d: str) -> DataFrame:
    """Loads the feed, then merges members whose names are variants; the members merged away."""
    out = new_output_dir(spark, "merge")
    loaded = load.load_flat(_star(spark, d), _feed(spark, d), f"{out}/load").star
    return merge.merge_variants(loaded, f"{out}/merged")[1]


@job
def rebuild_from_flat_view(spark: SparkSession, d: str) -> DataFrame:
    """Exports the warehouse as flat rows and loads them into a fresh one; old and new country ids."""
    return versions.rebuild(_star(spark, d), new_output_dir(spark, "rebuild"))[1]


@job
def warehouse_version_diff(spark: SparkSession, d: str) -> DataFrame:
    """Deletes years before 1950, loads the feed, and lists the rows that changed since."""
    out = new_output_dir(spark, "version-diff")
    first = write_star(_star(spark, d), f"{out}/first")
    reduced, _ = maintain.delete_and_write(first, "anio", F.col("anio") < 1950, f"{out}/reduced")
    return versions.diff_versions(first, load.load_flat(reduced, _feed(spark, d), f"{out}/loaded").star)


@job
def delete_impact_preview(spark: SparkSession, d: str) -> DataFrame:
    return maintain.delete_impact_preview(_star(spark, d))


# --- analyses ---------------------------------------------------------------

@job
def region_year_summary(spark: SparkSession, d: str) -> DataFrame:
    return analytics.region_year_summary(_star(spark, d))


@job
def continent_transport_summary(spark: SparkSession, d: str) -> DataFrame:
    return analytics.continent_transport_summary(_star(spark, d))


@job
def region_transport_summary(spark: SparkSession, d: str) -> DataFrame:
    return analytics.region_transport_summary(_star(spark, d))


@job
def top_countries_per_continent_year(spark: SparkSession, d: str) -> DataFrame:
    return analytics.top_countries_per_continent_year(_star(spark, d), 3)


@job
def continent_year_over_year_change(spark: SparkSession, d: str) -> DataFrame:
    return analytics.continent_year_over_year_change(_star(spark, d))


@job
def air_share_by_continent_year(spark: SparkSession, d: str) -> DataFrame:
    return analytics.air_share_by_continent_year(_star(spark, d))


@job
def country_cumulative_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return analytics.country_cumulative_arrivals(_star(spark, d))


@job
def country_lifetime_totals(spark: SparkSession, d: str) -> DataFrame:
    return analytics.country_lifetime_totals(_star(spark, d))


@job
def country_year_gaps(spark: SparkSession, d: str) -> DataFrame:
    return analytics.country_year_gaps(_star(spark, d))


@job
def country_slumps(spark: SparkSession, d: str) -> DataFrame:
    return history.country_slumps(_star(spark, d))


@job
def gap_filled_continent_totals(spark: SparkSession, d: str) -> DataFrame:
    return history.gap_filled_continent_totals(_star(spark, d), new_output_dir(spark, "completed-series"))


@job
def names_under_many_parents(spark: SparkSession, d: str) -> DataFrame:
    return analytics.names_under_many_parents(_star(spark, d))


@job
def years_without_facts(spark: SparkSession, d: str) -> DataFrame:
    return analytics.years_without_facts(_star(spark, d))


@job
def pre_1903_air_facts(spark: SparkSession, d: str) -> DataFrame:
    return analytics.pre_1903_air_facts(_star(spark, d))


@job
def continent_trend_forecast(spark: SparkSession, d: str) -> DataFrame:
    return forecast.continent_trend_forecast(_star(spark, d))


@job
def country_next_year_forecast(spark: SparkSession, d: str) -> DataFrame:
    return forecast.country_next_year_forecast(_star(spark, d))


@job
def feed_anomaly_scores(spark: SparkSession, d: str) -> DataFrame:
    return forecast.feed_anomaly_scores(_star(spark, d), _feed(spark, d))


@job
def approx_countries_per_continent_year(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_countries_per_continent_year(_star(spark, d))


@job
def approx_median_by_continent_year(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_median_by_continent_year(_star(spark, d))


@job
def approx_country_total_percentiles(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_country_total_percentiles(_star(spark, d))


@job
def approx_feed_heavy_hitters(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_feed_heavy_hitters(_feed(spark, d))


# --- feed audits ------------------------------------------------------------

@job
def redelivery_dedup(spark: SparkSession, d: str) -> DataFrame:
    return feed_audit.redelivery_dedup(_feed(spark, d))


@job
def busiest_feed_countries(spark: SparkSession, d: str) -> DataFrame:
    return feed_audit.busiest_feed_countries(_feed(spark, d), 10)


@job
def late_feed_rows(spark: SparkSession, d: str) -> DataFrame:
    return feed_audit.late_feed_rows(_feed(spark, d))


@job
def feed_key_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return feed_audit.feed_key_conflicts(_feed(spark, d))


@job
def feed_revision_history(spark: SparkSession, d: str) -> DataFrame:
    return revisions.revision_history(_feed(spark, d))


@job
def feed_total_vintages(spark: SparkSession, d: str) -> DataFrame:
    return revisions.total_vintages(_feed(spark, d))


@job
def name_variant_audit(spark: SparkSession, d: str) -> DataFrame:
    return feed_audit.name_variant_audit(_star(spark, d), _feed(spark, d))


@job
def name_variant_clusters(spark: SparkSession, d: str) -> DataFrame:
    return feed_audit.name_variant_clusters(_star(spark, d), _feed(spark, d))


@job
def suspicious_feed_rows(spark: SparkSession, d: str) -> DataFrame:
    return feed_audit.suspicious_feed_rows(_star(spark, d), _feed(spark, d))
