"""Each job against its reference SQL, run by DuckDB on the same tables."""

import math
from collections import Counter

import duckdb
import pytest

from arribo.operators import analytics, dimensions, feed_audit, forecast, history, load, maintain, quality, report, report_table, revisions, versions
from arribo.plans import jobs

TABLES = ["dim_continente", "dim_region", "dim_pais", "dim_anio", "fact_turismo",
          "arrival_feed", "fact_inserts"]

CASES = [
    (jobs.star_roundtrip, "SELECT idpais, anio, aerea, maritima FROM fact_turismo"),
    (jobs.load_flat_batch, load.LOAD_FLAT_BATCH_SQL),
    (jobs.load_flat_batch_strict, load.LOAD_FLAT_BATCH_STRICT_SQL),
    (jobs.append_keyed_facts, load.APPEND_KEYED_FACTS_SQL),
    (jobs.keyed_insert_outcome_counts, load.KEYED_INSERT_OUTCOME_COUNTS_SQL),
    (jobs.incremental_flat_load, load.INCREMENTAL_FLAT_LOAD_SQL),
    (jobs.validation_outcome_counts, load.VALIDATION_OUTCOME_COUNTS_SQL),
    (jobs.load_then_report, load.LOAD_THEN_REPORT_SQL),
    (jobs.upsert_continents, dimensions.UPSERT_CONTINENTS_SQL),
    (jobs.upsert_regions, dimensions.UPSERT_REGIONS_SQL),
    (jobs.upsert_countries, dimensions.UPSERT_COUNTRIES_SQL),
    (jobs.upsert_years, dimensions.UPSERT_YEARS_SQL),
    (jobs.feed_new_member_counts, dimensions.FEED_NEW_MEMBER_COUNTS_SQL),
    (jobs.leap_year_flags, dimensions.LEAP_YEAR_FLAGS_SQL),
    (jobs.resolve_fact_keys, dimensions.RESOLVE_FACT_KEYS_SQL),
    (jobs.flat_view, dimensions.FLAT_VIEW_SQL),
    (jobs.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (jobs.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    (jobs.integrity_audit, quality.INTEGRITY_AUDIT_SQL),
    (jobs.derived_total, quality.DERIVED_TOTAL_SQL),
    (jobs.reject_negative_counts, quality.REJECT_NEGATIVE_COUNTS_SQL),
    (jobs.reject_total_overflow, quality.REJECT_TOTAL_OVERFLOW_SQL),
    (jobs.reject_nonpositive_year, quality.REJECT_NONPOSITIVE_YEAR_SQL),
    (jobs.reject_air_before_1903, quality.REJECT_AIR_BEFORE_1903_SQL),
    (jobs.reject_nulls, quality.REJECT_NULLS_SQL),
    (jobs.warn_total_mismatch, quality.WARN_TOTAL_MISMATCH_SQL),
    (jobs.min_year, report.MIN_YEAR_SQL),
    (jobs.first_years_window, report.FIRST_40_YEARS_SQL),
    (jobs.continent_year_summary, report.CONTINENT_YEAR_SUMMARY_SQL),
    (jobs.transport_year_summary, report.TRANSPORT_YEAR_SUMMARY_SQL),
    (jobs.transport_summary_one_year, report.TRANSPORT_SUMMARY_1917_SQL),
    (jobs.year_total_summary, report.YEAR_TOTAL_SUMMARY_SQL),
    (jobs.consolidated_report, report.CONSOLIDATED_REPORT_40_YEARS_SQL),
    (jobs.report_lines, report.REPORT_LINES_40_YEARS_SQL),
    (jobs.delete_continents, maintain.DELETE_BORALIA_SQL),
    (jobs.delete_regions, maintain.DELETE_REGIONS_NAMED_SUR_SQL),
    (jobs.delete_countries, maintain.DELETE_COUNTRIES_STARTING_KA_SQL),
    (jobs.delete_years, maintain.DELETE_YEARS_BEFORE_1950_SQL),
    (jobs.report_after_year_delete, maintain.REPORT_AFTER_DELETING_YEARS_BEFORE_1950_SQL),
    (jobs.move_fact_year, maintain.MOVE_2025_FACTS_TO_2026_SQL),
    (jobs.delete_impact_preview, maintain.DELETE_IMPACT_PREVIEW_SQL),
    (jobs.revise_stored_facts, revisions.REVISED_FACTS_SQL),
    (jobs.rebuild_from_flat_view, versions.REBUILT_COUNTRIES_SQL),
    (jobs.feed_load_preview, load.RESUME_FLAT_LOAD_SQL),
    (jobs.input_channel_conflicts, load.CHANNEL_CONFLICTS_SQL),
    (jobs.refresh_report_after_load, report_table.REFRESHED_REPORT_SQL),
    (jobs.country_slumps, history.COUNTRY_SLUMPS_SQL),
    (jobs.gap_filled_continent_totals, history.GAP_FILLED_CONTINENT_TOTALS_SQL),
    (jobs.feed_total_vintages, revisions.TOTAL_VINTAGES_SQL),
    (jobs.feed_revision_history, revisions.REVISION_HISTORY_SQL),
    (jobs.region_transport_summary, analytics.REGION_TRANSPORT_SUMMARY_SQL),
    (jobs.region_year_summary, analytics.REGION_YEAR_SUMMARY_SQL),
    (jobs.continent_transport_summary, analytics.CONTINENT_TRANSPORT_SUMMARY_SQL),
    (jobs.top_countries_per_continent_year, analytics.TOP_3_COUNTRIES_PER_CONTINENT_YEAR_SQL),
    (jobs.continent_year_over_year_change, analytics.CONTINENT_YEAR_OVER_YEAR_CHANGE_SQL),
    (jobs.air_share_by_continent_year, analytics.AIR_SHARE_BY_CONTINENT_YEAR_SQL),
    (jobs.country_cumulative_arrivals, analytics.COUNTRY_CUMULATIVE_ARRIVALS_SQL),
    (jobs.country_lifetime_totals, analytics.COUNTRY_LIFETIME_TOTALS_SQL),
    (jobs.country_year_gaps, analytics.COUNTRY_YEAR_GAPS_SQL),
    (jobs.names_under_many_parents, analytics.NAMES_UNDER_MANY_PARENTS_SQL),
    (jobs.years_without_facts, analytics.YEARS_WITHOUT_FACTS_SQL),
    (jobs.pre_1903_air_facts, analytics.PRE_1903_AIR_FACTS_SQL),
    (jobs.continent_trend_forecast, forecast.CONTINENT_TREND_1990_2025_SQL),
    (jobs.redelivery_dedup, feed_audit.REDELIVERY_DEDUP_SQL),
    (jobs.busiest_feed_countries, feed_audit.BUSIEST_10_FEED_COUNTRIES_SQL),
    (jobs.late_feed_rows, feed_audit.LATE_FEED_ROWS_SQL),
    (jobs.feed_key_conflicts, feed_audit.FEED_KEY_CONFLICTS_SQL),
    (jobs.suspicious_feed_rows, feed_audit.SUSPICIOUS_FEED_ROWS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(_norm(x) for x in r) for r in cur.fetchall()]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, small_dir, job, sql):
    df = job(spark, small_dir)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    cols, want = duck_rows(small_dir, sql)
    assert list(df.columns) == cols
    assert Counter(got) == Counter(want)
