"""Every table and report as a function of ``(spark, folder)``.

``folder`` holds the raw tables as ``<name>.parquet`` (``insp_long``, ``insp_wide``,
``landing_files``). Jobs that must write tables do so in a fresh folder below the session's
``spark.checkpoint.dir`` and return the written table read back; the others return a lazy
DataFrame for the caller to collect or write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.quality import all_pass
from starforge.plans import (
    conformed,
    crosswalk,
    history,
    incremental,
    integrity,
    landing,
    long_star,
    models,
    outbreaks,
    reports,
    star_increments,
    visits,
    wide_star,
)
from starforge.session import new_run_dir, stored
from starforge.sources.raw import read_long, read_table, read_wide
from starforge.sources.tables import TableStore
from starforge.streaming import file_ingest


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


def _long_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    store = _store(spark, name)
    long_star.refresh_long_star(read_long(spark, folder), store, upto=name)
    return store.read(name)


def _wide_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    store = _store(spark, name)
    wide_star.refresh_wide_star(read_wide(spark, folder), store, upto=name)
    return store.read(name)


# --- cleaned tables, quarantine and rule reports -------------------------------------------


def clean_long_silver(spark: SparkSession, folder: str) -> DataFrame:
    return _long_table(spark, folder, "clean_long_silver")


def clean_wide_silver(spark: SparkSession, folder: str) -> DataFrame:
    return _wide_table(spark, folder, "clean_wide_silver")


def quarantine_long_rejects(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "quarantine_long_rejects")
    df = long_star.quarantine_long_rejects(read_long(spark, folder))
    return store.replace(df, "quarantine_long_rejects", "silver")


def quarantine_wide_rejects(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "quarantine_wide_rejects")
    df = wide_star.quarantine_wide_rejects(read_wide(spark, folder))
    return store.replace(df, "quarantine_wide_rejects", "silver")


def expectation_report_long(spark: SparkSession, folder: str) -> DataFrame:
    return long_star.expectation_report_long(read_long(spark, folder))


def expectation_report_wide(spark: SparkSession, folder: str) -> DataFrame:
    return wide_star.expectation_report_wide(read_wide(spark, folder))


# --- long star schema ----------------------------------------------------------------------


def long_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return long_star.long_dim_date(long_star.long_silver_set(read_long(spark, folder)))


def long_dim_inspection_type(spark: SparkSession, folder: str) -> DataFrame:
    return long_star.long_dim_inspection_type(long_star.long_silver_set(read_long(spark, folder)))


def long_dim_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    return long_star.long_dim_restaurant(long_star.long_silver_set(read_long(spark, folder)))


def long_dim_violation(spark: SparkSession, folder: str) -> DataFrame:
    return long_star.long_dim_violation(long_star.long_silver_set(read_long(spark, folder)))


def long_fact_inspection(spark: SparkSession, folder: str) -> DataFrame:
    return _long_table(spark, folder, "long_fact_inspection")


def long_bridge_inspection_violation(spark: SparkSession, folder: str) -> DataFrame:
    return _long_table(spark, folder, "long_bridge_inspection_violation")


def refresh_long_star(spark: SparkSession, folder: str) -> DataFrame:
    counts = long_star.refresh_long_star(read_long(spark, folder), _store(spark, "long_star"))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# --- wide star schema ----------------------------------------------------------------------


def wide_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return wide_star.wide_dim_date(wide_star.wide_silver_set(read_wide(spark, folder)))


def wide_dim_inspection_type(spark: SparkSession, folder: str) -> DataFrame:
    return wide_star.wide_dim_inspection_type(wide_star.wide_silver_set(read_wide(spark, folder)))


def wide_dim_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    return wide_star.wide_dim_restaurant(wide_star.wide_silver_set(read_wide(spark, folder)))


def wide_dim_violation(spark: SparkSession, folder: str) -> DataFrame:
    return wide_star.wide_dim_violation(wide_star.wide_silver_set(read_wide(spark, folder)))


def wide_fact_inspection(spark: SparkSession, folder: str) -> DataFrame:
    return _wide_table(spark, folder, "wide_fact_inspection")


def wide_bridge_inspection_violation(spark: SparkSession, folder: str) -> DataFrame:
    return _wide_table(spark, folder, "wide_bridge_inspection_violation")


def refresh_wide_star(spark: SparkSession, folder: str) -> DataFrame:
    counts = wide_star.refresh_wide_star(read_wide(spark, folder), _store(spark, "wide_star"))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# --- reports over the cleaned long feed ----------------------------------------------------


def _ls(spark: SparkSession, folder: str) -> DataFrame:
    return long_star.long_silver_set(read_long(spark, folder))


def _ws(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned wide table, written and read back: reports then plan against a plain scan
    (column pruning, no re-derivation of the 25-slot expressions)."""
    return _wide_table(spark, folder, "clean_wide_silver")


def days_between_inspections(spark: SparkSession, folder: str) -> DataFrame:
    return visits.days_between_inspections(_ls(spark, folder))


def reinspection_after_fail(spark: SparkSession, folder: str) -> DataFrame:
    return visits.reinspection_after_fail(_ls(spark, folder))


def repeat_violations(spark: SparkSession, folder: str) -> DataFrame:
    return visits.repeat_violations(_ls(spark, folder))


def inspection_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return visits.inspection_episodes(_ls(spark, folder))


def restaurant_yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return visits.restaurant_yearly_summary(_ls(spark, folder))


def restaurant_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return visits.restaurant_history_scd2(_ls(spark, folder))


def restaurant_history_scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the cleaned rows into a stored history one load year after the other, and return what
    each year inserted or changed."""
    root = new_run_dir(spark, "restaurant_history")
    return history.merge_by_year(_ls(spark, folder), root).changes()


def nearby_failures(spark: SparkSession, folder: str) -> DataFrame:
    return outbreaks.nearby_failures(_ls(spark, folder))


def visits_with_restaurant_version(spark: SparkSession, folder: str) -> DataFrame:
    ls = _ls(spark, folder)
    return visits.visits_with_restaurant_version(ls, visits.restaurant_history_scd2(ls))


def time_to_failure_curves(spark: SparkSession, folder: str) -> DataFrame:
    ls = _ls(spark, folder)
    return visits.time_to_failure_curves(ls, visits.restaurant_history_scd2(ls))


def inspection_result_cube(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inspection_result_cube(_ls(spark, folder))


def violation_code_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.violation_code_pairs(_ls(spark, folder))


def zip_monthly_fail_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.zip_monthly_fail_rate(_ls(spark, folder))


def rolling_fail_rate_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_fail_rate_by_zip(_ls(spark, folder))


def top_violation_codes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_violation_codes_by_year(_ls(spark, folder))


def top_cited_restaurants_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_cited_restaurants_by_zip(_ls(spark, folder))


def severity_mix_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.severity_mix_by_category(_ls(spark, folder))


def restaurant_attribute_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.restaurant_attribute_variants(_ls(spark, folder))


def latest_restaurant_snapshot(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    """Merge the cleaned rows, in ``parts`` increments of ascending load time, into a stored table
    with one current row per licence."""
    current = None
    for rows in incremental.load_increments(_ls(spark, folder), parts):
        merged = reports.merge_snapshot(current, rows.filter(F.col("license").isNotNull()))
        current = stored(merged, "latest_restaurant_snapshot")
    return current.drop("_inspection_date", "_inspection_id")


def approx_distinct_licences_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_licences_by_month(_ls(spark, folder))


def sample_inspections_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sample_inspections_by_zip(_ls(spark, folder))


# --- reports over the cleaned wide feed ----------------------------------------------------


def wide_score_by_zip_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.wide_score_by_zip_month(_ws(spark, folder))


def wide_critical_flag_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return reports.wide_critical_flag_agreement(_ws(spark, folder))


def approx_score_quantiles_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_score_quantiles_by_zip(_ws(spark, folder))


def approx_frequent_violation_texts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_frequent_violation_texts(_ws(spark, folder))


def unpivot_violation_slots(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unpivot_violation_slots(_ws(spark, folder))


# --- reports over both feeds and the raw tables --------------------------------------------


def normalized_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    ws = wide_star.wide_silver_set(read_wide(spark, folder))
    return reports.normalized_name_groups(_ls(spark, folder), ws)


def conformed_inspections(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conformed_inspections(_ls(spark, folder), _ws(spark, folder))


def conformed_star(spark: SparkSession, folder: str) -> DataFrame:
    """Write one star over both feeds and return its fact table: one row per inspection.

    Merging rows by inspection removes exact repeats too, so they are not looked for before.
    """
    store = _store(spark, "conformed_star")
    ls = _ls(spark, folder)
    ws = stored(wide_star.wide_silver_set(read_wide(spark, folder)), "conformed_wide_rows")
    entities = stored(models.restaurant_entity_resolution(long_star.long_dim_restaurant(ls)), "entities")
    return conformed.refresh_conformed_star(ls, entities, ws, store)


def violation_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    codes = _ls(spark, folder).select("violation_code", "violation_description").distinct()
    return crosswalk.violation_crosswalk(wide_dim_violation(spark, folder), codes)


def full_calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return reports.full_calendar_dimension(_ls(spark, folder), _ws(spark, folder))


def late_arriving_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_arriving_rows(read_long(spark, folder), read_wide(spark, folder))


def redelivered_inspections(spark: SparkSession, folder: str) -> DataFrame:
    return reports.redelivered_inspections(read_long(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.column_null_profile(
        {"insp_long": read_long(spark, folder), "insp_wide": read_wide(spark, folder)}
    )


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    raw_long, raw_wide = read_long(spark, folder), read_wide(spark, folder)
    return reports.file_load_audit(
        raw_long,
        long_star.long_silver_scored(raw_long),
        all_pass(long_star.long_rules()),
        raw_wide,
        wide_star.wide_silver_derived(raw_wide),
        all_pass([wide_star.score_check()] + wide_star.wide_rules()),
    )


def star_key_integrity(spark: SparkSession, folder: str) -> DataFrame:
    long_store, wide_store = _store(spark, "long_star"), _store(spark, "wide_star")
    long_star.refresh_long_star(read_long(spark, folder), long_store)
    wide_star.refresh_wide_star(read_wide(spark, folder), wide_store)
    return integrity.star_key_integrity({"long": long_store, "wide": wide_store})


def duplicate_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    long_store, wide_store = _store(spark, "long_star"), _store(spark, "wide_star")
    long_star.refresh_long_star(read_long(spark, folder), long_store, upto="long_fact_inspection")
    wide_star.refresh_wide_star(read_wide(spark, folder), wide_store, upto="wide_fact_inspection")
    return integrity.duplicate_fact_keys(
        {
            "long": long_store.read("long_fact_inspection"),
            "wide": wide_store.read("wide_fact_inspection"),
        }
    )


# --- landed CSV files ----------------------------------------------------------------------


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    return landing.csv_header_check(_landing(spark, folder))


def csv_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "csv_malformed_records")
    return store.replace(landing.csv_malformed_records(_landing(spark, folder)), "csv_malformed_records", "bronze")


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each feed's column types and store them beside the feed's ingest checkpoint
    (``<run>/checkpoints/<feed>``), where an ingest with that checkpoint finds and keeps them."""
    run = new_run_dir(spark, "csv_schema_inference")
    schema = stored(landing.csv_schema_inference(_landing(spark, folder)), "csv_schema_inference")
    paths = [file_ingest.schema_path(f"{run}/checkpoints/{feed}") for feed in landing.FEEDS]
    for feed, path in zip(landing.FEEDS, paths):
        schema.filter(F.col("feed") == feed).coalesce(1).write.parquet(path)
    return spark.read.schema(schema.schema).parquet(*paths)


# --- incremental maintenance, entity resolution and models ---------------------------------


def incremental_long_silver(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    """Apply the raw long rows as ``parts`` increments of ascending load time, then apply the
    last one again (a no-op), and return the maintained table."""
    table = incremental.IncrementalLongSilver(spark, new_run_dir(spark, "incremental_long_silver"))
    increments = incremental.load_increments(read_long(spark, folder), parts)
    for i, inc in enumerate(increments):
        table.apply(inc, f"{i:04d}")
    table.apply(increments[-1], f"{len(increments) - 1:04d}")
    return table.rows()


def incremental_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Bring both stored stars up to date one load year after the other, and return how many rows
    each year added to and removed from every table."""
    raw_long, raw_wide = read_long(spark, folder), read_wide(spark, folder)
    root = new_run_dir(spark, "incremental_stars")
    return star_increments.apply_by_year(raw_long, raw_wide, root).changes()


def restaurant_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    dim = long_star.long_dim_restaurant(_ls(spark, folder))
    return models.restaurant_entity_resolution(dim)


def near_duplicate_violation_notes(spark: SparkSession, folder: str) -> DataFrame:
    return models.near_duplicate_violation_notes(_ls(spark, folder))


def fail_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on units dated before 2024, store the model, write and return the test scores."""
    run = new_run_dir(spark, "fail_risk_model")
    units = models.with_fail_rates(models.inspection_units(_ls(spark, folder)))
    store = TableStore(spark, run)
    units = store.replace(units, "fail_risk_units", "gold")
    model = models.train_fail_risk(units)
    model.write().overwrite().save(f"{run}/model")
    return store.replace(models.score_fail_risk(model, units), "fail_risk_scores", "gold")


def violation_text_clusters(spark: SparkSession, folder: str) -> DataFrame:
    ws = _ws(spark, folder)
    return models.violation_text_clusters(_ls(spark, folder), wide_star.slot_texts(ws))


def wide_score_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.wide_score_forecast(_ws(spark, folder))
