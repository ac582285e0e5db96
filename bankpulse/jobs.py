"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds the input tables as ``<table>.parquet``. Jobs that store
tables write below the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh sub-folder per call.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.plans import activity, changes, churn_risk, churn_segments, churn_trend, drift, gold_rows, ingest, insights, known_history, kpis, pipeline, quality, retention, same_person
from bankpulse.plans.silver import ages_banded, surnames_cleaned, to_silver
from bankpulse.session import checkpoint_root, work_dir
from bankpulse.sources import tables
from bankpulse.sources.inputs import read_csv_lines, read_customers, read_landed_files, read_updates
from bankpulse.streaming import csv_ingest, gold_refresh
from bankpulse.streaming import sources as stream_sources
from bankpulse.streaming import updates as stream_updates


def silver_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver computed lazily from the customer extract in ``data_dir``."""
    return to_silver(read_customers(spark, data_dir))


def _kpi_job(kpi):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return kpi(silver_of(spark, data_dir))

    job.__name__ = kpi.__name__
    job.__qualname__ = kpi.__name__
    job.__doc__ = kpi.__doc__
    return job


credit_score_extremes = _kpi_job(kpis.credit_score_extremes)
aged_20_to_60 = _kpi_job(kpis.aged_20_to_60)
count_by_gender = _kpi_job(kpis.count_by_gender)
count_by_surname = _kpi_job(kpis.count_by_surname)
count_by_country = _kpi_job(kpis.count_by_country)
overall_means = _kpi_job(kpis.overall_means)
high_balance_by_gender = _kpi_job(kpis.high_balance_by_gender)
high_balance_customers = _kpi_job(kpis.high_balance_customers)
loyal_active_funded = _kpi_job(kpis.loyal_active_funded)
above_mean_balance = _kpi_job(kpis.above_mean_balance)
above_mean_credit_score = _kpi_job(kpis.above_mean_credit_score)
tenure_range = _kpi_job(kpis.tenure_range)
product_count_range = _kpi_job(kpis.product_count_range)
exited_but_engaged = _kpi_job(kpis.exited_but_engaged)
zero_balance_count = _kpi_job(kpis.zero_balance_count)
zero_balance_retained = _kpi_job(kpis.zero_balance_retained)
card_prospects = _kpi_job(kpis.card_prospects)
mean_score_by_age_group = _kpi_job(kpis.mean_score_by_age_group)
exited_by_age_group = _kpi_job(kpis.exited_by_age_group)
cardholders_by_age_group = _kpi_job(kpis.cardholders_by_age_group)
active_by_age_group = _kpi_job(kpis.active_by_age_group)
mean_balance_by_age_group = _kpi_job(kpis.mean_balance_by_age_group)
mean_tenure_by_age_group = _kpi_job(kpis.mean_tenure_by_age_group)
mean_salary_by_age_group = _kpi_job(kpis.mean_salary_by_age_group)
multi_product_customers = _kpi_job(kpis.multi_product_customers)
active_by_gender = _kpi_job(kpis.active_by_gender)
long_tenure_by_country = _kpi_job(kpis.long_tenure_by_country)
active_under_40 = _kpi_job(kpis.active_under_40)
zero_balance_by_country = _kpi_job(kpis.zero_balance_by_country)
balance_extremes = _kpi_job(kpis.balance_extremes)
salary_spread_ratio = _kpi_job(kpis.salary_spread_ratio)
top_customers_without_card = _kpi_job(kpis.top_customers_without_card)
top_customers_with_card = _kpi_job(kpis.top_customers_with_card)
age_extreme_cardholders = _kpi_job(kpis.age_extreme_cardholders)


def clean_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    """RowNumber and the '?'-free Surname of every extract row."""
    return surnames_cleaned(read_customers(spark, data_dir))


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """RowNumber, Age and the decade band of every extract row."""
    return ages_banded(read_customers(spark, data_dir))


# ---------------------------------------------------------------- data quality and insights

def deduplicated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract with repeated identical lines removed."""
    return quality.deduplicated(read_customers(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines delivered more than once, with their number of copies."""
    return quality.duplicate_rows(read_customers(spark, data_dir))


def conflicting_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer numbers appearing on more than one distinct extract record."""
    return quality.conflicting_customer_ids(read_customers(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract column: rows, NULLs and distinct values."""
    return quality.column_profile(read_customers(spark, data_dir))


def top_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common cleaned surnames, ties kept."""
    return insights.top_surnames(silver_of(spark, data_dir))


def churn_rate_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per age group."""
    return insights.churn_rate_by_age_group(silver_of(spark, data_dir))


def churn_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per country."""
    return insights.churn_rate_by_country(silver_of(spark, data_dir))


def churn_rate_by_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per number of products held."""
    return insights.churn_rate_by_product_count(silver_of(spark, data_dir))


def churn_rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per year of tenure."""
    return insights.churn_rate_by_tenure(silver_of(spark, data_dir))


def approx_distinct_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct cleaned surnames."""
    return insights.approx_distinct_surnames(silver_of(spark, data_dir))


def balance_quantiles_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate balance quartiles per age group."""
    return insights.balance_quantiles_by_age_group(silver_of(spark, data_dir))


def surname_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surnames that differ only in case or surrounding blanks."""
    return insights.surname_spelling_variants(silver_of(spark, data_dir))


# ---------------------------------------------------------------- change feed

AS_OF_DEFAULT = "2025-07-01 00:00:00"


def utc_instant(text: str):
    """A timestamp literal read as UTC whatever the session time zone is."""
    return F.to_timestamp(F.lit(f"{text}+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def customer_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record of every customer: extract merged with the change feed.

    The state is stored as a keyed table: the extract's latest records form
    the base, and the feed's winning events are merged in by CustomerId
    (only changed customers are written). The merged table is read back.
    """
    extract = read_customers(spark, data_dir)
    updates = read_updates(spark, data_dir)
    path = f"{work_dir(spark, 'current_state')}/state"
    return changes.upsert_state_table(extract, updates, path)


def customer_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Every customer's record as it stood at ``as_of`` (UTC)."""
    return changes.current_state(read_customers(spark, data_dir), read_updates(spark, data_dir), utc_instant(as_of))


def silver_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged current state, cleaned like silver, stored as a keyed table."""
    extract = read_customers(spark, data_dir)
    updates = read_updates(spark, data_dir)
    path = f"{work_dir(spark, 'silver_current')}/state"
    return changes.upsert_silver_state_table(extract, updates, path)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history of every customer with validity intervals."""
    return changes.history(read_updates(spark, data_dir))


def customer_history_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's history with the time in which the bank knew it so."""
    return known_history.history_as_known(read_updates(spark, data_dir))


def activity_by_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed customers and balance quartiles of every 7, 30 and 90 days, from stored daily summaries."""
    path = f"{work_dir(spark, 'activity')}/days"
    activity.store_summaries(read_updates(spark, data_dir), path, "feed")
    return activity.activity(activity.read_summaries(spark, path))


def same_person_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer numbers with the smallest number of the same person, found by comparing personal details."""
    checkpoint_root(spark)
    return same_person.same_person(same_person.read_register(spark, data_dir))


def late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that landed after a newer event of the same customer."""
    return changes.late_updates(read_updates(spark, data_dir))


def redelivered_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events the feed delivered more than once."""
    return changes.redelivered_updates(read_updates(spark, data_dir))


def churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers turning from retained to exited."""
    return changes.churn_events(read_customers(spark, data_dir), read_updates(spark, data_dir))


def churn_events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly churn transitions per country."""
    return changes.churn_events_by_month(read_customers(spark, data_dir), read_updates(spark, data_dir))


def churn_rate_by_country_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly churn rate per country, over the customers present when the month began."""
    return churn_trend.churn_rate_by_country_over_time(read_customers(spark, data_dir), read_updates(spark, data_dir))


def customer_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still with the bank by months since first seen."""
    return retention.retention_curve(retention.customer_times(read_customers(spark, data_dir), read_updates(spark, data_dir)))


def high_churn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute combinations whose customers leave more often than those of every broader group."""
    return churn_segments.high_churn_segments(silver_of(spark, data_dir))


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each attribute's distribution between the extract and the current state."""
    extract = read_customers(spark, data_dir)
    return drift.attribute_drift(changes.latest_extract_records(extract), changes.current_state(extract, read_updates(spark, data_dir)))


def kpi_list_changes(spark: SparkSession, data_dir: str, since: str = AS_OF_DEFAULT) -> DataFrame:
    """Customers who entered or left each customer-listing KPI since an instant (UTC)."""
    now = changes.current_state(read_customers(spark, data_dir), read_updates(spark, data_dir))
    return gold_rows.list_changes(changes.silver_state(customer_as_of(spark, data_dir, since)), changes.silver_state(now))


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current customer's estimated risk of leaving the bank."""
    state = changes.current_state(read_customers(spark, data_dir), read_updates(spark, data_dir))
    return churn_risk.churn_risk_scores(changes.silver_state(state))


def customer_state_compaction(spark: SparkSession, data_dir: str, fold_at: str = AS_OF_DEFAULT, merges: int = 2) -> DataFrame:
    """Store the current state, merge the feed in parts and fold it twice; returns the current customers.

    The first fold comes after all events that landed before ``fold_at`` (UTC), the second at the end.
    """
    extract, updates = read_customers(spark, data_dir), read_updates(spark, data_dir)
    path = f"{work_dir(spark, 'state_compaction')}/state"
    early = F.col("landed_at") < utc_instant(fold_at)
    for period in (early, ~early):
        for part in range(merges):
            changes.upsert_state_table(extract, updates.filter(period & (F.pmod("update_id", F.lit(merges)) == part)), path)
        changes.fold_state(spark, path)
    return changes.visible(changes.read_state(spark, path))


# ---------------------------------------------------------------- landed CSV files

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of all landed CSV files as typed rows."""
    return ingest.csv_scan(read_csv_lines(spark, data_dir))


def csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records into bronze and return the quarantined lines with reasons."""
    root = work_dir(spark, "csv_validate")
    return ingest.csv_validate(read_csv_lines(spark, data_dir), f"{root}/bronze", f"{root}/quarantine")


def landed_file_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery records reconciled with the landed file contents."""
    return ingest.landed_file_reconcile(read_landed_files(spark, data_dir), read_csv_lines(spark, data_dir))


# ---------------------------------------------------------------- stored tables and the refresh

# Reference SQL of the stored-table jobs: each reads back exactly the extract (or its filtered projection).
TABLE_OVERWRITE_SQL = "SELECT * FROM bank_customers"
TABLE_REGISTER_SQL = "SELECT * FROM bank_customers"
TABLE_COMPACT_SQL = "SELECT * FROM bank_customers"
TABLE_SCAN_SQL = "SELECT RowNumber, CustomerId, Balance FROM bank_customers WHERE Balance > 2000"


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write retained customers to a table, overwrite it with the whole extract, read it back."""
    extract = read_customers(spark, data_dir)
    path = f"{work_dir(spark, 'table_overwrite')}/table"
    tables.overwrite(to_silver(extract).filter(F.col("Exited") == 0), path)
    tables.overwrite(extract, path)
    return tables.read(spark, path)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the extract, then read it back filtered (Balance > 2000) and projected."""
    path = f"{work_dir(spark, 'table_scan')}/table"
    tables.overwrite(read_customers(spark, data_dir), path)
    return tables.read(spark, path).filter(F.col("Balance") > 2000).select("RowNumber", "CustomerId", "Balance")


def table_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the extract, bind bronze_credit_card_data to it twice, query it by name."""
    path = f"{work_dir(spark, 'table_register')}/table"
    tables.overwrite(read_customers(spark, data_dir), path)
    tables.register(spark, pipeline.BRONZE_NAME, tables.current_folders(spark, path)[-1])
    tables.register(spark, pipeline.BRONZE_NAME, tables.current_folders(spark, path)[-1])
    return spark.table(pipeline.BRONZE_NAME)


def table_compact(spark: SparkSession, data_dir: str, small_files: int = 16) -> DataFrame:
    """Store the extract as many small files, compact it and read it back by name."""
    path = f"{work_dir(spark, 'table_compact')}/table"
    tables.overwrite(read_customers(spark, data_dir).repartition(small_files), path)
    tables.compact(spark, path)
    tables.register(spark, pipeline.BRONZE_NAME, tables.current_folders(spark, path)[-1])
    return spark.table(pipeline.BRONZE_NAME)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extract as the bronze table and read it back."""
    return pipeline.bronze_ingest(read_customers(spark, data_dir), work_dir(spark, "refresh"))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land bronze, then build and store silver; returns silver read back."""
    root = work_dir(spark, "refresh")
    pipeline.bronze_ingest(read_customers(spark, data_dir), root)
    return pipeline.silver_build(spark, root)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver, then the 34 gold tables; returns the gold manifest."""
    root = work_dir(spark, "refresh")
    pipeline.bronze_ingest(read_customers(spark, data_dir), root)
    pipeline.silver_build(spark, root)
    return pipeline.gold_build(spark, root)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and publish it to an export folder; returns what the export holds."""
    root = work_dir(spark, "refresh")
    pipeline.bronze_ingest(read_customers(spark, data_dir), root)
    pipeline.silver_build(spark, root)
    pipeline.gold_build(spark, root)
    return pipeline.gold_publish(spark, root, f"{root}/export")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh: bronze, silver, 34 gold tables and the export."""
    root = work_dir(spark, "refresh")
    return pipeline.full_refresh(read_customers(spark, data_dir), root, f"{root}/export")


def landed_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed CSV files to bronze, each customer's newest record to silver, and the 34 gold tables."""
    return pipeline.landed_files_to_gold(read_csv_lines(spark, data_dir), read_landed_files(spark, data_dir), work_dir(spark, "landed"))


def superseded_data_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the retained customers, then from all, remove what that superseded, and list what storage holds."""
    extract = read_customers(spark, data_dir)
    root = work_dir(spark, "refresh")
    for rows in (extract.filter(F.col("Exited") == 0), extract):
        pipeline.full_refresh(rows, root, f"{root}/export")
    pipeline.remove_superseded(spark, root, f"{root}/export")
    return pipeline.stored_tables(spark, root, f"{root}/export")


# ---------------------------------------------------------------- streams

def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_updates_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily change-event counts maintained by a stream over the change feed."""
    root = work_dir(spark, "updates_per_day")
    events = stream_sources.updates_stream(spark, stream_sources.whole_table(data_dir, "customer_updates"))
    _run_to_end(stream_updates.start_updates_per_day(events, f"{root}/result", f"{root}/checkpoint"))
    return stream_updates.read_updates_per_day(spark, f"{root}/result")


def _customer_state_stream(spark: SparkSession, data_dir: str) -> str:
    root = work_dir(spark, "customer_state")
    events = stream_sources.updates_stream(spark, stream_sources.whole_table(data_dir, "customer_updates"))
    query = stream_updates.start_customer_state(
        read_customers(spark, data_dir), events, f"{root}/state", f"{root}/counts", f"{root}/checkpoint"
    )
    _run_to_end(query)
    return root


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers after streaming the change feed into the stored state."""
    root = _customer_state_stream(spark, data_dir)
    return stream_updates.read_current_customers(spark, f"{root}/state").select(*changes.STATE_COLUMNS)


def stream_current_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-country counts of current and exited customers."""
    root = _customer_state_stream(spark, data_dir)
    return stream_updates.read_country_counts(spark, f"{root}/counts")


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of landed CSV files, appended to bronze by a restartable stream."""
    root = work_dir(spark, "csv_stream")
    lines = stream_sources.csv_lines_stream(spark, stream_sources.whole_table(data_dir, "customer_csv_lines"))
    query = csv_ingest.start_csv_ingest(
        lines, f"{root}/bronze", f"{root}/quarantine", f"{root}/loaded_files", f"{root}/checkpoint"
    )
    _run_to_end(query)
    return csv_ingest.read_bronze(spark, f"{root}/bronze")


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into current state and KPI deltas, then refresh the 34 gold tables.

    Returns the refreshed gold manifest (table_name, row_count) over current customers.
    """
    root = work_dir(spark, "gold_refresh")
    events = stream_sources.updates_stream(spark, stream_sources.whole_table(data_dir, "customer_updates"))
    query = gold_refresh.start_gold_refresh(
        read_customers(spark, data_dir), events, f"{root}/state", f"{root}/deltas", f"{root}/checkpoint"
    )
    _run_to_end(query)
    return gold_refresh.publish_gold(spark, f"{root}/state", f"{root}/deltas", f"{root}/gold")
