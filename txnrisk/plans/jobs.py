"""Named jobs over a folder of tables.

Each job takes a session and the folder that holds the tables (``txn_source``,
``txn_reload``, ``txn_messages``, ``landing_files``, ``entity_master``,
``run_events``, ``dq_rules``, each as ``<name>.parquet``) and returns a
DataFrame. Jobs that write (layers, audit rows, rewrites) do so under a new
folder in the cluster's checkpoint directory and return what they read back.

"All staged rows" means the staging rules applied to the whole transaction
table, loaded as one batch of the day under review.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.context import UTC
from txnrisk.operators import diff, enrich, entities, fraud, governance, history, layout, marts, quality, reports, runs, scoring, surveillance
from txnrisk.operators.staging import clean, quality_flags as flags_of, stage, stage_by_day, valid_rows
from txnrisk.plans import daily, sync
from txnrisk.plans.ingest import ingest, ingest_decoded, ingest_sources, reload_day as reload_into
from txnrisk.plans.settings import DEFAULTS, JobSettings
from txnrisk.schema import FACT_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, SOURCE_COLUMNS
from txnrisk.session import read_table, workspace
from txnrisk.sources import files, layers, topic
from txnrisk.sources.lookup import type_lookup


# Inputs


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source transaction table in its 15 columns. A missing required column raises; a missing optional one is null."""
    table = enrich.require_columns(read_table(spark, tables_dir, "txn_source"))
    return enrich.coerce(table).select(*SOURCE_COLUMNS)


def day_range(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """The half-open UTC range ``[day 00:00, day+1 00:00)``."""
    start = dt.datetime.combine(day, dt.time(0), tzinfo=UTC)
    return start, start + dt.timedelta(days=1)


def on_day(df: DataFrame, day: dt.date, ts: str = "transaction_date") -> DataFrame:
    """Rows whose time falls on ``day`` (UTC): a half-open range that Parquet
    row-group statistics can use to skip data."""
    start, end = day_range(day)
    return df.where((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))


def day_transactions(spark: SparkSession, tables_dir: str, day: dt.date) -> DataFrame:
    """Source rows whose transaction time falls on ``day`` (UTC); null times belong to no day."""
    return on_day(transactions(spark, tables_dir), day)


def raw_rows(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The whole transaction table enriched as one load of the day under review."""
    return enrich.enrich(transactions(spark, tables_dir), s.context())


def staged_rows(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """All staged rows."""
    return stage(raw_rows(spark, tables_dir, s), s.context())


def rules(spark: SparkSession, tables_dir: str) -> list:
    """The configured data-quality rules (a small table, read on the driver)."""
    return quality.load_rules(read_table(spark, tables_dir, "dq_rules"))


def span_raw_layer(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS, max_records_per_file: int | None = None) -> str:
    """Write the raw layer of every day of the span, each day stamped as its
    own scheduled load, in one pass; returns its path. It holds the same rows
    as a day-by-day backfill of the span."""
    path = f"{workspace(spark, 'raw-span')}/raw"
    src = transactions(spark, tables_dir)
    start, _ = day_range(s.span_start)
    _, end = day_range(s.span_end)
    in_span = src.where((F.col("transaction_date") >= F.lit(start)) & (F.col("transaction_date") < F.lit(end)))
    layers.write_days(enrich.enrich_by_day(in_span), path, max_records_per_file=max_records_per_file)
    return path


def daily_profiles(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The profile of every day and entity of the span in one aggregate: the
    rows a day-by-day backfill stores."""
    start, _ = day_range(s.span_start)
    _, end = day_range(s.span_end)
    src = transactions(spark, tables_dir).where(
        (F.col("transaction_date") >= F.lit(start)) & (F.col("transaction_date") < F.lit(end))
    )
    ctx = s.context()
    staged = stage_by_day(enrich.enrich_by_day(src), ctx)
    return entities.entity_profile(staged, ctx, by_day=True)


# Ingestion and layers


def ingest_job(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Daily load of the day under review from the source table into the raw
    layer, with validation, compaction and an audit row."""
    root = daily.Layout.under(workspace(spark, "ingest"))
    result = ingest(spark, "JDBC", lambda: day_transactions(spark, tables_dir, s.day), root.raw, root.audit, s.context())
    return result.raw


def ingest_topic_job(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Batch load of the whole topic: decode, quarantine undecodable messages,
    enrich and write like the table load."""
    root = daily.Layout.under(workspace(spark, "ingest-topic"))
    return ingest_decoded(spark, "kafka", lambda: topic_decode(spark, tables_dir, s), root.raw, f"{root.raw}_quarantine", root.audit, s.context()).raw


def landed_files(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The decoded files of the day's landing folder, from the stored table of
    files; of a file delivered twice, the later one."""
    landed = read_table(spark, tables_dir, "landing_files").where(F.col("file_path").like(f"landing/{s.day.isoformat()}/%.json"))
    return files.decode_files(landed.groupBy("file_path").agg(F.max_by("content", "modified_at").alias("content")))


def ingest_by_source(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Load the day from the database table, the JSON files and the topic in
    one run, each into its own raw layer; returns the layers as one table."""
    readers = {
        "JDBC": lambda: day_transactions(spark, tables_dir, s.day),
        "json": lambda: landed_files(spark, tables_dir, s),
        "Kafka": lambda: topic_decode(spark, tables_dir, s),
    }
    loaded = ingest_sources(spark, readers, workspace(spark, "by-source"), s.context())
    return reduce(DataFrame.unionByName, [r.raw.select(F.lit(kind).alias("source_type"), *RAW_COLUMNS) for kind, r in loaded.items()])


def reload_day_job(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Load the day, then upsert the day's reload rows into it by id."""
    root = daily.Layout.under(workspace(spark, "reload"))
    ingest(spark, "JDBC", lambda: day_transactions(spark, tables_dir, s.day), root.raw, root.audit, s.context())
    reload = on_day(read_table(spark, tables_dir, "txn_reload").select(*SOURCE_COLUMNS), s.day)
    return reload_into(spark, "JDBC", lambda: reload, root.raw, root.audit, s.reload_context()).raw


def day_raw(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The raw layer of the day under review, as the daily load writes it."""
    return ingest_job(spark, tables_dir, s)


def staging_transactions(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The staging layer of the day under review, published as a view."""
    staged = stage(day_raw(spark, tables_dir, s), s.context())
    layers.publish(staged, "stg_compliance_transactions", "view")
    return staged


def entity_risk_profile(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Entity risk profile of the day under review, stored as its day."""
    ws = workspace(spark, "profile")
    ctx = s.context()
    staged = stage(day_raw(spark, tables_dir, s), ctx)
    layers.write_day(entities.entity_profile(staged, ctx), f"{ws}/profile", s.day, sub_partition=None)
    return daily.stored_profiles(spark, f"{ws}/profile", s.day, s.day)


def transaction_fact(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Fact table of the day under review, stored as its day.

    The day's profile is stored first and the fact joins the stored profile,
    so the join strategy is chosen on the profile's real size."""
    ws = workspace(spark, "fact")
    ctx = s.context()
    staged = stage(day_raw(spark, tables_dir, s), ctx).checkpoint(eager=True)
    layers.write_day(entities.entity_profile(staged, ctx), f"{ws}/profile", s.day, sub_partition=None)
    profile = daily.stored_profiles(spark, f"{ws}/profile", s.day, s.day)
    layers.write_day(marts.fact(staged, profile, ctx), f"{ws}/fact", s.day, sub_partition=None)
    return layers.read_day(spark, f"{ws}/fact", s.day).select(*FACT_COLUMNS)


def gated_daily_run(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The scheduled day end to end with quality gates between layers."""
    root = daily.Layout.under(workspace(spark, "daily"))
    return daily.run_day(
        spark, "JDBC", lambda: day_transactions(spark, tables_dir, s.day), root, rules(spark, tables_dir), s.context()
    )


def daily_backfill(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Backfill every day of the span in order, then return the daily profiles."""
    root = daily.Layout.under(workspace(spark, "backfill"))
    source = transactions(spark, tables_dir)
    return daily.backfill(
        spark,
        "JDBC",
        daily.split_by_day(source, f"{workspace(spark, 'backfill-source')}/days", s.span_start, s.span_end),
        root,
        s.span_start,
        s.span_end,
        s.context(),
        parallel_days=s.parallel_days,
    )


def backfill_by_pass(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Backfill the span in a few passes of several days each, then return the daily profiles."""
    root = daily.Layout.under(workspace(spark, "backfill-passes"))
    source = transactions(spark, tables_dir)
    return daily.backfill_by_pass(spark, "JDBC", source, root, s.span_start, s.span_end, s.days_per_pass, s.context())


def correction_run(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Load the span, then apply the whole reload to every day it touches;
    returns the entity profiles that this restated."""
    root = daily.Layout.under(workspace(spark, "correction"))
    daily.backfill_by_pass(spark, "JDBC", transactions(spark, tables_dir), root, s.span_start, s.span_end, s.days_per_pass, s.context())
    reload = read_table(spark, tables_dir, "txn_reload").select(*SOURCE_COLUMNS)
    return daily.correct_days(spark, "JDBC", reload, root, s.span_start, s.span_end, s.reload_context())


def topic_decode(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Every topic message decoded into typed, flattened source columns."""
    return topic.decode_messages(read_table(spark, tables_dir, "txn_messages"))


def partition_scan(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Rows of the stored raw layer in the scan range, reading only its days."""
    path = span_raw_layer(spark, tables_dir, s)
    return layers.read_layer(spark, path, s.scan_start, s.scan_end)


def partitioned_write(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Rows per partition after writing the day by processing date and entity type."""
    raw = ingest_job(spark, tables_dir, s)
    return raw.groupBy("processing_date", "entity_type").agg(F.count(F.lit(1)).alias("rows"))


def upsert_by_key(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The whole source table merged with the whole reload by id."""
    target = transactions(spark, tables_dir)
    source = read_table(spark, tables_dir, "txn_reload").select(*SOURCE_COLUMNS)
    return layers.upsert(target, source, ["id"])


def incremental_sync(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """One current table of transactions, brought up to date by loading at each run only what changed."""
    root = workspace(spark, "sync")
    for at in s.sync_times:
        sync.sync_changes(spark, transactions(spark, tables_dir), root, at)
    return sync.current_rows(spark, root)


def compact_partitions(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Rows and files per partition after compacting a small-file raw layer."""
    small = span_raw_layer(spark, tables_dir, s, max_records_per_file=s.small_file_rows)
    dst = f"{workspace(spark, 'compacted')}/raw"
    layers.compact(spark, small, dst, s.rows_per_file)
    return layers.partition_summary(spark.read.schema(RAW_SCHEMA).parquet(dst))


def materialize_layers(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Publish the day's staging as a view and its profile and fact as tables,
    then count each through SQL by name."""
    ws = workspace(spark, "published")
    ctx = s.context()
    staged = stage(day_raw(spark, tables_dir, s), ctx)
    layers.publish(staged, "stg_compliance_transactions", "view")
    profile = entities.entity_profile(staged, ctx)
    layers.publish(profile, "int_compliance_risk_analysis", "table", f"{ws}/int_compliance_risk_analysis")
    profile_t = spark.table("int_compliance_risk_analysis")
    layers.publish(marts.fact(staged, profile_t, ctx), "fct_compliance_transactions", "table", f"{ws}/fct_compliance_transactions")
    return spark.sql(
        """
        SELECT 'stg_compliance_transactions' AS name, 'view' AS kind, count(*) AS rows FROM stg_compliance_transactions
        UNION ALL
        SELECT 'int_compliance_risk_analysis', 'table', count(*) FROM int_compliance_risk_analysis
        UNION ALL
        SELECT 'fct_compliance_transactions', 'table', count(*) FROM fct_compliance_transactions
        """
    )


def lookup_load(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The entity lookup with its times typed."""
    return type_lookup(read_table(spark, tables_dir, "entity_master"))


# Row operators over the whole source table


def required_columns(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """One row per required column with whether the source table has it; a load stops on any false."""
    return enrich.column_presence(read_table(spark, tables_dir, "txn_source"))


def stamp_batch(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Every source row with the run's batch id, processing date and ingestion time stamped on."""
    return enrich.stamp_batch(transactions(spark, tables_dir), s.context())


def normalize_codes(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Every source row with its four code columns trimmed of spaces and upper-cased."""
    return enrich.normalize_codes(transactions(spark, tables_dir))


def convert_to_usd(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Every source row's amount in US dollars at the fixed rates (unknown currencies 1:1)."""
    out = enrich.to_usd(enrich.normalize_codes(transactions(spark, tables_dir), ["currency"]))
    return out.select("id", "currency", "amount", "amount_usd")


def risk_level(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Every source row's risk level from its score: HIGH, MEDIUM or LOW (null scores are LOW)."""
    return enrich.with_risk_level(transactions(spark, tables_dir)).select("id", "risk_score", "risk_level")


def requires_review(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Every source row's manual-review flag: high score or an exact SUSPICIOUS flag."""
    out = enrich.with_review_flag(transactions(spark, tables_dir))
    return out.select("id", "risk_score", "compliance_flags", "requires_review")


def enrich_transactions(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The whole table as the 20-column raw layer of one load."""
    return raw_rows(spark, tables_dir, s)


def staging_clean(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The raw layer cleaned for staging (ids trimmed, codes renormalised, USD in cents); nothing dropped."""
    return clean(raw_rows(spark, tables_dir, s))


def quality_flags(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The four never-null quality flags of every raw row."""
    return flags_of(raw_rows(spark, tables_dir, s))


def drop_invalid_keys(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Cleaned rows whose transaction and entity ids are usable; other defects stay."""
    return valid_rows(clean(raw_rows(spark, tables_dir, s)))


def null_profile(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Null counts of the required columns over the whole table; a warning is
    logged for each column that holds nulls, and the load is never stopped."""
    profile = enrich.null_profile(read_table(spark, tables_dir, "txn_source"))
    rows = profile.collect()
    enrich.warn_on_nulls(rows)
    return spark.createDataFrame(rows, profile.schema)


# Entity analytics over all staged rows


def entity_statistics(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Per entity: rows, USD total and risk-score statistics over all staged rows."""
    return entities.entity_statistics(staged_rows(spark, tables_dir, s))


def entity_risk_mix(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Per entity: counts by risk level, reviews, suspicious rows and the high-risk share."""
    return entities.entity_risk_mix(staged_rows(spark, tables_dir, s))


def entity_recency(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Per entity: first and last transaction and whole days from the last one to the as-of instant."""
    return entities.entity_recency(staged_rows(spark, tables_dir, s), s.context())


def entity_watchlist(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Entities that warrant attention by mean score, high-risk share, reviews or suspicious rows."""
    return entities.watchlist(staged_rows(spark, tables_dir, s))


def entity_classification(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Each entity's class from its rounded high-risk share."""
    return entities.entity_classes(staged_rows(spark, tables_dir, s))


def composite_risk_score(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The weighted composite score of every watchlist entity."""
    return entities.composite_scores(staged_rows(spark, tables_dir, s))


def entity_alert_flags(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Each entity's four never-null alert flags."""
    return entities.entity_alerts(staged_rows(spark, tables_dir, s), s.context())


def entity_profile_range(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The entity profile over the whole table as one load (the span's last
    day as processing date)."""
    ctx = s.span_context()
    loaded = s.context()
    staged = stage(enrich.enrich(transactions(spark, tables_dir), loaded), loaded)
    return entities.entity_profile(staged, ctx)


def entity_dimension(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The latest daily profile of each entity over the span."""
    return reports.entity_dimension(daily_profiles(spark, tables_dir, s))


def risk_alerts(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The alert feed: one row per entity and raised alert flag of the whole-span profile."""
    return reports.risk_alerts(entity_profile_range(spark, tables_dir, s))


def top_entities_by_volume(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The ten entities with the largest USD volume over the span, ranked."""
    return reports.top_entities(entity_profile_range(spark, tables_dir, s), 10)


# Marts and trends over all staged rows


def calendar_dimensions(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Calendar parts (UTC date, year, month, day, hour, Sunday-first weekday) of every staged row."""
    out = marts.with_calendar(staged_rows(spark, tables_dir, s))
    return out.select(
        "transaction_id",
        "transaction_date",
        "transaction_date_key",
        "transaction_year",
        "transaction_month",
        "transaction_day",
        "transaction_hour",
        "transaction_day_of_week",
    )


def transaction_type_risk(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Risk and high-value profile of each transaction type."""
    return marts.type_risk(staged_rows(spark, tables_dir, s))


def daily_activity(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Per UTC day: rows, USD total and mean score (null dates form one row)."""
    return marts.daily_activity(staged_rows(spark, tables_dir, s))


def daily_summary(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Dashboard summary per UTC day: volumes, USD, scores, risk levels, reviews, suspicious and high-value rows."""
    # The fact keeps the staged rows one for one, and the summary reads only
    # staged columns, so it is computed from the staged rows directly.
    return marts.daily_summary(staged_rows(spark, tables_dir, s))


def moving_average_7(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Seven-row moving average of the daily row count over days that have data."""
    daily_rows = marts.daily_activity(staged_rows(spark, tables_dir, s))
    return marts.moving_average(daily_rows, "daily_transaction_count", 7, "moving_avg_7d_transactions")


def moving_average_30(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Thirty-row moving average of the daily row count over days that have data."""
    daily_rows = marts.daily_activity(staged_rows(spark, tables_dir, s))
    return marts.moving_average(daily_rows, "daily_transaction_count", 30, "moving_avg_30d_transactions")


def risk_distribution(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Rows and share per risk level."""
    return marts.risk_distribution(staged_rows(spark, tables_dir, s))


def weekday_volume(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Rows per weekday, Monday first."""
    return marts.weekday_volume(staged_rows(spark, tables_dir, s))


def amount_outliers(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Staged rows more than three sample deviations from their transaction type's mean USD amount."""
    return reports.outliers(staged_rows(spark, tables_dir, s), "amount_usd", "transaction_type", 3.0)


def high_value_transactions(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Staged rows above the high-value USD threshold, the very high ones marked."""
    return marts.high_value(staged_rows(spark, tables_dir, s))


def unconverted_currency_report(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Staged rows per currency without a conversion rate (passed to USD one to one)."""
    return marts.unconverted_currencies(staged_rows(spark, tables_dir, s))


def entity_type_conflicts(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Entities seen under more than one entity type, which therefore split into several profiles."""
    return marts.entity_type_conflicts(staged_rows(spark, tables_dir, s))


def late_arrival_report(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Rows recorded one or more days after they happened, by transaction day and lag."""
    return marts.late_arrivals(transactions(spark, tables_dir))


def daily_distinct_entities_approx(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Per UTC day: exact rows and an estimate (within a few percent) of distinct active entities."""
    return reports.daily_distinct_entities(transactions(spark, tables_dir))


def amount_quantiles_approx(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Approximate median, 90th and 99th percentile of USD amounts per transaction type."""
    return reports.amount_quantiles(staged_rows(spark, tables_dir, s))


def risk_model_scoring(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Every transaction scored by a logistic regression trained on the
    SUSPICIOUS flags of four in five transactions (split by a hash of the
    transaction key); the fifth part is held out to measure the model."""
    return scoring.score_transactions(raw_rows(spark, tables_dir, s))


def flag_spelling_report(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Compliance flags stored in a non-canonical spelling, which the exact-match rules miss."""
    return reports.flag_spellings(transactions(spark, tables_dir))


def segment_risk_summary(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Risk by customer segment and country of each entity's current lookup version."""
    versions = history.lookup_history(read_table(spark, tables_dir, "entity_master"))
    return reports.segment_risk(staged_rows(spark, tables_dir, s), versions)


def structuring_alerts(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Entities that move more than the high-value threshold within a week in transactions that each stay below it."""
    return surveillance.structuring_alerts(staged_rows(spark, tables_dir, s))


def fraud_training_table(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Each transaction with what was known about its entity at that moment, and whether it proved to be fraud."""
    return fraud.training_table(staged_rows(spark, tables_dir, s), read_table(spark, tables_dir, "fraud_cases"))


def review_threshold_curve(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """How much fraud the manual-review rule would catch, miss and flag in vain at every score threshold."""
    return fraud.review_threshold_curve(staged_rows(spark, tables_dir, s), read_table(spark, tables_dir, "fraud_cases"))


def entity_as_of_join(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Every staged row with the country and segment its entity had in the lookup at that time."""
    events = staged_rows(spark, tables_dir, s).select("transaction_id", "entity_id", "transaction_date", "amount_usd")
    return history.join_as_of(events, entity_master_history(spark, tables_dir, s), "entity_id", "transaction_date", ["country_code", "segment", "valid_from"])


# Quality


def layer_frames(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> dict:
    """The four layers over the whole table: raw, staging, the whole-span
    profile, and the fact of all staged rows against that profile."""
    ctx = s.context()
    raw = raw_rows(spark, tables_dir, s)
    staged = stage(raw, ctx)
    profile = entity_profile_range(spark, tables_dir, s)
    return {"raw": raw, "staging": staged, "profile": profile, "fact": marts.fact(staged, profile, ctx)}


def rule_suite(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Rows checked, rows failed and a verdict for every configured rule on its layer."""
    return quality.evaluate_layers(layer_frames(spark, tables_dir, s), rules(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Per layer, in pipeline order: rules, pass rate, error failures and whether the next layer may run.

    The rule results are stored first; the summary reads the stored results,
    so the decision and its evidence are the same rows."""
    path = f"{workspace(spark, 'rule-results')}/results"
    rule_suite(spark, tables_dir, s).write.parquet(path)
    return quality.summarize(spark.read.parquet(path))


def failed_rows(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Every raw row that breaks a configured raw rule, once per broken rule,
    with the checked value; appended to a failures table and read back."""
    path = f"{workspace(spark, 'failures')}/failures"
    raw_rules = [r for r in rules(spark, tables_dir) if r.layer == "raw"]
    quality.failures(raw_rows(spark, tables_dir, s), raw_rules).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def unique_key_check(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Null, blank and repeated transaction ids (ids equal after trimming spaces collide)."""
    return quality.duplicate_keys(transactions(spark, tables_dir), "id")


def foreign_key_check(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Staged entity ids missing from the entity lookup, with their row counts."""
    parent = read_table(spark, tables_dir, "entity_master")
    return quality.orphans(staged_rows(spark, tables_dir, s), parent, "entity_id")


def volume_check(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Each day of the span with its row count checked against bounds from the median day."""
    return quality.volume_check(transactions(spark, tables_dir), s.span_start, s.span_end)


def table_diff(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Source rows whose id the reload also holds, against the whole reload."""
    reload = read_table(spark, tables_dir, "txn_reload").select(*SOURCE_COLUMNS)
    left = transactions(spark, tables_dir).join(reload.select("id").distinct(), on="id", how="left_semi")
    return diff.table_diff(left, reload)


# Runs and audit


def audit_record(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The audit row that one ingestion run of the day appends."""
    root = daily.Layout.under(workspace(spark, "audit"))
    ingest(
        spark,
        "jdbc",
        lambda: day_transactions(spark, tables_dir, s.day),
        root.raw,
        root.audit,
        s.context(),
        audit_destination=s.audit_destination,
    )
    return runs.read_audit(spark, root.audit)


def run_history(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The scheduler's events paired into one record per stage try, with status and duration."""
    return runs.run_history(read_table(spark, tables_dir, "run_events"))


def recent_runs(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The five latest runs of each scheduled job with their overall outcome."""
    return runs.recent_runs(run_history(spark, tables_dir, s), 5)


def run_kpis(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Per stage: success rate, rows processed, mean duration, throughput and time-limit breaches."""
    return runs.stage_kpis(run_history(spark, tables_dir, s))


def run_alerts(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Failed stages, breaches of the two-hour limit and broken data-quality rules, one row each."""
    return runs.run_alerts(run_history(spark, tables_dir, s), rule_suite(spark, tables_dir, s), s.alerts_now)


# History and governance


def _snapshots(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The latest row per id of the source table and of the reload: the two snapshots."""
    first = history.latest_per_key(transactions(spark, tables_dir))
    second = history.latest_per_key(read_table(spark, tables_dir, "txn_reload").select(*SOURCE_COLUMNS))
    return first, second


def scd2_snapshot(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The change history after the two snapshots: one version per change, with validity intervals."""
    first, second = _snapshots(spark, tables_dir)
    return history.apply_snapshot(history.open_history(first, s.first_snapshot_at), second, s.second_snapshot_at)


def reload_change_summary(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Per tracked column, how many ids the reload changed among the ids both
    the table and the reload hold (latest version of each id on each side)."""
    first, second = _snapshots(spark, tables_dir)
    return history.snapshot_changes(first, second)


def as_of_read(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The transaction table as it stood at the read instant, from the change history."""
    return history.as_of(scd2_snapshot(spark, tables_dir, s), s.read_as_of)


def expire_versions(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Expire old versions and rewrite the history to a new location."""
    path = f"{workspace(spark, 'history')}/history"
    history.expire(scd2_snapshot(spark, tables_dir, s), s.expiry_now, s.expiry_hours).write.parquet(path)
    return spark.read.parquet(path).select(*history.HISTORY_COLUMNS)


def entity_master_history(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The entity lookup's versions with their validity intervals."""
    return history.lookup_history(read_table(spark, tables_dir, "entity_master"))


def retention_split(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Label staged rows by retention class, write them apart by class and
    audit the count per class."""
    ws = workspace(spark, "retention")
    labelled = governance.retention(staged_rows(spark, tables_dir, s), s.retention_as_of).select(
        "transaction_id", "entity_id", "transaction_date", "retention_class"
    )
    counts = governance.write_by_retention(labelled, f"{ws}/by_class")
    counts.write.parquet(f"{ws}/audit_counts")
    return spark.read.parquet(f"{ws}/by_class").select("transaction_id", "entity_id", "transaction_date", "retention_class")


def lineage_trace(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Which layers each raw id of the day reached, under which batch and run.

    The raw id is carried through staging and the fact as a lineage column,
    then the three tagged layers are counted per id in one aggregate."""
    ctx = s.context()
    raw = day_raw(spark, tables_dir, s).withColumn("_raw_id", F.col("id"))
    staged = stage(raw, ctx, carry=["_raw_id"])
    profile = entities.entity_profile(staged, ctx)
    fact_rows = marts.fact(staged, profile, ctx, carry=["_raw_id"])
    tagged = (
        raw.select(F.col("_raw_id"), F.lit("raw").alias("_layer"), "batch_id")
        .unionByName(staged.select("_raw_id", F.lit("staging").alias("_layer"), F.lit(None).cast("string").alias("batch_id")))
        .unionByName(fact_rows.select("_raw_id", F.lit("fact").alias("_layer"), F.lit(None).cast("string").alias("batch_id")))
    )
    agg = tagged.groupBy("_raw_id").agg(
        F.count_if(F.col("_layer") == "raw").alias("raw_rows"),
        F.count_if(F.col("_layer") == "staging").alias("staging_rows"),
        F.count_if(F.col("_layer") == "fact").alias("fact_rows"),
        F.max("batch_id").alias("batch_id"),
    )
    return agg.select(
        F.col("_raw_id").alias("id"),
        "raw_rows",
        "staging_rows",
        "fact_rows",
        "batch_id",
        F.when(F.col("staging_rows") > 0, F.lit(ctx.run_id)).alias("run_id"),
    )


def mask_sensitive(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """The source table with ids pseudonymised by keyed hashing and metadata values redacted."""
    return governance.mask_columns(transactions(spark, tables_dir), s.mask_key)


def encrypt_columns(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Encrypt amount and entity id, decrypt them back, and return both."""
    src = transactions(spark, tables_dir)
    enc = governance.encrypt_columns(src, s.encryption_key, {"amount": "amount_enc", "entity_id": "entity_enc"})
    dec = governance.decrypt_columns(
        enc, s.encryption_key, {"amount_enc": ("amount_dec", "decimal(18,2)"), "entity_enc": ("entity_dec", "string")}
    )
    return dec.select("id", "amount_enc", "amount_dec", "entity_enc", "entity_dec")


def clustered_rewrite(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Rewrite the stored raw layer Z-ordered on entity and time; read it back."""
    src = span_raw_layer(spark, tables_dir, s)
    dst = f"{workspace(spark, 'clustered')}/raw"
    layout.clustered_rewrite(layers.read_all(spark, src), dst, rows_per_file=s.rows_per_file)
    return layers.read_all(spark, dst)

