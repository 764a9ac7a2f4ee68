"""DuckDB reference SQL of the named jobs, for checking them independently.

Each constant states in plain SQL what one job in ``txnrisk.plans.jobs``
returns, over the stored tables registered as views under their names.
Times are compared as naive UTC timestamps. Ratios are rounded half up in
integer arithmetic, as the jobs do, so both sides agree to the cent.
"""

from __future__ import annotations

from txnrisk.schema import FACT_COLUMNS, PROFILE_COLUMNS, RAW_COLUMNS, STAGED_COLUMNS

# Day under review, its load clock, batch id, as-of instant and run id.
_DAY = "DATE '2024-02-15'"
_DAY_START = "TIMESTAMP '2024-02-15 00:00:00'"
_DAY_END = "TIMESTAMP '2024-02-16 00:00:00'"
_CLOCK = "TIMESTAMP '2024-02-16 02:00:00'"
_BATCH = "'batch_2024-02-15_1708048800000'"
_AS_OF = "TIMESTAMP '2024-04-30 00:00:00'"
_RUN = "'run-1'"
_SPAN_END = "DATE '2024-03-31'"


_SOURCE_TABLE = """
src AS (
  SELECT id, timezone('UTC', transaction_date) AS transaction_date, entity_id, entity_type, transaction_type,
         amount, currency, status, risk_score, compliance_flags, metadata,
         timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at,
         source_system, batch_id
  FROM txn_source
)"""


def _json_fields(t: str) -> str:
    """The 15 source fields of JSON object text ``t``, each null unless its
    JSON type fits the column."""

    def typed(name: str, kinds: str, value: str) -> str:
        return f"CASE WHEN json_type({t}, '$.{name}') IN ({kinds}) THEN {value} END AS {name}"

    def text(name: str) -> str:
        return typed(name, "'VARCHAR'", f"json_extract_string({t}, '$.{name}')")

    def time(name: str) -> str:
        return typed(name, "'VARCHAR'", f"timezone('UTC', TRY_CAST(json_extract_string({t}, '$.{name}') AS TIMESTAMPTZ))")

    return ",\n         ".join(
        [
            text("id"),
            time("transaction_date"),
            text("entity_id"),
            text("entity_type"),
            text("transaction_type"),
            typed("amount", "'BIGINT', 'UBIGINT', 'DOUBLE'", f"TRY_CAST(json_extract_string({t}, '$.amount') AS DECIMAL(18,2))"),
            text("currency"),
            text("status"),
            typed("risk_score", "'BIGINT', 'UBIGINT'", f"TRY_CAST(json_extract_string({t}, '$.risk_score') AS INTEGER)"),
            typed("compliance_flags", "'ARRAY'", f"CAST(json_extract({t}, '$.compliance_flags') AS VARCHAR[])"),
            typed("metadata", "'OBJECT'", f"CAST(json_extract({t}, '$.metadata') AS MAP(VARCHAR, VARCHAR))"),
            time("created_at"),
            time("updated_at"),
            text("source_system"),
            text("batch_id"),
        ]
    )


# Messages: the text of each value, and whether it is a JSON object.
_MESSAGES = """
msg AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS t FROM txn_messages
),
msg_ok AS (
  SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object FROM msg
)"""

_DECODED_MESSAGES = _MESSAGES + f""",
decoded AS (
  SELECT "partition", "offset", "timestamp", {_json_fields("t")}, CAST(NULL AS VARCHAR) AS corrupt_record
  FROM msg_ok WHERE is_object
  UNION ALL
  SELECT "partition", "offset", "timestamp", NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, t
  FROM msg_ok WHERE NOT is_object
),
src AS (SELECT * EXCLUDE ("partition", "offset", "timestamp", corrupt_record) FROM decoded WHERE corrupt_record IS NULL)"""


def _prelude(where: str = "TRUE", source: str = _SOURCE_TABLE) -> str:
    """CTEs ``src`` (source rows in naive UTC, filtered by ``where``), ``raw``
    (enriched) and ``staged``."""
    return f"""{source},
fsrc AS (SELECT * FROM src WHERE {where}),
raw AS (
  SELECT id, transaction_date, entity_id,
         upper(trim(entity_type, ' ')) AS entity_type,
         upper(trim(transaction_type, ' ')) AS transaction_type,
         amount,
         upper(trim(currency, ' ')) AS currency,
         CAST(CASE upper(trim(currency, ' ')) WHEN 'BRL' THEN amount * 0.19 WHEN 'EUR' THEN amount * 1.08 ELSE amount END AS DOUBLE) AS amount_usd,
         upper(trim(status, ' ')) AS status,
         risk_score,
         CASE WHEN risk_score >= 80 THEN 'HIGH' WHEN risk_score >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
         compliance_flags,
         (coalesce(risk_score >= 70, false) OR coalesce(list_contains(compliance_flags, 'SUSPICIOUS'), false)) AS requires_review,
         metadata, created_at, updated_at, source_system,
         {_BATCH} AS batch_id, {_DAY} AS processing_date, {_CLOCK} AS ingestion_timestamp
  FROM fsrc
),
cleaned AS (
  SELECT trim(id, ' ') AS transaction_id, trim(entity_id, ' ') AS entity_id, trim(batch_id, ' ') AS batch_id,
         transaction_date, created_at, updated_at, processing_date,
         upper(trim(entity_type, ' ')) AS entity_type, upper(trim(transaction_type, ' ')) AS transaction_type,
         amount, upper(trim(currency, ' ')) AS currency,
         CAST(round(CASE upper(trim(currency, ' ')) WHEN 'BRL' THEN amount * 0.19 WHEN 'EUR' THEN amount * 1.08 ELSE amount END, 2) AS DECIMAL(18,2)) AS amount_usd,
         upper(trim(status, ' ')) AS status, risk_score, upper(trim(risk_level, ' ')) AS risk_level,
         compliance_flags, requires_review, metadata, trim(source_system, ' ') AS source_system, ingestion_timestamp
  FROM raw
),
staged AS (
  SELECT *, coalesce(amount < 0, false) AS has_negative_amount,
         coalesce(risk_score < 0 OR risk_score > 100, false) AS has_invalid_risk_score,
         {_CLOCK} AS loaded_at, {_RUN} AS run_id
  FROM cleaned
  WHERE transaction_id IS NOT NULL AND transaction_id <> '' AND entity_id IS NOT NULL AND entity_id <> ''
)"""


_ON_DAY = f"transaction_date >= {_DAY_START} AND transaction_date < {_DAY_END}"


def _half_up(n: str, d: str) -> str:
    """Integer ``n / d`` rounded half away from zero (``d`` > 0)."""
    return f"(CASE WHEN ({n}) >= 0 THEN (2 * ({n}) + ({d})) // (2 * ({d})) ELSE -((2 * (-({n})) + ({d})) // (2 * ({d}))) END)"


def _pct(part: str, whole: str) -> str:
    return f"CAST({_half_up(f'CAST({part} AS HUGEINT) * 10000', f'CAST({whole} AS HUGEINT)')} AS DOUBLE) / 100.0"


_AGG = """
agg AS (
  SELECT {keys},
         count(*) AS total_transactions,
         CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_amount_usd,
         avg(risk_score) AS avg_risk_score,
         max(risk_score) AS max_risk_score,
         min(risk_score) AS min_risk_score,
         stddev_samp(risk_score) AS stddev_risk_score,
         count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk_count,
         count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_risk_count,
         count(*) FILTER (WHERE risk_level = 'LOW') AS low_risk_count,
         count(*) FILTER (WHERE requires_review) AS requires_review_count,
         count(*) FILTER (WHERE coalesce(list_contains(compliance_flags, 'SUSPICIOUS'), false)) AS suspicious_count,
         min(transaction_date) AS first_transaction_date,
         max(transaction_date) AS last_transaction_date,
         CAST(sum(risk_score) AS HUGEINT) AS s, count(risk_score) AS n
  FROM staged GROUP BY {keys}
),
scored AS (
  SELECT *,
         (20000 * CAST(high_risk_count AS HUGEINT) + total_transactions) // (2 * CAST(total_transactions AS HUGEINT)) AS p,
         date_sub('day', last_transaction_date, {as_of}) AS days
  FROM agg
),
marked AS (
  SELECT *,
         (coalesce(avg_risk_score >= 50, false) OR p >= 2000 OR requires_review_count > 0 OR suspicious_count > 0) AS watch,
         CASE WHEN p >= 5000 THEN 'CRITICAL' WHEN p >= 3000 THEN 'HIGH' WHEN p >= 1000 THEN 'MEDIUM' ELSE 'LOW' END AS cls,
         CASE WHEN n > 0 THEN CAST({composite} AS DOUBLE) / 100.0 END AS composite
  FROM scored
)"""

_COMPOSITE = _half_up("400 * s + n * (3 * p + 200 * requires_review_count + 100 * suspicious_count)", "10 * n")


def _agg(keys: str = "entity_id, entity_type") -> str:
    return _AGG.format(keys=keys, as_of=_AS_OF, composite=_COMPOSITE)


def _profile_select(processing_date: str, loaded_at: str) -> str:
    return f"""
SELECT {processing_date} AS processing_date, {loaded_at} AS loaded_at, {_RUN} AS run_id,
       entity_id, entity_type, total_transactions, total_amount_usd, avg_risk_score,
       CAST(max_risk_score AS INTEGER) AS max_risk_score, CAST(min_risk_score AS INTEGER) AS min_risk_score,
       stddev_risk_score, high_risk_count, medium_risk_count, low_risk_count,
       CAST(p AS DOUBLE) / 100.0 AS high_risk_percentage, requires_review_count, suspicious_count,
       first_transaction_date, last_transaction_date, CAST(days AS BIGINT) AS days_since_last_transaction,
       CASE WHEN entity_type IS NOT NULL AND watch THEN cls ELSE 'LOW' END AS entity_risk_classification,
       CASE WHEN entity_type IS NOT NULL AND watch THEN coalesce(composite, 0.0) ELSE 0.0 END AS composite_risk_score,
       p >= 5000 AS is_critical_risk, requires_review_count > 0 AS has_pending_reviews,
       suspicious_count > 0 AS has_suspicious_activity, coalesce(days > 90, false) AS is_inactive_entity
FROM marked"""


ENRICH_TRANSACTIONS_SQL = f"WITH {_prelude()} SELECT * FROM raw"

INGEST_DAY_SQL = f"WITH {_prelude(_ON_DAY)} SELECT * FROM raw"

STAGING_CLEAN_SQL = f"WITH {_prelude()} SELECT * FROM cleaned"

DROP_INVALID_KEYS_SQL = f"""WITH {_prelude()}
SELECT * FROM cleaned
WHERE transaction_id IS NOT NULL AND transaction_id <> '' AND entity_id IS NOT NULL AND entity_id <> ''"""

STAGED_DAY_SQL = f"WITH {_prelude(_ON_DAY)} SELECT * FROM staged"

QUALITY_FLAGS_SQL = f"""WITH {_prelude()}
SELECT id, entity_id,
       (id IS NULL OR trim(id, ' ') = '') AS has_invalid_id,
       (entity_id IS NULL OR trim(entity_id, ' ') = '') AS has_invalid_entity_id,
       coalesce(amount < 0, false) AS has_negative_amount,
       coalesce(risk_score < 0 OR risk_score > 100, false) AS has_invalid_risk_score
FROM raw"""

STAMP_BATCH_SQL = f"""WITH {_prelude()}
SELECT id, transaction_date, entity_id, entity_type, transaction_type, amount, currency, status, risk_score,
       compliance_flags, metadata, created_at, updated_at, source_system,
       {_BATCH} AS batch_id, {_DAY} AS processing_date, {_CLOCK} AS ingestion_timestamp
FROM src"""

NORMALIZE_CODES_SQL = f"""WITH {_prelude()}
SELECT id, transaction_date, entity_id, upper(trim(entity_type, ' ')) AS entity_type,
       upper(trim(transaction_type, ' ')) AS transaction_type, amount, upper(trim(currency, ' ')) AS currency,
       upper(trim(status, ' ')) AS status, risk_score, compliance_flags, metadata, created_at, updated_at,
       source_system, batch_id
FROM src"""

CONVERT_TO_USD_SQL = f"WITH {_prelude()} SELECT id, currency, amount, amount_usd FROM raw"

RISK_LEVEL_SQL = f"WITH {_prelude()} SELECT id, risk_score, risk_level FROM raw"

REQUIRES_REVIEW_SQL = f"WITH {_prelude()} SELECT id, risk_score, compliance_flags, requires_review FROM raw"

NULL_PROFILE_SQL = """
SELECT column_name, null_count, total_rows FROM (
  SELECT count(*) FILTER (WHERE id IS NULL) AS id,
         count(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date,
         count(*) FILTER (WHERE entity_id IS NULL) AS entity_id,
         count(*) FILTER (WHERE entity_type IS NULL) AS entity_type,
         count(*) FILTER (WHERE transaction_type IS NULL) AS transaction_type,
         count(*) FILTER (WHERE status IS NULL) AS status,
         count(*) FILTER (WHERE created_at IS NULL) AS created_at,
         count(*) FILTER (WHERE updated_at IS NULL) AS updated_at,
         count(*) FILTER (WHERE source_system IS NULL) AS source_system,
         count(*) FILTER (WHERE batch_id IS NULL) AS batch_id,
         count(*) AS total_rows
  FROM txn_source
) UNPIVOT (null_count FOR column_name IN (id, transaction_date, entity_id, entity_type, transaction_type, status,
                                          created_at, updated_at, source_system, batch_id))"""

ENTITY_RISK_PROFILE_SQL = f"WITH {_prelude(_ON_DAY)}, {_agg()} {_profile_select(_DAY, _CLOCK)}"

ENTITY_PROFILE_RANGE_SQL = f"WITH {_prelude()}, {_agg()} {_profile_select(_SPAN_END, _CLOCK)}"

ENTITY_STATISTICS_SQL = f"""WITH {_prelude()}, {_agg()}
SELECT entity_id, entity_type, total_transactions, total_amount_usd, avg_risk_score,
       CAST(max_risk_score AS INTEGER) AS max_risk_score, CAST(min_risk_score AS INTEGER) AS min_risk_score,
       stddev_risk_score
FROM marked"""

ENTITY_RISK_MIX_SQL = f"""WITH {_prelude()}, {_agg()}
SELECT entity_id, entity_type, high_risk_count, medium_risk_count, low_risk_count,
       CAST(p AS DOUBLE) / 100.0 AS high_risk_percentage, requires_review_count, suspicious_count
FROM marked"""

ENTITY_RECENCY_SQL = f"""WITH {_prelude()}, {_agg()}
SELECT entity_id, entity_type, first_transaction_date, last_transaction_date,
       CAST(days AS BIGINT) AS days_since_last_transaction
FROM marked"""

ENTITY_WATCHLIST_SQL = f"""WITH {_prelude()}, {_agg()}
SELECT entity_id, entity_type, avg_risk_score, CAST(p AS DOUBLE) / 100.0 AS high_risk_percentage,
       requires_review_count, suspicious_count
FROM marked WHERE watch"""

ENTITY_CLASSIFICATION_SQL = f"""WITH {_prelude()}, {_agg()}
SELECT entity_id, entity_type, CAST(p AS DOUBLE) / 100.0 AS high_risk_percentage, cls AS entity_risk_classification
FROM marked"""

COMPOSITE_RISK_SCORE_SQL = f"""WITH {_prelude()}, {_agg()}
SELECT entity_id, entity_type, composite AS composite_risk_score FROM marked WHERE watch"""

ENTITY_ALERT_FLAGS_SQL = f"""WITH {_prelude()}, {_agg()}
SELECT entity_id, entity_type, p >= 5000 AS is_critical_risk, requires_review_count > 0 AS has_pending_reviews,
       suspicious_count > 0 AS has_suspicious_activity, coalesce(days > 90, false) AS is_inactive_entity
FROM marked"""

RISK_ALERTS_SQL = f"""WITH {_prelude()}, {_agg()}, prof AS ({_profile_select(_SPAN_END, _CLOCK)})
SELECT entity_id, entity_type, alert, entity_risk_classification, composite_risk_score FROM (
  SELECT *, 'CRITICAL_RISK' AS alert FROM prof WHERE is_critical_risk
  UNION ALL SELECT *, 'PENDING_REVIEWS' FROM prof WHERE has_pending_reviews
  UNION ALL SELECT *, 'SUSPICIOUS_ACTIVITY' FROM prof WHERE has_suspicious_activity
  UNION ALL SELECT *, 'INACTIVE' FROM prof WHERE is_inactive_entity
)"""

TOP_ENTITIES_BY_VOLUME_SQL = f"""WITH {_prelude()}, {_agg()}, prof AS ({_profile_select(_SPAN_END, _CLOCK)})
SELECT CAST(row_number() OVER (ORDER BY total_amount_usd DESC, entity_id ASC NULLS LAST, entity_type ASC NULLS LAST) AS INTEGER) AS rank,
       entity_id, entity_type, total_amount_usd, total_transactions, composite_risk_score
FROM prof WHERE total_amount_usd IS NOT NULL
ORDER BY total_amount_usd DESC, entity_id ASC NULLS LAST, entity_type ASC NULLS LAST
LIMIT 10"""

ENTITY_DIMENSION_SQL = f"""WITH {_prelude()},
dstaged AS (
  SELECT * REPLACE (CAST(transaction_date AS DATE) AS processing_date) FROM staged
  WHERE transaction_date >= TIMESTAMP '2024-01-01' AND transaction_date < TIMESTAMP '2024-04-01'
),
{_AGG.replace("FROM staged", "FROM dstaged").format(keys="processing_date, entity_id, entity_type", as_of=_AS_OF, composite=_COMPOSITE)},
prof AS ({_profile_select("processing_date", "CAST(processing_date AS TIMESTAMP) + INTERVAL 26 HOUR")})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, entity_type ORDER BY processing_date DESC) AS rn FROM prof
) WHERE rn = 1"""

CALENDAR_DIMENSIONS_SQL = f"""WITH {_prelude()}
SELECT transaction_id, transaction_date, CAST(transaction_date AS DATE) AS transaction_date_key,
       CAST(year(transaction_date) AS INTEGER) AS transaction_year, CAST(month(transaction_date) AS INTEGER) AS transaction_month,
       CAST(day(transaction_date) AS INTEGER) AS transaction_day, CAST(hour(transaction_date) AS INTEGER) AS transaction_hour,
       CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS transaction_day_of_week
FROM staged"""

TRANSACTION_TYPE_RISK_SQL = f"""WITH {_prelude()},
t AS (
  SELECT transaction_type, count(*) AS total_transactions, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_amount_usd,
         avg(risk_score) AS avg_risk_score, avg(CAST(amount_usd AS DOUBLE)) AS avg_amount_usd,
         count(*) FILTER (WHERE amount_usd > 100000) AS high_value_count,
         count(*) FILTER (WHERE amount_usd > 500000) AS very_high_value_count
  FROM staged GROUP BY transaction_type
)
SELECT *, {_pct('high_value_count', 'total_transactions')} AS high_value_percentage FROM t"""

DAILY_ACTIVITY_SQL = f"""WITH {_prelude()}
SELECT CAST(transaction_date AS DATE) AS transaction_date, count(*) AS daily_transaction_count,
       CAST(sum(amount_usd) AS DECIMAL(28,2)) AS daily_amount_usd, avg(risk_score) AS daily_avg_risk_score
FROM staged GROUP BY 1"""

DAILY_SUMMARY_SQL = f"""WITH {_prelude()},
t AS (
  SELECT CAST(transaction_date AS DATE) AS summary_date, count(*) AS total_transactions,
         CAST(sum(amount_usd) AS DECIMAL(28,2)) AS total_amount_usd, avg(CAST(amount_usd AS DOUBLE)) AS avg_amount_usd,
         avg(risk_score) AS avg_risk_score,
         count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk_transactions,
         count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium_risk_transactions,
         count(*) FILTER (WHERE risk_level = 'LOW') AS low_risk_transactions,
         count(*) FILTER (WHERE requires_review) AS transactions_requiring_review,
         count(*) FILTER (WHERE coalesce(list_contains(compliance_flags, 'SUSPICIOUS'), false)) AS suspicious_transactions,
         count(*) FILTER (WHERE amount_usd > 100000) AS high_value_transactions
  FROM staged GROUP BY 1
)
SELECT *, {_pct('high_risk_transactions', 'total_transactions')} AS high_risk_percentage FROM t"""


def _moving(rows: int, name: str) -> str:
    return f"""WITH {_prelude()},
d AS (SELECT CAST(transaction_date AS DATE) AS transaction_date, count(*) AS daily_transaction_count
      FROM staged WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT transaction_date, daily_transaction_count,
       avg(daily_transaction_count) OVER (ORDER BY transaction_date ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW) AS {name}
FROM d"""


MOVING_AVERAGE_7_SQL = _moving(7, "moving_avg_7d_transactions")
MOVING_AVERAGE_30_SQL = _moving(30, "moving_avg_30d_transactions")

RISK_DISTRIBUTION_SQL = f"""WITH {_prelude()},
c AS (SELECT risk_level, count(*) AS transactions FROM staged GROUP BY 1),
t AS (SELECT sum(transactions) AS total FROM c)
SELECT risk_level, transactions, {_pct('transactions', 'total')} AS share_percentage FROM c, t"""

WEEKDAY_VOLUME_SQL = f"""WITH {_prelude()}
SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday_number, dayname(transaction_date) AS weekday_name,
       count(*) AS transactions
FROM staged WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""

AMOUNT_OUTLIERS_SQL = f"""WITH {_prelude()},
g AS (
  SELECT transaction_type, avg(CAST(amount_usd AS DOUBLE)) AS group_mean,
         stddev_samp(CAST(amount_usd AS DOUBLE)) AS group_stddev, count(amount_usd) AS n
  FROM staged GROUP BY transaction_type
)
SELECT s.transaction_id, s.entity_id, s.transaction_type, s.amount_usd, g.group_mean, g.group_stddev,
       (CAST(s.amount_usd AS DOUBLE) - g.group_mean) / g.group_stddev AS z_score
FROM staged s JOIN g ON s.transaction_type IS NOT DISTINCT FROM g.transaction_type
WHERE g.n >= 2 AND g.group_stddev > 0 AND s.amount_usd IS NOT NULL
  AND abs((CAST(s.amount_usd AS DOUBLE) - g.group_mean) / g.group_stddev) > 3"""

HIGH_VALUE_TRANSACTIONS_SQL = f"""WITH {_prelude()}
SELECT transaction_id, entity_id, entity_type, transaction_date, transaction_type, currency, amount, amount_usd,
       risk_score, risk_level, requires_review, amount_usd > 500000 AS very_high_value
FROM staged WHERE amount_usd > 100000"""

UNCONVERTED_CURRENCY_REPORT_SQL = f"""WITH {_prelude()}
SELECT currency, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM staged WHERE currency IS NULL OR currency NOT IN ('BRL', 'EUR', 'USD') GROUP BY currency"""

ENTITY_TYPE_CONFLICTS_SQL = f"""WITH {_prelude()}
SELECT entity_id, list_sort(list_distinct(list(entity_type) FILTER (WHERE entity_type IS NOT NULL))) AS entity_types,
       count(*) AS rows
FROM staged GROUP BY entity_id
HAVING count(DISTINCT entity_type) > 1"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {_prelude()}
SELECT CAST(transaction_date AS DATE) AS transaction_day,
       CAST(CAST(created_at AS DATE) - CAST(transaction_date AS DATE) AS INTEGER) AS lag_days,
       count(*) AS rows, count(DISTINCT batch_id) AS batches
FROM src
WHERE transaction_date IS NOT NULL AND created_at IS NOT NULL
  AND CAST(created_at AS DATE) - CAST(transaction_date AS DATE) >= 1
GROUP BY 1, 2"""

UNIQUE_KEY_CHECK_SQL = """
SELECT key_value, problem, rows, spellings FROM (
  SELECT trim(id, ' ') AS key_value, count(*) AS rows, count(DISTINCT id) AS spellings,
         CASE WHEN trim(id, ' ') IS NULL THEN 'NULL' WHEN trim(id, ' ') = '' THEN 'BLANK'
              WHEN count(*) > 1 THEN 'REPEATED' END AS problem
  FROM txn_source GROUP BY trim(id, ' ')
) WHERE problem IS NOT NULL"""

FOREIGN_KEY_CHECK_SQL = f"""WITH {_prelude()}
SELECT entity_id, count(*) AS orphan_rows FROM staged
WHERE entity_id NOT IN (SELECT entity_id FROM entity_master WHERE entity_id IS NOT NULL)
GROUP BY entity_id"""

VOLUME_CHECK_SQL = f"""WITH {_prelude()},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT CAST(transaction_date AS DATE) AS day, count(*) AS rows FROM src WHERE transaction_date IS NOT NULL GROUP BY 1),
daily AS (SELECT days.day, coalesce(c.rows, 0) AS rows FROM days LEFT JOIN c USING (day)),
m AS (SELECT quantile_cont(rows, 0.5) AS m FROM daily)
SELECT day, CAST(rows AS BIGINT) AS rows, CAST(floor(0.5 * m) AS BIGINT) AS min_rows, CAST(ceil(2 * m) AS BIGINT) AS max_rows,
       rows >= floor(0.5 * m) AND rows <= ceil(2 * m) AS passed
FROM daily, m"""

UPSERT_BY_KEY_SQL = f"""WITH {_prelude()},
rl AS (
  SELECT DISTINCT id, timezone('UTC', transaction_date) AS transaction_date, entity_id, entity_type, transaction_type,
         amount, currency, status, risk_score, compliance_flags, metadata,
         timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at, source_system, batch_id
  FROM txn_reload
)
SELECT s.* FROM src s WHERE s.id IS NULL OR s.id NOT IN (SELECT id FROM rl)
UNION ALL
SELECT r.* FROM src s JOIN rl r ON s.id = r.id
UNION ALL
SELECT r.* FROM rl r WHERE r.id NOT IN (SELECT id FROM src WHERE id IS NOT NULL)"""

RUN_HISTORY_SQL = """
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS k FROM run_events) WHERE k = 1
),
t AS (
  SELECT dag_id, run_id, stage, try_number, max(execution_date) AS execution_date,
         min(timezone('UTC', event_time)) FILTER (WHERE status = 'started') AS started_at,
         max(timezone('UTC', event_time)) FILTER (WHERE status <> 'started') AS ended_at,
         arg_max({'status': status, 'records': records_processed}, event_time) FILTER (WHERE status <> 'started') AS e
  FROM ev GROUP BY dag_id, run_id, stage, try_number
)
SELECT dag_id, run_id, stage, CAST(try_number AS INTEGER) AS try_number, execution_date, started_at, ended_at,
       coalesce(e.status, 'running') AS status,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS duration_seconds,
       CAST(e.records AS BIGINT) AS records_processed
FROM t"""

RECENT_RUNS_SQL = f"""WITH h AS ({RUN_HISTORY_SQL}),
r AS (
  SELECT dag_id, run_id, max(execution_date) AS execution_date, min(started_at) AS started_at, max(ended_at) AS ended_at,
         CASE WHEN bool_or(status = 'failed') THEN 'failed'
              WHEN count(DISTINCT stage) FILTER (WHERE status = 'success'
                   AND stage IN ('ingest', 'staging', 'staging_tests', 'risk_profile', 'validation', 'fact')) = 6 THEN 'success'
              ELSE 'incomplete' END AS status
  FROM h GROUP BY dag_id, run_id
)
SELECT * EXCLUDE (recency), CAST(recency AS INTEGER) AS recency FROM (
  SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY started_at DESC NULLS LAST, run_id DESC) AS recency FROM r
) WHERE recency <= 5"""

RUN_KPIS_SQL = f"""WITH h AS ({RUN_HISTORY_SQL}),
k AS (
  SELECT stage, count(*) AS tries, count(*) FILTER (WHERE status = 'success') AS ok,
         count(*) FILTER (WHERE status <> 'running') AS ended,
         CAST(sum(records_processed) AS BIGINT) AS rows_processed, avg(duration_seconds) AS mean_duration_seconds,
         sum(duration_seconds) FILTER (WHERE records_processed IS NOT NULL) AS rows_time,
         count(*) FILTER (WHERE duration_seconds > 7200) AS sla_breaches
  FROM h GROUP BY stage
)
SELECT stage, tries, CASE WHEN ended > 0 THEN {_pct('ok', 'ended')} END AS success_rate, rows_processed,
       mean_duration_seconds, CASE WHEN rows_time > 0 THEN rows_processed / rows_time END AS rows_per_second, sla_breaches
FROM k"""

LOOKUP_LOAD_SQL = """
SELECT entity_id, entity_type, legal_name, country_code, segment,
       coalesce(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), try_strptime(created_at, '%Y-%m-%dT%H:%M:%S'),
                try_strptime(created_at, '%d/%m/%Y %H:%M')) AS created_at,
       coalesce(try_strptime(updated_at, '%Y-%m-%d %H:%M:%S'), try_strptime(updated_at, '%Y-%m-%dT%H:%M:%S'),
                try_strptime(updated_at, '%d/%m/%Y %H:%M')) AS updated_at
FROM entity_master"""

TOPIC_DECODE_SQL = f"""WITH {_DECODED_MESSAGES}
SELECT "partition", "offset", id, transaction_date, entity_id, entity_type, transaction_type, amount, currency,
       status, risk_score, compliance_flags, metadata, created_at, updated_at, source_system, batch_id, corrupt_record
FROM decoded"""

# The records of the JSON files in the day's landing folder, and the files that are not valid.
DAY_FILES = f"""
files AS (
  SELECT file_path, arg_max(content, modified_at) AS content FROM landing_files
  WHERE file_path LIKE 'landing/2024-02-15/%.json' GROUP BY file_path
),
checked AS (
  SELECT file_path, content, CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' ELSE false END AS ok FROM files
),
elements AS (SELECT file_path, unnest(json_extract(content, '$[*]')) AS t FROM checked WHERE ok),
records AS (
  SELECT {_json_fields("t")}, file_path, CAST(NULL AS VARCHAR) AS corrupt_record FROM elements
  UNION ALL
  SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, file_path, content
  FROM checked WHERE NOT ok
)"""

INGEST_JSON_FILES_SQL = "WITH " + _prelude(
    source=DAY_FILES + ",\nsrc AS (SELECT * EXCLUDE (file_path, corrupt_record) FROM records WHERE corrupt_record IS NULL)"
) + " SELECT * FROM raw"

INGEST_TOPIC_SQL = f"WITH {_prelude(source=_DECODED_MESSAGES)} SELECT * FROM raw"

# The raw layer of every day of the span, each day stamped as its own load.
_SPAN_RAW = f"""WITH {_prelude("transaction_date >= TIMESTAMP '2024-01-01' AND transaction_date < TIMESTAMP '2024-04-01'")},
span_raw AS (
  SELECT * REPLACE (
           'batch_' || strftime(CAST(transaction_date AS DATE), '%Y-%m-%d') || '_'
             || CAST(epoch_ms(CAST(CAST(transaction_date AS DATE) AS TIMESTAMP) + INTERVAL 26 HOUR) AS VARCHAR) AS batch_id,
           CAST(transaction_date AS DATE) AS processing_date,
           CAST(CAST(transaction_date AS DATE) AS TIMESTAMP) + INTERVAL 26 HOUR AS ingestion_timestamp)
  FROM raw
)"""

PARTITION_SCAN_SQL = f"""{_SPAN_RAW}
SELECT * FROM span_raw WHERE processing_date BETWEEN DATE '2024-02-12' AND DATE '2024-02-18'"""

CLUSTERED_REWRITE_SQL = f"{_SPAN_RAW} SELECT * FROM span_raw"

COMPACT_PARTITIONS_SQL = f"""{_SPAN_RAW}
SELECT processing_date, entity_type, count(*) AS rows, CAST(ceil(count(*) / 100000.0) AS BIGINT) AS files
FROM span_raw GROUP BY 1, 2"""

PARTITIONED_WRITE_SQL = f"""WITH {_prelude(_ON_DAY)}
SELECT processing_date, entity_type, count(*) AS rows FROM raw GROUP BY 1, 2"""

MATERIALIZE_LAYERS_SQL = f"""WITH {_prelude(_ON_DAY)}, {_agg()}
SELECT 'stg_compliance_transactions' AS name, 'view' AS kind, (SELECT count(*) FROM staged) AS rows
UNION ALL SELECT 'int_compliance_risk_analysis', 'table', (SELECT count(*) FROM marked)
UNION ALL SELECT 'fct_compliance_transactions', 'table', (SELECT count(*) FROM staged)"""

LINEAGE_TRACE_SQL = f"""WITH {_prelude(_ON_DAY)},
r AS (SELECT id, count(*) AS raw_rows, max(batch_id) AS batch_id,
             count(*) FILTER (WHERE trim(id, ' ') <> '' AND entity_id IS NOT NULL AND trim(entity_id, ' ') <> '') AS kept
      FROM raw GROUP BY id)
SELECT id, raw_rows, kept AS staging_rows, kept AS fact_rows, batch_id, CASE WHEN kept > 0 THEN {_RUN} END AS run_id FROM r"""

TABLE_DIFF_SQL = """
WITH norm AS (
  SELECT id, timezone('UTC', transaction_date) AS transaction_date, entity_id, entity_type, transaction_type, amount,
         currency, status, risk_score, compliance_flags, list_sort(map_entries(metadata)) AS metadata,
         timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at, source_system, batch_id,
         side
  FROM (
    SELECT *, 1 AS side FROM txn_source WHERE id IN (SELECT id FROM txn_reload)
    UNION ALL
    SELECT *, -1 FROM txn_reload
  )
),
net AS (
  SELECT * EXCLUDE (side), sum(side) AS n FROM norm
  GROUP BY ALL HAVING sum(side) <> 0
)
SELECT * EXCLUDE (metadata, n), map_from_entries(metadata) AS metadata,
       CASE WHEN n > 0 THEN 'left' ELSE 'right' END AS side, CAST(abs(n) AS BIGINT) AS copies
FROM net"""

# Change history: one open version per id from each snapshot, the second
# closing and replacing changed versions.
_SNAPSHOTS = """
s1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, timezone('UTC', transaction_date) AS transaction_date, entity_id, entity_type, transaction_type, amount,
           currency, status, risk_score, compliance_flags, metadata, timezone('UTC', created_at) AS created_at,
           source_system, timezone('UTC', updated_at) AS updated_at,
           row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
             transaction_date DESC NULLS LAST, entity_id DESC NULLS LAST, entity_type DESC NULLS LAST,
             transaction_type DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST,
             risk_score DESC NULLS LAST, compliance_flags DESC NULLS LAST, list_sort(map_entries(metadata)) DESC NULLS LAST,
             created_at DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM txn_source WHERE id IS NOT NULL AND trim(id, ' ') <> ''
  ) WHERE rn = 1
),
s2 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, timezone('UTC', transaction_date) AS transaction_date, entity_id, entity_type, transaction_type, amount,
           currency, status, risk_score, compliance_flags, metadata, timezone('UTC', created_at) AS created_at,
           source_system, timezone('UTC', updated_at) AS updated_at,
           row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
             transaction_date DESC NULLS LAST, entity_id DESC NULLS LAST, entity_type DESC NULLS LAST,
             transaction_type DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST,
             risk_score DESC NULLS LAST, compliance_flags DESC NULLS LAST, list_sort(map_entries(metadata)) DESC NULLS LAST,
             created_at DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM txn_reload WHERE id IS NOT NULL AND trim(id, ' ') <> ''
  ) WHERE rn = 1
),
changed AS (
  SELECT s1.id FROM s1 JOIN s2 USING (id)
  WHERE (s1.transaction_date, s1.entity_id, s1.entity_type, s1.transaction_type, s1.amount, s1.currency, s1.status,
         s1.risk_score, s1.compliance_flags, list_sort(map_entries(s1.metadata)), s1.created_at, s1.source_system)
        IS DISTINCT FROM
        (s2.transaction_date, s2.entity_id, s2.entity_type, s2.transaction_type, s2.amount, s2.currency, s2.status,
         s2.risk_score, s2.compliance_flags, list_sort(map_entries(s2.metadata)), s2.created_at, s2.source_system)
),
hist AS (
  SELECT *, TIMESTAMP '2024-04-01' AS valid_from,
         CASE WHEN id IN (SELECT id FROM changed) THEN TIMESTAMP '2024-04-15' END AS valid_to,
         id NOT IN (SELECT id FROM changed) AS is_current
  FROM s1
  UNION ALL
  SELECT *, TIMESTAMP '2024-04-15', CAST(NULL AS TIMESTAMP), true
  FROM s2 WHERE id IN (SELECT id FROM changed) OR id NOT IN (SELECT id FROM s1)
)"""

SCD2_SNAPSHOT_SQL = f"WITH {_SNAPSHOTS} SELECT * FROM hist"

RELOAD_CHANGE_SUMMARY_SQL = f"""WITH {_SNAPSHOTS}
SELECT * FROM (
  SELECT 'transaction_date' AS column_name, count(*) FILTER (WHERE s1.transaction_date IS DISTINCT FROM s2.transaction_date) AS changed_ids, count(*) AS compared_ids FROM s1 JOIN s2 USING (id)
  UNION ALL SELECT 'entity_id' AS column_name, count(*) FILTER (WHERE s1.entity_id IS DISTINCT FROM s2.entity_id) AS changed_ids, count(*) AS compared_ids FROM s1 JOIN s2 USING (id)
  UNION ALL SELECT 'entity_type' AS column_name, count(*) FILTER (WHERE s1.entity_type IS DISTINCT FROM s2.entity_type) AS changed_ids, count(*) AS compared_ids FROM s1 JOIN s2 USING (id)
  UNION ALL SELECT 'transaction_type' AS column_name, count(*) FILTER (WHERE s1.transaction_type IS DISTINCT FROM s2.transaction_type) AS changed_ids, count(*) AS compared_ids FROM s1 JOIN s2 USING (id)
  UNION ALL SELECT 'amount' AS column_name, count(*) FILTER (WHERE s1.amount IS DISTINCT FROM s2.amount) AS changed_ids, count(*) AS compared_ids FROM s1 JOIN s2 USING (id)
  UNION ALL SELECT 'currency' AS column_name, count(*) FILTER (WHERE s1.currency IS DISTINCT FROM s2.currency) AS changed_ids, count(*) AS compared_ids FROM s1 JOIN s2 USING (id)
  UNION ALL SELECT 'status' AS column_name, count(*) FILTER (WHERE s1.status IS DISTINCT FROM s2.status) AS changed_ids, count(*) AS compared_ids FROM s1 JOIN s2 USING (id)
  UNION ALL SELECT 'risk_score' AS column_name, count(*) FILTER (WHERE s1.risk_score IS DISTINCT FROM s2.risk_score) AS changed_ids, count(*) AS compared_ids FROM s1 JOIN s2 USING (id)
  UNION ALL SELECT 'compliance_flags' AS column_name, count(*) FILTER (WHERE s1.compliance_flags IS DISTINCT FROM s2.compliance_flags) AS changed_ids, count(*) AS compared_ids FROM s1 JOIN s2 USING (id)
  UNION ALL SELECT 'metadata' AS column_name, count(*) FILTER (WHERE list_sort(map_entries(s1.metadata)) IS DISTINCT FROM list_sort(map_entries(s2.metadata))) AS changed_ids, count(*) AS compared_ids FROM s1 JOIN s2 USING (id)
  UNION ALL SELECT 'created_at' AS column_name, count(*) FILTER (WHERE s1.created_at IS DISTINCT FROM s2.created_at) AS changed_ids, count(*) AS compared_ids FROM s1 JOIN s2 USING (id)
  UNION ALL SELECT 'source_system' AS column_name, count(*) FILTER (WHERE s1.source_system IS DISTINCT FROM s2.source_system) AS changed_ids, count(*) AS compared_ids FROM s1 JOIN s2 USING (id)
)"""

AS_OF_READ_SQL = f"""WITH {_SNAPSHOTS}
SELECT * EXCLUDE (valid_from, valid_to, is_current) FROM hist
WHERE valid_from <= TIMESTAMP '2024-04-20' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-04-20')"""

EXPIRE_VERSIONS_SQL = f"""WITH {_SNAPSHOTS}
SELECT * FROM hist WHERE valid_to IS NULL OR valid_to >= TIMESTAMP '2024-04-20'"""

ENTITY_MASTER_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT entity_id, entity_type, legal_name, country_code, segment,
         coalesce(try_strptime(updated_at, '%Y-%m-%d %H:%M:%S'), try_strptime(updated_at, '%Y-%m-%dT%H:%M:%S'),
                  try_strptime(updated_at, '%d/%m/%Y %H:%M')) AS valid_from
  FROM entity_master
)
SELECT *, lead(valid_from) OVER (PARTITION BY entity_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY entity_id ORDER BY valid_from) IS NULL AS is_current
FROM v WHERE valid_from IS NOT NULL"""

RETENTION_SPLIT_SQL = f"""WITH {_prelude()}
SELECT transaction_id, entity_id, transaction_date,
       CASE WHEN transaction_date < TIMESTAMP '2024-02-15' THEN 'expired'
            WHEN transaction_date < TIMESTAMP '2030-02-15' THEN 'archive' ELSE 'keep' END AS retention_class
FROM staged"""


def _daily_profiles(source: str = _SOURCE_TABLE) -> str:
    """The profile of every day and entity of the span, each day loaded on its own."""
    agg = _AGG.replace("FROM staged", "FROM dstaged").format(keys="processing_date, entity_id, entity_type", as_of=_AS_OF, composite=_COMPOSITE)
    return f"""WITH {_prelude("transaction_date >= TIMESTAMP '2024-01-01' AND transaction_date < TIMESTAMP '2024-04-01'", source)},
dstaged AS (SELECT * REPLACE (CAST(transaction_date AS DATE) AS processing_date) FROM staged),
{agg}
{_profile_select("processing_date", "CAST(processing_date AS TIMESTAMP) + INTERVAL 26 HOUR")}"""


DAILY_BACKFILL_SQL = _daily_profiles()

# The source table after the reload's rows were merged into their days by id.
_CORRECTED_TABLE = _SOURCE_TABLE.replace("src AS", "loaded AS") + """,
rl AS (
  SELECT DISTINCT id, timezone('UTC', transaction_date) AS transaction_date, entity_id, entity_type, transaction_type,
         amount, currency, status, risk_score, compliance_flags, metadata,
         timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at, source_system, batch_id
  FROM txn_reload
),
src AS (
  SELECT s.* FROM loaded s ANTI JOIN rl r ON s.id = r.id AND CAST(s.transaction_date AS DATE) = CAST(r.transaction_date AS DATE)
  UNION ALL
  SELECT r.* FROM loaded s JOIN rl r ON s.id = r.id AND CAST(s.transaction_date AS DATE) = CAST(r.transaction_date AS DATE)
  UNION ALL
  SELECT r.* FROM rl r ANTI JOIN loaded s ON s.id = r.id AND CAST(s.transaction_date AS DATE) = CAST(r.transaction_date AS DATE)
)"""

_RESTATED = ["total_transactions", "total_amount_usd", "entity_risk_classification", "composite_risk_score"]

CORRECTION_RUN_SQL = f"""WITH b AS ({DAILY_BACKFILL_SQL}), a AS ({_daily_profiles(_CORRECTED_TABLE)})
SELECT coalesce(b.processing_date, a.processing_date) AS processing_date, coalesce(b.entity_id, a.entity_id) AS entity_id,
       coalesce(b.entity_type, a.entity_type) AS entity_type,
       {", ".join(f"b.{c} AS before_{c}, a.{c} AS after_{c}" for c in _RESTATED)}
FROM b FULL JOIN a ON b.processing_date = a.processing_date AND b.entity_id = a.entity_id AND b.entity_type IS NOT DISTINCT FROM a.entity_type
WHERE {" OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in _RESTATED)}"""

RELOAD_DAY_SQL = f"""WITH {_prelude(_ON_DAY)},
rl AS (
  SELECT DISTINCT id, timezone('UTC', transaction_date) AS transaction_date, entity_id,
         upper(trim(entity_type, ' ')) AS entity_type, upper(trim(transaction_type, ' ')) AS transaction_type, amount,
         upper(trim(currency, ' ')) AS currency,
         CAST(CASE upper(trim(currency, ' ')) WHEN 'BRL' THEN amount * 0.19 WHEN 'EUR' THEN amount * 1.08 ELSE amount END AS DOUBLE) AS amount_usd,
         upper(trim(status, ' ')) AS status, risk_score,
         CASE WHEN risk_score >= 80 THEN 'HIGH' WHEN risk_score >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
         compliance_flags,
         (coalesce(risk_score >= 70, false) OR coalesce(list_contains(compliance_flags, 'SUSPICIOUS'), false)) AS requires_review,
         metadata, timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at, source_system,
         'batch_2024-02-15_1708135200000' AS batch_id, {_DAY} AS processing_date,
         TIMESTAMP '2024-02-17 02:00:00' AS ingestion_timestamp
  FROM txn_reload
  WHERE timezone('UTC', transaction_date) >= {_DAY_START} AND timezone('UTC', transaction_date) < {_DAY_END}
)
SELECT * FROM raw WHERE id IS NULL OR id NOT IN (SELECT id FROM rl)
UNION ALL SELECT rl.* FROM raw JOIN rl ON raw.id = rl.id
UNION ALL SELECT * FROM rl WHERE id NOT IN (SELECT id FROM raw WHERE id IS NOT NULL)"""

AUDIT_RECORD_SQL = f"""WITH {_prelude(_ON_DAY)}
SELECT 'ingestion_1708048800000' AS execution_id, '2024-02-15' AS processing_date, 'ingestion' AS pipeline_stage,
       'compliance_data' AS dataset_name, 'completed' AS status, (SELECT count(*) FROM raw) AS record_count,
       '2024-02-16T02:00:00' AS execution_timestamp, 'jdbc' AS source_type, '/data/raw' AS destination_path,
       'success' AS result"""

STREAM_QUALITY_MONITOR_SQL = f"""WITH {_DECODED_MESSAGES}
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS window_start,
       date_trunc('hour', timezone('UTC', "timestamp")) + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages,
       count(*) FILTER (WHERE corrupt_record IS NOT NULL) AS undecodable,
       count(*) FILTER (WHERE corrupt_record IS NULL AND (id IS NULL OR trim(id, ' ') = '')) AS invalid_id,
       count(*) FILTER (WHERE corrupt_record IS NULL AND (entity_id IS NULL OR trim(entity_id, ' ') = '')) AS invalid_entity_id,
       count(*) FILTER (WHERE corrupt_record IS NULL AND amount < 0) AS negative_amount,
       count(*) FILTER (WHERE corrupt_record IS NULL AND (risk_score < 0 OR risk_score > 100)) AS invalid_risk_score
FROM decoded GROUP BY 1, 2"""

REQUIRED_COLUMNS_SQL = """
SELECT c AS column_name, c IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'txn_source') AS present
FROM (VALUES ('id'), ('transaction_date'), ('entity_id'), ('entity_type'), ('transaction_type'), ('status'),
             ('created_at'), ('updated_at'), ('source_system'), ('batch_id')) v(c)"""


# Rule evaluation: each layer as (row, column, value as text) cells, checked
# against the configured rules of that layer.
_LAYER_COLUMNS = {
    "raw": RAW_COLUMNS,
    "staging": STAGED_COLUMNS,
    "profile": PROFILE_COLUMNS,
    "fact": FACT_COLUMNS,
}


def _cells(layer: str, cte: str) -> str:
    cols = _LAYER_COLUMNS[layer]
    names = ", ".join(f"'{c}'" for c in cols)
    values = ", ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    return f"SELECT '{layer}' AS layer, _row, unnest([{names}]) AS column_name, unnest([{values}]) AS v FROM (SELECT row_number() OVER () AS _row, * FROM {cte})"


_FAILS = """CASE r.kind
  WHEN 'not_null' THEN c.v IS NULL
  WHEN 'range' THEN c.v IS NOT NULL AND ((r.min_value IS NOT NULL AND TRY_CAST(c.v AS DOUBLE) < r.min_value)
                                      OR (r.max_value IS NOT NULL AND TRY_CAST(c.v AS DOUBLE) > r.max_value))
  WHEN 'in_set' THEN c.v IS NOT NULL AND NOT list_contains(r.allowed, c.v)
  WHEN 'length' THEN c.v IS NOT NULL AND ((r.min_value IS NOT NULL AND length(c.v) < r.min_value)
                                       OR (r.max_value IS NOT NULL AND length(c.v) > r.max_value))
END"""


def _rule_results(layers: dict[str, str]) -> str:
    """CTEs ``cells``, ``layer_rows`` and ``results`` for the given layer CTEs."""
    cells = "\nUNION ALL\n".join(_cells(name, cte) for name, cte in layers.items())
    counts = "\nUNION ALL\n".join(f"SELECT '{name}' AS layer, count(*) AS n FROM {cte}" for name, cte in layers.items())
    return f"""
cells AS ({cells}),
layer_rows AS ({counts}),
results AS (
  SELECT r.rule_id, r.layer, r.column_name, r.kind, r.severity, lr.n AS rows_checked,
         (SELECT count(*) FROM cells c WHERE c.layer = r.layer AND c.column_name = r.column_name AND {_FAILS}) AS rows_failed
  FROM dq_rules r JOIN layer_rows lr ON lr.layer = r.layer
)"""


_FACT_SELECT = """
SELECT s.transaction_id, s.entity_id, s.entity_type, s.transaction_date, CAST(s.transaction_date AS DATE) AS transaction_date_key,
       CAST(year(s.transaction_date) AS INTEGER) AS transaction_year, CAST(month(s.transaction_date) AS INTEGER) AS transaction_month,
       CAST(day(s.transaction_date) AS INTEGER) AS transaction_day, CAST(hour(s.transaction_date) AS INTEGER) AS transaction_hour,
       CAST(dayofweek(s.transaction_date) + 1 AS INTEGER) AS transaction_day_of_week,
       s.transaction_type, s.currency, s.status, s.source_system, s.amount, s.amount_usd, s.risk_score, s.risk_level,
       p.avg_risk_score AS entity_avg_risk_score, p.max_risk_score AS entity_max_risk_score,
       p.high_risk_percentage AS entity_high_risk_percentage, p.composite_risk_score AS entity_composite_risk_score,
       s.compliance_flags, s.requires_review, p.is_critical_risk, p.has_pending_reviews, p.has_suspicious_activity,
       p.is_inactive_entity, p.total_transactions AS entity_total_transactions, p.total_amount_usd AS entity_total_amount_usd,
       p.high_risk_count AS entity_high_risk_count, p.medium_risk_count AS entity_medium_risk_count,
       p.low_risk_count AS entity_low_risk_count, p.requires_review_count AS entity_requires_review_count,
       p.suspicious_count AS entity_suspicious_count, p.entity_risk_classification,
       p.first_transaction_date AS entity_first_transaction_date, p.last_transaction_date AS entity_last_transaction_date,
       p.days_since_last_transaction AS entity_days_since_last_transaction, s.has_negative_amount, s.has_invalid_risk_score,
       s.batch_id, s.processing_date, s.ingestion_timestamp, s.loaded_at, s.run_id,
       DATE '2024-02-15' AS mart_processing_date, TIMESTAMP '2024-02-16 02:00:00' AS mart_loaded_at
FROM staged s LEFT JOIN prof p ON s.entity_id = p.entity_id AND s.entity_type = p.entity_type"""

TRANSACTION_FACT_SQL = f"""WITH {_prelude(_ON_DAY)}, {_agg()}, prof AS ({_profile_select(_DAY, _CLOCK)}) {_FACT_SELECT}"""

_WHOLE_LAYERS = f"""WITH {_prelude()}, {_agg()},
prof AS ({_profile_select(_SPAN_END, _CLOCK)}),
fact AS ({_FACT_SELECT}),
{_rule_results({"raw": "raw", "staging": "staged", "profile": "prof", "fact": "fact"})}"""

RULE_SUITE_SQL = f"""{_WHOLE_LAYERS}
SELECT rule_id, layer, column_name, kind, severity, rows_checked, rows_failed, rows_failed = 0 AS passed FROM results"""

RUN_ALERTS_SQL = f"""WITH h AS ({RUN_HISTORY_SQL}), rules AS ({RULE_SUITE_SQL})
SELECT 'RUN_FAILED' AS alert, 'error' AS severity, dag_id, run_id, stage, try_number, execution_date,
       CAST(NULL AS VARCHAR) AS rule_id, CAST(NULL AS VARCHAR) AS layer, CAST(NULL AS BIGINT) AS rows_failed, ended_at AS raised_at
FROM h WHERE status = 'failed'
UNION ALL
SELECT 'SLA_BREACH', 'error', dag_id, run_id, stage, try_number, execution_date, NULL, NULL, NULL, started_at + INTERVAL 2 HOUR
FROM h WHERE coalesce(ended_at, TIMESTAMP '2024-04-01') > started_at + INTERVAL 2 HOUR
UNION ALL
SELECT 'RULE_FAILED', severity, NULL, NULL, NULL, NULL, NULL, rule_id, layer, rows_failed, NULL FROM rules WHERE rows_failed > 0"""

QUALITY_GATE_SQL = f"""{_WHOLE_LAYERS},
layers AS (SELECT * FROM (VALUES (0, 'raw'), (1, 'staging'), (2, 'profile'), (3, 'fact')) v(o, layer)),
g AS (
  SELECT layer, count(*) AS rules, count(*) FILTER (WHERE rows_failed = 0) AS rules_passed,
         count(*) FILTER (WHERE rows_failed > 0 AND severity = 'error') AS error_failures
  FROM results GROUP BY layer
)
SELECT l.layer, coalesce(g.rules, 0) AS rules, coalesce(g.rules_passed, 0) AS rules_passed,
       CASE WHEN g.rules > 0 THEN {_pct('g.rules_passed', 'g.rules')} END AS pass_rate,
       coalesce(g.error_failures, 0) AS error_failures,
       sum(coalesce(g.error_failures, 0)) OVER (ORDER BY l.o ROWS UNBOUNDED PRECEDING) = 0 AS proceed
FROM layers l LEFT JOIN g USING (layer)"""

FAILED_ROWS_SQL = f"""WITH {_prelude()},
numbered AS (SELECT row_number() OVER () AS _row, * FROM raw),
cells AS (
  SELECT _row, unnest([{", ".join(f"'{c}'" for c in RAW_COLUMNS)}]) AS column_name,
         unnest([{", ".join(f"CAST({c} AS VARCHAR)" for c in RAW_COLUMNS)}]) AS v
  FROM numbered
)
SELECT r.rule_id, r.severity, n.id, n.entity_id, n.transaction_date, r.column_name, c.v AS failed_value
FROM dq_rules r JOIN cells c ON r.layer = 'raw' AND c.column_name = r.column_name
JOIN numbered n ON n._row = c._row
WHERE {_FAILS}"""

GATED_DAILY_RUN_SQL = f"""WITH {_prelude(_ON_DAY)}, {_agg()},
prof AS ({_profile_select(_DAY, _CLOCK)}),
fact AS ({_FACT_SELECT}),
{_rule_results({"raw": "raw", "staging": "staged", "profile": "prof", "fact": "fact"})},
ordered AS (
  SELECT *, rows_failed > 0 AND severity = 'error' AS blocking,
         CASE layer WHEN 'raw' THEN 0 WHEN 'staging' THEN 1 WHEN 'profile' THEN 2 ELSE 3 END AS o
  FROM results
),
first_block AS (SELECT coalesce(min(o), 99) AS o FROM ordered WHERE blocking)
SELECT layer, rule_id, severity, rows_checked, rows_failed, rows_failed = 0 AS passed, blocking
FROM ordered WHERE o <= (SELECT o FROM first_block)"""


def _hmac_hex(column: str, secret: bytes) -> str:
    """HMAC-SHA-256 of a text column as lower-case hex, from ``sha256`` over
    binary with the key's inner and outer pads."""
    key = secret.ljust(64, b"\x00")
    inner = bytes(b ^ 0x36 for b in key).hex()
    outer = bytes(b ^ 0x5C for b in key).hex()
    return f"CASE WHEN {column} IS NOT NULL THEN sha256(unhex('{outer}') || unhex(sha256(unhex('{inner}') || encode({column})))) END"


MASK_SENSITIVE_SQL = f"""
SELECT {_hmac_hex("id", b"mask-key-0001")} AS id, timezone('UTC', transaction_date) AS transaction_date,
       {_hmac_hex("entity_id", b"mask-key-0001")} AS entity_id, entity_type, transaction_type, amount, currency, status,
       risk_score, compliance_flags,
       map_from_entries(list_transform(map_entries(metadata), lambda e: struct_pack(key := e.key, value := '****'))) AS metadata,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at, source_system, batch_id
FROM txn_source"""


FLAG_SPELLING_REPORT_SQL = """
WITH f AS (SELECT unnest(compliance_flags) AS flag FROM txn_source)
SELECT flag, upper(trim(flag, ' ')) AS canonical_flag, count(*) AS occurrences,
       upper(trim(flag, ' ')) = 'SUSPICIOUS' AS affects_rules
FROM f WHERE flag IS NOT NULL AND flag <> upper(trim(flag, ' ')) GROUP BY flag"""

SEGMENT_RISK_SUMMARY_SQL = f"""WITH {_prelude()},
versions AS (
  SELECT DISTINCT entity_id, segment, country_code,
         coalesce(try_strptime(updated_at, '%Y-%m-%d %H:%M:%S'), try_strptime(updated_at, '%Y-%m-%dT%H:%M:%S'),
                  try_strptime(updated_at, '%d/%m/%Y %H:%M')) AS t
  FROM entity_master
),
latest AS (
  SELECT entity_id, lower(trim(segment, ' ')) AS segment, upper(trim(country_code, ' ')) AS country_code
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY t DESC) AS rn FROM versions WHERE t IS NOT NULL)
  WHERE rn = 1
),
per_entity AS (
  SELECT entity_id, count(*) AS rows, sum(amount_usd) AS usd, count(*) FILTER (WHERE risk_level = 'HIGH') AS high,
         count(*) FILTER (WHERE coalesce(list_contains(compliance_flags, 'SUSPICIOUS'), false)) AS suspicious
  FROM staged GROUP BY entity_id
),
g AS (
  SELECT l.segment, l.country_code, count(*) AS entities, sum(p.rows) AS transactions,
         CAST(sum(p.usd) AS DECIMAL(28,2)) AS total_amount_usd, sum(p.high) AS high, sum(p.suspicious) AS suspicious_transactions
  FROM per_entity p LEFT JOIN latest l USING (entity_id) GROUP BY 1, 2
)
SELECT segment, country_code, entities, transactions, total_amount_usd, {_pct('high', 'transactions')} AS high_risk_percentage,
       suspicious_transactions
FROM g"""


INGEST_BY_SOURCE_SQL = " UNION ALL ".join(
    f"SELECT '{kind}' AS source_type, * FROM ({sql})"
    for kind, sql in {"jdbc": INGEST_DAY_SQL, "json": INGEST_JSON_FILES_SQL, "kafka": INGEST_TOPIC_SQL}.items()
)

# One row per transaction id: the latest version.
_LATEST_TRANSACTIONS = """latest AS (
  SELECT * FROM staged QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY updated_at DESC NULLS LAST, amount_usd DESC NULLS LAST, transaction_date DESC NULLS LAST, entity_id DESC NULLS LAST) = 1
)"""

STRUCTURING_ALERTS_SQL = f"""WITH {_prelude()}, {_LATEST_TRANSACTIONS},
small AS (SELECT * FROM latest WHERE transaction_date IS NOT NULL AND amount_usd > 0 AND amount_usd <= 100000),
totals AS (
  SELECT entity_id, transaction_date, sum(amount_usd) OVER (
    PARTITION BY entity_id ORDER BY transaction_date
    RANGE BETWEEN INTERVAL '6 days 23 hours 59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW) AS total
  FROM small
)
SELECT entity_id, CAST(transaction_date AS DATE) AS alert_day, count(*) AS hits, min(transaction_date) AS first_hit_at,
       CAST(max(total) AS DECIMAL(28,2)) AS peak_amount_usd
FROM totals WHERE total > 100000 GROUP BY 1, 2"""

_DECISIONS = """decisions AS (
  SELECT transaction_id, timezone('UTC', decided_at) AS decided_at, case_id,
         coalesce(upper(trim(outcome, ' ')) IN ('CONFIRMED_FRAUD', 'CHARGEBACK'), false) AS is_fraud
  FROM fraud_cases
),
frauds AS (
  SELECT transaction_id FROM decisions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, case_id DESC) = 1 AND is_fraud
)"""

FRAUD_TRAINING_TABLE_SQL = f"""WITH {_prelude()}, {_LATEST_TRANSACTIONS}, {_DECISIONS},
t AS (SELECT transaction_id, entity_id, transaction_date, amount_usd FROM latest WHERE transaction_date IS NOT NULL),
states AS (
  SELECT t.entity_id, t.transaction_date, d.is_fraud, d.decided_at,
         lead(d.decided_at) OVER (PARTITION BY transaction_id ORDER BY d.decided_at, d.case_id) AS until
  FROM decisions d JOIN t USING (transaction_id)
),
known AS (
  SELECT t.transaction_id, count(*) AS n FROM t JOIN states s
    ON s.entity_id = t.entity_id AND s.is_fraud AND s.transaction_date < t.transaction_date AND s.decided_at < t.transaction_date
   AND (s.until IS NULL OR s.until >= t.transaction_date)
  GROUP BY 1
)
SELECT transaction_id, entity_id, transaction_date, amount_usd,
       count(*) OVER month AS transactions_30d, CAST(coalesce(sum(amount_usd) OVER month, 0) AS DECIMAL(28,2)) AS amount_usd_30d,
       (epoch_us(transaction_date) - epoch_us(max(transaction_date) OVER earlier)) / 1000000 AS seconds_since_previous,
       coalesce(known.n, 0) AS known_frauds, transaction_id IN (SELECT transaction_id FROM frauds) AS is_fraud
FROM t LEFT JOIN known USING (transaction_id)
WINDOW month AS (PARTITION BY entity_id ORDER BY transaction_date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       earlier AS (PARTITION BY entity_id ORDER BY transaction_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""

REVIEW_THRESHOLD_CURVE_SQL = f"""WITH {_prelude()}, {_DECISIONS},
t AS (
  SELECT transaction_id, max(risk_score) AS score, max(amount_usd) AS usd, bool_or(coalesce(list_contains(compliance_flags, 'SUSPICIOUS'), false)) AS suspicious,
         transaction_id IN (SELECT transaction_id FROM frauds) AS fraud
  FROM staged GROUP BY transaction_id
),
c AS (
  SELECT CAST(k AS INTEGER) AS threshold, count(*) FILTER (f) AS flagged, count(*) FILTER (f AND fraud) AS fraud_flagged,
         count(*) FILTER (NOT f AND fraud) AS fraud_missed, CAST(coalesce(sum(usd) FILTER (NOT f AND fraud), 0) AS DECIMAL(28,2)) AS fraud_usd_missed
  FROM (SELECT k, fraud, usd, suspicious OR coalesce(score >= k, false) AS f FROM range(101) r(k), t) GROUP BY k
)
SELECT *, CASE WHEN flagged > 0 THEN {_pct("fraud_flagged", "flagged")} END AS precision_percentage,
       CASE WHEN fraud_flagged + fraud_missed > 0 THEN {_pct("fraud_flagged", "(fraud_flagged + fraud_missed)")} END AS recall_percentage
FROM c"""

ENTITY_AS_OF_JOIN_SQL = f"""WITH {_prelude()}, versions AS ({ENTITY_MASTER_HISTORY_SQL})
SELECT s.transaction_id, s.entity_id, s.transaction_date, s.amount_usd, v.country_code, v.segment, v.valid_from
FROM staged s LEFT JOIN versions v ON v.entity_id = s.entity_id AND v.valid_from <= s.transaction_date
  AND (v.valid_to IS NULL OR v.valid_to > s.transaction_date)"""

INCREMENTAL_SYNC_SQL = f"""WITH {_prelude()}
SELECT * FROM src
WHERE trim(id, ' ') <> '' AND coalesce(coalesce(updated_at, created_at) < TIMESTAMP '2024-04-22 02:00:00', true)
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST, status DESC NULLS LAST, transaction_date DESC NULLS LAST,
           entity_id DESC NULLS LAST, entity_type DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST,
           currency DESC NULLS LAST, risk_score DESC NULLS LAST, compliance_flags DESC NULLS LAST, metadata DESC NULLS LAST,
           created_at DESC NULLS LAST, updated_at DESC NULLS LAST, source_system DESC NULLS LAST, batch_id DESC NULLS LAST) = 1"""


def reference_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "ingest_job": INGEST_DAY_SQL,
        "staging_transactions": STAGED_DAY_SQL,
        "entity_risk_profile": ENTITY_RISK_PROFILE_SQL,
        "stamp_batch": STAMP_BATCH_SQL,
        "normalize_codes": NORMALIZE_CODES_SQL,
        "convert_to_usd": CONVERT_TO_USD_SQL,
        "risk_level": RISK_LEVEL_SQL,
        "requires_review": REQUIRES_REVIEW_SQL,
        "enrich_transactions": ENRICH_TRANSACTIONS_SQL,
        "staging_clean": STAGING_CLEAN_SQL,
        "quality_flags": QUALITY_FLAGS_SQL,
        "drop_invalid_keys": DROP_INVALID_KEYS_SQL,
        "null_profile": NULL_PROFILE_SQL,
        "entity_statistics": ENTITY_STATISTICS_SQL,
        "entity_risk_mix": ENTITY_RISK_MIX_SQL,
        "entity_recency": ENTITY_RECENCY_SQL,
        "entity_watchlist": ENTITY_WATCHLIST_SQL,
        "entity_classification": ENTITY_CLASSIFICATION_SQL,
        "composite_risk_score": COMPOSITE_RISK_SCORE_SQL,
        "entity_alert_flags": ENTITY_ALERT_FLAGS_SQL,
        "entity_profile_range": ENTITY_PROFILE_RANGE_SQL,
        "entity_dimension": ENTITY_DIMENSION_SQL,
        "risk_alerts": RISK_ALERTS_SQL,
        "top_entities_by_volume": TOP_ENTITIES_BY_VOLUME_SQL,
        "calendar_dimensions": CALENDAR_DIMENSIONS_SQL,
        "transaction_type_risk": TRANSACTION_TYPE_RISK_SQL,
        "daily_activity": DAILY_ACTIVITY_SQL,
        "daily_summary": DAILY_SUMMARY_SQL,
        "moving_average_7": MOVING_AVERAGE_7_SQL,
        "moving_average_30": MOVING_AVERAGE_30_SQL,
        "risk_distribution": RISK_DISTRIBUTION_SQL,
        "weekday_volume": WEEKDAY_VOLUME_SQL,
        "amount_outliers": AMOUNT_OUTLIERS_SQL,
        "high_value_transactions": HIGH_VALUE_TRANSACTIONS_SQL,
        "unconverted_currency_report": UNCONVERTED_CURRENCY_REPORT_SQL,
        "entity_type_conflicts": ENTITY_TYPE_CONFLICTS_SQL,
        "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
        "unique_key_check": UNIQUE_KEY_CHECK_SQL,
        "foreign_key_check": FOREIGN_KEY_CHECK_SQL,
        "volume_check": VOLUME_CHECK_SQL,
        "upsert_by_key": UPSERT_BY_KEY_SQL,
        "run_history": RUN_HISTORY_SQL,
        "recent_runs": RECENT_RUNS_SQL,
        "run_kpis": RUN_KPIS_SQL,
        "run_alerts": RUN_ALERTS_SQL,
        "lookup_load": LOOKUP_LOAD_SQL,
        "topic_decode": TOPIC_DECODE_SQL,
        "ingest_topic": INGEST_TOPIC_SQL,
        "partition_scan": PARTITION_SCAN_SQL,
        "clustered_rewrite": CLUSTERED_REWRITE_SQL,
        "compact_partitions": COMPACT_PARTITIONS_SQL,
        "partitioned_write": PARTITIONED_WRITE_SQL,
        "materialize_layers": MATERIALIZE_LAYERS_SQL,
        "lineage_trace": LINEAGE_TRACE_SQL,
        "table_diff": TABLE_DIFF_SQL,
        "scd2_snapshot": SCD2_SNAPSHOT_SQL,
        "as_of_read": AS_OF_READ_SQL,
        "reload_change_summary": RELOAD_CHANGE_SUMMARY_SQL,
        "expire_versions": EXPIRE_VERSIONS_SQL,
        "entity_master_history": ENTITY_MASTER_HISTORY_SQL,
        "retention_split": RETENTION_SPLIT_SQL,
        "daily_backfill": DAILY_BACKFILL_SQL,
        "transaction_fact": TRANSACTION_FACT_SQL,
        "reload_day": RELOAD_DAY_SQL,
        "audit_record": AUDIT_RECORD_SQL,
        "stream_quality_monitor": STREAM_QUALITY_MONITOR_SQL,
        "required_columns": REQUIRED_COLUMNS_SQL,
        "rule_suite": RULE_SUITE_SQL,
        "quality_gate": QUALITY_GATE_SQL,
        "failed_rows": FAILED_ROWS_SQL,
        "gated_daily_run": GATED_DAILY_RUN_SQL,
        "mask_sensitive": MASK_SENSITIVE_SQL,
        "flag_spelling_report": FLAG_SPELLING_REPORT_SQL,
        "segment_risk_summary": SEGMENT_RISK_SUMMARY_SQL,
        "backfill_by_pass": DAILY_BACKFILL_SQL,
        "correction_run": CORRECTION_RUN_SQL,
        "ingest_by_source": INGEST_BY_SOURCE_SQL,
        "structuring_alerts": STRUCTURING_ALERTS_SQL,
        "fraud_training_table": FRAUD_TRAINING_TABLE_SQL,
        "review_threshold_curve": REVIEW_THRESHOLD_CURVE_SQL,
        "entity_as_of_join": ENTITY_AS_OF_JOIN_SQL,
        "incremental_sync": INCREMENTAL_SYNC_SQL,
    }
