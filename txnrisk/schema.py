"""Schemas and column orders of every layer.

Layers: source (15 columns as upstream systems send them), raw (20, after
enrichment), staging (24), entity profile (26) and fact (48).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("transaction_date", T.TimestampType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("entity_type", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("compliance_flags", T.ArrayType(T.StringType())),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]
)
SOURCE_COLUMNS = [f.name for f in SOURCE_SCHEMA.fields]

# A load is rejected when any of these is missing (names are case-sensitive).
REQUIRED_COLUMNS = [
    "id",
    "transaction_date",
    "entity_id",
    "entity_type",
    "transaction_type",
    "status",
    "created_at",
    "updated_at",
    "source_system",
    "batch_id",
]

# Codes that are trimmed and upper-cased on ingestion.
CODE_COLUMNS = ["entity_type", "transaction_type", "status", "currency"]

RAW_COLUMNS = [
    "id",
    "transaction_date",
    "entity_id",
    "entity_type",
    "transaction_type",
    "amount",
    "currency",
    "amount_usd",
    "status",
    "risk_score",
    "risk_level",
    "compliance_flags",
    "requires_review",
    "metadata",
    "created_at",
    "updated_at",
    "source_system",
    "batch_id",
    "processing_date",
    "ingestion_timestamp",
]

RAW_SCHEMA = T.StructType(
    [
        SOURCE_SCHEMA["id"],
        SOURCE_SCHEMA["transaction_date"],
        SOURCE_SCHEMA["entity_id"],
        SOURCE_SCHEMA["entity_type"],
        SOURCE_SCHEMA["transaction_type"],
        SOURCE_SCHEMA["amount"],
        SOURCE_SCHEMA["currency"],
        T.StructField("amount_usd", T.DoubleType()),
        SOURCE_SCHEMA["status"],
        SOURCE_SCHEMA["risk_score"],
        T.StructField("risk_level", T.StringType()),
        SOURCE_SCHEMA["compliance_flags"],
        T.StructField("requires_review", T.BooleanType()),
        SOURCE_SCHEMA["metadata"],
        SOURCE_SCHEMA["created_at"],
        SOURCE_SCHEMA["updated_at"],
        SOURCE_SCHEMA["source_system"],
        SOURCE_SCHEMA["batch_id"],
        T.StructField("processing_date", T.DateType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)

CLEAN_COLUMNS = [
    "transaction_id",
    "entity_id",
    "batch_id",
    "transaction_date",
    "created_at",
    "updated_at",
    "processing_date",
    "entity_type",
    "transaction_type",
    "amount",
    "currency",
    "amount_usd",
    "status",
    "risk_score",
    "risk_level",
    "compliance_flags",
    "requires_review",
    "metadata",
    "source_system",
    "ingestion_timestamp",
]

STAGED_COLUMNS = CLEAN_COLUMNS + [
    "has_negative_amount",
    "has_invalid_risk_score",
    "loaded_at",
    "run_id",
]

ENTITY_KEYS = ["entity_id", "entity_type"]

PROFILE_COLUMNS = [
    "processing_date",
    "loaded_at",
    "run_id",
    "entity_id",
    "entity_type",
    "total_transactions",
    "total_amount_usd",
    "avg_risk_score",
    "max_risk_score",
    "min_risk_score",
    "stddev_risk_score",
    "high_risk_count",
    "medium_risk_count",
    "low_risk_count",
    "high_risk_percentage",
    "requires_review_count",
    "suspicious_count",
    "first_transaction_date",
    "last_transaction_date",
    "days_since_last_transaction",
    "entity_risk_classification",
    "composite_risk_score",
    "is_critical_risk",
    "has_pending_reviews",
    "has_suspicious_activity",
    "is_inactive_entity",
]

FACT_COLUMNS = [
    "transaction_id",
    "entity_id",
    "entity_type",
    "transaction_date",
    "transaction_date_key",
    "transaction_year",
    "transaction_month",
    "transaction_day",
    "transaction_hour",
    "transaction_day_of_week",
    "transaction_type",
    "currency",
    "status",
    "source_system",
    "amount",
    "amount_usd",
    "risk_score",
    "risk_level",
    "entity_avg_risk_score",
    "entity_max_risk_score",
    "entity_high_risk_percentage",
    "entity_composite_risk_score",
    "compliance_flags",
    "requires_review",
    "is_critical_risk",
    "has_pending_reviews",
    "has_suspicious_activity",
    "is_inactive_entity",
    "entity_total_transactions",
    "entity_total_amount_usd",
    "entity_high_risk_count",
    "entity_medium_risk_count",
    "entity_low_risk_count",
    "entity_requires_review_count",
    "entity_suspicious_count",
    "entity_risk_classification",
    "entity_first_transaction_date",
    "entity_last_transaction_date",
    "entity_days_since_last_transaction",
    "has_negative_amount",
    "has_invalid_risk_score",
    "batch_id",
    "processing_date",
    "ingestion_timestamp",
    "loaded_at",
    "run_id",
    "mart_processing_date",
    "mart_loaded_at",
]

# Binary messages as a topic reader returns them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("execution_id", T.StringType()),
        T.StructField("processing_date", T.StringType()),
        T.StructField("pipeline_stage", T.StringType()),
        T.StructField("dataset_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("execution_timestamp", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("destination_path", T.StringType()),
        T.StructField("result", T.StringType()),
    ]
)

LOOKUP_COLUMNS = [
    "entity_id",
    "entity_type",
    "legal_name",
    "country_code",
    "segment",
    "created_at",
    "updated_at",
]
