"""Learned transaction risk model: a logistic regression that estimates how
likely a transaction is to carry the SUSPICIOUS compliance flag.

The upstream score and the rule-based review flag are fixed thresholds; the
model instead learns from the flags analysts have already set which mix of
score, amount, type, channel and timing goes with suspicious activity, and
gives every transaction a probability. No feature is taken from the flag
list itself (not even its length or other flags), since the label is read
from it.

Features are built-in column expressions (one codegen stage per row); the
categorical columns are indexed and one-hot encoded by Spark ML, and the
model is fitted with Spark ML's distributed L-BFGS, so every step runs on
the executors. The model itself is a few dozen coefficients.

Rows are split into training and held-out rows by a hash of the transaction
key, not by a random draw: a retried task after a lost executor puts every
row on the same side again, and all copies and versions of one transaction
fall on the same side, so held-out rows never leak into training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.text import trim_spaces
from txnrisk.session import workspace

# Categorical inputs (normalised text), one-hot encoded.
CATEGORICAL = ["transaction_type", "currency", "status", "entity_type", "channel", "score_band", "hour_of_day", "weekday"]
# Numeric inputs, already scaled to comparable ranges.
NUMERIC = [
    "score_scaled",
    "score_missing",
    "score_out_of_range",
    "log_amount_usd",
    "amount_missing",
    "is_refund",
    "record_lag_days",
    "no_metadata",
]
SCORED_COLUMNS = [
    "transaction_id",
    "entity_id",
    "transaction_date",
    "transaction_type",
    "amount_usd",
    "risk_score",
    "is_suspicious",
    "held_out",
    "suspicious_probability",
    "model_risk_score",
]


@dataclass(frozen=True)
class ModelSettings:
    """Training settings of the risk model."""

    # Rows fall into ``split_buckets`` hash buckets; the first
    # ``held_out_buckets`` are held out. ``training_buckets`` of the rest
    # train the model (all of them when None); every row is scored either way.
    split_buckets: int = 5
    held_out_buckets: int = 1
    training_buckets: int | None = None
    max_iter: int = 100
    reg_param: float = 0.001
    # Label: this compliance flag, compared after trimming and upper-casing.
    label_flag: str = "SUSPICIOUS"


DEFAULT_MODEL = ModelSettings()


def _flag_present(flags: Column, flag: str) -> Column:
    """True when any element equals ``flag`` after trimming and upper-casing; never null."""
    return F.coalesce(F.exists(flags, lambda x: F.upper(trim_spaces(x)) == F.lit(flag)), F.lit(False))


def _as_double(c: Column) -> Column:
    return c.cast("double")


def code(name: str) -> Column:
    """A code column with null as its own category."""
    return F.coalesce(F.col(name), F.lit("(none)"))


def model_features(enriched: DataFrame, settings: ModelSettings = DEFAULT_MODEL) -> DataFrame:
    """Label, split and feature columns of enriched (raw-layer) transactions.

    Nothing but the label is read from ``compliance_flags``. Every row is
    kept: a missing input becomes a neutral value plus an
    indicator, and a missing code becomes its own category."""
    score = F.col("risk_score")
    clipped = F.least(F.greatest(score, F.lit(0)), F.lit(100))
    amount = F.col("amount_usd")
    split_key = F.xxhash64(trim_spaces(F.col("id")), F.col("transaction_date"), trim_spaces(F.col("entity_id")))
    bucket = F.pmod(split_key, F.lit(settings.split_buckets))
    return enriched.select(
        F.col("id").alias("transaction_id"),
        "entity_id",
        "transaction_date",
        "transaction_type",
        "amount_usd",
        "risk_score",
        _flag_present(F.col("compliance_flags"), settings.label_flag).alias("is_suspicious"),
        (bucket < F.lit(settings.held_out_buckets)).alias("held_out"),
        bucket.alias("split_bucket"),
        code("transaction_type").alias("f_transaction_type"),
        code("currency").alias("f_currency"),
        code("status").alias("f_status"),
        code("entity_type").alias("f_entity_type"),
        F.coalesce(F.lower(trim_spaces(F.col("metadata").getItem("channel"))), F.lit("(none)")).alias("f_channel"),
        F.coalesce(F.floor(clipped / F.lit(10)).cast("string"), F.lit("(none)")).alias("f_score_band"),
        F.coalesce(F.hour("transaction_date").cast("string"), F.lit("(none)")).alias("f_hour_of_day"),
        F.coalesce(F.dayofweek("transaction_date").cast("string"), F.lit("(none)")).alias("f_weekday"),
        _as_double(F.coalesce(clipped, F.lit(0)) / F.lit(100)).alias("score_scaled"),
        _as_double(score.isNull()).alias("score_missing"),
        _as_double(F.coalesce((score < 0) | (score > 100), F.lit(False))).alias("score_out_of_range"),
        F.coalesce(F.log1p(F.abs(_as_double(amount))), F.lit(0.0)).alias("log_amount_usd"),
        _as_double(amount.isNull()).alias("amount_missing"),
        _as_double(F.coalesce(amount < 0, F.lit(False))).alias("is_refund"),
        _as_double(
            F.coalesce(
                F.least(F.greatest(F.datediff("created_at", "transaction_date"), F.lit(0)), F.lit(30)), F.lit(0)
            )
        ).alias("record_lag_days"),
        _as_double(F.coalesce(F.size("metadata") <= 0, F.lit(True))).alias("no_metadata"),
    ).withColumn("label", _as_double(F.col("is_suspicious")))


def risk_pipeline(settings: ModelSettings = DEFAULT_MODEL) -> Pipeline:
    """Index and one-hot encode the codes, assemble the vector, fit the regression."""
    index_in = [f"f_{c}" for c in CATEGORICAL]
    index_out = [f"i_{c}" for c in CATEGORICAL]
    onehot_out = [f"v_{c}" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            # Alphabetical order keeps the encoding the same on every run.
            StringIndexer(inputCols=index_in, outputCols=index_out, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=index_out, outputCols=onehot_out, handleInvalid="keep"),
            VectorAssembler(inputCols=onehot_out + NUMERIC, outputCol="features"),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                maxIter=settings.max_iter,
                regParam=settings.reg_param,
                elasticNetParam=0.0,
                standardization=True,
            ),
        ]
    )


def train(features: DataFrame, settings: ModelSettings = DEFAULT_MODEL) -> PipelineModel:
    """Fit the model on the training rows (those not held out, limited to
    the first ``training_buckets`` of them when that is set), stored in a
    new folder under the checkpoint root and read back from there.

    One pass learns the category lists; the regression then packs the
    assembled vectors into blocks that it caches (memory, spilling to disk)
    for the optimiser's passes and releases afterwards. Only the vectors
    are cached, not the wider input rows; a lost block is recomputed from
    the scan, and the hash split gives the same rows again."""
    training = features.where(~F.col("held_out"))
    if settings.training_buckets is not None:
        last = settings.held_out_buckets + settings.training_buckets
        training = training.where(F.col("split_bucket") < F.lit(last))
    fitted = risk_pipeline(settings).fit(training)
    # A freshly fitted regression keeps its training summary, which refers
    # to the session; the scoring tasks would have to ship it. The stored
    # model (in the shared checkpoint folder) carries coefficients only.
    path = workspace(features.sparkSession, "risk-model")
    save_model(fitted, path)
    return load_model(path)


def save_model(model: PipelineModel, path: str) -> None:
    """Store a trained model (category lists and coefficients) at ``path``,
    replacing an earlier model there, so that later loads are scored
    without training again."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """A model stored by ``save_model``."""
    return PipelineModel.load(path)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every row with its suspicious probability and a 0–100 model score."""
    scored = model.transform(features)
    probability = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        *SCORED_COLUMNS[:-2],
        probability.alias("suspicious_probability"),
        F.round(probability * F.lit(100)).cast("int").alias("model_risk_score"),
    )


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the probability on the held-out rows."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="suspicious_probability", labelCol="label", metricName="areaUnderROC"
    )
    held = scored.where(F.col("held_out")).select(
        "suspicious_probability", F.col("is_suspicious").cast("double").alias("label")
    )
    return evaluator.evaluate(held)


def score_transactions(enriched: DataFrame, settings: ModelSettings = DEFAULT_MODEL) -> DataFrame:
    """Train on the training rows of ``enriched`` and score all of its rows."""
    features = model_features(enriched, settings)
    return score(train(features, settings), features)
