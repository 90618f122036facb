"""A supervised fraud classifier, used as a challenger to the hand-written rules.

The model is a logistic regression, so that Risk can explain high scores from its coefficients. Its
features describe only the transaction itself, excluding the upstream flag and lineage columns.
"""

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.fraud.rules import backtest, is_transfer_or_cash_out
from tallylake.functions.dates import DateRange
from tallylake.functions.money import zero_if_null
from tallylake.sources.inputs import from_records
from tallylake.sources.lake import Lake, TableSpec
from tallylake.sources.scratch import stage

MODELS = TableSpec(
    "gold.fraud_models",
    "model_version string, model_path string, cut_off double",
    partition_by=("model_version",),
)
SCORES = TableSpec(
    "gold.fraud_scores",
    """txn_id string, event_date date, is_fraud boolean, is_flagged boolean, amount_eur decimal(18,2),
    fraud_score double, is_predicted boolean, model_version string, predicted_at timestamp""",
    partition_by=("model_version",),
)
CHALLENGER_REPORT = TableSpec(
    "gold.fraud_model_performance",
    """model_version string, rule_name string, caught bigint, missed bigint, false_alarms bigint,
    missed_eur decimal(28,2), catch_rate_pct double, precision_pct double""",
    partition_by=("model_version",),
)
_NUM_THRESHOLD_CANDIDATES = 1_000


def features() -> dict[str, Column]:
    """Return the model's feature expressions over silver transactions. Null features are imputed with 0."""
    amount = F.col("amount_eur")
    balance_before = F.col("sender_balance_before")
    balance_after = F.col("sender_balance_after")
    credited = F.col("receiver_balance_after") - F.col("receiver_balance_before")
    feature_exprs = {
        "log_amount": F.log1p(F.abs(amount)),
        "is_whole_thousands": amount % 1_000 == 0,
        "is_transfer": F.col("txn_type") == "TRANSFER",
        "at_night": F.hour("event_ts") < 6,
        "early_or_late": F.hour("event_ts").isin(6, 7, 22, 23),
        "share_of_balance": F.when(
            amount.between(0, balance_before),
            F.try_divide(amount.cast("double"), balance_before),
        ),
        "takes_whole_balance": amount == balance_before,
        "exceeds_balance": amount > balance_before,
        "starts_empty": balance_before == 0,
        "ends_empty": balance_after == 0,
        "sender_books_differ": F.col("balance_mismatch"),
        "receiver_starts_empty": F.col("receiver_balance_before") == 0,
        "receiver_books_differ": credited != amount,
    }
    return {
        name: zero_if_null(expr.cast("double")) for name, expr in feature_exprs.items()
    }


def train(
    transactions: DataFrame, date_range: DateRange, model_version: str, lake: Lake
) -> None:
    """Fit a model on the labeled transfers and cash-outs in a date range, and save it as `model_version`.

    The saved decision threshold maximises F1 on the training data. Unless both classes are present,
    no model is fitted and the version scores every transaction as 0.
    """
    labeled = transactions.where(
        is_transfer_or_cash_out() & date_range.holds() & F.col("is_fraud").isNotNull()
    )
    training_data = stage(
        labeled.select(
            F.col("is_fraud").cast("double").alias("label"), _feature_vector()
        ),
        "examples",
    )
    model_record = {"model_path": None, "cut_off": 1.0}
    if training_data.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training_data)
        model_record["model_path"] = f"{lake.root}/models/{uuid.uuid4().hex}"
        model_record["cut_off"] = _find_best_threshold(
            _with_fraud_score(training_data, model)
        )
        model.save(model_record["model_path"])
    lake[MODELS].replace_partition(
        model_version, from_records(lake.spark, [model_record], MODELS.columns)
    )


def score(
    transactions: DataFrame, date_range: DateRange, model_version: str, lake: Lake
) -> DataFrame:
    """Score the transfers and cash-outs in a date range with a saved model, and return the stored scores.

    Overwrites that version's previous scores. A backtest of the model against the upstream rule over
    the same dates is written to `CHALLENGER_REPORT`.
    """
    model_record = lake[MODELS].read_partitions([model_version]).first()
    if model_record is None:
        raise LookupError(f"No model has been trained as version {model_version!r}")
    scoring_data = transactions.where(
        is_transfer_or_cash_out() & date_range.holds()
    ).select("*", _feature_vector())
    model = (
        LogisticRegressionModel.load(model_record.model_path)
        if model_record.model_path
        else None
    )
    scored = _with_fraud_score(scoring_data, model).withColumns(
        {
            "is_predicted": F.col("fraud_score") >= model_record.cut_off,
            "predicted_at": F.current_timestamp(),
        }
    )
    stored_scores = lake[SCORES].replace_partition(model_version, scored)
    report = backtest(
        stored_scores,
        {"current": F.col("is_flagged"), "model": F.col("is_predicted")},
        {"scored": date_range},
    )
    lake[CHALLENGER_REPORT].replace_partition(model_version, report)
    return stored_scores


def _feature_vector() -> Column:
    return array_to_vector(F.array(*features().values())).alias("features")


def _with_fraud_score(
    df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    if model is None:
        return df.withColumn("fraud_score", F.lit(0.0))
    # Round for reproducible scores: the low-order bits of the coefficients depend on task completion order.
    return model.transform(df).withColumn(
        "fraud_score", F.round(vector_to_array("probability")[1], 6)
    )


def _find_best_threshold(scored: DataFrame) -> float:
    threshold = (
        F.floor(F.col("fraud_score") * _NUM_THRESHOLD_CANDIDATES)
        / _NUM_THRESHOLD_CANDIDATES
    ).alias("cut_off")
    histogram = scored.groupBy(threshold).agg(
        F.sum("label").alias("fraud"), F.count("*").alias("rows")
    )
    bins = histogram.toPandas().set_index("cut_off").sort_index(ascending=False)
    cumulative_counts = bins.cumsum()
    return float(
        (
            2
            * cumulative_counts["fraud"]
            / (cumulative_counts["rows"] + bins["fraud"].sum())
        ).idxmax()
    )
