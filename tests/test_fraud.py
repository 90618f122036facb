"""Tests for rule predictions, late label updates, and the accuracy of classifier and anomaly scores on unseen dates."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallylake.fraud import anomalies, classifier, queries, rules
from tallylake.functions.dates import ALL_DAYS, DateRange
from tallylake.warehouse.queries import silver_transactions
from tests.support import (
    assert_same_rows,
    at,
    select_from,
    make_silver_df,
    collect_tuples,
    values,
)

EARLY = DateRange(end=date(2025, 1, 20))
LATER = DateRange(start=date(2025, 1, 21))


def area_under_roc(labeled_scores):
    non_fraud_scores = sorted(
        score for is_fraud, score in labeled_scores if is_fraud is False
    )
    fraud_scores = [score for is_fraud, score in labeled_scores if is_fraud]
    u_statistic = sum(
        (bisect_left(non_fraud_scores, score) + bisect_right(non_fraud_scores, score))
        / 2
        for score in fraud_scores
    )
    return u_statistic / (len(non_fraud_scores) * len(fraud_scores))


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_every_transaction_gets_a_prediction(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    predictions_df = queries.emptied_account_predictions(spark, data_dir)
    columns = "txn_id, 'account_emptied_v1' as rule_version, event_date, is_predicted"
    assert_same_rows(
        predictions_df.drop("predicted_at"),
        select_from(data_dir, "rule_inputs", columns),
    )
    assert len(set(values(predictions_df, "predicted_at"))) <= 1


def test_rerun_overwrites_only_its_own_rule_version(lake):
    transactions_df = make_silver_df(
        lake.spark, {"txn_type": "TRANSFER", "amount": "500", "newbalanceorig": "0"}
    )
    for version, threshold in [("v1", 100), ("v2", 100), ("v2", 500)]:
        rules.store_predictions(
            transactions_df, rules.account_emptied(threshold), version, lake
        )
    predictions_df = (
        lake[rules.PREDICTIONS].read().select("rule_version", "is_predicted")
    )
    assert_same_rows(predictions_df, [("v1", True), ("v2", False)])


def test_classifier_meets_auc_threshold_on_holdout_dates(spark, medium_dir):
    scores_df = queries.fraud_classifier(spark, medium_dir)
    eligible_id_expr = "if(txn_type in ('TRANSFER', 'CASH_OUT') and event_date > '2025-01-20', txn_id, null)"
    expected = [
        row
        for row in collect_tuples(
            select_from(medium_dir, "silver_transactions", eligible_id_expr)
        )
        if row[0]
    ]
    assert_same_rows(scores_df.select("txn_id"), expected)
    assert area_under_roc(collect_tuples(scores_df, "is_fraud", "fraud_score")) >= 0.85


def test_classifier_scores_edge_cases_and_ignores_flag_label_and_lineage(
    spark, awkward_dir, lake
):
    transactions_df = silver_transactions(spark, awkward_dir)
    classifier.train(transactions_df, EARLY, "v1", lake)
    scores = collect_tuples(
        classifier.score(transactions_df, LATER, "v1", lake), "txn_id", "fraud_score"
    )
    assert scores and all(0 <= score <= 1 for _, score in scores)
    assert sorted(values(lake[classifier.CHALLENGER_REPORT].read(), "rule_name")) == [
        "current",
        "model",
    ]

    modified_df = transactions_df.withColumns(
        {"is_fraud": F.lit(True), "is_flagged": F.lit(True), "source_row": F.lit(1)}
    )
    assert_same_rows(
        classifier.score(modified_df, LATER, "v1", lake).select(
            "txn_id", "fraud_score"
        ),
        scores,
    )


def test_single_class_training_data_yields_constant_scores(lake):
    transactions_df = make_silver_df(
        lake.spark, {"txn_type": "TRANSFER"}, {"txn_type": "CASH_OUT", "amount": "99"}
    )
    with pytest.raises(LookupError):
        classifier.score(transactions_df, ALL_DAYS, "v1", lake)
    classifier.train(transactions_df, ALL_DAYS, "v1", lake)
    assert (
        collect_tuples(
            classifier.score(transactions_df, ALL_DAYS, "v1", lake),
            "fraud_score",
            "is_predicted",
        )
        == [(0.0, False)] * 2
    )


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_dir):
    transactions_df = silver_transactions(spark, medium_dir)
    scores_df = anomalies.compute_anomaly_scores(
        transactions_df.drop("is_fraud", "is_flagged")
    )
    assert (
        area_under_roc(
            collect_tuples(
                scores_df.join(transactions_df, "txn_id"), "is_fraud", "anomaly_score"
            )
        )
        >= 0.85
    )


def test_injected_outliers_rank_first_with_reason_and_nulls_do_not(spark):
    baseline = {
        "step": "13",
        "amount": "10",
        "oldbalanceorg": "9000",
        "newbalanceorig": "8990",
    }
    outliers = [
        baseline | {"step": "3"},
        baseline | {"step": "37", "amount": "8000", "newbalanceorig": "1000"},
    ]
    transactions_df = make_silver_df(
        spark,
        *[baseline, baseline | {"step": "37"}] * 30,
        *outliers,
        baseline | {"amount": None}
    )
    ranked_df = anomalies.rank_anomalies_by_day(transactions_df).orderBy(
        "event_date", "anomaly_rank"
    )
    assert values(ranked_df.filter("anomaly_rank = 1"), "main_reason") == [
        "hour",
        "amount",
    ]
    assert values(ranked_df, "anomaly_rank") == [*range(1, 33), *range(1, 32)]


def test_anomaly_scores_are_finite_for_edge_cases(spark, awkward_dir):
    scores = values(
        queries.transaction_anomaly_scores(spark, awkward_dir), "anomaly_score"
    )
    assert scores and all(0 <= score < 100 for score in scores)
