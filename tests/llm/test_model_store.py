"""Tests for saving and loading fitted models."""

import pytest
from pyspark.errors import AnalysisException

from tallylake.llm import queries
from tallylake.llm.inputs import load, load_training_labels
from tallylake.llm.main_text import extract_main_text
from tallylake.llm.model_store import load_model, save_model
from tallylake.llm.page_features import build_prior_model
from tallylake.llm.quality_classifier import score_quality
from tallylake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import collect_by_id


def toxicity_model(spark, data_dir):
    return fit_toxicity_model(
        load(spark, data_dir, "documents"),
        load_training_labels(spark, data_dir, "toxic"),
    )


@pytest.mark.parametrize(
    "fit, apply, table, key",
    [
        (queries.quality_model, score_quality, "documents", "doc_id"),
        (toxicity_model, score_toxicity, "documents", "doc_id"),
        (queries.content_model, extract_main_text, "pages", "page_id"),
    ],
)
def test_save_load_round_trip_preserves_predictions(
    spark, small_dir, tmp_path, fit, apply, table, key
):
    model = fit(spark, small_dir)
    df = load(spark, small_dir, table)
    path = str(tmp_path / "model")
    save_model(spark, model, path)
    assert collect_by_id(apply(df, load_model(spark, path)), key) == collect_by_id(
        apply(df, model), key
    )


def test_save_rejects_existing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, build_prior_model(), str(tmp_path))


# These files are synthetic and intentionally corrupt.
@pytest.mark.parametrize(
    "content", ["", "[1]", '{"kind": "Popen"}', '{"kind": "TreeM', "1\n2"]
)
def test_load_rejects_invalid_model_file(spark, tmp_path, content):
    (tmp_path / "model.txt").write_text(content)
    with pytest.raises(ValueError):
        load_model(spark, str(tmp_path))
