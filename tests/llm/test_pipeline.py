"""End-to-end pipeline tests on a corpus that exercises every filter stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallylake.llm.inputs import load
from tallylake.sources.filesystem import Location
from tallylake.sources.scratch import stage
from tests.llm.support import (
    LONG_TEXT,
    replace_words,
    prose,
    with_extra_columns,
    write_corpus,
)
from tests.support import values

BENCHMARK_ITEM = prose("item", 30)


def make_numeric_junk(seed):
    """Generate junk text that passes every quality rule, so only the classifier can reject it."""
    return " ".join(
        word if len(word) < 4 else str(int(word, 36)) for word in prose(seed).split()
    )


def test_each_filter_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    valid_rows = [*((doc_id, prose(doc_id)) for doc_id in range(40)), (40, LONG_TEXT)]
    dropped_by_stage = {
        "quality_rules": [
            (100, None),
            (101, ""),
            (102, prose(102).replace(" ", " | ")),
        ],
        "quality_classifier": [
            (doc_id, make_numeric_junk(doc_id)) for doc_id in range(200, 230)
        ],
        "near_duplicates": [
            (1, prose(1)),
            (300, prose(2)),
            (301, replace_words(prose(3), 60)),
            (None, prose("no ID")),
        ],
        "decontamination": [(400, f"{prose(400)} {BENCHMARK_ITEM} {prose(401)}")],
    }
    rows = valid_rows + [
        row for dropped_rows in dropped_by_stage.values() for row in dropped_rows
    ]
    labels = [
        *((doc_id, 1) for doc_id in range(30)),
        *((doc_id, 0) for doc_id in range(200, 225)),
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(0, BENCHMARK_ITEM)]
    )

    docs_df = with_extra_columns(
        load(spark, data_dir, "documents"),
        "kept",
        "score",
        "component_id",
        "similarity",
        "length",
    )
    columns = docs_df.columns
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, data_dir), name)
        if name in dropped_by_stage:
            for row in dropped_by_stage[name]:
                rows.remove(row)
            assert docs_df.columns == columns
            assert sorted(values(docs_df, "doc_id"), key=str) == sorted(
                (doc_id for doc_id, _ in rows), key=str
            )
    assert (
        set(values(docs_df, "doc_id")) == set(range(41))
        and max(values(docs_df, "length")) == 2048
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()


def test_restart_skips_completed_stages_unless_input_changed(
    spark, tmp_path_factory, monkeypatch
):
    input_dir = tmp_path_factory.mktemp("inputs")
    work_dir = str(tmp_path_factory.mktemp("work"))
    calls, scratch_files = [], []

    def first_stage(spark, docs_df, sf_dir):
        calls.append("first")
        filtered_df = stage(docs_df.filter("doc_id > 0"), "kept")
        scratch_files.extend(filtered_df.inputFiles())
        return filtered_df

    def second_stage(spark, docs_df, sf_dir):
        calls.append("second")
        return (
            docs_df.withColumn("text", F.raise_error("made-up outage"))
            if len(calls) == 2
            else docs_df
        )

    def run_pipeline():
        return sorted(
            values(
                dict(corpus_pipeline.run_stages(spark, str(input_dir), work_dir))[
                    "second"
                ],
                "text",
            )
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    write_corpus(input_dir, documents=list(enumerate("abc")))
    with pytest.raises(Exception, match="made-up outage"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == ["b", "c"] and calls == [
        "first",
        "second",
        "second",
    ]
    assert scratch_files and not any(
        Location(spark, file).exists() for file in scratch_files
    )

    write_corpus(input_dir, documents=list(enumerate("abcd")))
    assert run_pipeline() == ["b", "c", "d"]
