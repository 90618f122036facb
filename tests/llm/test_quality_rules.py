"""Tests for the quality rules against a pure-Python reference and on texts that each violate one threshold."""

import re
from collections import Counter

from tallylake.llm import queries
from tallylake.llm.quality_rules import Threshold, apply_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_df,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_input, collect_tuples, values


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_match_reference_on_input_and_edge_case_texts(
    spark, small_dir, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c",
        "a b a b a",
        *(row["text"] for row in read_input(small_dir, "documents")),
    ]
    results = queries.quality_verdicts(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    ).toArrow()
    assert_same_rows(
        collect_tuples(results.drop_columns("kept")),
        [(n, *reference_counts(text)) for n, text in enumerate(texts)],
    )
    assert (True, True) not in collect_tuples(results.select(["base_failed", "kept"]))


def test_each_threshold_rejects_violating_text(spark):
    lines = [prose(seed, 12) for seed in range(10)]
    repeated_phrase = " ".join(f"la{i}" for i in range(25))
    cases = {
        prose(0, 50): [],
        prose(0, 49): ["n_words"],
        f"{repeated_phrase} {prose(2, 50)} {repeated_phrase}": [],
        f"{repeated_phrase} {prose(2, 49)} {repeated_phrase}": ["repeat_word_ratio"],
        f"{prose(3)} {'x' * 1_000}": ["mean_word_length"],
        f"{prose(3)} {'#' * 13}": ["symbol_ratio"],
        prose(3).upper(): ["stop_word_ratio"],
        prose(3, 200) + "\nagain" * 20: ["dup_line_ratio"],
        "\n".join(f" • {line}" for line in lines): ["bullet_line_ratio"],
        "\n".join(f"{line}... " for line in lines): ["ellipsis_line_ratio"],
    }
    result_df = apply_rules(documents(spark, cases)).orderBy("doc_id")
    assert collect_tuples(result_df, "failed_rules", "kept") == [
        (failed, not failed) for failed in cases.values()
    ]


def test_rules_agree_with_labels_for_texts_of_at_least_fifty_words(spark, medium_dir):
    passed_by_id = dict(
        collect_tuples(
            queries.quality_verdicts(spark, medium_dir).where("n_words >= 50"),
            "doc_id",
            "kept",
        )
    )
    labelled = [
        row for row in read_input(medium_dir, "labels") if row["doc_id"] in passed_by_id
    ]
    assert sum(
        passed_by_id[row["doc_id"]] == row["quality"] for row in labelled
    ) >= 0.99 * len(labelled)


def test_thresholds_and_stop_words_are_configurable(spark):
    thresholds = [Threshold("n_stop_words", minimum=2, from_words=3)]
    result_df = apply_rules(
        documents(spark, ["Och du och", "och du då", "du"]),
        thresholds,
        stop_words=["och"],
    )
    assert values(result_df.orderBy("doc_id"), "kept") == [True, False, True]
    assert values(apply_rules(documents(spark, [None]), []), "kept") == [True]


def test_handles_duplicates_null_ids_and_column_collisions(spark):
    df = make_df(
        spark, "doc_id long, text string", [(1, prose(1)), (1, prose(1)), (None, None)]
    )
    result_df = apply_rules(with_extra_columns(df, "KEPT", "n_words"))
    expected = [(1, 120, True, "clutter")] * 2 + [(None, 0, False, "clutter")]
    assert_same_rows(result_df.select("doc_id", "n_words", "kept", "_fields"), expected)
    assert apply_rules(df.limit(0)).isEmpty()


def test_filtered_plan_has_no_shuffle_or_udf_and_tokenizes_once(
    spark, small_dir, capsys
):
    queries.quality_verdicts(spark, small_dir).where("kept and n_words > 3").explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Exchange|Python|Arrow|Pandas", plan)
        and plan.count(r"[^\x20\x09-\x0D]+") == 1
    )
