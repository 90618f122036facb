"""Entry points that run each corpus operator with production settings, given a session and an input directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.additive_model import AdditiveModel
from tallylake.llm.decontamination import build_contamination_report
from tallylake.llm.frames import sample_by_hash, filter_by_ids
from tallylake.llm.host_reputation import UrlRule, classify_urls, url_path
from tallylake.llm.inputs import is_held_out, load, load_training_labels
from tallylake.llm.jaccard_join import cluster_near_duplicates
from tallylake.llm.licenses import BASE_PHRASES, scan_licenses
from tallylake.llm.main_text import extract_main_text, fit_content_model
from tallylake.llm.packing import tokenize_into_pieces, pack_pieces
from tallylake.llm.quality_classifier import fit_quality_model, score_quality
from tallylake.llm.quality_rules import BASE_THRESHOLDS, apply_rules
from tallylake.llm.sharding import assign_shards, write_shards
from tallylake.llm.toxicity import fit_toxicity_model, score_toxicity
from tallylake.llm.tree_model import TreeModel
from tallylake.operators.skew import skew_join
from tallylake.sources.scratch import new_scratch_folder, stage

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
NUM_SHARDS = 64
TRAINING_PAGES = 300


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's bad page rate if none matches."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    document_pages = pages.withColumn("doc_id", _doc_id_from_url()).dropna(
        subset="doc_id"
    )
    labelled = skew_join(
        document_pages, load(spark, data_dir, "labels"), ["doc_id"], ["page_id"]
    )
    outcomes = labelled.select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("is_bad")
    )
    return classify_urls(pages, outcomes, URL_RULES).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate its toxic passages."""
    documents = load(spark, data_dir, "documents")
    model = fit_toxicity_model(
        documents, load_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(
        score_toxicity(documents, model), TOXICITY_THRESHOLD, "passages"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to balanced shards, then read them back and return each one's slot, shard and checksum."""
    sharded = assign_shards(
        load(spark, data_dir, "documents"), "doc_id", range(NUM_SHARDS)
    )
    stored = write_shards(sharded, new_scratch_folder(spark, "shards"))
    return stored.select(
        "doc_id",
        "slot",
        "shard",
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    return build_contamination_report(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected using thresholds on its length, symbols, stop words and lines."""
    evaluated = apply_rules(load(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([threshold.measure for threshold in BASE_THRESHOLDS])
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, base_failed.alias("base_failed"), "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the trained quality model."""
    return _select_predictions(
        score_quality(
            load(spark, data_dir, "documents"), quality_model(spark, data_dir)
        ),
        QUALITY_THRESHOLD,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each piece's placement and checksum."""
    pieces = tokenize_into_pieces(load(spark, data_dir, "documents"), tokenizer_file())
    return pack_pieces(
        stage(
            pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
            "pieces",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(
        load(spark, data_dir, "pages"), content_model(spark, data_dir)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, their restrictiveness, and the positions of base phrase matches."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(F.flatten(base_notices["labels"]))), ","
        ).alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 over five-word shingles."""
    return cluster_near_duplicates(load(spark, data_dir, "documents"))


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the labelled documents in `data_dir`, excluding the holdout set."""
    return fit_quality_model(
        load(spark, data_dir, "documents"),
        load_training_labels(spark, data_dir, "quality"),
    )


def content_model(spark: SparkSession, data_dir: str) -> TreeModel:
    """Train the main-text model on a sample of the pages in `data_dir` that have a matching document."""
    pages = (
        load(spark, data_dir, "pages")
        .withColumn("doc_id", _doc_id_from_url())
        .dropna(subset="doc_id")
    )
    sample = sample_by_hash(pages, F.xxhash64("page_id"), TRAINING_PAGES)
    reference_texts = filter_by_ids(
        load(spark, data_dir, "documents"), sample, "left_semi"
    ).withColumnRenamed("text", "main_text")
    return fit_content_model(
        stage(sample.join(reference_texts, "doc_id"), "pages"), TRAINING_PAGES
    )


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def _doc_id_from_url() -> Column:
    """Extract the document ID from the end of a URL path such as `/en/17.html`, or null if there is none."""
    return F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]+)(/|\.html)?$", 1
    ).try_cast("long")


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns
    )
