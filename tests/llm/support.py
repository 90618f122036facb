"""Helpers for building small test corpora. All text is synthetic; malformed and offensive samples are intentional."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.llm.inputs import SCHEMAS
from tallylake.sources.inputs import from_records, input_path

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, words=120):
    """Generate synthetic text in which about 30% of the words are English stop words."""
    rng = random.Random(seed)
    pseudowords = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    )
    return " ".join(
        rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < 0.3 else word
        for word in pseudowords
    )


def replace_words(text, *positions):
    """Return the text with "x" appended to the words at the given positions."""
    return " ".join(
        f"{word}x" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


LONG_TEXT = prose("long", 40_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two  WORDS",
    "two words",
    "\x00 \x00\x00 nul\x00",
    "Ünï çödé İ ſ K 😀 a\u00a0b c\u2003d e\x85f\x1cg",
    "a a a a a a a a",
    "line\r\nline\nline\n\n \nline\n",
    "x" * 100_000,
    LONG_TEXT,
]


def documents(spark, texts):
    """Create a documents DataFrame from the given texts, with IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def make_df(spark, schema_ddl, rows):
    column_names = StructType.fromDDL(schema_ddl).names
    return from_records(
        spark, [dict(zip(column_names, row)) for row in rows], schema_ddl
    ).coalesce(2)


def with_extra_columns(df, *names):
    """Add dummy columns with the given names, plus names likely to cause collisions or quoting errors."""
    extra_columns = ["a.b", "row", "page", "count", "label", "_fields", "_salt", *names]
    return df.select("*", *(F.lit("clutter").alias(name) for name in extra_columns))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}


def write_corpus(folder, **tables):
    """Write the corpus tables to `folder` and return its path. Omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(records, schema), input_path(folder, name))
    return str(folder)


def f1_score(labels_and_predictions):
    true_positives = sum(
        label and prediction for label, prediction in labels_and_predictions
    )
    return (
        2
        * true_positives
        / sum(label + prediction for label, prediction in labels_and_predictions)
    )
