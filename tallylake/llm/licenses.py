"""Scanning texts for licence notices and SPDX tags, with one Aho-Corasick pass for all phrases."""

from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.llm.frames import apply_text_udf, with_struct_fields
from tallylake.llm.license_expressions import (
    UNKNOWN_RESTRICTIVENESS,
    LicenseTerms,
    evaluate,
    tokenize_expression,
    restrictiveness,
)
from tallylake.llm.words import NOT_ALPHANUMERIC, SPACE, Words, counts_to_offsets

# Licence notice phrases, mapped to their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICE_PHRASES = BASE_PHRASES | {
    "permission is hereby granted free of charge": "mit",
    "apache license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 3 0": "cc-by-3",
    "cc by 4 0": "cc-by-4",
    "creative commons attribution 4 0": "cc-by-4",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0 1 0": "cc0-1",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "spdx license identifier"
INVALID_SPDX_LABEL = "unreadable-spdx"

_NOTICE_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "labels": pa.list_(pa.string()),
        "restrictiveness": pa.float64(),
    }
)
_SCAN_SCHEMA = """
    n_words long, notices array<struct<word: long, phrase: string, labels: array<string>, restrictiveness: double>>,
    licenses array<string>, score double"""


def scan_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Find every notice phrase and `SPDX-License-Identifier` tag in each row's full `text`, and add four columns.

        n_words: The number of words (runs of ASCII alphanumerics and non-ASCII characters). A-Z are lower-cased.
        notices: All phrase matches in order, including overlapping ones. Each has the zero-based index of its
            first `word`, the `phrase`, its `labels` and their `restrictiveness`. For a tag, these come from
            the expression after it; if its syntax is invalid, the label is `INVALID_SPDX_LABEL`.
        licenses: All labels, distinct and sorted.
        score: The maximum restrictiveness, from 0 to 1, since every notice applies. It is 0 without a notice.

    Null text is treated as empty. Rows are scanned independently, duplicates included, with no shuffle. Other
    columns pass through, nulls included, unless an added column replaces them.
    """
    automaton = ahocorasick.Automaton()
    for phrase in [*phrases, SPDX_TAG]:
        words = Words.split(pa.array([phrase]), NOT_ALPHANUMERIC)
        if not len(words.starts):
            raise ValueError(f"The phrase {phrase!r} has no word")
        automaton.add_word(_join_words(words), (phrase, len(words.starts)))
    automaton.make_automaton()
    terms_by_phrase = {
        phrase: LicenseTerms(frozenset([label]), restrictiveness(label))
        for phrase, label in phrases.items()
    }

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, NOT_ALPHANUMERIC)
        notices = [[] for _ in range(len(texts))]
        matches = sorted(_find_phrase_matches(automaton, words))
        spdx_terms = _parse_spdx_tags(
            words,
            [(first, last) for _, first, last, phrase in matches if phrase == SPDX_TAG],
        )
        for text_index, first, _, phrase in matches:
            labels, score = (
                next(spdx_terms) if phrase == SPDX_TAG else terms_by_phrase[phrase]
            )
            notices[text_index].append(
                (first - words.bounds[text_index], phrase, sorted(labels), score)
            )
        licenses = [
            sorted({label for _, _, labels, _ in text_notices for label in labels})
            for text_notices in notices
        ]
        scores = [
            max((score for *_, score in text_notices), default=0.0)
            for text_notices in notices
        ]
        list_columns = pa.array(notices, pa.list_(_NOTICE_TYPE)), pa.array(
            licenses, pa.list_(pa.string())
        )
        columns = [words.counts, *list_columns, scores]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "notices", "licenses", "score"]
        )

    return with_struct_fields(documents, apply_text_udf(scan_batch, _SCAN_SCHEMA))


def _join_words(words: Words) -> str:
    """Join all words with single spaces, plus a leading and a trailing space, decoding one character per byte."""
    keep_mask = words.data != SPACE
    keep_mask[words.ends] = True
    return " " + words.data[keep_mask].tobytes().decode("latin-1")


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, words: Words
) -> Iterator[tuple[int, int, int, str]]:
    """Yield the text index, first and last word index, and phrase of each match that lies within a single text."""
    space_offsets = counts_to_offsets(words.ends - words.starts + 1)
    for end, (phrase, n_words) in automaton.iter(_join_words(words)):
        next_word = space_offsets.searchsorted(end)
        text_index = words.text_of(next_word - 1)
        if next_word - n_words >= words.bounds[text_index]:
            yield text_index, next_word - n_words, next_word - 1, phrase


def _parse_spdx_tags(
    words: Words, tag_spans: list[tuple[int, int]]
) -> Iterator[LicenseTerms]:
    """Parse the expression after each tag, given as its first and last word index. Parsing stops at the next tag."""
    end_offsets = [*(words.starts[first] for first, _ in tag_spans[1:]), None]
    for (_, last), end in zip(tag_spans, end_offsets):
        try:
            yield evaluate(
                list(
                    tokenize_expression(
                        words.source[words.ends[last] : end].lstrip(b" \t:=\"'")
                    )
                )
            )
        except ValueError:
            yield LicenseTerms(frozenset([INVALID_SPDX_LABEL]), UNKNOWN_RESTRICTIVENESS)
