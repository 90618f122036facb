"""Rule-based quality filtering. A table of thresholds is compiled into one expression of built-in functions.

The metrics follow the filters of Rae et al. (2021). No Python runs on the executors and no shuffle is required.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.frames import sanitize_text, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that for it with as was on be by at this are from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur au pas avec
    de la que el en y a los del se las por un para con no una su al lo
    """.split())


@dataclass(frozen=True)
class Threshold:
    """Inclusive range of allowed values for a metric. Applies only to texts with at least `from_words` words."""

    measure: str
    minimum: float = float("-inf")
    maximum: float = float("inf")
    from_words: int = 0

    def is_broken(self, metrics: Column) -> Column:
        """Return whether a struct of metrics violates this threshold."""
        return (metrics["n_words"] >= self.from_words) & ~metrics[self.measure].between(
            self.minimum, self.maximum
        )


BASE_THRESHOLDS = (
    Threshold("n_words", minimum=50),
    Threshold("repeat_word_ratio", maximum=0.5),
)
PROSE_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", minimum=3, maximum=10),
    Threshold("symbol_ratio", maximum=0.1),
    Threshold("stop_word_ratio", minimum=0.05),
    Threshold("dup_line_ratio", maximum=0.8),
    Threshold("bullet_line_ratio", maximum=0.9),
    Threshold("ellipsis_line_ratio", maximum=0.5),
)


def apply_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Compute metrics on each row's full `text`, and add `failed_rules` (the out-of-range metrics) and `kept`.

    Words are separated by ASCII whitespace, and blank lines are ignored. These count columns are also added:

        n_words, n_lines: Words and lines.
        word_chars: Code points in words.
        n_symbols: Characters in the set `#*$%&|<>`.
        n_stop_words: Stop words, in lower case or capitalised.
        n_dup_lines: Lines that duplicate an earlier line.
        n_repeat_words: Words in a repeated trigram, including its first occurrence.
        n_bullet_lines, n_ellipsis_lines: Lines that begin with a bullet, or end with an ellipsis.

    A threshold may reference any of them, `mean_word_length`, or one of the ratios `symbol_ratio`,
    `stop_word_ratio`, `repeat_word_ratio` (per word) and `dup_line_ratio`, `bullet_line_ratio`,
    `ellipsis_line_ratio` (per line).

    Null text is treated as empty, so all its metrics are 0. Rows, including duplicates, are evaluated independently
    in O(n log n) time for n words. Other columns pass through, including nulls, unless an output column overwrites them.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = _let(
            _with_ratios(counts),
            lambda metrics: _violated_thresholds(metrics, thresholds),
        )
        return _let(
            violations,
            lambda names: counts.withField("failed_rules", names).withField(
                "kept", F.size(names) == 0
            ),
        )

    return with_struct_fields(
        documents,
        _let(
            _let(sanitize_text(), lambda text: _counts(text, stop_words)),
            evaluate_rules,
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for reuse in `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines,
                    lambda line: F.ltrim(line).substr(1, 2).isin("- ", "* ", "• "),
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return _let(
        F.rtrim(line, F.lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Trigrams are compared by 64-bit hash and sorted so duplicates are adjacent."""

    def build_trigram(start: Column) -> Column:
        trigram_hash = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.struct(trigram_hash.alias("hash"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return (trigram["hash"] == F.get(trigrams, index - 1)["hash"]) | (
                trigram["hash"] == F.get(trigrams, index + 1)["hash"]
            )

        positions = F.transform(
            F.filter(trigrams, is_duplicate),
            lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    sorted_trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return F.when(
        F.size(words) > 3, _let(sorted_trigrams, count_covered_words)
    ).otherwise(0)


def _with_ratios(counts: Column) -> Column:
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbol_ratio": ("n_symbols", "n_words"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    }
    metrics = counts
    for name, (numerator, denominator) in ratios.items():
        metrics = metrics.withField(
            name, counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        )
    return metrics


def _violated_thresholds(metrics: Column, thresholds: Sequence[Threshold]) -> Column:
    names = [
        F.when(threshold.is_broken(metrics), threshold.measure)
        for threshold in thresholds
    ]
    return F.array_compact(F.array(*names).cast("array<string>"))
