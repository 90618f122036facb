"""String expressions for formatting messages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_string_agg(text: Column, order_by: Sequence[str], separator: str) -> Column:
    """Concatenate a group's non-null strings, sorted by `order_by`. Intended for small groups."""
    entries = F.sort_array(F.collect_list(F.struct(*order_by, text.alias("_text"))))
    return F.array_join(entries["_text"], separator)


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate text longer than `max_length` characters to that length, including a trailing ellipsis."""
    return F.when(
        F.length(text) > max_length,
        F.concat(F.left(text, F.lit(max_length - 3)), F.lit("...")),
    ).otherwise(text)
