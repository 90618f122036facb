"""Extracting the main text of web pages with a graphical model over their DOM trees.

Every element and text block has a binary state: content or boilerplate. Its features define a unary potential,
and a pairwise potential on each edge favours agreement with its parent. Sum-product message passing gives each
block's exact probability of being content, so a short line is kept among paragraphs and dropped among links.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.dom import Node
from tallylake.llm.frames import (
    sample_by_hash,
    apply_text_udf,
    sanitize_text,
    with_struct_fields,
)
from tallylake.llm.page_features import build_forest, build_prior_model, parse_page
from tallylake.llm.tree_model import TreeModel


def fit_content_model(
    labelled_pages: DataFrame, max_pages: int = 300, max_page_chars: int = 200_000
) -> TreeModel:
    """Fit a model on pages (`html`) with known `main_text`, or return the prior model if there are none.

    Collects at most `max_pages`, sampled by hash from rows whose two columns total at most `max_page_chars`.
    A block is labelled as content if the main text contains it; element states remain latent. Rows with
    a null are ignored, as are pages whose blocks do not cover most of their `main_text`.
    """
    short_pages = labelled_pages.filter(
        F.length("html") + F.length("main_text") <= max_page_chars
    )
    examples = short_pages.select(sanitize_text("html"), sanitize_text("main_text"))
    sample = sample_by_hash(examples, F.xxhash64("html", "main_text"), max_pages)
    pages, labels = [], []
    for html, main_text in sample.collect():
        page = parse_page(html)
        if page_labels := _align_labels(page, " ".join(main_text.split())):
            pages.append(page)
            labels.extend(page_labels)
    return (
        build_prior_model().fitted(build_forest(pages), np.array(labels))
        if pages
        else build_prior_model()
    )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add a `text` column with the blocks of each row's full `html` whose content probability exceeds 0.5.

    Character references are decoded, whitespace and `<br>` inside a block collapse to one space, and blocks are
    trimmed and joined in document order with blank lines. The article's headline is included.

    A null page, or one without content, gives an empty string. Rows are processed independently, duplicates
    included, with no shuffle. Other columns pass through, nulls included; an existing `text` column is replaced.
    """
    text = apply_text_udf(
        lambda batch: pa.array(
            extract_main_texts(batch.to_pylist(), model), pa.string()
        ),
        "string",
        "html",
    )
    return with_struct_fields(pages, F.struct(text.alias("text")))


def extract_main_texts(htmls: Sequence[str], model: TreeModel) -> list[str]:
    """Extract the main text of each page in a batch."""
    pages = [parse_page(html) for html in htmls]
    content_flags = iter((model.marginals(build_forest(pages)) > 0.5).tolist())
    return [
        "\n\n".join(
            node.text
            for node, is_content in zip(page, content_flags)
            if is_content and node.text
        )
        for page in pages
    ]


def _align_labels(page: Sequence[Node], main_text: str) -> list[int] | None:
    labels = [
        (1 if node.text in main_text else -1) if node.text else 0 for node in page
    ]
    if sum(
        len(node.text) for node, label in zip(page, labels) if label == 1
    ) < 0.8 * len(main_text):
        return None
    # A block of one or two words, such as a menu item, may match the main text by chance, so leave it unlabelled.
    return [
        0 if label == 1 and node.text.count(" ") < 2 else label
        for node, label in zip(page, labels)
    ]
