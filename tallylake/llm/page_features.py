"""Features and prior weights for classifying DOM nodes as main text or boilerplate."""

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from tallylake.llm.dom import HEADING_TAGS, Node, parse_nodes
from tallylake.llm.tree_model import Forest, TreeModel

# Boilerplate categories, with the tags and the class, id or role keywords that usually identify them.
_BOILERPLATE_KEYWORDS_BY_CATEGORY = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar share sharing social",
    "header": "header masthead topbar banner logo",
    "footer": "footer foot contentinfo copyright colophon",
    "sidebar": "aside sidebar side complementary widget related recommended trending",
    "notice": "notice cookie cookies consent gdpr alert alertdialog popup modal dialog newsletter subscribe paywall",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
    "form": "form search login signup",
    "comments": "comment comments commentlist reply replies respond responses discussion",
}
_CATEGORY_BY_KEYWORD = {
    word: category
    for category, words in _BOILERPLATE_KEYWORDS_BY_CATEGORY.items()
    for word in words.split()
}
_BOILERPLATE_KEYWORDS = frozenset(_CATEGORY_BY_KEYWORD)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
_SMALL_PRINT = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|^advertisement$", re.IGNORECASE
)

# Log-odds based on common web conventions. They are the mean of the prior from which training starts.
_PRIOR_WEIGHTS = {
    "text": -2.5,
    "medium_text": 0.5,
    "long_text": 1.0,
    "sentence": 0.3,
    "linked": -4.5,
    "small_print": -2.5,
    "headline": 3.0,
    "in_article": 4.5,
    "beside_article": -3.0,
    "in_named_content": 2.0,
    "in_densest": 3.5,
    **{f"in_{category}": -14.0 for category in _BOILERPLATE_KEYWORDS_BY_CATEGORY},
    "element": 0.0,
    "densest": 1.0,
    "link_list": -3.0,
}
_FEATURE_INDEX = {name: index for index, name in enumerate(_PRIOR_WEIGHTS)}
# Every word in a class or id is also feature-hashed, so that training can learn site-specific names.
_NAME_BUCKETS = 4096
# Weights for a node having the same state as its parent: (element, text block).
_AGREEMENT_WEIGHTS = (1.5, 2.0)
# Fraction of a wrapper element's text density score that propagates to its parent.
_WRAPPER_WEIGHT = 0.6
_WRAPPER_TAGS = frozenset("article body center div main td".split())


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes, with separate nodes for inline boilerplate such as `<span class="ad">`."""
    return parse_nodes(html, _BOILERPLATE_KEYWORDS)


def build_prior_model() -> TreeModel:
    """Build the untrained model from the prior weights."""
    weights = np.concatenate([list(_PRIOR_WEIGHTS.values()), np.zeros(_NAME_BUCKETS)])
    return TreeModel(weights, np.multiply.outer(_AGREEMENT_WEIGHTS, np.eye(2)))


def build_forest(pages: Sequence[Sequence[Node]]) -> Forest:
    """Build a forest from the nodes of all pages, in order, with their features."""
    node_rows, feature_pairs = [], []
    for page in pages:
        page_offset = len(node_rows)
        for node, features in zip(page, _extract_features(page)):
            hashed_features = (
                len(_PRIOR_WEIGHTS) + zlib.crc32(name.encode()) % _NAME_BUCKETS
                for name in sorted(node.names)
            )
            feature_pairs.extend(
                (len(node_rows), index)
                for index in (*map(_FEATURE_INDEX.get, features), *hashed_features)
            )
            node_rows.append((page_offset + node.parent, node.depth, bool(node.text)))
    return Forest(
        *np.array(node_rows, np.int64).reshape(-1, 3).T,
        *np.array(feature_pairs, np.int64).reshape(-1, 2).T,
    )


class _SubtreeStats:
    """Aggregate statistics for the subtree rooted at each node of a page."""

    def __init__(self, page: Sequence[Node]):
        self.chars = [len(node.text) for node in page]
        self.blocks = [int(bool(node.text)) for node in page]
        self.linked = [int(node.is_linked) for node in page]
        self._has_headline = [node.tag == "h1" for node in page]
        self._has_main = [False] * len(page)
        for index in range(len(page) - 1, 0, -1):
            node = page[index]
            self._has_main[index] |= node.tag == "main" or (
                node.tag == "article" and self._has_headline[index]
            )
            self._has_main[node.parent] |= self._has_main[index]
            self._has_headline[node.parent] |= self._has_headline[index]
            for totals in (self.chars, self.blocks, self.linked):
                totals[node.parent] += totals[index]

    def wraps_article(self, index: int) -> bool:
        """Return whether a node contains the article and so is not boilerplate, e.g. a page-wide form or `has-sidebar`."""
        return self._has_main[index] or (
            self._has_headline[index]
            and self.chars[index] > max(self.chars[0] / 2, 200)
        )


def _label_regions(page: Sequence[Node], stats: _SubtreeStats) -> list[frozenset[str]]:
    """Return each node's boilerplate and content labels, including those inherited from its ancestors."""
    regions = [frozenset()]
    for index, node in enumerate(page[1:], 1):
        inherited, labels = regions[node.parent], set()
        if node.tag in ("article", "main"):
            labels.add("article")
        if not node.names.isdisjoint(_CONTENT_KEYWORDS):
            labels.add("named_content")
        if node.tag not in HEADING_TAGS and not stats.wraps_article(index):
            labels.update(
                _CATEGORY_BY_KEYWORD[word]
                for word in (node.tag, *node.names)
                if word in _CATEGORY_BY_KEYWORD
            )
        if node.tag in HEADING_TAGS and not inherited.isdisjoint(
            ("article", "named_content")
        ):
            inherited -= {
                "header"
            }  # A heading in an article's header is its title, not boilerplate.
        regions.append(inherited | labels if labels else inherited)
    return regions


def _find_densest_element(
    page: Sequence[Node], regions: Sequence[frozenset[str]]
) -> int:
    """Return the index of the element with the most content text, discounting text nested in wrappers."""
    scores = [0.0] * len(page)
    for index in range(len(page) - 1, 0, -1):
        node = page[index]
        if (
            node.text
            and not node.is_linked
            and regions[index].isdisjoint(_BOILERPLATE_KEYWORDS_BY_CATEGORY)
        ):
            scores[node.parent] += len(node.text)
        else:
            scores[node.parent] += scores[index] * (
                _WRAPPER_WEIGHT if node.tag in _WRAPPER_TAGS else 1
            )
    return max(range(len(page)), key=scores.__getitem__)


def _extract_features(page: Sequence[Node]) -> Iterator[list[str]]:
    stats = _SubtreeStats(page)
    regions = _label_regions(page, stats)
    densest_index = _find_densest_element(page, regions)
    has_article = any(
        "article" in region and region.isdisjoint(_BOILERPLATE_KEYWORDS_BY_CATEGORY)
        for region in regions
    )
    in_densest = [False] * len(page)
    for index, (node, region) in enumerate(zip(page, regions)):
        in_densest[index] = index == densest_index or in_densest[node.parent]
        if node.text:
            features = {
                "text": True,
                "medium_text": len(node.text) >= 60,
                "long_text": len(node.text) >= 200,
                "sentence": node.text[-1] in ".!?",
                "linked": node.is_linked,
                "small_print": len(node.text) < 200 and _SMALL_PRINT.search(node.text),
                "headline": page[node.parent].tag == "h1",
                "beside_article": has_article and "article" not in region,
                "in_densest": in_densest[index],
            } | {f"in_{label}": True for label in sorted(region)}
        else:
            is_link_list = stats.linked[index] >= max(3, 0.7 * stats.blocks[index])
            features = {
                "element": True,
                "densest": index == densest_index,
                "link_list": is_link_list,
            }
        yield [name for name, is_active in features.items() if is_active]
