"""URL filtering by manual rules and host reputation, using only built-in Spark functions.

Bad-page rates follow a hierarchical beta-binomial model: a host's rate is centred on that of its registered
domain, a domain's on that of its suffix, and a suffix's on the crawl-wide rate. The dispersion among siblings
is estimated from the data at each level (empirical Bayes). A host with many labelled pages is therefore scored
on its own labels, while an unseen host falls back to the estimates for its domain and suffix.
"""

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.frames import unique_column_name, with_struct_fields
from tallylake.operators.skew import skew_join
from tallylake.sources.scratch import stage

# Common two-label public suffixes. Every top-level domain is also treated as a suffix.
COMMON_SUFFIXES = frozenset(
    "ac.uk co.uk gov.uk org.uk com.au com.br com.cn com.mx co.in co.jp co.nz co.za blogspot.com github.io".split()
)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MAX_NAME_LENGTH = 253
_PARENT_KEYS = (["suffix", "domain"], ["suffix"], [])
# Fallback correlation for a level with too few labelled siblings to estimate it.
_DEFAULT_CORRELATION = 0.1


@dataclass(frozen=True)
class UrlRule:
    """An `allow` or `block` rule for paths that start with `path` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`) with A-Z lower-cased, or an empty string."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`), or an empty string if there is none."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Classify each row's `url`, adding `verdict`, `host`, `path`, `rule`, `bad_rate` and `bad_rate_bound`.

    The longest matching rule applies, with ties going to the first. If no rule matches, a page is blocked when
    its host's bad-page rate exceeds `max_bad_rate` at the given confidence. `labelled_pages` has the columns
    `url` and `is_bad`, and may be empty.

    A null URL, or one without `://`, gets an empty host, which is scored like any other. Duplicate rows are kept
    and get the same verdict. Other columns pass through, nulls included, unless an added column replaces them.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("is_bad"))
    hosts = compute_host_reputations(
        labelled_pages.select("url", "is_bad").unionByName(unlabelled),
        confidence,
        suffixes,
    )
    reputation_col = unique_column_name(pages, "reputation")
    hosts = stage(
        hosts.select(
            "site", F.struct("bad_rate", "bad_rate_bound").alias(reputation_col)
        ),
        "reputations",
    )
    keyed = pages.select(
        F.struct("*").alias("page"), _normalized_host(F.col("url")).alias("site")
    )
    scored = skew_join(
        keyed, hosts, ["site"], ["page.url"], table_rows=hosts.count()
    ).select("page.*", reputation_col)

    parsed = with_struct_fields(
        scored,
        F.struct(
            url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
        ),
    )
    reputation_verdict = F.when(
        F.col(reputation_col)["bad_rate_bound"] > max_bad_rate, "block"
    ).otherwise("allow")
    rule_verdicts = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            _verdict_struct(F.lit(str(rule)), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    classified = with_struct_fields(
        parsed,
        F.coalesce(
            *rule_verdicts,
            _verdict_struct(F.lit(None).cast("string"), reputation_verdict),
        ),
    )
    return with_struct_fields(classified, F.col(reputation_col)).drop(reputation_col)


def compute_host_reputations(
    labelled_pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate of each `site`: a host name without user info, port or trailing dot.

    Returns one row per site with its `domain` and `suffix`, the counts of labelled `pages` and `bad` pages, the
    posterior mean `bad_rate`, and `bad_rate_bound`, a lower bound at the given confidence. Every input row counts
    as a page unless its `is_bad` is null. `suffixes` lists the public suffixes with two or three labels.
    """
    site_counts = labelled_pages.groupBy(
        _normalized_host(F.col("url")).alias("site")
    ).agg(F.count("is_bad").alias("pages"), F.count_if("is_bad").alias("bad"))
    nodes, levels = (
        site_counts.withColumns(_domain_and_suffix(F.col("site"), suffixes)),
        [],
    )
    for keys in _PARENT_KEYS:
        nodes = stage(nodes, "hosts")
        correlation = _estimate_sibling_correlation(nodes, keys)
        # A child's pages are correlated, so down-weight them to keep a large child from dominating its parent.
        children = nodes.withColumn(
            "weight", 1 / (1 + F.greatest(F.col("pages") - 1, F.lit(0)) * correlation)
        )
        levels.append((children, keys, correlation))
        nodes = children.groupBy(*keys).agg(
            *(F.sum(F.col(c) * F.col("weight")).alias(c) for c in ("pages", "bad"))
        )

    total_pages, total_bad = (total or 0.0 for total in nodes.first())
    for children, keys, correlation in reversed(levels):
        if keys:
            children = skew_join(
                children, nodes.select(*keys, "alpha", "beta"), keys, children.columns
            )
        else:
            children = children.withColumns(
                {
                    "alpha": F.lit(1 + total_bad),
                    "beta": F.lit(1 + total_pages - total_bad),
                }
            )
        nodes = children.withColumns(_posterior(correlation))

    sample_size = F.col("alpha") + F.col("beta")
    mean = F.col("alpha") / sample_size
    lower_bound = _wilson_lower_bound(
        mean, sample_size, NormalDist().inv_cdf(confidence)
    )
    rates = [mean.alias("bad_rate"), lower_bound.alias("bad_rate_bound")]
    return nodes.select("site", "domain", "suffix", "pages", "bad", *rates)


def _verdict_struct(rule: Column, verdict: Column) -> Column:
    return F.struct(rule.alias("rule"), verdict.alias("verdict"))


def _normalized_host(url: Column) -> Column:
    """Strip user info, port and trailing dot from the host. Names too long for DNS are hashed to bound row size."""
    name = F.regexp_replace(
        F.substring_index(url_host(url), "@", -1), r"\.?(:[0-9]*)?$", ""
    )
    return F.when(F.length(name) <= _MAX_NAME_LENGTH, name).otherwise(F.sha2(name, 256))


def _domain_and_suffix(site: Column, suffixes: Collection[str]) -> dict[str, Column]:
    """Derive the registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    is_ip_address = site.rlike(r"^([0-9.]*|\[.*\])$")
    suffix = F.when(is_ip_address, "")
    domain = F.when(is_ip_address, site)
    for n_labels in (3, 2, 1):
        candidate = F.substring_index(site, ".", -n_labels)
        is_suffix = candidate.isin(
            [name for name in sorted(suffixes) if name.count(".") == n_labels - 1]
        ) | (n_labels == 1)
        suffix = suffix.when(is_suffix, candidate)
        domain = domain.when(is_suffix, F.substring_index(site, ".", -n_labels - 1))
    return {"domain": domain, "suffix": suffix}


def _estimate_sibling_correlation(
    nodes: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the beta-binomial correlation from the overdispersion of sibling rates (method of moments)."""
    pages = F.col("pages").cast("double")
    bad = F.col("bad").cast("double")
    total = F.sum(pages)
    degrees_of_freedom = F.count("*") - 1
    rate = F.sum(bad) / total
    variance = rate * (1 - rate) * total / F.greatest(total - 1, F.lit(1))
    excess = (
        F.sum(bad * bad / pages) - total * rate * rate - variance * degrees_of_freedom
    )
    max_excess = variance * (total - F.sum(pages * pages) / total - degrees_of_freedom)
    parent_stats = (
        nodes.filter(pages > 0)
        .groupBy(*parent_keys)
        .agg(excess.alias("found"), max_excess.alias("most"))
    )
    total_excess, total_max_excess = (
        value or 0.0 for value in parent_stats.groupBy().sum("found", "most").first()
    )
    return min(
        max((total_excess + _DEFAULT_CORRELATION) / (total_max_excess + 1), 0.001), 0.9
    )


def _posterior(correlation: float) -> dict[str, Column]:
    """Compute a child's posterior `alpha` and `beta` from its parent's.

    The child's prior is the parent's posterior excluding the child's own pages, widened by the sibling dispersion.
    """
    bad = F.col("bad")
    good = F.col("pages") - F.col("bad")
    alpha = F.col("alpha") - F.col("weight") * bad
    beta = F.col("beta") - F.col("weight") * good
    prior_scale = (1 - correlation) / (1 + correlation * (alpha + beta))
    return {"alpha": alpha * prior_scale + bad, "beta": beta * prior_scale + good}


def _wilson_lower_bound(mean: Column, sample_size: Column, z: float) -> Column:
    """Return the Wilson score lower bound. It approximates the beta quantile, which Spark does not provide."""
    margin = z * F.sqrt(sample_size * mean * (1 - mean) + z * z / 4)
    return F.greatest(
        (sample_size * mean + z * z / 2 - margin) / (sample_size + z * z), F.lit(0.0)
    )
