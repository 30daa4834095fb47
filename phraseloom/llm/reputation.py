"""Host reputation by hierarchical empirical Bayes: hosts with few labelled pages are shrunk towards related hosts.

The bad-page rate is modelled level by level. A public suffix's rate is drawn from a beta
distribution around the global rate, a registered domain's around its suffix's, and a site's around
its domain's. The *strength* of each level's prior, in pages, is estimated from the data: the less siblings
differ beyond chance, the more they are shrunk towards their parent. A node's prior excludes
its own pages to avoid double counting.
"""

import re
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    when,
)

from phraseloom.operators.joins import lookup_join
from phraseloom.session import stored

# Common multi-label public suffixes. For any other host, the suffix is its last DNS label.
COMPOUND_SUFFIXES = (
    *(
        "ac.uk",
        "blogspot.com",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.au",
        "com.br",
    ),
    *(
        "com.cn",
        "com.mx",
        "com.tr",
        "github.io",
        "gov.uk",
        "ne.jp",
        "net.au",
        "org.au",
        "org.uk",
    ),
)
LEVELS = ("suffix", "domain", "site")
# Bounds on the prior strength, in pages, and the default used when no two siblings have labelled pages.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 200.0
DEFAULT_STRENGTH = 10.0


@dataclass(frozen=True)
class ReputationSettings:
    """The confidence level for the lower bound on the bad-page rate, and the multi-label public suffixes."""

    confidence: float = 0.95
    compound_suffixes: tuple[str, ...] = COMPOUND_SUFFIXES


def compute_host_reputation(
    pages: DataFrame, settings: ReputationSettings = ReputationSettings()
) -> DataFrame:
    """Estimate the bad-page rate per host of ``pages`` (host, is_bad), where ``is_bad`` is null for unlabelled pages.

    Returns ``host``, its ``site`` (without user info, port and trailing dot), ``domain`` and ``suffix``, the posterior
    mean ``bad_rate`` and its lower bound ``bad_rate_bound``, from a normal approximation of the posterior.
    An IP address is its own domain, with an empty suffix. If no page is labelled, every rate is 0.5.
    """
    counts = pages.groupBy("host").agg(
        count("is_bad").alias("pages"), count_if("is_bad").alias("bad")
    )
    hosts = stored(_with_host_levels(counts, settings.compound_suffixes))
    total_pages, total_bad = (
        total or 0 for total in hosts.agg(F.sum("pages"), F.sum("bad")).first()
    )

    # Propagate each node's posterior beta parameters to its children; the global prior is uniform.
    nodes = None
    for depth, level in enumerate(LEVELS):
        children = hosts.groupBy(*LEVELS[: depth + 1]).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        if nodes is None:
            root = {
                "pages": total_pages,
                "bad": total_bad,
                "alpha": total_bad + 1.0,
                "weight": total_pages + 2.0,
            }
            children = children.withColumn(
                "parent", struct(*(lit(v).alias(name) for name, v in root.items()))
            )
        else:
            parents = nodes.select(
                LEVELS[depth - 1],
                struct("pages", "bad", "alpha", "weight").alias("parent"),
            )
            children = lookup_join(children, parents, [LEVELS[depth - 1]])
        nodes = _with_posterior(
            stored(children.select(level, "pages", "bad", "parent"))
        )

    rate = col("alpha") / col("weight")
    margin = NormalDist().inv_cdf(settings.confidence) * sqrt(
        rate * (1 - rate) / (col("weight") + 1)
    )
    sites = nodes.select(
        "site",
        rate.alias("bad_rate"),
        greatest(rate - margin, lit(0.0)).alias("bad_rate_bound"),
    )
    return lookup_join(hosts.select("host", *reversed(LEVELS)), sites, ["site"])


def _with_host_levels(
    hosts: DataFrame, compound_suffixes: tuple[str, ...]
) -> DataFrame:
    site = col("site")
    is_ip = site.rlike(r"^([0-9.]+|\[.*\])\z")
    suffix_pattern = "|".join([*map(re.escape, compound_suffixes), "[^.]*"])
    n_suffix_labels = size(split("suffix", r"\."))
    return (
        hosts.withColumn(
            "site",
            regexp_replace(coalesce("host", lit("")), r"^.*@|\.?(:[0-9]*)?\z", ""),
        )
        .withColumn(
            "suffix",
            when(is_ip, "").otherwise(
                regexp_extract(site, rf"(?:^|\.)({suffix_pattern})\z", 1)
            ),
        )
        .withColumn(
            "domain",
            when(is_ip, site).otherwise(_last_labels(site, n_suffix_labels + 1)),
        )
    )


def _last_labels(site: Column, n_labels: Column) -> Column:
    return call_function("substring_index", site, lit("."), -n_labels)


def _with_posterior(nodes: DataFrame) -> DataFrame:
    """Add the posterior parameters ``alpha`` and ``weight`` (alpha + beta) to one level's nodes."""
    strength = _estimate_prior_strength(nodes)
    prior_rate = (col("parent.alpha") - col("bad")) / (
        col("parent.weight") - col("pages")
    )
    return nodes.withColumns(
        {"alpha": strength * prior_rate + col("bad"), "weight": strength + col("pages")}
    )


def _estimate_prior_strength(nodes: DataFrame) -> float:
    """Estimate the prior strength (alpha + beta) of one level by the method of moments.

    With intraclass correlation ``rho = 1 / (strength + 1)`` between a node's pages, Pearson's chi-squared statistic
    among siblings exceeds its degrees of freedom by ``rho`` times their effective number of pages.
    """
    pages = col("pages")
    page_fraction = col("pages") / col("parent.pages")
    parent_rate = col("parent.bad") / col("parent.pages")
    chi_squared, degrees_of_freedom, effective_pages = (
        nodes.where((pages > 0) & col("parent.bad").between(1, col("parent.pages") - 1))
        .agg(
            F.sum(
                (col("bad") - pages * parent_rate) ** 2
                / (pages * parent_rate * (1 - parent_rate))
            ),
            F.sum(1 - page_fraction),
            F.sum((pages - 1) * (1 - page_fraction)),
        )
        .first()
    )
    if not effective_pages:
        return DEFAULT_STRENGTH
    rho = max(
        (chi_squared - degrees_of_freedom) / effective_pages, 1 / (MAX_STRENGTH + 1)
    )
    return max(1 / rho - 1, MIN_STRENGTH)
