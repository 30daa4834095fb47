"""Filter pages by URL using explicit allow and block rules, falling back to host reputation."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from phraseloom.llm.expressions import text_or_empty
from phraseloom.llm.reputation import ReputationSettings, compute_host_reputation
from phraseloom.operators.joins import lookup_join, salted_lookup_join

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the path prefix ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """Host and path, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Check whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Mark ``pages`` (page_id, url) as allowed or blocked, given ``outcomes`` (page_id, is_bad) for a subset.

    The longest matching rule applies, with ties broken by rule order. A page with no matching rule is
    blocked if the lower posterior bound of its host's bad-page rate exceeds ``max_bad_rate``.
    Returns ``page_id, host, path, rule, verdict, bad_rate, bad_rate_bound`` for every row, including
    duplicates and null ids.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    continues up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Null outcomes are
    ignored. A page counts once per host, and is bad if any of its outcomes is bad.
    """
    url = text_or_empty("url")
    parsed_pages = pages.select(
        "page_id",
        translate(
            regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
        ).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    page_outcomes = outcomes.groupBy("page_id").agg(bool_or("is_bad").alias("is_bad"))
    host_reputation = compute_host_reputation(
        lookup_join(
            parsed_pages.select("page_id", "host").distinct(),
            page_outcomes,
            ["page_id"],
            "left",
        ),
        settings,
    )

    rule = _longest_matching_rule(rules, col("host"), col("path"))
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return salted_lookup_join(
        parsed_pages, host_reputation, ["host"], ["page_id"]
    ).select(
        *parsed_pages.columns,
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    rule_matches = (
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<name string, verdict string>")
    )
