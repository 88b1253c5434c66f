"""Judging URLs by explicit rules, and else by the empirical-Bayes reputation of their host.

A host's rate of bad pages has a beta prior that comes from the rest of its registered domain. The
domain's prior comes from the rest of its public suffix, and the suffix's from all other pages. How
far rates spread at each of these levels is estimated from the labelled pages by the method of
moments. Only built-in functions are used, and just one row per level is collected.

Rules are a table that pages meet by equi-joins, so a blocklist may have any number of entries.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    expr,
    left,
    length,
    lit,
    log,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
)

from ledgerdock.operators.skew import broadcast_if_small, skew_aware_join
from ledgerdock.runtime.metadata import create_metadata_table
from ledgerdock.runtime.workspace import materialize

# Common public suffixes of two labels. Any other host's suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn "
    "com.hk com.mx com.sg com.tr com.tw com.ua edu.au gov.au gov.uk ne.jp net.au or.jp org.au "
    "org.uk blogspot.com github.io"
).split()

_RULES_DDL = "verdict string, host string, path string"
_LEVELS = ("web", "suffix", "domain", "site")

# The spread of a level is the correlation between two pages of one of its members.
_DEFAULT_DISPERSION = 0.1
_DISPERSION_RANGE = (0.001, 0.9)


class UrlRule(NamedTuple):
    """Allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; or empty."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; or empty."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the reputation of every page.

    The longest rule that fits decides; of equally long ones, one that blocks. Without a rule, a
    page is blocked if its host's rate of bad pages exceeds ``max_bad_rate`` with this confidence.
    A table of ``rules`` has the columns of ``UrlRule``; a null path fits all, a null host nothing.
    ``suffixes`` are written as in the Public Suffix List, with ``*.`` and ``!`` entries.

    A null or hostless URL has an empty host and path, and the reputation of an unknown host.
    Repeated pages are judged each, other columns are ignored, and no pages give no rows.
    """
    if not isinstance(rules, DataFrame):
        rules = create_metadata_table(pages.sparkSession, rules, _RULES_DDL)
    located = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    addressed = located.withColumn("address", struct("host", "path"))
    ruled = skew_aware_join(
        addressed, _match_rules(addressed, rules), "address", "left"
    )
    by_reputation = when(col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")
    reputation = host_reputation(located, outcomes, confidence, suffixes)
    return skew_aware_join(ruled, reputation, "host").select(
        *located.columns,
        col("decider.name").alias("rule"),
        coalesce("decider.verdict", by_reputation).alias("verdict"),
        *reputation.columns[1:],
    )


def host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """For each ``host``: its ``labelled`` pages, posterior mean ``bad_rate`` and ``bad_rate_low``.

    ``outcomes`` has a ``url`` and a boolean ``bad``. Each row counts, repeated or not, unless it
    lacks a host or a label. A host without labels inherits from its relatives, and with no labels
    at all every rate is one half. The lower credible bound is normal on the log-odds scale.
    """
    labelled = outcomes.select(url_host(col("url")).alias("host"), "bad")
    by_host = (
        labelled.filter("host <> '' AND bad IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("pages"), count_if("bad").alias("bad"))
    )
    counts = materialize(_with_host_hierarchy(by_host, suffixes), "host-outcomes")
    spreads = _estimate_dispersions(counts)

    scored = _with_host_hierarchy(hosts.select("host").distinct(), suffixes)
    web = counts.agg(F.sum("pages"), F.sum("bad")).first()
    scored = scored.withColumns(
        {"web_pages": lit(web[0] or 0), "web_bad": lit(web[1] or 0)}
    )
    for level in _LEVELS[1:]:
        totals = _aggregate_counts(counts, level).toDF(
            level, f"{level}_pages", f"{level}_bad"
        )
        scored = skew_aware_join(scored, totals, level, "left")
    scored = scored.fillna(0).withColumns({"alpha": lit(1.0), "beta": lit(1.0)})

    # Each page informs a host once: at the level where its lineage leaves the host's.
    for parent, level in pairwise(_LEVELS):
        others = [col(f"{parent}_{n}") - col(f"{level}_{n}") for n in ("pages", "bad")]
        scored = _derive_child_prior(_update_posterior(scored, *others), spreads[level])
    scored = _update_posterior(scored, col("site_pages"), col("site_bad"))

    alpha, beta = col("alpha"), col("beta")
    low = log(alpha / beta) - NormalDist().inv_cdf(confidence) * sqrt(
        1 / alpha + 1 / beta
    )
    return scored.select(
        "host",
        col("site_pages").alias("labelled"),
        (alpha / (alpha + beta)).alias("bad_rate"),
        (1 / (1 + exp(-low))).alias("bad_rate_low"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _last_labels(host: Column, count: Column) -> Column:
    return call_function("substring_index", host, lit("."), -count)


def _match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Each ``address`` that some rule fits, with the ``decider`` among those rules.

    An address looks up each ending of its host, with its path cut to each length that the rules of
    that ending have. Its work thus depends on its own length and not on the number of rules.
    """
    rule_host = _ascii_lower(col("host"))
    rule_path = coalesce("path", lit(""))
    rules = rules.select(
        "verdict", rule_host.alias("rule_host"), rule_path.alias("rule_path")
    )
    rules = materialize(rules.distinct(), "url-rules")
    depth, unclear = rules.agg(
        F.max(size(split("rule_host", r"\."))),
        expr("count_if((verdict IN ('allow', 'block')) IS NOT TRUE)"),
    ).first()
    if unclear:
        raise ValueError(f"A rule must allow or block, and {unclear} do neither.")
    cuts = rules.groupBy("rule_host").agg(
        collect_set(length("rule_path")).alias("cuts")
    )
    label_counts = sequence(lit(1), lit(max(depth or 1, 1)))
    endings = array_distinct(
        transform(label_counts, lambda n: _last_labels(col("host"), n))
    )
    path = col("address.path")
    name = concat("rule_host", "rule_path")
    starts = transform(
        F.filter("cuts", lambda n: n <= length(path)), lambda n: left(path, n)
    )
    return (
        pages.select("address", explode(endings).alias("rule_host"))
        .join(broadcast_if_small(materialize(cuts, "url-rule-cuts")), "rule_host")
        .select("address", "rule_host", explode(starts).alias("rule_path"))
        .join(broadcast_if_small(rules), ["rule_host", "rule_path"])
        .groupBy("address")
        .agg(
            F.max(struct(length(name), "verdict", name.alias("name"))).alias("decider")
        )
    )


def _count_suffix_labels(site: Column, suffixes: Sequence[str]) -> Column:
    """The number of labels in a site's public suffix. An exception goes before any other entry."""
    by_length: dict[int, list[str]] = {}
    for entry in suffixes:
        by_length.setdefault(entry.count(".") + 1, []).append(entry)
    excepted, listed = [], []
    for n, entries in sorted(by_length.items(), reverse=True):
        ending, parent = (substring_index(site, ".", -count) for count in (n, n - 1))
        excepted.append(
            when(ending.isin([e[1:] for e in entries if e.startswith("!")]), n - 1)
        )
        any_label = parent.isin([e[2:] for e in entries if e.startswith("*.")])
        listed.append(when(ending.isin(entries) | any_label, n))
    return coalesce(*excepted, *listed, lit(1))


def _with_host_hierarchy(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the levels. A site is a host without user, port and final dot."""
    site = col("site")
    is_address = site.rlike(r"^(\[.*\]|[0-9.]+)$")
    labels = _count_suffix_labels(site, suffixes)
    return hosts.withColumn(
        "site", regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    ).withColumns(
        {
            "domain": when(is_address, site).otherwise(_last_labels(site, labels + 1)),
            "suffix": when(is_address, "[ip]").otherwise(_last_labels(site, labels)),
            "web": lit(""),
        }
    )


def _aggregate_counts(counts: DataFrame, *levels: str) -> DataFrame:
    return counts.groupBy(*levels).agg(
        F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    )


def _estimate_dispersions(counts: DataFrame) -> dict[str, float]:
    """For each level, the variance between siblings' rates beyond what chance explains."""

    def spread(parent: str, level: str) -> DataFrame:
        families = (
            _aggregate_counts(counts, parent, level)
            .groupBy(parent)
            .agg(
                expr("count(*) - 1 AS freedom"),
                expr("sum(bad) / sum(pages) * (1 - sum(bad) / sum(pages)) AS variance"),
                expr(
                    "sum(pow(bad, 2) / pages) - pow(sum(bad), 2) / sum(pages) AS scatter"
                ),
                expr("sum(pages) - sum(pow(pages, 2)) / sum(pages) AS weight"),
            )
        )
        excess = expr("sum(scatter - variance * freedom)")
        scale = expr("sum(variance * (weight - freedom))")
        return families.select(lit(level), try_divide(excess, scale))

    estimates = reduce(
        lambda a, b: a.union(b), (spread(*pair) for pair in pairwise(_LEVELS))
    )
    least, most = _DISPERSION_RANGE
    return {
        level: _DEFAULT_DISPERSION if value is None else min(max(value, least), most)
        for level, value in estimates.collect()
    }


def _update_posterior(beliefs: DataFrame, pages: Column, bad: Column) -> DataFrame:
    return beliefs.withColumns(
        {"alpha": col("alpha") + bad, "beta": col("beta") + pages - bad}
    )


def _derive_child_prior(beliefs: DataFrame, spread: float) -> DataFrame:
    """Turn the belief about a parent's rate into the prior of a child: same mean, more variance."""
    strength = col("alpha") + col("beta")
    kept = (1 / (spread + (1 - spread) / (strength + 1)) - 1) / strength
    return beliefs.withColumns(
        {"alpha": col("alpha") * kept, "beta": col("beta") * kept}
    )
