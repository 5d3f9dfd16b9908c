"""Filter URLs by explicit rules, falling back to host reputation when no rule matches. Uses only DataFrame functions.

Reputation is a hierarchical beta-binomial model of the bad page rate. Each host's prior is centred on the rate of its
registered domain, each domain's on its suffix's rate, and each suffix's on the global rate. The dispersion at each
level is estimated from the labelled pages (empirical Bayes). Hosts with many labels are therefore scored mostly on
their own data, while hosts with few or none are shrunk towards their parent's estimate.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.functions.strings import ascii_lower
from nearbite.llm.corpus import unique_column_name
from nearbite.operators.joins import skew_join
from nearbite.workspace import discard, materialize

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. Pass a complete list if rarer suffixes matter.
TWO_LABEL_SUFFIXES = tuple(
    "ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk com.mx com.sg"
    " com.tr com.tw com.ua edu.au gov.au gov.uk net.au org.au org.uk blogspot.com github.io wordpress.com".split()
)

# (level, parent) key columns. ``root`` is constant across all rows.
_HIERARCHY_LEVELS = (("site", "domain"), ("domain", "suffix"), ("suffix", "root"))
# Intraclass correlation within a host, domain or suffix: lower bound, fallback if it cannot be estimated, upper bound.
_MIN_CORRELATION = 0.001
_DEFAULT_CORRELATION = 0.1
_MAX_CORRELATION = 0.5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


def with_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the longest matching ``rule`` and its ``verdict``, or nulls.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased. The path runs from
    there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``. Ties between rules of equal
    length go to the first one listed.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda rule: len(str(rule))):
        matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        name = F.when(matches, str(rule)).otherwise(name)
        verdict = F.when(matches, rule.verdict).otherwise(verdict)
    return pages.withColumns({"host": ascii_lower(host), "path": path}).withColumns(
        {"rule": name, "verdict": verdict}
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Apply :func:`with_rules`, fill in each null ``verdict``, and add the host's ``bad_rate`` and ``bad_rate_bound``.

    A page that matches no rule is blocked if its host's bad rate exceeds ``max_bad_rate`` at the given ``confidence``.
    See :func:`host_reputations` for the schema of ``outcomes``. If it is empty, all unmatched pages are allowed.
    """
    pages_with_rules = with_rules(pages, rules)
    reputation_col = unique_column_name(pages_with_rules, "reputation")
    reputations = host_reputations(
        pages_with_rules, outcomes, confidence=confidence, suffixes=suffixes
    )
    reputations = reputations.select(
        "host", F.struct("bad_rate", "bad_rate_bound").alias(reputation_col)
    )
    scored = pages_with_rules.join(reputations, "host", "left")
    scored = scored.withColumns(
        {name: F.col(reputation_col)[name] for name in ("bad_rate", "bad_rate_bound")}
    )
    fallback_verdict = F.when(F.col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", fallback_verdict)).drop(
        reputation_col
    )


def host_reputations(
    hosts: DataFrame,
    outcomes: DataFrame,
    *,
    confidence: float = 0.95,
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``n_labelled``, the posterior mean ``bad_rate`` and its lower bound for each distinct ``host``.

    ``outcomes`` has a ``url`` and a boolean ``bad`` for each labelled page. Rows are not deduplicated, but those with
    no label or no host are ignored. Hosts that differ only in user info, port or a trailing dot share their counts.
    """
    labelled = with_rules(outcomes.select("url", "bad"), ()).where(
        "bad IS NOT NULL AND host != ''"
    )
    host_counts = labelled.groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("bad")
    )
    counts = _with_ancestors(host_counts, suffixes)

    # Bottom-up pass. A host's pages are correlated, so roll up effective sample sizes to stop any host from dominating.
    level_counts, prior_strengths = {}, {}
    for depth, (level, parent) in enumerate(_HIERARCHY_LEVELS):
        keys = [name for name, _ in _HIERARCHY_LEVELS[depth:]] + ["root"]
        level_counts[level] = materialize(
            counts.groupBy(keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        )
        correlation = _intraclass_correlation(level_counts[level], parent)
        prior_strengths[level] = 1 / correlation - 1
        counts = level_counts[level].withColumns(
            {
                "n": _effective_sample_size(correlation),
                "bad": _effective_sample_size(correlation) * F.expr("bad / n"),
            }
        )
    n_total, n_bad = counts.agg(
        F.zeroifnull(F.sum("n")) + 1, F.zeroifnull(F.sum("bad")) + 0.5
    ).first()

    # Top-down pass. Each level's posterior mean is the next level's prior mean, and part of its uncertainty propagates
    # with it. The ``doubt`` column is the variance of that mean, relative to the variance of a single page.
    scored = _with_ancestors(hosts.select("host").distinct(), suffixes)
    scored = scored.withColumns(
        {"bad_rate": F.lit(n_bad / n_total), "doubt": F.lit(1 / n_total)}
    )
    for level, _ in reversed(_HIERARCHY_LEVELS):
        scored = skew_join(
            scored.drop("n", "bad"),
            level_counts[level].select(level, "n", "bad"),
            level,
            "left",
        )
        concentration = prior_strengths[level] + F.zeroifnull("n")
        posterior_mean = (
            prior_strengths[level] * F.col("bad_rate") + F.zeroifnull("bad")
        ) / concentration
        relative_variance = 1 / concentration + (
            prior_strengths[level] / concentration
        ) ** 2 * F.col("doubt")
        scored = scored.withColumns(
            {"bad_rate": posterior_mean, "doubt": relative_variance}
        )
    lower_bound = _beta_lower_bound(
        F.col("bad_rate"), 1 / F.col("doubt"), confidence
    ).alias("bad_rate_bound")
    reputations = materialize(
        scored.select(
            "host", F.zeroifnull("n").alias("n_labelled"), "bad_rate", lower_bound
        )
    )
    discard(*level_counts.values())
    return reputations


def _with_ancestors(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add ``site`` (the normalised host), its registered ``domain`` and ``suffix``. An IP address is its own domain."""

    def last_labels(count: int) -> Column:
        return F.substring_index("site", ".", -count)

    is_ip = F.col("site").rlike(r"^(\[.*\]|[0-9.]+)$")
    has_two_label_suffix = last_labels(2).isin(list(suffixes))
    ancestors = {
        "domain": F.when(is_ip, F.col("site"))
        .when(has_two_label_suffix, last_labels(3))
        .otherwise(last_labels(2)),
        "suffix": F.when(is_ip, "")
        .when(has_two_label_suffix, last_labels(2))
        .otherwise(last_labels(1)),
        "root": F.lit(""),
    }
    return hosts.withColumn(
        "site", F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    ).withColumns(ancestors)


def _effective_sample_size(correlation: float) -> Column:
    """Return the number of independent pages equivalent to ``n`` correlated pages."""
    return F.col("n") / (1 + (F.col("n") - 1) * correlation)


def _intraclass_correlation(child_counts: DataFrame, parent_key: str) -> float:
    """Estimate the intraclass correlation from the overdispersion of bad rates among siblings (Kleinman 1973)."""
    weighted = child_counts.withColumns(
        {"w": _effective_sample_size(_DEFAULT_CORRELATION), "rate": F.expr("bad / n")}
    )
    parent_stats = weighted.groupBy(parent_key).agg(
        F.expr("count(*) AS n_children"),
        F.expr("sum(w * rate) / sum(w) * (1 - sum(w * rate) / sum(w)) AS variance"),
        F.expr("sum(w * rate * rate) - pow(sum(w * rate), 2) / sum(w) AS scatter"),
        F.expr("sum(w / n) - sum(w * w / n) / sum(w) AS if_unrelated"),
        F.expr("sum(w) - sum(w * w) / sum(w) AS if_identical"),
    )
    sums = F.expr("sum(scatter - variance * if_unrelated)"), F.expr(
        "sum(variance * (if_identical - if_unrelated))"
    )
    overdispersion, max_overdispersion = (
        parent_stats.where("n_children > 1").agg(*sums).first()
    )
    if not max_overdispersion:
        return _DEFAULT_CORRELATION
    return min(
        _MAX_CORRELATION, max(_MIN_CORRELATION, overdispersion / max_overdispersion)
    )


def _beta_lower_bound(mean: Column, concentration: Column, confidence: float) -> Column:
    """Approximate a beta distribution's lower quantile with the Wilson bound. ``concentration`` is alpha + beta."""
    z = NormalDist().inv_cdf(confidence)
    margin = z * F.sqrt(mean * (1 - mean) * concentration + z**2 / 4)
    return F.greatest(
        F.lit(0.0), (mean * concentration + z**2 / 2 - margin) / (concentration + z**2)
    )
