"""Allow or block URLs, by hand-kept rules and otherwise by the reputation of their host. Built-in expressions only.

Reputation is empirical Bayes. The rate of bad pages of a host has a beta prior centred on its registered domain,
that of a domain on its suffix, and that of a suffix on all pages. How firm each prior is follows from how much
the members of that level really differ. A host is blocked only if even the lower bound of its posterior is too
high: a few bad pages do not condemn it, while a new host on a thoroughly bad domain is blocked at once.
"""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.grouping import salted_join
from tierwatch.operators.joins import fits_broadcast
from tierwatch.storage import materialize

ALLOW, BLOCK = "allow", "block"
# Common public suffixes of two labels. Any other name has its last label as its suffix.
TWO_LABEL_SUFFIXES = (
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk com.mx com.sg com.tr com.tw "
    "edu.au edu.tw gov.au gov.tw gov.uk net.au org.au org.tw org.uk"
).split()
# A prior weighs as much as this many pages: at least, where the data cannot tell, and at most.
_MIN_STRENGTH = 2.0
_DEFAULT_STRENGTH = 10.0
_MAX_STRENGTH = 1000.0


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else the empty text."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else the empty text."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule, written ``host/path``, that fits: the host or a subdomain, and a prefix of the path.

    Of equally long rules, that with the longer host wins. Null if none fits.
    """
    fitting = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(
            slash + prefix
        )
        fitting.append(F.when(fits, rule))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _extract_domain_parts(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """The registered domain and the suffix of a host. An IP address is a domain of its own, with an empty suffix."""
    name = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    is_address = name.rlike(r"^(\[.*\]|[\d.]+)$")
    one, two, three = (F.substring_index(name, ".", -labels) for labels in (1, 2, 3))
    return {
        "domain": F.when(is_address, name)
        .when(two.isin(*suffixes), three)
        .otherwise(two),
        "suffix": F.when(is_address, "").when(two.isin(*suffixes), two).otherwise(one),
    }


def _estimate_prior_strength(members: DataFrame) -> float:
    """The beta-binomial method of moments: how far rates scatter around their priors beyond what chance explains."""
    weight = "pages / (pages + 10)"
    chance = "prior * (1 - prior)"
    excess, most = (
        members.where("pages > 1")
        .selectExpr(
            f"sum({weight} * (pow(bad / pages - prior, 2) - {chance} / pages))",
            f"sum({weight} * {chance} * (1 - 1 / pages))",
        )
        .first()
    )
    if not most:
        return _DEFAULT_STRENGTH
    return (
        _MAX_STRENGTH
        if excess <= 0
        else min(max(most / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH)
    )


def _apply_shrinkage(members: DataFrame) -> DataFrame:
    """Replace the parent's posterior (``alpha``, ``beta``) on each row by the row's own.

    The prior is centred on the parent without the row's own pages, which would otherwise count twice.
    """
    members = materialize(
        members.withColumn("prior", F.expr("(alpha - bad) / (alpha + beta - pages)"))
    )
    strength = _estimate_prior_strength(members)
    prior = F.col("prior")
    bad = F.col("bad")
    return members.withColumns(
        {
            "alpha": strength * prior + bad,
            "beta": strength * (1 - prior) + F.col("pages") - bad,
        }
    )


def host_reputation(
    outcomes: DataFrame, z: float = 1.645, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES
) -> DataFrame:
    """From rows of a ``url`` and whether it was ``bad``, one row per ``host``.

    It has the number of ``labelled_pages``, the posterior mean ``bad_rate``, and ``bad_rate_bound``, which is ``z``
    standard deviations lower. Every row counts, repeated or not; a null outcome only brings its host in.
    Without any outcomes the rate is one half, with a low bound.
    """
    is_bad = F.col("bad").cast("boolean")
    counted = outcomes.groupBy(extract_host(F.col("url")).alias("host")).agg(
        F.count(is_bad).alias("pages"), F.count_if(is_bad).alias("bad")
    )
    hosts = materialize(
        counted.withColumns(_extract_domain_parts(F.col("host"), suffixes))
    )
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in ("pages", "bad")]
    pages, bad = hosts.agg(*sums).first()
    overall = {"alpha": F.lit(1.0 + bad), "beta": F.lit(1.0 + pages - bad)}
    level = _apply_shrinkage(hosts.groupBy("suffix").agg(*sums).withColumns(overall))
    domains = hosts.groupBy("domain").agg(F.min("suffix").alias("suffix"), *sums)
    for members, name, parent in (
        (domains, "domain", "suffix"),
        (hosts, "host", "domain"),
    ):
        level = _apply_shrinkage(
            salted_join(members, level.select(parent, "alpha", "beta"), parent, [name])
        )
    rate = F.expr("alpha / (alpha + beta)")
    bound = F.greatest(
        rate - z * F.sqrt(F.abs(rate * (1 - rate)) / F.expr("alpha + beta + 1")),
        F.lit(0.0),
    )
    return level.select("host", "pages", rate, bound).toDF(
        "host", "labelled_pages", "bad_rate", "bad_rate_bound"
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str] | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    max_bad_rate: float = 0.5,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, the columns of ``host_reputation``, the ``rule`` that fits, and the ``verdict``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Where none fits, a page is blocked if the lower bound
    of its host's rate of bad ``outcomes`` exceeds ``max_bad_rate``. A null or malformed URL has the empty host
    and path, and is judged like any other. Repeated rows get the same verdict. ``id_col`` serves only to spread
    the pages of a large host, and only if there are too many hosts to broadcast.
    """
    rules = rules or {}
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW!r} or {BLOCK!r}")
    url = F.col(url_col)
    unlabelled = pages.select(url.alias("url"), F.lit(None).alias("bad"))
    reputation = host_reputation(
        outcomes.select("url", "bad").union(unlabelled), suffixes=suffixes
    )
    located = pages.drop(*reputation.columns).withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    if fits_broadcast(reputation):
        rated = located.join(F.broadcast(reputation), "host")
    else:
        rated = salted_join(located, reputation, "host", [id_col, url_col])
    ruled = rated.withColumn(
        "rule", longest_matching_rule(F.col("host"), F.col("path"), list(rules))
    )
    by_rule = F.col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    is_blocked = F.when(
        F.col("rule").isNull(), F.col("bad_rate_bound") > max_bad_rate
    ).otherwise(by_rule)
    return ruled.withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
