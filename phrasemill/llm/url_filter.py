"""Allow or block pages based on URL rules and site reputation, using only built-in functions.

Matching rules take precedence and seed the reputation scores. Trust is personalised PageRank from allowed sites along
their outbound links (Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust propagates backwards from blocked sites,
because a site controls its outbound links but not its inbound links.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from phrasemill.llm.corpus import DOC_KEY, Corpus, ascii_lower
from phrasemill.operators.lookup import Lookup
from phrasemill.sources.scratch import materialize

# Capture an anchor's href from "//" onwards, and the host and path after the first "://".
_LINK = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:[a-z][a-z0-9+.-]*+:)?(//[^\s"'<>]++)"""
_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"


@dataclass(frozen=True)
class PropagationSettings:
    """Scores are scaled by ``damping`` at each hop and propagate until none can increase by more than ``tolerance``.

    Each seed starts with at most 1, so scores do not shrink as the graph grows. A site is blocked if its distrust is at
    least ``min_distrust`` and exceeds ``distrust_ratio`` times its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.01
    distrust_ratio: float = 2.0

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Propagation ends only with a damping below 1 and a positive tolerance."
            )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, and the site's ``trust`` and ``distrust`` to ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block); rules containing a null are ignored. A rule
    matches its host and all subdomains by path prefix. The longest rule wins, with ties going to block. Unmatched pages
    get their site's verdict, which defaults to allow. A null URL, or one without ``://``, has an empty host and path;
    null HTML has no links. Duplicate rows get identical results, and duplicate links count once.
    """
    corpus = Corpus(pages, url_col, html_col)
    page_url = coalesce(corpus[url_col], lit(""))
    links = transform(
        regexp_extract_all(corpus.text, lit(_LINK), 1),
        lambda link: concat(lit(":"), link),
    )
    origin = _normalise_host(_extract_host(page_url)).alias("origin")
    urls = corpus.rows.select(
        origin, explode(array_append(links, page_url)).alias("url")
    )
    parsed_urls = materialize(
        urls.withColumns(_parse_url(col("url"))).drop("url"), "urls"
    )

    rules_by_host = Lookup(
        _group_rules_by_host(parsed_urls, rules), ["host"], uses="uses"
    )
    scores = propagate_trust(
        *_build_site_graph(_with_matching_rule(parsed_urls, rules_by_host)), settings
    )

    with_rule = _with_matching_rule(
        corpus.rows.drop(*DOC_KEY).withColumns(_parse_url(page_url)), rules_by_host
    )
    scored = Lookup(scores, ["site"]).attach(
        with_rule, how="left", trust="trust", distrust="distrust"
    )
    trust = coalesce("trust", lit(0.0))
    distrust = coalesce("distrust", lit(0.0))
    is_distrusted = (distrust >= settings.min_distrust) & (
        distrust > settings.distrust_ratio * trust
    )
    return corpus.result(
        scored,
        host=col("host"),
        path=col("path"),
        rule=concat("rule.host", "rule.path"),
        verdict=coalesce(
            "rule.verdict", when(is_distrusted, "block").otherwise("allow")
        ),
        trust=trust,
        distrust=distrust,
    )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``site`` reached from ``seeds``, which has the same three columns.

    ``edges`` are distinct pairs of ``origin`` and ``site``. Both scores propagate in the same joins. Each iteration
    materializes only its score deltas, which sum to the final scores. Mass at dangling nodes is not redistributed.
    """
    score_edges = edges.selectExpr(
        "stack(2, 'trust', origin, site, 'distrust', site, origin) AS (score, site, receiver)"
    )
    degrees = Lookup(
        score_edges.groupBy("score", "site").count(), ["score", "site"], uses="count"
    )

    def build_delta_lookup(amounts: DataFrame) -> Lookup:
        return Lookup(
            amounts.join(degrees.table, degrees.keys, "left"),
            degrees.keys,
            uses="count",
        )

    def has_converged(delta: Lookup) -> bool:
        # Worst case: all remaining mass reaches one site, which then gains a damped share in every later iteration.
        residual_bound = F.sum("amount") * settings.damping / (1 - settings.damping)
        by_score = (
            delta.table.filter("count > 0")
            .groupBy("score")
            .agg(residual_bound.alias("to_come"))
        )
        return by_score.filter(col("to_come") > settings.tolerance).isEmpty()

    initial = seeds.selectExpr(
        "site", "stack(2, 'trust', trust, 'distrust', distrust) AS (score, amount)"
    )
    deltas = [
        build_delta_lookup(
            initial.filter("amount > 0").withColumn(
                "amount", (1 - settings.damping) * col("amount")
            )
        )
    ]
    while not has_converged(deltas[-1]):
        messages = deltas[-1].attach(score_edges, amount="amount", degree="count")
        received = F.sum(settings.damping * col("amount") / col("degree")).alias(
            "amount"
        )
        deltas.append(
            build_delta_lookup(
                messages.groupBy("score", col("receiver").alias("site")).agg(received)
            )
        )

    def sum_score(score: str) -> Column:
        return F.round(
            F.sum(when(col("score") == score, col("amount")).otherwise(0.0)), 9
        ).alias(score)

    amounts = reduce(DataFrame.unionByName, (delta.table for delta in deltas))
    return amounts.groupBy("site").agg(sum_score("trust"), sum_score("distrust"))


def _extract_host(url: Column) -> Column:
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))


def _normalise_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot so that variants of a host share one reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _parse_url(url: Column) -> dict[str, Column]:
    return {
        "host": _extract_host(url),
        "site": _normalise_host(_extract_host(url)),
        "path": regexp_extract(url, _HOST_AND_PATH, 2),
    }


def _group_rules_by_host(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains in priority order. Supports any number of rules."""
    rules = rules.select(
        ascii_lower(col("host")).alias("host"), "path", "verdict"
    ).dropna()
    max_depth = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    rule = struct(
        length(concat("host", "path")).alias("length"), "verdict", "host", "path"
    )
    by_domain = Lookup(
        rules.groupBy(col("host").alias("domain")).agg(
            collect_set(rule).alias("rules")
        ),
        ["domain"],
    )

    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    hosts = (
        parsed_urls.groupBy("host")
        .agg(count("*").alias("uses"))
        .withColumn("domain", explode(domains))
    )
    sorted_rules = sort_array(flatten(collect_list("rules")), asc=False).alias("rules")
    return (
        by_domain.attach(hosts, rules="rules").groupBy("host", "uses").agg(sorted_rules)
    )


def _with_matching_rule(urls: DataFrame, rules_by_host: Lookup) -> DataFrame:
    matches = F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
    return (
        rules_by_host.attach(urls, how="left", rules="rules")
        .withColumn("rule", get(matches, 0))
        .drop("rules")
    )


def _build_site_graph(parsed_urls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges between sites and seed scores: the fractions of each site's known URLs that rules allow and block."""
    link_counts = (
        parsed_urls.filter("site != ''")
        .groupBy("origin", "site")
        .agg(
            count("*").alias("n"),
            count_if(col("rule.verdict") == "allow").alias("n_allowed"),
            count_if(col("rule.verdict") == "block").alias("n_blocked"),
        )
    )
    link_counts = materialize(link_counts, "site-graph")
    seeds = link_counts.groupBy("site").agg(
        (F.sum("n_allowed") / F.sum("n")).alias("trust"),
        (F.sum("n_blocked") / F.sum("n")).alias("distrust"),
    )
    return (
        link_counts.filter("origin != site AND origin != ''").select("origin", "site"),
        seeds,
    )
