"""Rule-based URL filtering, falling back to the likelihood ratio of two character language models.

One model is trained on allowed URLs and the other on blocked URLs. Both are variable-order Markov
models: they share a tree of frequent contexts and interpolate each context with the next shorter
one using Witten-Bell smoothing. A URL's score is its per-character log-likelihood ratio, calibrated
to a probability on held-out URLs. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    exp,
    explode,
    expr,
    left,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    row_number,
    struct,
    translate,
    try_element_at,
    var_pop,
    when,
    xxhash64,
)

from slotwise.llm.documents import (
    compute_once,
    digest,
    null_to_empty,
    pack_rows,
    read_pages,
    unpack_rows,
)
from slotwise.operators.joins import join_summary
from slotwise.sources.scratch import interim_tables, stage

VERDICTS = ("allow", "block")

# Each rule is a host followed by a path prefix.
DEFAULT_URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"

# The shortest context backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 128

# One fold of the labelled URLs is held out for calibration.
_NUM_FOLDS = 5

# Lower bound on the variance of held-out scores, to keep the slope finite.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlModel:
    """The shared context tree and a linear calibration from scores to log-odds of blocking.

    ``contexts`` has at most ``order`` + 1 rows per training character, and the training size is
    capped, so it is safe to broadcast. ``slope`` is None if the model is no better than
    chance.
    """

    contexts: DataFrame
    order: int
    slope: float | None = None
    midpoint: float | None = None


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str] = DEFAULT_URL_RULES,
    model: UrlModel | None = None,
    min_block_probability: float = 0.9,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    A rule matches URLs on its host or any subdomain whose path starts with its prefix. The longest
    rule takes precedence, with ties broken by the longer host. A ``url`` that matches no rule is
    blocked if its probability is at least ``min_block_probability``. By default the model is
    trained on the URLs labelled by the rules.

    A URL that is null or lacks ``://`` has an empty host and path. Null or empty URLs have no score
    and are allowed. If the model could not be calibrated, all URLs that match no rule are allowed.
    Duplicate URLs are scored once and get the same verdict.
    """
    if not set(rules.values()) <= set(VERDICTS):
        raise ValueError(f"A rule's verdict must be one of {VERDICTS}.")
    rule_results = _apply_rules(
        pack_rows(pages, url=col("url"), digest=digest("url")), rules
    )
    model = model or fit_url_model(rule_results.select("url", "verdict"))
    scores = _compute_log_ratios(pages.filter("url <> ''"), model)

    slope, midpoint = (
        lit(value).cast("double") for value in (model.slope, model.midpoint)
    )
    probability = 1 / (1 + exp(-slope * (col("log_ratio") - midpoint)))
    model_verdict = when(probability >= min_block_probability, "block").otherwise(
        "allow"
    )
    return unpack_rows(
        join_summary(rule_results, scores, ["digest"], "left"),
        "host",
        "path",
        "rule",
        verdict=coalesce("verdict", model_verdict),
        log_ratio=col("log_ratio"),
        block_probability=probability,
    )


def fit_url_model(
    labelled_df: DataFrame,
    order: int = 5,
    min_context_count: int = 5,
    max_chars: int = 500_000,
) -> UrlModel:
    """Fit and calibrate the models on ``url`` and ``verdict``, ignoring unknown verdicts.

    A context has up to ``order`` characters and must occur at least ``min_context_count`` times.
    Distinct URLs are sampled by hash, up to a total of ``max_chars`` characters per verdict.
    """
    with interim_tables(labelled_df.sparkSession) as materialize:
        is_valid = col("verdict").isin(*VERDICTS) & F.length("url").between(
            1, max_chars // 100
        )
        distinct_urls = materialize(
            labelled_df.filter(is_valid).select("url", "verdict").distinct()
        )
        sample = materialize(_sample_urls(distinct_urls, max_chars))
        is_holdout = col("number") % _NUM_FOLDS == 0
        tree = _build_context_tree(sample.filter(~is_holdout), order, min_context_count)
        model = UrlModel(stage(tree), order)
        scores = _compute_log_ratios(sample.filter(is_holdout), model, "verdict")
        by_verdict = scores.groupBy("verdict")
        moments = by_verdict.agg(avg("log_ratio"), var_pop("log_ratio")).collect()

    # Two Gaussians with equal priors and equal variance give log-odds linear in the score.
    means = {verdict: mean for verdict, mean, _ in moments}
    if len(means) < 2 or means["block"] <= means["allow"]:
        return model
    variance = max(sum(variance for _, _, variance in moments) / 2, _MIN_VARIANCE)
    slope = (means["block"] - means["allow"]) / variance
    return UrlModel(model.contexts, order, slope, (means["block"] + means["allow"]) / 2)


def _apply_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and ``verdict`` (null if none matches)."""
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    df = compute_once(
        df,
        host=translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path=path,
    )

    def match_rule(rule: str) -> Column:
        domain, slash, path_prefix = rule.partition("/")
        in_domain = concat(lit("."), "host").endswith(f".{domain.lower()}")
        decision = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        return when(in_domain & col("path").startswith(slash + path_prefix), decision)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    )
    no_match = lit(None).cast("struct<rule string, verdict string>")
    decision = coalesce(*map(match_rule, sorted_rules), no_match)
    return compute_once(df, decision=decision).select(*df.columns, "decision.*")


def _sample_urls(labelled_df: DataFrame, max_chars: int) -> DataFrame:
    """Sample URLs in hash order up to ``max_chars`` per verdict, and add a row ``number``."""
    totals = dict(labelled_df.groupBy("verdict").agg(F.sum(F.length("url"))).collect())
    total_chars = create_map(*(lit(x) for v in VERDICTS for x in (v, totals.get(v, 0))))
    sample_key = pmod(xxhash64("url"), lit(1 << 48)) / (1 << 48)
    # Prefilter by hash so each window holds about twice max_chars, however large the input is.
    candidates = labelled_df.filter(
        sample_key * total_chars[col("verdict")] < 2 * max_chars
    )
    window = Window.partitionBy("verdict").orderBy(sample_key, "url")
    return candidates.withColumns(
        {
            "chars": F.sum(F.length("url")).over(window),
            "number": row_number().over(window),
        }
    ).filter(col("chars") <= max_chars)


def _explode_characters(urls: DataFrame, order: int) -> DataFrame:
    """Explode ``url`` and an end marker to one row per ``character`` code, with its ``history``."""
    padded = concat(lit(_START * order), lower("url"), lit(_END))
    ngrams = regexp_extract_all(padded, lit(rf"(?s)(?=(.{{{order + 1}}}))."), 1)
    history = left("gram", lit(order))
    character = F.ascii(right("gram", lit(1)))
    exploded = urls.withColumn("gram", explode(ngrams))
    return exploded.withColumns({"history": history, "character": character})


def _build_context_tree(
    labelled_df: DataFrame, order: int, min_count: int
) -> DataFrame:
    """Return each frequent ``context`` with its ``total``, ``kinds`` and ``counts`` per verdict."""
    suffixes = array(*(right("history", lit(length)) for length in range(order + 1)))
    counts = (
        _explode_characters(labelled_df, order)
        .select(explode(suffixes).alias("context"), "character", "verdict")
        .groupBy("context", "character", "verdict")
        .count()
    )

    def aggregate_counts(verdict: str) -> Column:
        matches_verdict = col("verdict") == verdict
        entries = collect_list(when(matches_verdict, struct("character", "count")))
        return struct(
            F.sum(when(matches_verdict, col("count"))).alias("total"),
            count_if(matches_verdict).alias("kinds"),
            map_from_entries(entries).alias("counts"),
        ).alias(verdict)

    nodes = counts.groupBy("context").agg(
        F.sum("count").alias("seen"), *map(aggregate_counts, VERDICTS)
    )
    frequent_nodes = nodes.filter(col("seen") >= min_count)
    return frequent_nodes.select("context", struct(*VERDICTS).alias("node"))


def _compute_log_ratios(urls: DataFrame, model: UrlModel, *keys: str) -> DataFrame:
    """Compute per-character ``log_ratio`` by URL ``digest`` and ``keys``; high means block."""
    # Scoring is expensive relative to input size, so set the partition count to prevent coalescing.
    num_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_urls = (
        urls.select("url", *keys).distinct().withColumn("digest", digest("url"))
    )
    uniform_probs = (lit(1 / _ALPHABET_SIZE).alias(verdict) for verdict in VERDICTS)
    chars_df = _explode_characters(
        distinct_urls.repartition(num_partitions, "digest"), model.order
    )
    # Keep the digest instead of the URL: copying a URL to each character row takes quadratic space.
    chars_df = chars_df.select("digest", *keys, "history", "character", *uniform_probs)

    def smooth_probability(verdict: str) -> Column:
        node = col("node")[verdict]
        backoff = col(verdict)
        count = coalesce(try_element_at(node.counts, "character"), lit(0))
        return coalesce(
            (count + node.kinds * backoff) / (node.total + node.kinds), backoff
        )

    for length in range(model.order + 1):
        chars_df = (
            chars_df.withColumn("context", right("history", lit(length)))
            .join(broadcast(model.contexts), "context", "left")
            .withColumns({verdict: smooth_probability(verdict) for verdict in VERDICTS})
            .drop("node")
        )
    return chars_df.groupBy("digest", *keys).agg(
        expr("avg(ln(block / allow)) AS log_ratio")
    )


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, with its matching rule and score."""
    return filter_urls(read_pages(spark, data_dir).select("page_id", "url")).drop("url")
