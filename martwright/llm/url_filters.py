"""Filter URLs with allow/block rules, falling back to boosted trees on lexical features.

Everything in this module, including training, uses built-in Spark SQL functions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from martwright.llm.joins import join_lookup
from martwright.operators.skew import lookup_join
from martwright.storage import pin, pinned

# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
PRIOR_WEIGHT = 20

# Maximum number of labels in a DNS name, and therefore in a rule's host.
MAX_LABELS = 127

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Without a ``://``, host and path are empty."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def lexical_features(url: Column) -> dict[str, Column]:
    """Return a URL's numeric lexical features, treating null as an empty string."""
    url = F.coalesce(url, F.lit(""))
    host = url_host(url)
    length = F.greatest(F.length(url), F.lit(1))

    def add_entropy_term(entropy: Column, character: Column) -> Column:
        frequency = (F.length(url) - F.length(F.replace(url, character))) / length
        return entropy - F.zeroifnull(frequency * F.log2(frequency))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "path_depth": F.regexp_count(url_path(url), F.lit("[^/]+")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
        "entropy": F.aggregate(
            F.array_distinct(F.split(url, "")), F.lit(0.0), add_entropy_term
        ),
        "parameters": F.regexp_count(
            F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), F.lit("[^&]+")
        ),
    }


@dataclass(frozen=True)
class UrlModel:
    """A boosted-tree URL classifier with the per-suffix and overall block rates it uses."""

    suffix_rates: DataFrame
    overall_rate: float
    trees: BoostedTrees

    def score(self, df: DataFrame) -> DataFrame:
        """Add or replace ``block_score``, a score from 0 to 1 for each row's ``url``."""
        features = _build_features(df, self.suffix_rates, self.overall_rate)
        scored = F.col("row").withField("block_score", self.trees.probability())
        return features.select(scored.alias("row")).select("row.*")


def fit_url_model(
    labelled: DataFrame, params: BoostingParams = BoostingParams()
) -> UrlModel:
    """Fit a model on ``url`` and the boolean ``blocked`` label, ignoring rows with a null label.

    A suffix seen only once would leak its label, so it gets the overall rate instead.
    """
    examples = labelled.select("url", "blocked").where(F.col("blocked").isNotNull())
    base_rate = examples.agg(F.avg(F.col("blocked").cast("int"))).first()[0] or 0.0
    smoothed = (F.count_if("blocked") + PRIOR_WEIGHT * base_rate) / (
        F.count("*") + PRIOR_WEIGHT
    )
    suffixes = F.explode(F.array(*_suffix_hashes(F.col("url")).values())).alias(
        "suffix"
    )
    rates = pin(
        examples.select(suffixes, "blocked")
        .groupBy("suffix")
        .agg(F.count("*").alias("uses"), smoothed.alias("rate"))
        .where(F.col("uses") > 1)
        .drop("uses")
    )
    features = _build_features(examples, rates, base_rate).withColumn(
        "row", F.col("row.blocked")
    )
    with pinned(features.withColumnRenamed("row", "blocked")) as train:
        feature_cols = [name for name in train.columns if name != "blocked"]
        return UrlModel(
            rates, base_rate, fit_boosted_trees(train, feature_cols, "blocked", params)
        )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``blocked`` for each row.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block, and may be of any
    size. A rule matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest match takes precedence, with ties resolved as block. If no rule matches, ``rule``
    and ``blocked`` are null.

    Rules with a null host or verdict are ignored. A null path matches every path.
    """
    url = F.col("url").cast("string")
    host = F.col("host")
    urls = pages.select(
        "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    prefix = F.coalesce("path", F.lit(""))
    rule_name = F.concat(_ascii_lower(host), prefix)
    rule = F.struct(
        F.length(rule_name).alias("length"),
        (F.col("verdict") == "block").alias("blocked"),
        rule_name.alias("name"),
        prefix.alias("prefix"),
    )
    rules_by_domain = rules.dropna(subset=["host", "verdict"]).select(
        _ascii_lower(host).alias("domain"), rule.alias("rule")
    )
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(MAX_LABELS))
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )
    rules_by_host = pin(
        urls.select("host")
        .distinct()
        .withColumn("domain", F.explode(domains))
        .join(rules_by_domain, "domain")
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )
    best = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["prefix"]))
    )
    return lookup_join(urls, rules_by_host, "host").select(
        *urls.columns, best["name"].alias("rule"), best["blocked"].alias("blocked")
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The verdict comes from :func:`apply_rules`. Unmatched URLs are blocked if they score above 0.5.
    If ``model`` is omitted, one is trained on the rule-labelled URLs; if there are none, all URLs
    are allowed. A null URL is treated as empty. Every row is classified, regardless of its ID.
    """
    rule_results = apply_rules(pages, rules)
    if model is None:
        rule_results = pin(rule_results)
        model = fit_url_model(rule_results)
    is_blocked = F.coalesce("blocked", F.col("block_score") > 0.5)
    verdict = F.when(is_blocked, "block").otherwise("allow").alias("verdict")
    return model.score(rule_results).select(
        "page_id", "host", "path", "rule", verdict, "block_score"
    )


def _build_features(
    df: DataFrame, suffix_rates: DataFrame, overall_rate: float
) -> DataFrame:
    """Return the feature columns alongside a ``row`` struct holding the original row."""
    url = F.col("row.url")
    features = df.select(F.struct("*").alias("row"))
    for name, suffix in _suffix_hashes(url).items():
        rates = suffix_rates.toDF("suffix", name)
        features = join_lookup(
            features.withColumn("suffix", suffix), rates, "suffix", "left"
        )
    return (
        features.drop("suffix").fillna(overall_rate).withColumns(lexical_features(url))
    )


def _suffix_hashes(url: Column) -> dict[str, Column]:
    """Return hashes of commonly shared URL components, keyed by block-rate feature name."""
    host, path = url_host(url), url_path(url)
    parts = {
        "top_level_rate": F.substring_index(host, ".", -1),
        "domain_rate": F.substring_index(host, ".", -2),
        "extension_rate": F.lower(F.regexp_extract(path, r"\.([^./]*)$", 1)),
        "section_rate": F.regexp_extract(path, "^/([^/]*)/", 1),
    }
    return {name: F.xxhash64(F.lit(name), part) for name, part in parts.items()}


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
