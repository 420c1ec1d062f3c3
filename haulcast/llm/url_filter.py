"""URL filtering with an allowlist and blocklist, falling back to mined association rules.

Uses only DataFrame operations and Spark's built-in FP-growth, so no Python runs on the executors.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.frames import with_expensive_columns
from haulcast.operators.hot_keys import skew_join
from haulcast.workspace import ScratchFolder, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_BLOCKED_ITEM = "blocked"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "mined_rule", "confidence")


class UrlRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host, between the first ``://`` and ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return F.translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Split a URL into lowercase ``field=value`` tokens, omitting empty fields.

    The fields cover the full host, the full path and the query keys. There are nine fields
    regardless of URL length, which bounds the number of itemsets FP-growth can find in one URL.
    """
    labels = F.split(F.reverse(url_host(url)), r"\.", 3)
    path = F.regexp_replace(F.lower(url_path(url)), "[0-9]+", "0")
    filename = F.substring_index(path, "/", -1)
    folders = F.split(
        F.substring(path, 2, F.length(path) - F.length(filename) - 2), "/", 3
    )
    filename_parts = F.split(filename, r"\.", 2)
    fields = {
        "suffix": F.reverse(F.get(labels, 0)),
        "domain": F.reverse(F.get(labels, 1)),
        "subdomain": F.reverse(F.get(labels, 2)),
        "section": F.get(folders, 0),
        "topic": F.get(folders, 1),
        "folders": F.get(folders, 2),
        "file": F.get(filename_parts, 0),
        "extension": F.get(filename_parts, 1),
        "query": F.regexp_replace(F.lower(_url_part(url, 3)), "=[^&]*", ""),
    }
    tokens = F.array(
        *[F.concat(F.lit(f"{field}="), value) for field, value in fields.items()]
    )
    return F.array_except(tokens, F.lit([None, *(f"{field}=" for field in fields)]))


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the matching ``rule`` and ``verdict``.

    Intended for short rule lists. The longest matching rule wins, and block rules win ties. If no
    rule matches, ``rule`` and ``verdict`` are null. A null URL, or one without ``://``, has an
    empty host and path.
    """
    host = F.col("host")
    path = F.col("path")
    url = F.col("url")
    best = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    for rule in ranked:
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        best = best.when(
            matches, F.struct(name.alias("rule"), verdict.alias("verdict"))
        )
    # Use a generator expression so downstream filters don't re-parse the URL for every rule.
    parts = F.inline(
        F.array(F.struct(url_host(url).alias("host"), url_path(url).alias("path")))
    )
    parsed = pages.drop("host", "path").select("*", parts)
    return parsed.withColumns({"rule": best["rule"], "verdict": best["verdict"]})


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_urls: int = 5,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine the sets of ``tokens`` that predict a block from ``url`` and ``blocked`` rows.

    A rule must be supported by at least a fraction ``min_support`` of all rows and at least
    ``min_urls`` rows, with confidence of at least ``min_confidence``. Supersets of other rules are
    pruned as redundant. Rows with a null label are ignored, and the input is not deduplicated.
    """
    spark = labelled.sparkSession
    tokens = url_tokens(F.col("url"))
    label = F.when(F.col("blocked"), F.array(F.lit(_BLOCKED_ITEM))).otherwise(F.array())
    training = labelled.filter(F.col("blocked").isNotNull())
    with ScratchFolder(spark, "table") as baskets_dir, ScratchFolder(
        spark, "table"
    ) as rules_dir:
        baskets = baskets_dir.store(
            training.select(F.concat(tokens, label).alias("items"))
        )
        support = max(min_support, (min_urls - 0.5) / max(baskets.count(), 1))
        fp_growth = FPGrowth(
            minSupport=min(support, 1.0),
            minConfidence=min_confidence,
            numPartitions=spark.sparkContext.defaultParallelism,
        )
        rules = rules_dir.store(
            fp_growth.fit(baskets)
            .associationRules.filter(F.array_contains("consequent", _BLOCKED_ITEM))
            .filter(F.col("support") >= support)
            .select(F.sort_array("antecedent").alias("tokens"), "confidence", "support")
        )
        subsets = _match_rules(rules.select("tokens"), rules)
        redundant = subsets.filter(F.size("rule_tokens") < F.size("tokens")).select(
            "tokens"
        )
        return materialize(rules.join(redundant, "tokens", "left_anti"))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], mined_rules: DataFrame
) -> DataFrame:
    """Run ``apply_url_rules``, then block unlisted URLs that match a mined rule.

    Other unlisted URLs are allowed. ``mined_rule`` and ``confidence`` identify the matching rule
    with the highest confidence, with ties broken by token sort order. All rows are preserved, and
    identical URLs get the same verdict. Output columns overwrite input columns of the same name.
    """
    nested = pages.drop(*_OUTPUT_COLUMNS).select(F.struct("*").alias("page"), "url")
    unlisted_tokens = F.when(F.col("rule").isNull(), url_tokens(F.col("url")))
    classified = with_expensive_columns(
        apply_url_rules(nested, rules), tokens=unlisted_tokens
    )
    sort_key = F.struct((-F.col("confidence")).alias("doubt"), "rule_tokens")
    matches = (
        _match_rules(classified.select("tokens").distinct(), mined_rules)
        .groupBy("tokens")
        .agg(F.min(sort_key).alias("best"))
    )
    mined_verdict = F.when(F.col("best").isNull(), ALLOW).otherwise(BLOCK)
    return skew_join(classified, matches, ["tokens"], "left").select(
        "page.*",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", mined_verdict).alias("verdict"),
        F.array_join("best.rule_tokens", " & ").alias("mined_rule"),
        (-F.col("best.doubt")).alias("confidence"),
    )


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``rule_tokens`` are a subset of its ``tokens``.

    Each match includes the rule's ``confidence``. The inverted index keys each rule only by the
    token shared by the fewest rules. A row is therefore compared with a rule at most once, and very
    common tokens produce few candidates.
    """
    postings = rules.select(
        F.col("tokens").alias("rule_tokens"),
        "confidence",
        F.explode("tokens").alias("token"),
    )
    index = (
        skew_join(postings, postings.groupBy("token").count(), ["token"])
        .groupBy("rule_tokens", "confidence")
        .agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    )
    probes = token_sets.select("tokens", F.explode("tokens").alias("token"))
    is_subset = F.size(F.array_except("rule_tokens", "tokens")) == 0
    return skew_join(probes, index, ["token"]).filter(is_subset).drop("token")


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
