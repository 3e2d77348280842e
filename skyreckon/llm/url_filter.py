"""Allow or block URLs by host and path rules, without joining the corpus to the rules.

Each URL expands to a few candidate rule keys: a suffix of its host followed by a prefix of its
path. A Bloom filter cascade of the rules is built over all candidate keys in the corpus, so lookups
have no false positives. Only built-in functions are used, and the corpus is never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import let, require_columns
from skyreckon.llm.bloom import BloomCascade
from skyreckon.llm.frames import sanitize_text
from skyreckon.runtime import materialize

VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the applied ``rule`` (null if none matches) and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` (empty or starting with ``/``) and ``verdict``. A
    rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    match wins, with ties broken by the longer host. A rule listed under both verdicts blocks. Rules
    without a host are ignored, and a null path is treated as empty.

    The host is parsed after the first ``://``, with A-Z lower-cased. A null URL, or one without
    ``://``, has an empty host and path and gets the ``default``. Duplicate rows get the same
    verdict, and empty input produces empty output. ``df`` is scanned three times and must return
    the same URLs each time.
    """
    require_columns(df, [url])
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}")
    rules = _deduplicate_rules(rules)
    rule_stats = rules.agg(
        F.collect_set("labels"), F.collect_set("path_length"), F.min("valid")
    )
    label_counts, path_lengths, all_valid = rule_stats.first()
    if all_valid is False:
        raise ValueError(
            f"Each rule needs one of {VERDICTS} and a path that is empty or has a /"
        )

    parts = [
        F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    ]
    parsed = df.withColumns({"host": _lower_ascii(parts[0]), "path": parts[1]})
    keys = _candidate_keys(F.col("host"), F.col("path"), label_counts, path_lengths)

    rule_filter = BloomCascade.build(
        rules.select("key"), parsed.select(F.explode(keys).alias("key"))
    )
    block_filter = BloomCascade.build(
        rules.filter("blocks").select("key"), rules.select("key")
    )
    verdict = (
        F.when(F.col("rule").isNull(), default)
        .when(block_filter.contains(F.col("rule")), "block")
        .otherwise("allow")
    )
    matching_keys = F.filter(keys, lambda key: rule_filter.contains(key))
    return parsed.withColumn("rule", _longest_match(matching_keys)).withColumn(
        "verdict", verdict
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    require_columns(rules, ["host", "path", "verdict"], "The table of rules")
    host = _lower_ascii(sanitize_text("host"))
    path = sanitize_text("path")
    verdict = F.col("verdict")
    is_valid = sanitize_text("verdict").isin(*VERDICTS) & F.substring(path, 1, 1).isin(
        "", "/"
    )
    return materialize(
        rules.filter(host != "")
        .groupBy(F.concat(host, path).alias("key"))
        .agg(
            F.max(verdict == "block").alias("blocks"),
            F.max(F.size(F.split(host, r"\."))).alias("labels"),
            F.max(F.length(path)).alias("path_length"),
            F.min(is_valid).alias("valid"),
        )
    )


def _candidate_keys(
    host: Column, path: Column, label_counts: list, path_lengths: list
) -> Column:
    """Return the candidate rule keys for a URL, longest host first.

    Only host label counts and path lengths that occur in the rules are tried, so the number of keys
    stays bounded even for a URL with thousands of dots or slashes.
    """
    counts = F.lit(sorted(label_counts, reverse=True)).cast("array<int>")
    lengths = F.lit(sorted(path_lengths)).cast("array<int>")
    hosts = F.transform(
        counts, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    )
    paths = F.transform(lengths, lambda length: F.substring(path, 1, length))

    def build_keys(prefixes: Column) -> Column:
        def build_host_keys(suffix: Column) -> Column:
            return F.transform(prefixes, lambda prefix: F.concat(suffix, prefix))

        return F.flatten(F.transform(F.array_distinct(hosts), build_host_keys))

    return let(F.array_distinct(paths), build_keys)


def _longest_match(keys: Column) -> Column:
    def keep_longer(longest: Column, key: Column) -> Column:
        return F.when(F.length(longest) >= F.length(key), longest).otherwise(key)

    return F.aggregate(keys, F.lit(None).cast("string"), keep_longer)
