"""Allow and block lists for URLs, looked up in Bloom filter cascades. Only built-in functions run."""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from stopwise.llm.bloom import BloomCascade
from stopwise.sources.scratch import materialize, materialize_with_count

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MATCH_SCHEMA = "struct<length: int, host_length: int, rule: string, blocks: boolean>"

# With this many rules, a filter of the largest size errs on about one key in two billion.
RULES_PER_PASS = 1_500_000


def with_url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add each page's `host` and `path`, the `rule` that decides about it, and its `verdict`.

    `rules` has the columns host, path and verdict (allow or block). A rule fits its host and all
    subdomains if the page's path starts with the rule's. The longest rule wins, then the one with the
    longer host; a rule listed with both verdicts blocks. Pages that no rule fits get `default`.

    A page can only be fitted by the few host suffixes and path prefixes that have the lengths of some
    rule. These keys of all pages are the universe over which a cascade is exact, so pages are neither
    joined nor shuffled, and a dominant host costs nothing. `pages` must not change meanwhile. Lists of
    more than `rules_per_pass` rules are applied in several passes, which bounds what tasks are sent.

    A URL that is null or has no `://` has an empty host and path. Rules without a host or a known
    verdict are ignored; a null rule path is empty. Repeated pages stay repeated. Without rules all pages
    get `default`, and an empty table stays empty.
    """
    listed, count = materialize_with_count(_prepare_rules(rules), "rules")
    judged = pages.select(
        struct("*").alias("page"),
        _ascii_lower(
            coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
        ).alias("host"),
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit("")).alias("path"),
        lit(None).cast(_MATCH_SCHEMA).alias("match"),
    )
    passes = math.ceil(count / rules_per_pass)
    for number in range(passes):
        if number:
            judged = materialize(judged, "judged")
        share = listed.where(pmod(F.hash("key"), lit(passes)) == number)
        judged = judged.withColumn(
            "match", greatest("match", _best_match(judged, share))
        )

    blocks = col("match.blocks")
    added = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("match.rule"),
        "verdict": when(blocks, "block").when(~blocks, "allow").otherwise(default),
    }
    kept = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added
    ]
    return judged.select(*kept, *(column.alias(name) for name, column in added.items()))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """One row per rule that can fit a URL, under the key host + path."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return (
        rules.where(host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)"))
        .where(col("verdict").isin("allow", "block"))
        .groupBy(
            concat(host, path).alias("key"),
            size(split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(bool_or(col("verdict") == "block").alias("blocks"))
    )


def _best_match(pages: DataFrame, listed: DataFrame) -> Column:
    """The winning rule among `listed` as an expression over host and path; null if none fits."""
    labels, path_lengths = (
        lit(sorted(lengths)).cast("array<int>")
        for lengths in listed.agg(
            collect_set("labels"), collect_set("path_length")
        ).first()
    )
    suffixes = array_distinct(
        transform(labels, lambda count: _last_labels(col("host"), count))
    )
    prefixes = array_distinct(
        transform(path_lengths, lambda length: left("path", length))
    )
    keys = flatten(
        transform(suffixes, lambda host: transform(prefixes, lambda p: concat(host, p)))
    )

    is_rule = BloomCascade.build(
        listed, universe=pages.select(explode(keys).alias("key"))
    )
    is_block = BloomCascade.build(listed.where("blocks"), universe=listed)

    def match(key: Column) -> Column:
        host_length = F.length(substring_index(key, "/", 1))
        return struct(F.length(key), host_length, key, is_block.contains(key)).cast(
            _MATCH_SCHEMA
        )

    return array_max(transform(F.filter(keys, is_rule.contains), match))


def _last_labels(host: Column, count: Column) -> Column:
    return call_function("substring_index", host, lit("."), -count)
