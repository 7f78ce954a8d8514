"""Document keys and filters for selecting on narrow rows and applying the result without shuffling the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, to_json, xxhash64

from stopwise.llm.bloom import BloomFilter


def document_key(doc_id: Column, text: Column) -> Column:
    """Return a non-null key that distinguishes texts with the same id and sorts by id with nulls last."""
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(text).alias("text_hash"),
    )


def row_key(df: DataFrame, doc_id: str) -> Column:
    """Return a key like `document_key` that distinguishes rows differing in any column."""
    return document_key(df[doc_id], to_json(struct("*")))


def might_contain(key: Column, keys: DataFrame) -> Column:
    """Return a Bloom filter predicate for membership in the `key` column of the materialized table `keys`.

    There are no false negatives and few false positives, so only matching rows need to be joined with
    `keys`. The filter size is capped: beyond roughly ten million keys, the false positive rate grows and
    more rows go through the join, but the result is the same.
    """
    return BloomFilter.build(keys, keys.count(), error_rate=0.01).might_contain(key)


def anti_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the materialized table `keys`."""
    is_candidate = might_contain(key, keys)
    return df.where(~is_candidate).union(
        df.where(is_candidate).join(keys, key == keys["key"], "left_anti")
    )
