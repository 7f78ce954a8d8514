"""Spelling normalization: replace each variant with the canonical spelling of its group.

The variants table grows with the corpus, so it is joined instead of being sent in full to each task. Each
distinct text receives only the corrections it needs, and almost all texts without corrections skip the shuffle.
"""

import re
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    length,
    struct,
    when,
    xxhash64,
)

from stopwise.llm.keys import might_contain
from stopwise.llm.spelling import LETTER_PATTERN, extract_words
from stopwise.llm.texts import as_text
from stopwise.operators.joins import join_splittable
from stopwise.sources.scratch import materialize, materialize_with_metrics

_LETTER_RUN_RE = re.compile(f"{LETTER_PATTERN}+")
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def normalize_spellings(
    docs: DataFrame, variants: DataFrame, text: str = "text"
) -> DataFrame:
    """Return all rows, replacing each token that matches a `word` in `variants` with its `root`.

    `variants` is the output of `find_spelling_variants`, optionally filtered, since a correctly spelled rare
    word can also be grouped under a frequent one. Tokens are maximal runs of letters and are matched after
    ASCII lowercasing. Uppercase and capitalized tokens keep their casing. Nothing else in a row changes,
    except that invalid UTF-8 in a corrected text becomes the Unicode replacement character.

    Null and empty texts are unchanged, duplicate rows are preserved, and empty input produces empty output.
    Variants with a null word or root are ignored. If a word has multiple roots, the first in code point
    order is used. The cost is linear in text length.
    """
    corrections = (
        variants.where("word != root").groupBy("word").agg(F.min("root").alias("root"))
    )
    corrections, metrics = materialize_with_metrics(
        corrections, "corrections", shortest=F.min(length("word"))
    )
    if metrics["shortest"] is None:
        return docs

    # Corrections are valid for any text, so a hash collision only makes two texts share a longer list.
    join_key = xxhash64(docs[text])
    tokens = extract_words(
        docs.select(join_key.alias("key"), docs[text].alias("text")),
        metrics["shortest"],
        "key",
    )
    tokens = tokens.where(
        might_contain(col("word"), corrections.select(col("word").alias("key")))
    )
    text_corrections = join_splittable(
        tokens.distinct(), corrections, ["word"]
    ).groupBy("key")
    text_corrections = materialize(
        text_corrections.agg(collect_list(array("word", "root")).alias("roots")),
        "misspelt",
    )

    is_candidate = might_contain(join_key, text_corrections)
    candidates = docs.where(is_candidate).select(
        join_key.alias("key"), struct("*").alias("row")
    )
    original = col("row")[text]
    replacements = col("roots")
    corrected = when(replacements.isNull(), original).otherwise(
        _replace_variants(original, replacements)
    )
    columns = (
        (corrected if name == text else col("row")[name]).alias(name)
        for name in docs.columns
    )
    return docs.where(~is_candidate).union(
        join_splittable(candidates, text_corrections, ["key"], "left").select(*columns)
    )


def _replace_variants(text: Column, replacements: Column) -> Column:
    def normalize_text(value: str, word_to_root: dict[str, str]) -> str:
        return _LETTER_RUN_RE.sub(
            lambda m: _match_case(
                m[0], word_to_root.get(m[0].translate(_LOWERCASE_TABLE))
            ),
            value,
        )

    def normalize_batch(texts: pa.Array, pair_lists: pa.Array) -> pa.Array:
        rows = zip(texts, pair_lists, strict=True)
        return pa.array(
            (
                normalize_text(value.as_py(), dict(pairs.as_py() or ()))
                for value, pairs in rows
            ),
            pa.string(),
        )

    return arrow_udf(normalize_batch, "string")(as_text(text), replacements)


def _match_case(token: str, replacement: str | None) -> str:
    if replacement is None:
        return token
    if token.isupper():
        return replacement.upper()
    return (
        replacement[:1].upper() + replacement[1:] if token[0].isupper() else replacement
    )
