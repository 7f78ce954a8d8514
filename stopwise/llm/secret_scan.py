"""Detect and redact credentials in text, in a single pass without a shuffle."""

import re
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from stopwise.llm.assignments import SENSITIVE_HINT_PATTERN, find_sensitive_literals
from stopwise.llm.texts import apply_text_udf

# Patterns that always count as secrets: kind -> (regex that captures the value, minimum value length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
SECRET_KINDS = [*SECRET_PATTERNS, "literal"]

_FINDINGS_SCHEMA = """array<struct<
    kind: string, start: bigint, end: bigint, name: string, score: double, value_start: bigint>>"""
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "name": pa.string(),
        "score": pa.float64(),
        "value_start": pa.int64(),
    }
)


class Finding(NamedTuple):
    """A detected secret and its span in code points, end exclusive.

    `name` is the assignment target and is only set for literals. For an `assign` finding, `start` is
    the offset of the keyword and `value_start` that of the value to redact. For all other kinds the
    two are equal.
    """

    kind: str
    start: int
    end: int
    name: str | None
    score: float
    value_start: int


def with_secrets(
    docs: DataFrame, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add a `secrets` column with all findings in each text, sorted by start, then in `SECRET_KINDS` order.

    A `literal` finding is a literal that is assigned to a sensitive name, directly or through other
    constants, and scores at least `min_score`. The other kinds are the leftmost non-overlapping matches
    of `SECRET_PATTERNS` that meet the minimum length. Findings of different kinds may overlap. Null and
    empty texts have no findings, duplicate rows are preserved, and empty input gives empty output.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_texts(texts, min_score), pa.list_(_FINDING_ARROW_TYPE))

    return docs.withColumn(
        "secrets", apply_text_udf(scan, _FINDINGS_SCHEMA, docs[text])
    )


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    min_score: float = 0.5,
    mark: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secret values that `with_secrets` detects with `mark`, merging overlapping or adjacent spans.

    All rows are returned. Assignment keywords and texts without findings, including nulls, are unchanged.
    """
    redacted = apply_text_udf(
        partial(_redact, min_score=min_score, mark=mark), "string", docs[text]
    )
    return docs.withColumn(text, coalesce(redacted, docs[text]))


def _scan_texts(texts: pa.Array, min_score: float) -> list[list[Finding]]:
    """Return the findings for each text. Arrow's regex engine pre-filters, so Python only scans candidates."""
    findings_by_row: list[list[Finding]] = [[] for _ in range(len(texts))]

    def find_matching_rows(pattern: str) -> list[tuple[int, str]]:
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        return list(zip(rows.to_pylist(), texts.take(rows).to_pylist(), strict=True))

    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for row, text in find_matching_rows(pattern):
            matches = (
                match
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[1]) >= min_length
            )
            findings_by_row[row] += [
                Finding(kind, *match.span(), None, 1.0, match.start(1))
                for match in matches
            ]
    for row, text in find_matching_rows(f"(?i){SENSITIVE_HINT_PATTERN}"):
        literals = (
            Finding("literal", start, *rest, start)
            for start, *rest in find_sensitive_literals(text)
        )
        findings_by_row[row] += [
            literal for literal in literals if literal.score >= min_score
        ]
    return [
        sorted(findings, key=lambda finding: finding.start)
        for findings in findings_by_row
    ]


def _redact(texts: pa.Array, min_score: float, mark: str) -> pa.Array:
    """Return the redacted texts, with null for unchanged ones to avoid sending them back to the JVM."""
    results: list[str | None] = [None] * len(texts)
    for row, findings in enumerate(_scan_texts(texts, min_score)):
        if findings:
            text = texts[row].as_py()
            spans = sorted((finding.value_start, finding.end) for finding in findings)
            segments = [text[: spans[0][0]]]
            redacted_end = spans[0][1]
            for start, end in spans:
                if start > redacted_end:
                    segments.append(text[redacted_end:start])
                redacted_end = max(redacted_end, end)
            results[row] = mark.join([*segments, text[redacted_end:]])
    return pa.array(results, pa.string())
