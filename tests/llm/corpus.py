"""Helpers for building synthetic test documents."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stopwise.sources.literal import create_literal_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "root",
    "size",
    "found",
    "sketch",
    "score",
    "rank",
    "rule",
    "match",
    "page",
    "host",
    "part",
    "history",
    "offset",
    "serial",
    "vector",
    "digest",
    "payload",
    "name",
    "label",
    "words",
    "n",
    "repeat",
    "copies",
    "copy",
    "target",
    "secrets",
    "lang_pred",
    "n_hit",
    "class_id",
    "statistics",
    "rate",
    "variant",
    "figures",
    "kept",
    "weight",
    "position",
    "near",
    "form",
]


def random_words(seed: int, length: int) -> list[str]:
    """Generate random words that are unlikely to repeat within a text or across seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices("ghijklmnopqrstuvwxyz", k=6)) for _ in range(length)]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame plus `CONFLICTING_COLUMNS`. A text may be a list of words."""
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return with_conflicting_columns(
        create_literal_df(spark, text_rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return the rows as dicts."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection.sql(sql).to_arrow_table().to_pylist()
