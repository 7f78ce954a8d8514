"""Helpers shared by the tests."""

import math
import re
import struct
import subprocess
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopwise.session import rebind_to_session, with_settings
from stopwise.sources.literal import create_literal_df
from stopwise.sources.tables import SCHEMAS
from stopwise.statements import statement


def at(text: str) -> datetime:
    """Parse an ISO string as a wall-clock datetime."""
    return datetime.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a small DataFrame with the named input table's schema; missing columns are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return create_literal_df(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def box(west: float, south: float, east: float, north: float) -> list[tuple]:
    """Return the closed ring of a bounding box."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def polygon(*rings: list[tuple], order: str = "<") -> bytes:
    """Encode an outer ring and its holes as a WKB polygon."""
    encoded_rings = (
        struct.pack(
            f"{order}I{2 * len(ring)}d",
            len(ring),
            *(coord for vertex in ring for coord in vertex),
        )
        for ring in rings
    )
    return struct.pack(f"{order}BII", order == "<", 3, len(rings)) + b"".join(
        encoded_rings
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the full formatted physical plan."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE disabled to prevent coalescing."""
    no_aqe_session = with_settings(
        df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    )
    rows = (
        rebind_to_session(no_aqe_session, df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    return Counter(row.task for row in rows).most_common(1)[0][1] / len(rows)


def capture_join_row_counts(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Capture the output row count of each join in the block. The yielded list is populated on exit."""
    return _capture_operator_metric(spark, "Join", "number of output rows")


def capture_shuffle_row_counts(
    spark: SparkSession,
) -> AbstractContextManager[list[int]]:
    """Capture the rows written by each shuffle in the block. The yielded list is populated on exit."""
    return _capture_operator_metric(spark, "Exchange", "shuffle records written")


@contextmanager
def _capture_operator_metric(
    spark: SparkSession, operator: str, measure: str
) -> Iterator[list[int]]:
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_list(status_store.executionsList())
        }

    previous_ids, counts = get_execution_ids(), []
    yield counts
    for execution_id in get_execution_ids() - previous_ids:
        metrics_text = status_store.executionMetrics(execution_id).mkString(
            "", ";", ";"
        )
        values = dict(re.findall(r"(\d+) -> ([\d,]+);", metrics_text))
        for node in as_list(status_store.planGraph(execution_id).allNodes()):
            for metric in as_list(node.metrics()) if operator in node.name() else []:
                if metric.name() == measure:
                    counts.append(
                        int(
                            values.get(str(metric.accumulatorId()), "0").replace(
                                ",", ""
                            )
                        )
                    )


def evaluate_in_fresh_processes(*expressions: str) -> list[int]:
    """Evaluate each integer expression over `spark` as the first job of a new process and default session."""
    setup_code = (
        "from importlib import import_module; from pyspark.sql import SparkSession;"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', False).getOrCreate()"
    )

    def evaluate(expression: str) -> int:
        command = [sys.executable, "-c", f"{setup_code}; print({expression})"]
        result = subprocess.run(
            command, cwd=Path(__file__).parents[1], capture_output=True, timeout=600
        )
        assert result.returncode == 0, result.stderr.decode()[-2000:]
        return int(result.stdout.split()[-1])

    with ThreadPoolExecutor() as pool:
        return list(pool.map(evaluate, expressions))


class DuckDBDatabase:
    """DuckDB connection with a directory of input tables registered as views."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect()
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                self._connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )

    def query(self, sql: str) -> list[dict]:
        """Run a SQL statement and return its rows."""
        return self._connection.sql(sql).to_arrow_table().to_pylist()

    def result(self, name: str) -> list[dict]:
        """Run one of the library's SQL files and return its rows."""
        return self.query(statement(name))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert equal columns and rows, including duplicates, ignoring row order and floating-point error."""
    rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(rows, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _values_match(row, expected_row), f"{row} instead of {expected_row}"


def _row_sort_key(row: dict) -> tuple:
    non_float_key = repr(
        [value for value in row.values() if not isinstance(value, float)]
    )
    return non_float_key, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, (float, int)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, dict) and isinstance(other, dict):
        return list(one) == list(other) and _values_match(
            list(one.values()), list(other.values())
        )
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other
