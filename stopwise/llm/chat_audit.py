"""Parse formatted conversations and compute digests for round-trip validation against their source."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    length,
    lit,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.llm.chat import ChatTemplate, format_conversation_parts

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def compute_event_log_digests(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format an event log and apply `summarize_formatted` to the result. Handles conversations of any size."""
    return summarize_formatted(format_conversation_parts(events, template), template)


def summarize_formatted(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one summary row per formatted conversation (whole or in parts), using only its text and loss mask.

    `turns_sha256` covers role + line feed + text + line feed for every turn. `loss_sha256` and `loss_chars`
    cover the unescaped texts under the loss mask. Digests must be computed sequentially, so a conversation's
    parts are streamed through a single task, one batch at a time. Empty input returns no rows.
    """
    part = col("part") if "part" in formatted.columns else lit(0)
    turns = template.parse(col("formatted"))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    loss_text = array_join(
        template.masked_texts(col("formatted"), col("loss_spans")), ""
    )
    parts = (
        formatted.select("conv_id", part.alias("part"), "formatted", "loss_spans")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("part"))
        .withColumns({"turns": turns, "loss": loss_text})
        .select(
            "conv_id",
            size("turns").alias("n_turns"),
            length("loss").alias("loss_chars"),
            length("formatted").alias("formatted_chars"),
            array_join(lines, "").cast("binary").alias("turns"),
            col("loss").cast("binary"),
        )
    )
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(_SUMMARY_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            _summarize_conversation(conv_id, group)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(summaries, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return parts.mapInArrow(summarize_partition, schema)


def _summarize_conversation(conv_id: object, parts: Iterator[dict]) -> dict:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss"])
        counts = {name: count + part[name] for name, count in counts.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
