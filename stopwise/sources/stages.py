"""Resumable job output, with one subdirectory per stage and metadata that tracks stage completion."""

import hashlib
import json
import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopwise.sources import scratch
from stopwise.sources.files import Location

log = logging.getLogger(__name__)


class StageStore:
    """Writes stages to `<output_dir>/<name>` so that an interrupted job can resume.

    A stage's metadata file in `<output_dir>/_stages` is cleared before the write and populated
    afterwards with a signature of `settings` (the job's parameters and input versions). A stage is
    reused only if its signature matches, which rules out partial writes and output built for other
    regions or from stale data. A non-empty directory with no metadata file was not written by this
    store and is never overwritten.

    Without `output_dir`, stages go to a temporary directory that is deleted on application exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        settings: Mapping[str, Any] | None = None,
        resume: bool = True,
    ):
        self.spark = spark
        self.root = Location(
            spark, output_dir or scratch.create_scratch_dir(spark, "stages")
        )
        self._settings = dict(settings or {})
        self._resume = resume
        settings_json = json.dumps(self._settings, sort_keys=True, default=str)
        self._signature = hashlib.sha256(settings_json.encode()).hexdigest()

    def with_settings(self, **settings: Any) -> "StageStore":
        """Return a store on the same directory for stages that depend on additional settings."""
        return StageStore(
            self.spark, str(self.root), self._settings | settings, self._resume
        )

    def path(self, name: str) -> str:
        """Return a stage's output path."""
        return f"{self.root}/{name}"

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's output, building and writing it first unless it can be reused."""
        if self.can_reuse(name):
            log.info("reusing %s", self.path(name))
            return self.read(name)
        return self.write(name, build())

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a stage with `df` and read it back."""
        self._refuse_to_overwrite_input(name, df)
        with self.writing(name, schema=df.schema.jsonValue()) as path:
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def report(self, name: str, summary_df: DataFrame) -> DataFrame:
        """Write a small summary DataFrame as a stage and log its rows."""
        stored_df = self.write(name, summary_df)
        if log.isEnabledFor(logging.INFO):
            for row in stored_df.collect():
                log.info("%s: %s", name, row.asDict())
        return stored_df

    def write_model(self, name: str, model: MLWritable) -> None:
        """Overwrite a stage with a fitted Spark ML model, which its class can load from `path(name)`."""
        with self.writing(name) as path:
            model.write().overwrite().save(path)
            self._success_file(name).write_text("")

    @contextmanager
    def writing(self, name: str, **metadata: Any) -> Iterator[str]:
        """Yield a stage's output path, and mark the stage complete only if the block succeeds."""
        metadata_file = self._record_file(name)
        path = self.path(name)
        if not metadata_file.exists() and (self.root / name).children():
            raise FileExistsError(
                f"{path} holds files that are not a stage of this job"
            )
        log.info("writing %s", path)
        metadata_file.write_text("{}")
        yield path
        metadata_file.write_text(json.dumps({"signature": self._signature, **metadata}))

    def read(self, name: str) -> DataFrame:
        """Read a completed stage, regardless of the settings it was written with."""
        metadata = self._record(name)
        if "schema" not in metadata:
            raise FileNotFoundError(f"{self.path(name)} holds no finished stage")
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            self.path(name)
        )

    def readable_stages(self) -> list[str]:
        """Return the names of the stages that `read` can load."""
        names = (
            filename.removesuffix(".json")
            for filename in (self.root / "_stages").children()
        )
        return [name for name in names if "schema" in self._record(name)]

    def can_reuse(self, name: str) -> bool:
        """Return whether resume is enabled and the stage completed with the current settings."""
        return (
            self._resume
            and self._record(name).get("signature") == self._signature
            and self._success_file(name).exists()
        )

    def was_interrupted(self, name: str) -> bool:
        """Return whether the stage's last write started but did not complete."""
        return self._record_file(name).exists() and not self._record(name)

    def _success_file(self, name: str) -> Location:
        return self.root / f"{name}/_SUCCESS"

    def _record_file(self, name: str) -> Location:
        return self.root / f"_stages/{name}.json"

    def _record(self, name: str) -> dict[str, Any]:
        try:
            return json.loads(self._record_file(name).read_text() or "{}")
        except json.JSONDecodeError:
            return {}

    def _refuse_to_overwrite_input(self, name: str, df: DataFrame) -> None:
        if not (self.root / name).exists():
            return
        target = urlsplit(f"{self.path(name)}/")
        for source in map(urlsplit, map(unquote, df.inputFiles())):
            if source.netloc == target.netloc and source.path.startswith(target.path):
                raise ValueError(
                    f"stage {name} reads the folder that it would overwrite"
                )
