"""Streaming stage, dimension and fact loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from innkeeper.plans.runs import StageRunner, WarehouseRunner, stage_name
from innkeeper.specs import StageSpec

Progress = Callable[[str, str], None]


def epoch_run_id(prefix: str, epoch: int) -> str:
    return f"{prefix}-e{epoch:09d}"


def read_extract_stream(spark: SparkSession, folder: str, spec: StageSpec, files_per_batch: int = 1) -> DataFrame:
    """New Parquet files of one extract as a stream, a few files per micro-batch."""
    return (spark.readStream.schema(spec.schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


class StreamStager:
    """Stages extract streams; parents are the parent rows that have arrived."""

    def __init__(self, stager: StageRunner, checkpoint_root: str, progress: Progress | None = None):
        self.stager = stager
        self.checkpoint_root = checkpoint_root.rstrip("/")
        self.progress = progress

    def _parents(self, name: str) -> dict[str, DataFrame]:
        spec = self.stager.config.stage_specs[name]
        out = {}
        for chk in spec.parents:
            arrived = self.stager.arrived(chk.parent_table)
            if arrived is None:
                schema = self.stager.config.stage_specs[chk.parent_table].schema
                arrived = self.stager.spark.createDataFrame([], schema)
            out[chk.parent_table] = arrived
        return out

    def batch(self, name: str) -> Callable[[DataFrame, int], None]:
        def run(df: DataFrame, epoch: int) -> None:
            run_id = epoch_run_id(f"stage-{name}", epoch)
            if self.stager.committed(run_id, stage_name(name)):
                return
            self.stager.stage_rows(df, name, run_id, self._parents(name), progress=self.progress)
        return run

    def start(self, name: str, source: DataFrame) -> StreamingQuery:
        """Start staging ``source`` (a stream of extract ``name``) until no input is left."""
        return (source.writeStream.foreachBatch(self.batch(name))
                .option("checkpointLocation", f"{self.checkpoint_root}/stage-{name}")
                .trigger(availableNow=True).start())

    def retry_held(self, name: str, run_id: str) -> dict:
        """Re-check held rows of ``name`` against every parent row that has arrived."""
        spec = self.stager.config.stage_specs[name]
        empty = self.stager.spark.createDataFrame([], spec.schema)
        return self.stager.stage_rows(empty, name, run_id, self._parents(name))


class StreamLoader:
    """Merges streams of accepted rows into dimensions and facts."""

    def __init__(self, runner: WarehouseRunner, checkpoint_root: str, progress: Progress | None = None):
        self.runner = runner
        self.store = runner.store
        self.checkpoint_root = checkpoint_root.rstrip("/")
        self.progress = progress

    def _append_stage(self, raw: str, df: DataFrame, run_id: str) -> None:
        entry = self.store.append(stage_name(raw), df, f"{run_id}")
        self.store.publish(run_id, {stage_name(raw): entry})

    def _load(self, table: str, run_id: str) -> None:
        self.runner.load(table, run_id)

    def batch(self, table: str, raw: str) -> Callable[[DataFrame, int], None]:
        def run(df: DataFrame, epoch: int) -> None:
            run_id = epoch_run_id(f"load-{table}", epoch)
            if self.store.committed(run_id, table):
                return
            if not self.store.committed(run_id, stage_name(raw)):
                self._append_stage(raw, df, run_id)
            if self.progress:
                self.progress(table, "staged")
            self._load(table, run_id)
            if self.progress:
                self.progress(table, "published")
        return run

    def start(self, table: str, raw: str, source: DataFrame) -> StreamingQuery:
        """Start merging ``source`` (accepted rows of extract ``raw``) into ``table``."""
        return (source.writeStream.foreachBatch(self.batch(table, raw))
                .option("checkpointLocation", f"{self.checkpoint_root}/load-{table}")
                .trigger(availableNow=True).start())

    def settle(self, table: str, run_id: str) -> None:
        """One load with no new rows: retries pending facts and re-resolves facts
        whose dimension versions changed since they were loaded."""
        self._load(table, run_id)
