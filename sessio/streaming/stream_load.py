"""The daily classification as a checkpointed Structured Streaming job.

Hearing rows arrive as a stream; every other table (and the full hearing
history used as evidence) is read as of the run. Each micro-batch classifies
the hearings that arrived plus the ones still pending; those whose window has
closed are appended to the result exactly once (an anti-join against the
result makes a replayed batch harmless), and the rest are kept in the
pending table. Because labels depend only on the run date and the evidence,
not on arrival order, the final result equals the batch classification, and a
hearing is never lost because another one of its day was loaded first.

No event-time watermark is used: a hearing can wait any time for its window
to close, so expiring state by event time would drop it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.hearings import ID, HearingRun, RunParams
from ..sources.schemas import TABLES
from ..sources.storage import _fs, checkpoint_table, current_table, path_exists, replace_table
from ..sources.tables import Sources

RESULT_COLUMNS = (ID, "status", "regra", "limite_3du")


class StreamLoad:
    """Result and pending tables plus the stream checkpoint, all under ``root``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str, as_of: dt.date = dt.date(2026, 1, 10)):
        self.spark = spark
        self.src = Sources(spark, data_dir)
        self.data_dir = data_dir.rstrip("/")
        self.root = root.rstrip("/")
        self.params = RunParams(as_of=as_of)

    @property
    def result_path(self) -> str:
        return f"{self.root}/resultado"

    @property
    def pending_path(self) -> str:
        return f"{self.root}/pendentes"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def result(self) -> DataFrame:
        schema = "id_processo_audiencia bigint, status string, regra string, limite_3du date"
        if not path_exists(self.spark, self.result_path):
            return self.spark.createDataFrame([], schema)
        self.spark.catalog.refreshByPath(self.result_path)
        return self.spark.read.schema(schema).parquet(self.result_path)

    def pending(self) -> DataFrame:
        """Hearings that arrived and have no label yet, as the last complete batch left them."""
        return current_table(self.spark, self.pending_path, "id_processo_audiencia bigint, limite_3du date, motivo string")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Classify arrived + pending hearings; append closed ones once, keep all others pending.

        Also hearings that are not eligible yet stay pending: a later run date can make them so. The old
        pending table stays current until the new one is complete, and a batch that was stopped comes
        again, so no hearing is lost wherever the work stops.
        """
        todo = checkpoint_table(batch.select(ID).unionByName(self.pending().select(ID)).distinct(), "stream-todo")
        run = HearingRun(self.src, self.params, anchor_ids=todo)
        labelled = run.published_v2.select(*RESULT_COLUMNS).join(self.result().select(ID), ID, "left_anti")
        checkpoint_table(labelled, "stream-labelled").write.mode("append").parquet(self.result_path)
        left = todo.join(self.result().select(ID), ID, "left_anti").join(run.held_back, ID, "left")
        replace_table(left.select(ID, "limite_3du", "motivo"), self.pending_path)

    def run(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Consume every available hearing file, look at pending hearings again, and return the result table."""
        reader = self.spark.readStream.schema(TABLES["hearings"].schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        location, glob = self._hearings_location()
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        stream = reader.parquet(location)
        q = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        # A window can close without any new file.
        self.process_batch(self.pending(), -1)
        return self.result()

    def _hearings_location(self) -> tuple[str, str | None]:
        """The folder the stream watches, and a file-name filter when hearings is a single file."""
        path = f"{self.data_dir}/hearings.parquet"
        fs, p = _fs(self.spark, path)
        if fs.exists(p) and fs.getFileStatus(p).isDirectory():
            return path, None
        return self.data_dir, "hearings.parquet"
