"""Base class for streaming jobs, covering the target database, checkpointing and query startup."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rulegauge.sources.logs import Logs
from rulegauge.sources.tables import Database


class StreamJob(ABC):
    """A job that streams into a table. A new job on the same `target` resumes from the checkpoint.

    Attributes:
        name: The name of the job's output table in `target`.
        reads: The names of the logs that the job consumes.
    """

    name: ClassVar[str]
    reads: ClassVar[tuple[str, ...]] = ("decision_events",)

    def __init__(self, target: Database) -> None:
        self.target = target

    @abstractmethod
    def writer(self, streams: Logs) -> DataStreamWriter:
        """Build the job's stream writer. The logs in `streams` are streaming DataFrames."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    def start(self, streams: Logs, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given trigger, for example `processingTime="5 minutes"`."""
        checkpoint_path = f"{self.target.location}/stream_progress/{self.name}"
        return (
            self.writer(streams)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, streams: Logs) -> None:
        """Process all available data, then stop."""
        self.start(streams, availableNow=True).awaitTermination()
