"""The feed's scoreboards as a Spark data source, for batch reads and for streams.

``spark.dataSource.register(ScoreboardSource)`` once, then::

    spark.read.format("scoreboards").option("baseUrl", url).option("startDate", "2025-11-01") \\
        .option("endDate", "2025-11-07").load()

A stream's offset is the next day to ask for, so a restarted stream goes on after the last
day that it has finished. Without ``endDate`` it follows the calendar up to yesterday (UTC).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)

from courtline.sources.fetch import (RETRIES, RETRY_DELAY_SECONDS, TIMEOUT_SECONDS, document_fetcher,
                                     http_transport)

ONE_DAY = dt.timedelta(days=1)


class _Days:
    """Reads one scoreboard a task; each task is one day."""

    def __init__(self, options: dict, transport):
        self.start = dt.date.fromisoformat(options["startDate"])
        self.end = dt.date.fromisoformat(options["endDate"]) if options.get("endDate") else None
        self.fetch = document_fetcher(
            options["baseUrl"], transport, float(options.get("timeout", TIMEOUT_SECONDS)),
            int(options.get("retries", RETRIES)), float(options.get("retryDelay", RETRY_DELAY_SECONDS)))

    def after_last(self) -> dt.date:
        """The day after the last one to ask for; never before the start."""
        today = dt.datetime.now(dt.timezone.utc).date()
        return max(self.start, self.end + ONE_DAY if self.end else today)

    def days(self, start: dt.date, stop: dt.date) -> list[InputPartition]:
        return [InputPartition((start + i * ONE_DAY).strftime("%Y%m%d")) for i in range((stop - start).days)]

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        if partition is not None:  # Spark asks once even when there are no days
            text, error, attempts = self.fetch("scoreboard", partition.value)
            yield partition.value, dt.datetime.now(dt.timezone.utc), text, error, attempts


class _BatchReader(_Days, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.days(self.start, self.after_last())


class _StreamReader(_Days, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"next_day": self.start.isoformat()}

    def latestOffset(self) -> dict:
        return {"next_day": self.after_last().isoformat()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.days(*(dt.date.fromisoformat(o["next_day"]) for o in (start, end)))


class ScoreboardSource(DataSource):
    """Options: ``baseUrl``, ``startDate``, ``endDate`` (inclusive), ``timeout``, ``retries``
    and ``retryDelay`` in seconds. A day that can't be fetched gives a row with its ``error``.
    Subclasses may set another ``transport``."""

    transport = staticmethod(http_transport)

    @classmethod
    def name(cls) -> str:
        return "scoreboards"

    def schema(self) -> str:
        return "game_day string, fetched_at timestamp, payload string, error string, attempts int"

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(self.options, self.transport)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options, self.transport)
