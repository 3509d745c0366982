"""A date-partitioned table that is loaded and backfilled in whole days."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from tallyworks.sources.storage import Location, create_empty_df, observe_metrics

OPEN, STORED = "open", "stored"


def inclusive_date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date`` inclusive, or an empty list if the range is reversed."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


class DailyTable:
    """A Parquet table in ``days``, partitioned by ``day``, with a ``log`` that tracks which days are loaded.

    Each partition is staged and then moved into place, so readers never see a partial day. The log consists of empty
    marker files whose names record a date range as open for rewriting or stored; the latest entry for a day wins. It
    distinguishes an empty day from a missing one, and an interrupted run leaves its days marked as missing.
    """

    def __init__(self, location: Location, schema: str):
        self._rows = location / "days"
        self._log = location / "log"
        self._schema = schema

    def read(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range, pruning all other partitions."""
        columns = create_empty_df(self._rows.spark, self._schema).columns
        return (
            self._rows.load(self._schema)
            .where(col("day").between(start_date, end_date))
            .select(*columns)
        )

    def missing(self, start_date: date, end_date: date) -> list[date]:
        """Return the days in the range that are not marked as stored, in ascending order."""
        state_by_day = {}
        for marker_name in self._log.names():
            _, state, *bounds = marker_name.split("_")
            state_by_day.update(
                dict.fromkeys(
                    inclusive_date_range(*map(date.fromisoformat, bounds)), state
                )
            )
        return [
            day
            for day in inclusive_date_range(start_date, end_date)
            if state_by_day.get(day) != STORED
        ]

    def reopen(self, start_date: date, end_date: date) -> None:
        """Mark a date range as missing again. Existing rows remain until they are overwritten."""
        self._note(OPEN, start_date, end_date)

    def fill(self, days: Sequence[date], df: DataFrame) -> None:
        """Overwrite the partitions for ``days``, the result of ``missing``, from ``df``. Other days are unchanged.

        Each input partition writes a file for every day it contains, so each day should span few input partitions.
        """
        df, observation = observe_metrics(
            df.where(col("day").isin(*days)), days=collect_set("day")
        )
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._rows.path, mode="overwrite", partitionBy="day")
        # Dynamic partition overwrite skips days with no input rows, so clear those explicitly.
        empty_partitions = {
            f"day={day}" for day in set(days).difference(observation.get["days"])
        }
        for partition in empty_partitions.intersection(self._rows.names()):
            (self._rows / partition).store(
                create_empty_df(self._rows.spark, self._schema).drop("day")
            )
        self._note(STORED, days[0], days[-1])

    def _note(self, state: str, start_date: date, end_date: date) -> None:
        (
            self._log / f"{len(self._log.names()):08d}_{state}_{start_date}_{end_date}"
        ).write_text()
