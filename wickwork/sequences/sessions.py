"""Sessionize each key's events by inactivity gap."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, session_window, unix_micros

from wickwork.functions.clock import floor_time, to_micros


@dataclass(frozen=True)
class Sessionizer:
    """Merges each key's intervals (`start_ts` to `end_ts`) that are at most `max_pause` apart.

    An interval can be a single event or an existing session, so sessions can be built
    incrementally. `aggregates` must support re-aggregation, as `sum("n").alias("n")` does.
    """

    keys: Sequence[str]
    max_pause: timedelta
    aggregates: Sequence[Column] = ()

    def condense(self, intervals: DataFrame) -> DataFrame:
        """Pre-aggregate intervals that start in the same time bucket of width `max_pause`.

        These always belong to the same session. Combining them before the shuffle leaves few rows
        for `merge`, even for a hot key.
        """
        bucket = floor_time("start_ts", self.max_pause).alias("_slot")
        return intervals.groupBy(bucket, *self.keys).agg(*self._merged()).drop("_slot")

    def merge(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge pre-aggregated intervals into one row per session."""
        gap_micros = (
            unix_micros("end_ts") - unix_micros("start_ts") + to_micros(self.max_pause)
        )
        gap_duration = concat(gap_micros.cast("string"), lit(" microseconds"))
        sessions = partial_sessions.groupBy(
            *self.keys, session_window("start_ts", gap_duration)
        )
        return sessions.agg(*self._merged()).drop("session_window")

    def _merged(self) -> list[Column]:
        bounds = [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")]
        return [*bounds, *self.aggregates]
