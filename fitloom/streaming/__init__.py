"""Structured Streaming jobs: ingest and scoring of arriving rows.

Every job reads a landing folder as a file stream with a declared schema,
appends to a table and keeps its progress and state in a checkpoint folder, so a stop and restart neither repeats nor
loses rows. ``run_until_caught_up`` processes everything that has landed and
returns; the same queries can run continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def run_until_caught_up(writer: DataStreamWriter, target: str | None = None) -> None:
    """Start `writer` (to `target`, if it has no sink of its own) with an
    available-now trigger and wait for it to finish."""
    query = writer.trigger(availableNow=True).start(target)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
