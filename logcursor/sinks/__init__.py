"""Sinks: the append-only commit log that records where each group stands."""

from logcursor.sinks.commits import CommitLog

__all__ = ["CommitLog"]
