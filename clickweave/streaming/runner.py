"""Starting, draining and reading back streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

FLOW_TRIGGER = "5 seconds"
WORD_COUNT_TRIGGER = "2 seconds"


def drain(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query.

    Failures inside the query are raised here.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc
