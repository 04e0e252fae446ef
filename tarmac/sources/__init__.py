"""Table schemas, readers and report sinks."""

from tarmac.sources.schemas import (
    AIRPORTS,
    CARRIERS,
    DELAY_REVISIONS,
    FLIGHT_RECORDS,
    SCORE_REQUESTS,
    TABLE_SCHEMAS,
)
from tarmac.sources.tables import read_table, stream_table

__all__ = [
    "AIRPORTS",
    "CARRIERS",
    "DELAY_REVISIONS",
    "FLIGHT_RECORDS",
    "SCORE_REQUESTS",
    "TABLE_SCHEMAS",
    "read_table",
    "stream_table",
]
