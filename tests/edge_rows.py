"""Small hand-built flight reports that pin the reporting rules.

The rows are made up for the tests; codes and numbers are not real flights.
"""

from __future__ import annotations

import datetime as dt

from tarmac.sources.schemas import FLIGHT_RECORDS

_T = dt.datetime(2025, 1, 1, 0, 0)


def _row(fid, date, carrier, origin, dest, hhmm, dep, arr, air, dist, causes=(None,) * 5):
    return (
        fid, dt.date.fromisoformat(date), carrier, 100 + fid, f"N{fid}", origin, dest, hhmm,
        dep, arr, air, dist, *causes, None, _T,
    )


EDGE_ROWS = [
    # 15 minutes is not delayed but counts as late; 499 miles is short haul
    _row(1, "2024-01-05", "AA", "JFK", "LAX", "530", 15.0, 10.0, 300.0, 499.0),
    # 16 is delayed; 500 is medium haul; carrier/weather tie goes to carrier
    _row(2, "2024-01-05", "AA", "JFK", "ORD", "1430", 16.0, 20.0, 110.0, 500.0, (10.0, 10.0, 0.0, 0.0, 0.0)),
    # 2400 gives hour 24; 1999 is medium; only the winning 50 minutes count
    _row(3, "2024-02-29", "DL", "ATL", "MIA", "2400", 60.0, 55.0, 90.0, 1999.0, (0.0, 0.0, 5.0, 0.0, 50.0)),
    # missing delay is 0; 2000 miles is long haul
    _row(4, "2024-03-10", "DL", "ATL", "SEA", "5", None, None, None, 2000.0),
    # missing distance is long haul; no cause data gives carrier
    _row(5, "2024-07-04", "UA", "ORD", "SFO", "1459", 30.0, 5.0, 240.0, None),
    # missing time gives a NULL hour; 120.9 truncates; weather/nas tie goes to weather
    _row(6, "2024-12-31", "UA", "ORD", "DEN", None, 45.0, 40.0, 120.9, 888.0, (0.0, 20.0, 20.0, 0.0, 0.0)),
    # NULL codes stay in the reports
    _row(7, "2024-12-31", None, None, "DEN", "900", 1.0, 0.0, 60.0, 300.0),
    # an early flight is not late and lowers its origin's mean
    _row(8, "2024-06-01", "AA", "JFK", "BOS", "2359", -7.0, -12.0, 40.0, 187.0),
]


def edge_flights(spark):
    return spark.createDataFrame(EDGE_ROWS, FLIGHT_RECORDS)
