"""Delay patterns and records in time against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tarmac.operators import history, patterns, sketches
from tarmac.sources import read_table
from tarmac.sources.schemas import FLIGHT_RECORDS
from tests.conftest import tables_dir


def flights_of(spark, rows):
    """Reports with the given columns, all others NULL."""
    names = FLIGHT_RECORDS.names
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], FLIGHT_RECORDS)


def cheapest_division(days, least, penalty):
    """All divisions of (flights, delayed) days, tried one by one."""
    n, x = sum(f for f, _ in days), sum(d for _, d in days)
    step = penalty * (x / n) * (1 - x / n) * math.log(len(days))

    def cost(starts):
        total = step * (len(starts) - 1)
        for a, b in zip(starts, [*starts[1:], len(days)]):
            f, d = sum(f for f, _ in days[a:b]), sum(d for _, d in days[a:b])
            total += d * (1 - d / f) ** 2 + (f - d) * (d / f) ** 2
        return total

    def divisions(start):
        yield [start]
        for after in range(start + least, len(days) - least + 1):
            for rest in divisions(after):
                yield [start, *rest]

    return min(divisions(0), key=lambda starts: (round(cost(starts), 9), len(starts), starts))


def test_level_shifts_are_the_cheapest_division(spark):
    draw, rows, expected = random.Random(3), [], []
    for carrier in ["AA", "BB", "CC", None, "DD"]:
        levels, days = [draw.choice([0.1, 0.5, 0.9]) for _ in range(4)], []
        for day in range(7 if carrier == "DD" else 18):
            flights = draw.randrange(1, 9)
            delayed = sum(draw.random() < levels[day // 5] for _ in range(flights))
            days.append((flights, delayed))
            date = dt.date(2024, 1, 1) + dt.timedelta(2 * day)
            rows += [{"fl_date": date, "op_unique_carrier": carrier, "dep_delay": 16.0 if i < delayed else None} for i in range(flights)]
        if len(days) >= 8:
            starts = cheapest_division(days, 4, 0.8)
            rates = [100 * sum(d for _, d in days[a:b]) / sum(f for f, _ in days[a:b]) for a, b in zip(starts, [*starts[1:], len(days)])]
            expected += [(carrier, dt.date(2024, 1, 1) + dt.timedelta(2 * s), a, b) for s, a, b in zip(starts[1:], rates, rates[1:])]
    found = patterns.delay_level_shifts(flights_of(spark, rows), min_days=4, penalty=0.8).collect()
    assert len(expected) > 3
    key = lambda row: (row[0] or "", row[1])
    for row, want in zip(sorted(found, key=key), sorted(expected, key=key), strict=True):
        assert tuple(row)[:2] == want[:2] and tuple(row)[2:] == pytest.approx(want[2:])


def test_stored_summaries_answer_any_period(spark, tmp_path):
    flights = read_table(spark, tables_dir("sf0.01"), "flight_records")
    sketches.daily_delay_summaries(flights).write.parquet(f"{tmp_path}/summaries")
    summaries = spark.read.parquet(f"{tmp_path}/summaries")
    own = spark.createDataFrame([(dt.date(2024, 3, 5), dt.date(2024, 6, 1)), (dt.date(1999, 1, 1), dt.date(1999, 2, 1))], "period_start date, period_end date")
    values: dict = {}
    for carrier, date, delay in flights.select("op_unique_carrier", "fl_date", "dep_delay").dropna(subset=["dep_delay"]).collect():
        periods = [(date.replace(day=1), None), (dt.date(date.year, 1, 1), dt.date(date.year, 12, 31))]
        periods += [(dt.date(2024, 3, 5), dt.date(2024, 6, 1))] if dt.date(2024, 3, 5) <= date <= dt.date(2024, 6, 1) else []
        for start, end in periods:
            end = end or (start + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)
            values.setdefault((carrier, start, end), []).append(delay)
    found = sketches.period_delay_percentiles(summaries).collect() + sketches.period_delay_percentiles(summaries, own).collect()
    assert len(found) == len(values)
    for row in found:
        all_values = sorted(values[row.op_unique_carrier, row.period_start, row.period_end])
        n = len(all_values)
        assert row.n_values == n
        for p, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(all_values) if v == value]
            assert ranks[0] - 0.01 * n <= math.ceil(p * n) <= ranks[-1] + 0.01 * n


def test_later_reports_and_corrections_change_nothing_earlier(spark):
    folder, today = tables_dir("sf0.01"), dt.date(2024, 9, 1)
    flights, revisions = read_table(spark, folder, "flight_records"), read_table(spark, folder, "delay_revisions")
    known = flights.where(f"loaded_at < '{today}'"), revisions.where(f"revised_at < '{today}'")
    all_rows, early_rows = (sorted(history.nowcast_delay_rate(*tables, today=today).collect()) for tables in ((flights, revisions), known))
    assert len(all_rows) == 8 and all_rows == early_rows
    assert all(row.est_flights >= row.known_flights > 0 for row in all_rows)
    requests = read_table(spark, folder, "score_requests")
    cut = requests.selectExpr("percentile_approx(requested_at, 0.5)").first()[0]
    early = requests.where(f"requested_at <= '{cut}'")
    known = flights.where(f"loaded_at <= '{cut}'"), revisions.where(f"revised_at <= '{cut}'")
    twice = flights.union(flights), revisions.union(revisions)
    assert sorted(history.point_in_time_features(early, *known).collect()) == sorted(history.point_in_time_features(early, *twice).collect())


def test_patterns_of_an_empty_table_are_empty(spark):
    flights, airports = flights_of(spark, []), read_table(spark, tables_dir("sf0.001"), "airports")
    assert patterns.delay_cube(flights, airports).count() == 0
    assert patterns.delay_condition_sets(flights, airports).count() == 0
    assert patterns.delay_level_shifts(flights).count() == 0
    assert patterns.carrier_adjusted_delays(flights).count() == 0
    revisions = read_table(spark, tables_dir("sf0.001"), "delay_revisions").limit(0)
    assert history.nowcast_delay_rate(flights, revisions).count() == 0
    requests = read_table(spark, tables_dir("sf0.001"), "score_requests")
    assert history.point_in_time_features(requests, flights, revisions).where("n_flights = 0 AND delay_rate IS NULL").count() == requests.count()
