"""Delay waves from a stream that arrives in parts, and influence along rotations."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tarmac.operators import rotations
from tarmac.sources.tables import read_table
from tests.conftest import duck_for, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_influence_solves_its_equations(spark, folder):
    found = {row.origin: row for row in rotations.airport_delay_influence(read_table(spark, tables_dir(folder), "flight_records")).collect()}
    pairs = duck_for(tables_dir(folder)).sql(rotations.DELAY_HAND_OVERS_SQL).fetchall()
    names = sorted({end for a, b, _ in pairs for end in (a, b)})
    weight = np.zeros((len(names), len(names)))
    for a, b, n in pairs:
        weight[names.index(a), names.index(b)] = n
    received = weight.sum(axis=0)
    moves = np.where(received > 0, weight / np.maximum(received, 1), 1 / len(names))
    influence = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))
    assert len(names) > 2 and sorted(found) == names
    assert [(found[a].passed_on, found[a].received) for a in names] == list(zip(weight.sum(axis=1), received))
    assert [found[a].influence for a in names] == pytest.approx(influence.tolist(), rel=1e-6)


def test_influence_without_hand_overs_is_empty(spark):
    flights = read_table(spark, tables_dir("sf0.001"), "flight_records")
    assert rotations.airport_delay_influence(flights.where("false")).collect() == []
    assert rotations.late_aircraft_root_causes(flights.where("false")).collect() == []
