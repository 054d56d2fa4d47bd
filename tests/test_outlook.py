"""Moves of beds: no bed too many, no further move possible, and few moves. All programs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bedcast.operators.outlook import reallocation_plan, week_ahead
from bedcast.operators.ordered import dealt_by_key
from bedcast.operators.recursive import last_inputs
from bedcast.plans.common import occupancy_lines
from bedcast.plans.outlook import BEDS_MOVED_BY_NIGHT, bed_reallocation_plan
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("tile", [1, 7, 1000])
def test_plan_keeps_its_laws(spark, tile):
    rng = random.Random(tile)
    night = dt.date(2021, 1, 1)
    rows = [(f"s{i % 40}", f"p{i}", night + dt.timedelta(days=i % 2), rng.uniform(0, 60), rng.randrange(1, 60), rng.choice(["Men", " men", "Youth", None])) for i in range(400)]
    rows += [("big", "offer", night, 0.0, 5000, "Men"), ("big", "need", night, 3000.5, 1, "Youth"), ("alone", "need", night, 9.0, 1, "Seniors")]
    forecasts = spark.createDataFrame(rows, "shelter_name string, program_name string, night date, forecast double, capacity long, sector string").repartition(5)
    need, offer = Counter(), Counter()
    for shelter, program, when, forecast, capacity, sector in rows:
        key = (when, sector and sector.strip().lower(), shelter, program)
        (need if forecast > capacity else offer)[key] = int(abs(forecast - capacity))
    given, got, moved, moves, named = Counter(), Counter(), Counter(), Counter(), {}
    for r in reallocation_plan(forecasts, tile).collect():
        group = (r["night"], r["sector"])
        assert r["beds"] >= 1
        given[*group, r["from_shelter"], r["from_program"]] += r["beds"]
        got[*group, r["to_shelter"], r["to_program"]] += r["beds"]
        moved[group] += r["beds"]
        moves[group] += 1
        named.setdefault(group, set()).update([(r["from_shelter"], r["from_program"]), (r["to_shelter"], r["to_program"])])
    assert all(n <= offer[k] for k, n in given.items()) and all(n <= need[k] for k, n in got.items())
    groups = {k[:2] for k in [*need, *offer]}
    assert len(groups) > 5
    for group in groups:
        assert moved[group] == min(sum(n for k, n in side.items() if k[:2] == group) for side in (need, offer))
        assert group not in moves or moves[group] < len(named[group])


def test_beds_moved_match_sql(spark, mid_dir, odd_dir):
    for tables in (mid_dir, odd_dir):
        plan = bed_reallocation_plan(spark, tables)
        assert_same_rows(plan.groupBy("night", "sector").agg(F.sum("beds").alias("beds")), tables, BEDS_MOVED_BY_NIGHT)


def test_week_ahead_of_an_earlier_day_ignores_later_lines(spark):
    day = dt.date(2020, 3, 1)
    rows = [("s", p, day + dt.timedelta(days=i), "f", i, 10 + i, 20 if i < 9 else 0, "Men", "a", None) for p in ("p", "q") for i in range(12) if p == "p" or i < 8]
    lines = spark.createDataFrame(
        rows, "shelter_name string, program_name string, date date, source_file string, row_id long, occupancy long, capacity long, sector string, shelter_address string, shelter_postal_code string")
    as_of = day + dt.timedelta(days=8)
    found = week_ahead(lines, as_of).orderBy("program_name", "night").collect()
    assert len(found) == 14 and {r["capacity"] for r in found} == {20}
    assert found == week_ahead(lines.where(F.col("date") <= as_of), as_of).orderBy("program_name", "night").collect()
    assert found[0]["forecast"] == 15.0
    assert week_ahead(lines, day + dt.timedelta(days=30)).count() == 0


def test_lines_are_dealt_by_series_before_any_sort(spark, small_dir, capsys):
    """An input split can hold more lines than one task can sort, so no sort stands before the first exchange."""
    lines = occupancy_lines(spark, small_dir)
    for frame in (last_inputs(lines), week_ahead(lines, dt.date(2020, 12, 31))):
        frame.explain()
        plan = capsys.readouterr().out.split("\n")
        scans = [i for i, line in enumerate(plan) if "FileScan" in line]
        assert scans
        for scan in scans:
            above = next(i for i in range(scan, 0, -1) if "Exchange" in plan[i])
            assert not any("Sort" in line for line in plan[above:scan])


def test_a_task_sorts_a_bounded_number_of_rows(spark):
    df = dealt_by_key(spark.range(1000), ["id"], rows_per_task=20)
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 45 and max(sizes) < 60
