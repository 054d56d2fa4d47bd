"""Forecasts of the coming week per program, and moves of free beds to programs that run short."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedcast.functions.text import strip_ws
from bedcast.operators.ordered import dealt_by_key
from bedcast.operators.recursive import forecast_steps, last_inputs
from bedcast.operators.series import SERIES_KEY, SERIES_ORDER

NIGHTS = 7
#: Beds in one tile of a night's running totals. A tile meets at most this many offers and as many needs.
TILE_BEDS = 1000
#: A night's programs are dealt into this many ranges of their hashes to add up running totals.
HASH_RANGES = 1 << 12
GROUP = ["night", "sector"]


def week_ahead(lines: DataFrame, as_of: dt.date, nights: int = NIGHTS) -> DataFrame:
    """Forecast and capacity of every active program for each of the ``nights`` after ``as_of``.

    Lines dated after ``as_of`` are ignored. A program is active when its last line is from ``as_of`` or the six
    days before. Its forecasts build on each other from its last date on. The capacity is its latest one above
    zero; programs without a capacity or a forecast are left out. Site and sector are those of its last line.
    """
    known = lines.where(F.col("date") <= F.lit(as_of))
    order = F.struct(*SERIES_ORDER)
    site = F.struct("sector", "shelter_address", "shelter_postal_code")
    columns = {*SERIES_KEY, *SERIES_ORDER, "capacity", "sector", "shelter_address", "shelter_postal_code"}
    about = dealt_by_key(known.select(*sorted(columns)), SERIES_KEY).groupBy(*SERIES_KEY).agg(
        F.max("date").alias("last"), F.max_by(site, order).alias("site"),
        F.max_by("capacity", F.when(F.col("capacity") > 0, order)).alias("capacity"))
    about = about.where((F.col("last") > F.lit(as_of - dt.timedelta(days=7))) & (F.col("capacity") > 0))
    steps = forecast_steps(last_inputs(known).where(F.col("last_date") > F.lit(as_of - dt.timedelta(days=7))), steps=nights + 6)
    coming = steps.where((F.col("target_date") > F.lit(as_of)) & (F.col("target_date") <= F.lit(as_of + dt.timedelta(days=nights))))
    return coming.where(F.col("forecast").isNotNull()).join(about, SERIES_KEY).select(
        *SERIES_KEY, F.col("target_date").alias("night"), "forecast", "capacity", "site.*")


def capacity_outlook(forecasts: DataFrame) -> DataFrame:
    """Per area and night: programs, those over capacity, expected people, funded spaces and missing beds."""
    over = F.col("forecast") > F.col("capacity")
    return forecasts.groupBy("area", "night").agg(
        F.count("*").alias("programs"), F.count_if(over).alias("over_capacity"), F.sum("forecast").alias("expected_occupancy"),
        F.sum("capacity").alias("total_capacity"),
        F.sum(F.when(over, F.col("forecast") - F.col("capacity")).otherwise(0.0)).alias("excess"))


def running_totals(beds: DataFrame) -> DataFrame:
    """Adds ``end``, the running total of ``beds`` per night, sector and side, and ``total``, that of the whole side.

    Programs follow each other by their hashes. Totals of hash ranges are added up first, so the running total of
    a night with very many programs is spread over as many tasks as there are ranges.
    """
    place = F.shiftrightunsigned(F.xxhash64(*SERIES_KEY), 1)
    rows = beds.withColumns({"place": place, "range": F.floor(place / (2**63 / HASH_RANGES))})
    side = [*GROUP, "needs"]
    whole = Window.partitionBy(*side)
    ranges = rows.groupBy(*side, "range").agg(F.sum("beds").alias("n")).select(
        *side, "range", F.sum("n").over(whole).alias("total"), (F.sum("n").over(whole.orderBy("range")) - F.col("n")).alias("before"))
    inside = F.sum("beds").over(Window.partitionBy(*side, "range").orderBy("place", *SERIES_KEY))
    rows = rows.withColumn("inside", inside).alias("r").join(
        ranges.alias("t"), (F.col("r.night") == F.col("t.night")) & F.col("r.sector").eqNullSafe(F.col("t.sector"))
        & (F.col("r.needs") == F.col("t.needs")) & (F.col("r.range") == F.col("t.range")))
    return rows.select("r.*", (F.col("before") + F.col("inside")).alias("end"), "total").drop("place", "range", "inside")


def reallocation_plan(forecasts: DataFrame, tile_beds: int = TILE_BEDS) -> DataFrame:
    """Moves of free beds to programs of the same clientele that are forecast over capacity, night by night.

    A program over capacity needs the whole beds it is short of; any other offers its whole free beds. Per night
    and sector, needs and offers are each laid end to end, and a move is where a need lies beside an offer. So as
    many beds move as the smaller side has, and every move but the first ends a need or an offer.

    The line of beds is cut into tiles. As every program covers one bed at least, a tile has a bounded number of
    rows whatever the size of the night.
    """
    spare = F.col("capacity") - F.col("forecast")
    sides = forecasts.select(
        "night", F.lower(strip_ws(F.col("sector"))).alias("sector"), *SERIES_KEY, (spare < 0).alias("needs"), F.floor(F.abs(spare)).alias("beds")).where("beds > 0")
    ends = running_totals(sides)
    moved = ends.groupBy(*GROUP).agg(F.max(F.when(F.col("needs"), F.col("total"))).alias("a"), F.max(F.when(~F.col("needs"), F.col("total"))).alias("b"))
    moved = moved.where("a is not null and b is not null").select(F.col("night").alias("__night"), F.col("sector").alias("__sector"), F.least("a", "b").alias("moved"))
    laid = ends.join(moved, (F.col("night") == F.col("__night")) & F.col("sector").eqNullSafe(F.col("__sector"))).withColumn("start", F.col("end") - F.col("beds"))
    laid = laid.where("start < moved").withColumn("end", F.least("end", "moved"))
    first_tile, last_tile = (F.floor(x / tile_beds) for x in (F.col("start"), F.col("end") - 1))
    tiled = laid.withColumn("tile", F.explode(F.sequence(first_tile, last_tile))).withColumn("start", F.greatest("start", F.col("tile") * tile_beds))

    def program(needs: Column) -> Column:
        return F.max(F.when(needs, F.struct(*SERIES_KEY)))

    tile = [*GROUP, "tile"]
    begins = tiled.groupBy(*tile, "start").agg(
        program(~F.col("needs")).alias("offer"), program(F.col("needs")).alias("need"), F.max("moved").alias("moved"))
    along = Window.partitionBy(*tile).orderBy("start")
    stretches = begins.select(
        *GROUP, F.last("offer", ignorenulls=True).over(along).alias("from"), F.last("need", ignorenulls=True).over(along).alias("to"),
        (F.coalesce(F.lead("start").over(along), F.least("moved", (F.col("tile") + 1) * tile_beds)) - F.col("start")).alias("beds"))
    return stretches.groupBy(*GROUP, "from", "to").agg(F.sum("beds").alias("beds")).select(
        *GROUP, F.col("from.shelter_name").alias("from_shelter"), F.col("from.program_name").alias("from_program"),
        F.col("to.shelter_name").alias("to_shelter"), F.col("to.program_name").alias("to_program"), "beds")
