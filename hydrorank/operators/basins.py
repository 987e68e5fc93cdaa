"""Which river basin a site lies in.

A basin covers some cells of a one-degree grid.  Sites meet the basins of their own
cell only, and are then tested against the exact borders.  The grid is the same for
any number of sites, so its cells are few enough to be sent to the sites, which are
neither shuffled nor repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrorank.functions.text import finite
from hydrorank.operators.common import checked_broadcast

CELL_DEGREES = 1.0
# Cells further out are counted to the last one, whatever a coordinate says.
LAST_CELL = 360


def _cell(degrees: Column) -> Column:
    last = float(LAST_CELL)
    return F.when(degrees.isNotNull(), F.floor(F.greatest(F.least(degrees / CELL_DEGREES, F.lit(last)), F.lit(-last))).cast("int"))


def _cells(basins: DataFrame) -> DataFrame:
    """Grid cells (cell_x, cell_y) with the basins whose bounding box they touch: id, stress and border lines.

    Corners that are null or lack a finite coordinate are skipped; fewer than three make no basin.
    """
    corner = F.filter("ring", lambda p: finite(p["lon"]).isNotNull() & finite(p["lat"]).isNotNull())
    lines = F.transform("corners", lambda p, i: F.struct(
        p["lon"].alias("x1"), p["lat"].alias("y1"),
        F.get("corners", (i + 1) % F.size("corners"))["lon"].alias("x2"),
        F.get("corners", (i + 1) % F.size("corners"))["lat"].alias("y2")))
    x, y = F.col("corners.lon"), F.col("corners.lat")
    return (basins.withColumn("corners", corner).where(F.size("corners") >= 3)
            .select(F.struct("basin_id", finite("baseline_water_stress").alias("stress"), lines.alias("lines")).alias("basin"),
                    F.sequence(_cell(F.array_min(x)), _cell(F.array_max(x))).alias("across"),
                    F.sequence(_cell(F.array_min(y)), _cell(F.array_max(y))).alias("up"))
            .select("basin", F.explode("across").alias("cell_x"), "up").select("basin", "cell_x", F.explode("up").alias("cell_y"))
            .groupBy("cell_x", "cell_y").agg(F.collect_list("basin").alias("basins")))


def _holds(lines: Column, x: Column, y: Column) -> Column:
    """Even-odd rule; points on a line are inside."""
    def side(line):  # positive left of the line, 0 on it
        return (line["x2"] - line["x1"]) * (y - line["y1"]) - (line["y2"] - line["y1"]) * (x - line["x1"])

    on = F.exists(lines, lambda l: (side(l) == 0) & x.between(F.least(l["x1"], l["x2"]), F.greatest(l["x1"], l["x2"]))
                  & y.between(F.least(l["y1"], l["y2"]), F.greatest(l["y1"], l["y2"])))
    crossed = F.filter(lines, lambda l: ((l["y1"] > y) != (l["y2"] > y)) & ((l["y2"] > l["y1"]) == (side(l) > 0)))
    return on | (F.size(crossed) % 2 == 1)


def site_basins(sites: DataFrame, basins: DataFrame) -> DataFrame:
    """``sites`` with ``basin_id`` and ``basin_stress`` of the basin that holds (lon, lat), both null if none does.

    Of several basins the first by id counts.  Every site gives one row; those without finite
    coordinates lie in no basin.
    """
    x, y = finite("lon"), finite("lat")
    cells = checked_broadcast(_cells(basins).withColumnsRenamed({"cell_x": "_x", "cell_y": "_y"}))
    holding = F.filter("basins", lambda basin: _holds(basin["lines"], F.col("lon"), F.col("lat")))
    first = F.array_min(F.transform(holding, lambda basin: F.struct(basin["basin_id"].alias("id"), basin["stress"].alias("stress"))))
    return (sites.join(cells, (_cell(x) == F.col("_x")) & (_cell(y) == F.col("_y")), "left")
            .withColumn("_first", first)
            .select(*sites.columns, F.col("_first.id").alias("basin_id"), F.col("_first.stress").alias("basin_stress")))
