"""Regions around centres of density, from a grid of counts.

Points are counted in grid cells, and the counts are smoothed over the cells around. Every occupied
cell then points to the densest occupied cell near it; cells whose paths lead to the same peak form
a region. Only which cell is denser matters, so ten times as many points give the same regions, and
neighbouring regions stay apart where the density dips between them.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facstar.operators.graph import connected_components
from facstar.session import checkpoint

# Side of a cell in degrees, and how many cells a cell looks in each direction.
CELL_DEGREES = 0.1
REACH = 2


def _around() -> Column:
    """Offsets to the cells within reach, with binomial weights that fall with the distance."""
    steps = range(-REACH, REACH + 1)
    return F.explode(F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"),
                 F.lit(comb(2 * REACH, dx + REACH) * comb(2 * REACH, dy + REACH)).alias("weight"))
        for dx in steps for dy in steps
    ])).alias("o")


def density_regions(points: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Add `region` to points (id, grp, lon, lat); regions never cross groups.

    A region's id names its group and one of its cells. Coordinates must not be null.
    """
    spot = ["grp", "x", "y"]
    name = F.concat_ws("|", "grp", "x", "y")
    located = points.withColumns({
        "x": F.floor(F.col("lon") / cell).cast("long"), "y": F.floor(F.col("lat") / cell).cast("long"),
    })
    cells = located.groupBy(*spot).agg(F.count(F.lit(1)).alias("n"))

    def sent_around(df: DataFrame, value: Column) -> DataFrame:
        """`value` at every cell within reach; `own` marks the cell that it came from."""
        return df.select("*", _around()).select(
            "grp", (F.col("x") + F.col("o.dx")).alias("x"), (F.col("y") + F.col("o.dy")).alias("y"),
            value.alias("value"), ((F.col("o.dx") == 0) & (F.col("o.dy") == 0)).alias("own"),
        ).groupBy(*spot)

    # Only occupied cells have a value of their own; the rest are left out.
    density = sent_around(cells, F.col("n") * F.col("o.weight")).agg(
        F.sum("value").alias("density"), F.max("own").alias("occupied")
    ).where("occupied").withColumn("cell", name)
    # Equal densities are told apart by name, so paths never run in circles.
    uphill = checkpoint(sent_around(density, F.struct("density", "cell")).agg(
        F.max("value").alias("best"), F.max("own").alias("occupied")
    ).where("occupied").select(name.alias("src"), F.col("best.cell").alias("dst")))
    regions = connected_components(uphill.select(F.col("src").alias("node")), uphill)
    return located.withColumn("node", name).join(regions, "node").select(
        *points.columns, F.col("component").alias("region")
    )
