"""Scatter plots summarised in cells, so that their size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalgrid.functions.ratios import rounded_ratio
from vitalgrid.plans.analyses import VALUE, with_demographics

#: Side of the smallest cells in hundredths of a percent, and how often it doubles up to the first cell.
SMALLEST_SIDE, DOUBLINGS = 50, 8
#: A cell with more than one in this many of its measure's points splits.
CROWDED = 100


def scatter_density_cells(fact: DataFrame) -> DataFrame:
    """Every measure against the uninsured rate in square cells, finer where counties crowd.

    One cell of side 128 holds all points of a measure. A cell splits into four while it
    holds more than a hundredth of them, down to a side of 0.5. Points are counted once in
    the smallest cells, at most 201 x 201 for a measure however many counties there are; the
    larger cells add those up. A cell is listed if its parent splits and it does not."""
    x, y = ((F.col(c) * 100).cast("long") for c in ("pct_uninsured", VALUE))
    points = with_demographics(fact).filter(F.col("pct_uninsured").between(0, 100) & F.col(VALUE).between(0, 100))
    smallest = points.select("measure_id", x.alias("x"), y.alias("y")).groupBy(
        "measure_id", F.expr(f"x div {SMALLEST_SIDE}").alias("column"), F.expr(f"y div {SMALLEST_SIDE}").alias("row")
    ).agg(F.count(F.lit(1)).alias("points"), F.sum("x").alias("x"), F.sum("y").alias("y"))

    cells = smallest.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(DOUBLINGS)))).groupBy(
        "measure_id", "size", F.expr("shiftright(column, size)").alias("column"), F.expr("shiftright(row, size)").alias("row")
    ).agg(*[F.sum(c).alias(c) for c in ("points", "x", "y")])
    siblings = Window.partitionBy("measure_id", "size", F.shiftright("column", 1), F.shiftright("row", 1))
    cells = cells.withColumns({
        "parent": F.sum("points").over(siblings),
        "all": F.max("points").over(Window.partitionBy("measure_id")),  # what the first cell holds
    })

    def splits(count):
        return F.col(count) * CROWDED > F.col("all")

    whole = (F.col("size") == DOUBLINGS) | splits("parent")
    listed = cells.filter(whole & ((F.col("size") == 0) | ~splits("points")))
    side = F.pow(F.lit(2.0), F.col("size")) * (SMALLEST_SIDE / 100)
    count = F.col("points").cast("decimal(12,0)") * F.lit(100).cast("decimal(3,0)")
    return listed.select(
        "measure_id", (F.col("column") * side).alias("x_from"), (F.col("row") * side).alias("y_from"), side.alias("side"),
        "points",
        rounded_ratio(F.col("x").cast("decimal(19,0)"), count, 2).alias("avg_uninsured_pct"),
        rounded_ratio(F.col("y").cast("decimal(19,0)"), count, 2).alias("avg_prevalence_pct"),
    )
