"""Intervals that tell differences between counties from chance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import erf, sqrt
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid import domain
from vitalgrid.operators.materialize import join_lookup, store
from vitalgrid.plans.analyses import VALUE, with_demographics

#: How often the counties of a quartile are redrawn.
DRAWS = 2000


def redrawn_means(values: np.ndarray, counts: np.ndarray, draws: int, rng: np.random.Generator) -> np.ndarray:
    """Means of ``draws`` samples with replacement, each as large as the table of
    ``values`` and ``counts`` that it is drawn from."""
    size = int(counts.sum())
    blocks = [rng.multinomial(size, counts / size, min(100, draws - at)) @ values for at in range(0, draws, 100)]
    return np.concatenate(blocks) / size


def quartile_gap_intervals(fact: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Gap between the means of the first and the fourth quartile of every demographic
    segment, with the 95% interval that redrawing the counties of both quartiles gives.

    Counties with equal values are alike to a redraw, so Spark first counts how often each
    value occurs. What a task then redraws is bounded by the number of different values,
    not by that of counties. Seeds depend on segment and measure, so a rerun agrees."""
    quartiles = F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).alias("quartile")) for s in domain.SEGMENTS])
    tables = (
        with_demographics(fact).filter(F.col(VALUE).isNotNull())
        .select("measure_id", (F.col(VALUE) * 100).cast("long").alias("value"), F.inline(quartiles))
        .filter(F.col("quartile").isin(1, 4))
        .groupBy("segment", "measure_id", "quartile", "value").count()
    )

    def interval(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("value")
        first, last = (table[table["quartile"] == q] for q in (1, 4))
        sizes = int(first["count"].sum()), int(last["count"].sum())
        if min(sizes) < 2:
            return pd.DataFrame(columns=["segment", "measure_id", "gap", "gap_low", "gap_high"])
        rng = np.random.default_rng(crc32(f"{key[0]} {key[1]}".encode()))
        means = [redrawn_means(q["value"].to_numpy(), q["count"].to_numpy(), draws, rng) for q in (first, last)]
        low, high = np.quantile(means[0] - means[1], [0.025, 0.975], method="inverted_cdf") / 100
        # The gap itself is rounded from whole numbers, half away from zero.
        sums = [sum(int(v) * int(n) for v, n in zip(q["value"], q["count"], strict=True)) for q in (first, last)]
        over, under = sums[0] * sizes[1] - sums[1] * sizes[0], sizes[0] * sizes[1]
        gap = (2 * abs(over) + under) // (2 * under) / 100
        return pd.DataFrame([(*key, -gap if over < 0 and gap else gap, low, high)],
                            columns=["segment", "measure_id", "gap", "gap_low", "gap_high"])

    return tables.groupBy("segment", "measure_id").applyInPandas(
        interval, "segment string, measure_id string, gap double, gap_low double, gap_high double")


#: Width of a 95% interval in standard deviations.
WIDTH_IN_DEVIATIONS = 3.92
#: Points at which the expected ranks of a measure are known: percentages and some way beyond.
RANK_GRID = np.linspace(-40, 140, 3601)
#: The grid can't tell smaller deviations from each other.
SMALLEST_DEVIATION = 0.05
#: Equally likely places of a row's true value within its own uncertainty.
PLACES = 64


@cache
def _normal_table() -> tuple[np.ndarray, np.ndarray]:
    x = np.linspace(-8, 8, 16001)
    return x, np.array([(1 + erf(v / sqrt(2))) / 2 for v in x])


def normal_share(x: np.ndarray) -> np.ndarray:
    """Share of a standard normal distribution below ``x``."""
    return np.interp(x, *_normal_table())


def in_steps(x: np.ndarray) -> np.ndarray:
    """``x`` in steps of 2**-20, which add up exactly, in any order, for eight thousand million rows."""
    return np.round(x * 2**20) / 2**20


def rank_curve(value: np.ndarray, deviation: np.ndarray, counties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of how many true values lie below each point of the grid."""
    mean, variance = np.zeros(len(RANK_GRID)), np.zeros(len(RANK_GRID))
    for at in range(0, len(value), 256):
        part = slice(at, at + 256)
        below = normal_share((RANK_GRID - value[part, None]) / deviation[part, None])
        mean += counties[part] @ in_steps(below)
        variance += counties[part] @ in_steps(below * (1 - below))
    return mean, variance


def rank_bounds(value: np.ndarray, deviation: np.ndarray, mean: np.ndarray, variance: np.ndarray, counties: int,
                shares: tuple[float, float] = (0.025, 0.975)) -> list[np.ndarray]:
    """For each row the smallest numbers of lower counties that are reached with the
    probabilities ``shares``.

    At a given true value the number of lower ones is a sum of independent events, which
    is close to normal. A row's distribution is the mean of these over its own places."""
    places = np.interp((np.arange(PLACES) + 0.5) / PLACES, *reversed(_normal_table()))
    own = normal_share(places)  # the row itself is part of the curve, but not among the others
    at = value[:, None] + deviation[:, None] * places
    expected = np.interp(at, RANK_GRID, mean) - own
    spread = np.sqrt(np.maximum(np.interp(at, RANK_GRID, variance) - own * (1 - own), 1e-9))
    bounds = []
    for share in shares:
        low, high = np.full(len(value), -1), np.full(len(value), counties - 1)
        while (high - low > 1).any():
            middle = (low + high) // 2
            reached = normal_share((middle[:, None] + 0.5 - expected) / spread).mean(axis=1) >= share
            open_ = high - low > 1
            low, high = np.where(open_ & ~reached, middle, low), np.where(open_ & reached, middle, high)
        bounds.append(high)
    return bounds


def county_rank_intervals(staged: DataFrame) -> DataFrame:
    """National rank of every county in each measure as a 95% interval that reflects the
    confidence limits of all counties; 0 is the lowest value and 100 the highest.

    Rows without a value or limits, or with crossed limits, have no interval and do not
    count. Values whose limits coincide are taken as uncertain by 0.05 percentage points. Rows with equal value and width have equal intervals, so each such pair is
    worked out once. Tasks add up the curves of expected ranks for whichever pairs they
    hold; only these curves, two for each measure, travel to every task."""
    rows = staged.filter("prevalence_pct IS NOT NULL AND ci_low <= ci_high").select(
        "county_fips", "measure_id", "prevalence_pct", (F.col("ci_high") - F.col("ci_low")).alias("width")
    )
    pairs = store(rows.groupBy("measure_id", "prevalence_pct", "width").agg(F.count(F.lit(1)).alias("counties")))

    def numbers(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        deviation = batch["width"].to_numpy(dtype=float) / WIDTH_IN_DEVIATIONS
        return batch["prevalence_pct"].to_numpy(dtype=float), np.maximum(deviation, SMALLEST_DEVIATION)

    def partial_curves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for measure, part in batch.groupby("measure_id"):
                mean, variance = rank_curve(*numbers(part), part["counties"].to_numpy(dtype=float))
                yield pd.DataFrame({"measure_id": measure, "point": range(len(mean)), "mean": mean, "variance": variance})

    partial = pairs.mapInPandas(partial_curves, "measure_id string, point int, mean double, variance double")
    points = partial.groupBy("measure_id", "point").agg(F.sum("mean").alias("mean"), F.sum("variance").alias("variance"))
    points = points.sort("measure_id", "point").toPandas()
    curves = {measure: (part["mean"].to_numpy(), part["variance"].to_numpy()) for measure, part in points.groupby("measure_id")}
    sizes = {r["measure_id"]: r["n"] for r in pairs.groupBy("measure_id").agg(F.sum("counties").alias("n")).collect()}

    def intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                for measure, part in batch[at:at + 4096].groupby("measure_id"):
                    low, high = rank_bounds(*numbers(part), *curves[measure], sizes[measure])
                    others = max(sizes[measure] - 1, 1)
                    yield part[["measure_id", "prevalence_pct", "width"]].assign(
                        rank_low=100 * low / others, rank_high=100 * high / others)

    keys = ["measure_id", "prevalence_pct", "width"]
    schema = pairs.select(*keys).withColumns({"rank_low": F.lit(0.0), "rank_high": F.lit(0.0)}).schema
    return join_lookup(rows, pairs.mapInPandas(intervals, schema), keys).select(
        "county_fips", "measure_id", "prevalence_pct", "rank_low", "rank_high"
    )
