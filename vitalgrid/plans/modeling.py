"""Statistical models over the fact: per-measure least squares and k-means
clusters of county chronic-condition profiles.

Both reduce the data with Spark aggregations first. Regression needs only
per-measure centred cross-products (a 5 x 5 system per measure), solved
with numpy inside one task per measure. K-means runs Lloyd iterations in
which the k centres travel as literals in the assignment expression and
each update is one aggregation; the profile table is checkpointed once so
iterations do not recompute the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid import domain
from vitalgrid.operators.materialize import join_lookup, store
from vitalgrid.plans.analyses import VALUE, with_demographics
from vitalgrid.plans.insights import county_measure_matrix

REGRESSORS = ["median_household_income", "pct_uninsured", "pct_below_poverty", "pct_65_plus"]
TERMS = ["intercept", *REGRESSORS]


def _solver(regressors: Sequence[str], terms: Sequence[str]):
    """Least squares from centred moments of one measure (a one-row frame).

    Built as a closure so that executors need nothing but numpy and pandas."""
    regressors = list(regressors)
    terms = list(terms)

    def solve(pdf):
        import numpy as np
        import pandas as pd

        row = pdf.iloc[0]
        k = len(regressors)
        n = int(row["n"])
        sxx = np.array([[row[f"xx_{i}_{j}"] for j in range(k)] for i in range(k)], dtype="float64")
        sxy = np.array([row[f"xy_{i}"] for i in range(k)], dtype="float64")
        syy = float(row["yy"])
        means = np.array([row[f"mx_{i}"] for i in range(k)], dtype="float64")
        my = float(row["my"])
        coef = [None] * (k + 1)
        r2 = None
        scale = np.sqrt(np.diag(sxx))
        varies = scale > 0
        z = sxx[np.ix_(varies, varies)] / np.outer(scale[varies], scale[varies])
        # Least squares also fits regressors that depend on each other; only their
        # coefficients are not unique then.
        b = np.linalg.lstsq(z, sxy[varies] / scale[varies], rcond=1e-10)[0] / scale[varies]
        if syy > 0:
            r2 = float(b @ sxy[varies] / syy)
        if n > k and varies.all() and np.linalg.matrix_rank(z, tol=1e-10) == k:
            coef = [float(my - means @ b), *[float(v) for v in b]]
        return pd.DataFrame({
            "measure_id": [row["measure_id"]] * (k + 1), "term": terms, "coefficient": coef,
            "n": [n] * (k + 1), "r2": [r2] * (k + 1),
        })

    return solve


def demographic_regression(fact: DataFrame) -> DataFrame:
    """Per measure, ordinary least squares of the value on income, uninsured
    rate, poverty and the 65-plus share; NULL coefficients when the solution
    is not unique.

    Two passes: per-measure means (a small table joined back after a size
    check), then centred cross-products, which keeps the normal equations
    well conditioned."""
    cols = [VALUE, *REGRESSORS]
    rows = with_demographics(fact).select("measure_id", *[F.col(c).cast("double").alias(c) for c in cols])
    rows = rows.dropna(subset=cols)
    means = rows.groupBy("measure_id").agg(
        F.avg(VALUE).alias("my"), *[F.avg(c).alias(f"mx_{i}") for i, c in enumerate(REGRESSORS)]
    )
    centred = join_lookup(rows, means, ["measure_id"]).select(
        "measure_id", "my", *[f"mx_{i}" for i in range(len(REGRESSORS))],
        (F.col(VALUE) - F.col("my")).alias("y"),
        *[(F.col(c) - F.col(f"mx_{i}")).alias(f"x{i}") for i, c in enumerate(REGRESSORS)],
    )
    k = len(REGRESSORS)
    moments = centred.groupBy("measure_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("my").alias("my"),
        *[F.first(f"mx_{i}").alias(f"mx_{i}") for i in range(k)],
        F.sum(F.col("y") * F.col("y")).alias("yy"),
        *[F.sum(F.col(f"x{i}") * F.col("y")).alias(f"xy_{i}") for i in range(k)],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"xx_{i}_{j}") for i in range(k) for j in range(k)],
    )
    schema = "measure_id string, term string, coefficient double, n bigint, r2 double"
    return moments.groupBy("measure_id").applyInPandas(_solver(REGRESSORS, TERMS), schema)


def _sq_distance(centre: Sequence[float], dims: Sequence[str]):
    return sum(((F.col(d) - F.lit(float(c))) ** 2 for d, c in zip(dims, centre)), F.lit(0.0))


def _assign(df: DataFrame, centres: list[list[float]], dims: Sequence[str]) -> DataFrame:
    """Nearest centre per row (lowest index on ties), as literals: no join."""
    dist = F.array(*[F.struct(_sq_distance(c, dims).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)])
    return df.withColumn("cluster", F.array_min(dist)["i"].cast("int"))


def _uniform(key: str, salt: int) -> Column:
    """A reproducible uniform draw in (0, 1) per key, from a 64-bit hash."""
    bits = F.xxhash64(F.col(key), F.lit(salt)).bitwiseAND(F.lit((1 << 52) - 1))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def plus_plus_seeds(points: DataFrame, dims: Sequence[str], k: int, key: str, seed: int = 7) -> list[list[float]]:
    """k-means++ initial centres: each next centre is drawn with probability
    proportional to its squared distance from the centres chosen so far.

    Each draw is one aggregation: the point with the largest key
    log(u) / D^2 (u a hashed uniform draw per key) is a weighted sample (exponential-key
    sampling), so no point list reaches the driver. Stops early when every
    point coincides with a chosen centre (fewer distinct profiles than k)."""
    first = points.agg(F.max_by(F.struct(*dims), _uniform(key, seed)).alias("c")).first()["c"]
    if first is None:
        return []
    centres = [[float(first[d]) for d in dims]]
    for i in range(1, k):
        nearest = F.least(*[_sq_distance(c, dims) for c in centres]) if len(centres) > 1 else _sq_distance(centres[0], dims)
        weight_key = F.when(nearest > 0, F.log(_uniform(key, seed + i)) / nearest)
        pick = points.agg(F.max_by(F.struct(*dims), weight_key).alias("c"), F.max(nearest).alias("far")).first()
        if pick["far"] is None or pick["far"] <= 0:
            break
        centres.append([float(pick["c"][d]) for d in dims])
    return centres


def county_clusters(fact: DataFrame, k: int = 5, measures: Sequence[str] = tuple(domain.CORE_MEASURES),
                    max_iter: int = 300, seed: int = 7) -> DataFrame:
    """K-means clusters of counties having all ``measures``: each county with
    its cluster and the cluster centre. Iterates to a fixed point, so every
    centre is the mean of its members and every county is at its nearest
    centre; an empty cluster is re-seeded with the county farthest from its
    centre, so min(k, distinct profiles) clusters are non-empty. Raises an error
    if ``max_iter`` rounds do not reach a fixed point."""
    dims = list(measures)
    profiles = county_measure_matrix(fact, dims).dropna(subset=dims)
    profiles = store(profiles)
    centres = plus_plus_seeds(profiles, dims, k, "county_fips", seed)
    if not centres:
        return profiles.select("county_fips", F.lit(None).cast("int").alias("cluster"),
                               *[F.lit(None).cast("double").alias(f"c_{d.lower()}") for d in dims])
    for _ in range(max_iter):
        # Decimal sums do not depend on the order of the rows, so a fixed point is met exactly.
        assigned = _assign(profiles, centres, dims)
        stats = assigned.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("size"), *[F.sum(F.col(d).cast("decimal(18,6)")).alias(d) for d in dims]
        ).collect()
        new = [list(c) for c in centres]
        for r in stats:
            new[r["cluster"]] = [float(r[d] / r["size"]) for d in dims]
        filled = {r["cluster"] for r in stats}
        empty = [i for i in range(len(centres)) if i not in filled]
        if empty:
            own = F.sqrt(_sq_distance_from_assigned(centres, dims))
            far = assigned.withColumn("_d", own).orderBy(F.col("_d").desc(), "county_fips").limit(len(empty)).collect()
            for i, r in zip(empty, far):
                new[i] = [float(r[d]) for d in dims]
        if new == centres:
            break
        centres = new
    else:
        raise RuntimeError(f"no fixed point after {max_iter} rounds; allow more with max_iter")
    final = _assign(profiles, centres, dims)
    centre_cols = [
        F.element_at(F.array(*[F.lit(c[j]) for c in centres]), F.col("cluster") + 1).alias(f"c_{d.lower()}")
        for j, d in enumerate(dims)
    ]
    return final.select("county_fips", "cluster", *centre_cols)


def _sq_distance_from_assigned(centres, dims):
    expr = None
    for i, c in enumerate(centres):
        d = _sq_distance(c, dims)
        expr = F.when(F.col("cluster") == i, d) if expr is None else expr.when(F.col("cluster") == i, d)
    return expr


def peer_counties(fact: DataFrame, k: int = 5, measures: Sequence[str] = tuple(domain.CORE_MEASURES),
                  within_state: bool = False) -> DataFrame:
    """For every county having all ``measures``, its ``k`` most similar other
    counties by Euclidean distance over the measures (ties by key), found
    with the exact banded search of ``operators.neighbors``. The search runs on
    whole hundredths, whose squares are exact, so equal distances tie. Peers come from all
    states, or from the county's own (the first two digits of its key)."""
    from vitalgrid.operators.neighbors import nearest_neighbours

    dims = list(measures)
    profiles = county_measure_matrix(fact, dims).dropna(subset=dims)
    profiles = profiles.select("county_fips", *[F.round(F.col(d) * 100).alias(d) for d in dims])
    out = nearest_neighbours(profiles, "county_fips", dims, k,
                             within=F.substring("county_fips", 1, 2) if within_state else None)
    return out.select("county_fips", "peer_rank", F.col("peer_county_fips").alias("peer_fips"),
                      (F.col("distance") / 100).alias("distance"))
