"""Exact k-nearest neighbours without comparing all pairs.

Space is cut into boxes of about equally many points, by medians of a bounded sample
(which only decides how even the boxes are). Each point is first compared with
the points of its own box. The distance of its k-th neighbour there is an upper
bound, so only boxes that lie within it can hold a nearer point, and the point is
sent to those alone. Results are exact, ties broken by key.

Where more than k points share one place, the smallest keys among them are each
other's neighbours and stand for all in the search. So a box holds few points of
one place, and no box grows with the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitalgrid.operators.materialize import store

#: Points from which the boxes are cut, at most about.
SAMPLE = 200_000
#: Sampled points of one box, at least about.
SAMPLE_PER_BOX = 16
#: Distances held at once by a task.
DISTANCES = 100_000
#: Relative allowance for rounding where squared distances are compared.
_SAFETY = 1e-9
_NONE = np.zeros(0, np.int64)


def _cuts(sample: np.ndarray, most: int) -> list[tuple[int, float, int, int]]:
    """A tree of cuts (dimension, value, lower, upper): points below ``value`` go on to
    node ``lower``, others to ``upper``. A node of dimension -1 is a box, numbered by ``lower``."""
    nodes, boxes, waiting = [(-1, 0.0, 0, 0)], 0, [(0, sample)]
    while waiting:
        at, points = waiting.pop()
        spread = np.ptp(points, axis=0) if len(points) > most else np.zeros(1)
        if not spread.max() > 0:
            nodes[at] = (-1, 0.0, boxes, 0)
            boxes += 1
            continue
        dim = int(np.argmax(spread))
        values = points[:, dim]
        value = float(np.median(values))
        if value <= values.min():
            value = float(values[values > value].min())
        below = values < value
        nodes[at] = (dim, value, len(nodes), len(nodes) + 1)
        waiting += [(len(nodes), points[below]), (len(nodes) + 1, points[~below])]
        nodes += [(-1, 0.0, 0, 0)] * 2
    return nodes


def _box_of(points: np.ndarray, nodes: list[tuple[int, float, int, int]]) -> np.ndarray:
    """The number of the box that each point lies in."""
    dim, value, lower, upper = (np.array(column) for column in zip(*nodes))
    at = np.zeros(len(points), np.int64)
    rows = np.arange(len(points))
    while len(rows := rows[dim[at[rows]] >= 0]):
        node = at[rows]
        at[rows] = np.where(points[rows, dim[node]] < value[node], lower[node], upper[node])
    return lower[at]


def _coordinates(table: pa.Table | pa.RecordBatch, dims: Sequence[str]) -> np.ndarray:
    return np.stack([np.asarray(table.column(name), dtype="float64") for name in dims], axis=1)


def _squares(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of all queries from all points, summed in the order of the dimensions."""
    total = np.zeros((len(queries), len(points)))
    for dim in range(points.shape[1]):
        apart = queries[:, dim, None] - points[None, :, dim]
        apart *= apart
        total += apart
    return total


def _gaps(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distances between boxes, given by their edges."""
    return (np.maximum(np.maximum(lows - high, low - highs), 0) ** 2).sum(axis=-1)


def _first_of_each(row: np.ndarray, point: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest points of each row, equal distances in the order of the points."""
    order = np.lexsort((point, distance, row))
    row, point, distance = row[order], point[order], distance[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], point[kept], distance[kept]


def _within_boxes(dims: list[str], k: int, boxes: np.ndarray, groups: np.ndarray, low: np.ndarray, high: np.ndarray):
    """For the points of one box: their nearest ones in it, and the other boxes to look in."""

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("_key").combine_chunks()
        points = _coordinates(table, dims)
        asked = np.flatnonzero(np.asarray(table["_asks"]))
        own = int(np.flatnonzero(boxes == table["_box"][0].as_py())[0])
        others = np.flatnonzero((groups == groups[own]) & (boxes != boxes[own]))
        rows, peers, distances, reach = [_NONE], [_NONE], [np.zeros(0)], [np.zeros(0)]
        step = max(1, DISTANCES // len(points))
        for start in range(0, len(asked), step):
            here = asked[start : start + step]
            squares = _squares(points[here], points)
            squares[np.arange(len(here)), here] = np.inf
            bound = np.full(len(here), np.inf)
            if len(points) > k:
                bound = np.partition(squares, k - 1, axis=1)[:, k - 1] * (1 + _SAFETY)
            row, point = np.nonzero((squares <= bound[:, None]) & np.isfinite(squares))
            row, point, distance = _first_of_each(row, point, np.sqrt(squares[row, point]), k)
            rows.append(row + start)
            peers.append(point)
            distances.append(distance)
            reach.append(bound)

        reach, visitors, visited = np.concatenate(reach), [_NONE], [_NONE]
        order = np.argsort(reach)  # points that reach far are few, and look through the boxes together
        for start in range(0, len(order), 64):
            row = order[start : start + 64]
            x, bound = points[asked[row]], reach[row]
            near = others[_gaps(x.min(axis=0), x.max(axis=0), low[others], high[others]) <= bound.max()]
            at, other = np.nonzero(_gaps(x[:, None], x[:, None], low[near], high[near]) <= bound[:, None])
            visitors.append(row[at])
            visited.append(boxes[near[other]])
        visitors, visited = np.concatenate(visitors), np.concatenate(visited)
        order = np.argsort(visitors, kind="stable")

        def lists(row: np.ndarray, values: pa.Array) -> pa.Array:
            ends = np.searchsorted(row, np.arange(len(asked) + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), values)

        row = np.concatenate(rows)
        peer = pa.concat_arrays(table["_key"].chunks).take(pa.array(np.concatenate(peers)))
        asking = table.select(["_key", *dims]).take(pa.array(asked))
        found = {
            "_reach": pa.array(reach),
            "_peers": lists(row, peer),
            "_distances": lists(row, pa.array(np.concatenate(distances))),
            "_visits": lists(visitors[order], pa.array(visited[order])),
        }
        return pa.table({name: asking[name] for name in asking.column_names} | found)

    return search


def _across_boxes(dims: list[str], k: int):
    """For the visitors of one box: the nearest of its points within their reach. Its own
    points have no reach."""

    def search(everyone: pa.Table) -> pa.Table:
        visitors = everyone.filter(everyone["_reach"].is_valid()).combine_chunks()
        table = everyone.filter(everyone["_reach"].is_null()).sort_by("_key").combine_chunks()
        points, queries = _coordinates(table, dims), _coordinates(visitors, dims)
        reach = np.asarray(visitors["_reach"])
        rows, peers, distances = [_NONE], [_NONE], [np.zeros(0)]
        step = max(1, DISTANCES // max(len(points), 1))
        for start in range(0, len(queries), step):
            squares = _squares(queries[start : start + step], points)
            row, point = np.nonzero(squares <= reach[start : start + step, None])
            row, point, distance = _first_of_each(row, point, np.sqrt(squares[row, point]), k)
            rows.append(row + start)
            peers.append(point)
            distances.append(distance)
        return pa.table({
            "_key": visitors["_key"].take(pa.array(np.concatenate(rows))),
            "_peer": table["_key"].take(pa.array(np.concatenate(peers))),
            "_distance": np.concatenate(distances),
        })

    return search


def _boxed(points: DataFrame, dims: list[str], box_size: int) -> DataFrame:
    """``points`` with ``_box``, the number of the box within their group; stored."""
    count = points.count()
    share = min(1.0, SAMPLE / max(count, 1))
    drawn = F.pmod(F.xxhash64("_key"), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = points.where(drawn).select("_group", *dims).toArrow().to_pandas()
    most = max(box_size * share, min(SAMPLE_PER_BOX, box_size))
    trees = {group: _cuts(rows[dims].to_numpy("float64"), most) for group, rows in sample.groupby("_group")}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates, box = _coordinates(batch, dims), np.zeros(batch.num_rows, np.int64)
            group = batch.column("_group").dictionary_encode()
            codes = np.asarray(group.indices)
            for code, name in enumerate(group.dictionary.to_pylist()):
                if name in trees:
                    rows = np.flatnonzero(codes == code)
                    box[rows] = _box_of(coordinates[rows], trees[name])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(box)], [*batch.schema.names, "_part"])

    schema = StructType([*points.schema, StructField("_part", LongType())])
    return store(points.mapInArrow(place, schema).withColumn("_box", F.xxhash64("_group", "_part")).drop("_part"))


def nearest_neighbours(
    points: DataFrame, key: str, dims: Sequence[str], k: int, band_size: int = 512, within: Column | None = None,
) -> DataFrame:
    """For every point, its ``k`` nearest other points by Euclidean distance
    over ``dims`` (ties by key): rows (key, peer_rank, peer_key, distance).
    ``points`` holds one row per key and no NULL coordinates. With ``within``, a
    column that is never NULL, only points of equal value are compared. A box holds
    about ``band_size`` points."""
    names = [f"_x{i}" for i in range(len(dims))]
    group = F.lit("") if within is None else within
    # Adding 0.0 turns -0.0 into 0.0, so that equal places are equal everywhere.
    base = store(points.select(
        F.col(key).alias("_key"), group.alias("_group"),
        *[(F.col(c).cast("double") + F.lit(0.0)).alias(name) for c, name in zip(dims, names)],
    ))
    place = ["_group", *names]
    first = F.row_number().over(Window.partitionBy(*place).orderBy("_key"))
    firsts = base.withColumn("_nth", first).where(F.col("_nth") <= k + 1)
    firsts = store(firsts.withColumn("_asks", F.count(F.lit(1)).over(Window.partitionBy(*place)) <= k).drop("_nth"))
    crowded = firsts.where("NOT _asks").groupBy(*place).agg(F.sort_array(F.collect_list("_key")).alias("_all"))
    together = base.join(crowded, place).select(
        "_key", F.posexplode(F.slice(F.array_remove("_all", F.col("_key")), 1, k)).alias("_nth", "_peer")
    ).select("_key", (F.col("_nth") + 1).alias("peer_rank"), "_peer", F.lit(0.0).alias("_distance"))

    boxed = _boxed(firsts, names, band_size)
    edges = boxed.groupBy("_group", "_box").agg(
        *[F.min(name).alias(f"low{name}") for name in names], *[F.max(name).alias(f"high{name}") for name in names]
    ).toArrow().to_pandas()
    boxes, groups = edges["_box"].to_numpy("int64"), edges["_group"].astype("category").cat.codes.to_numpy()
    low, high = (edges[[f"{side}{name}" for name in names]].to_numpy("float64") for side in ("low", "high"))

    # A fixed number of tasks: the rows are few bytes, but each takes much work.
    tasks = max(1, min(len(boxes), int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    kind = points.schema[key].dataType.simpleString()
    places = ", ".join(f"{name} double" for name in names)
    inside = store(boxed.repartition(tasks, "_box").groupBy("_box").applyInArrow(
        _within_boxes(names, k, boxes, groups, low, high),
        f"_key {kind}, {places}, _reach double, _peers array<{kind}>, _distances array<double>, _visits array<long>",
    ))
    visitors = inside.select("_key", *names, "_reach", F.explode("_visits").alias("_box"))
    everyone = visitors.unionByName(boxed.select("_box", "_key", *names, F.lit(None).cast("double").alias("_reach")))
    across = everyone.repartition(tasks, "_box").groupBy("_box").applyInArrow(
        _across_boxes(names, k), f"_key {kind}, _peer {kind}, _distance double"
    )
    near = inside.select("_key", F.inline(F.arrays_zip("_peers", "_distances")).alias("_peer", "_distance"))
    nearest = Window.partitionBy("_key").orderBy("_distance", "_peer")
    across = store(across)
    ranked = near.unionByName(across).withColumn("peer_rank", F.row_number().over(nearest)).where(F.col("peer_rank") <= k)
    return store(ranked.select("_key", "peer_rank", "_peer", "_distance").unionByName(together)).select(
        F.col("_key").alias(key), F.col("peer_rank").cast("int").alias("peer_rank"),
        F.col("_peer").alias(f"peer_{key}"), F.col("_distance").alias("distance"),
    )
