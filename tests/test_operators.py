"""Distributed operators against their plain single-window forms."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitalgrid.functions import rounded_mean
from vitalgrid.operators.dedup import latest_per_key
from vitalgrid.operators.materialize import gather
from vitalgrid.operators.ranking import with_percent_ranks
from vitalgrid.operators.sequence import equal_count_buckets, ordered_positions


def _rows(n=600, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # one hot group holding a third of the rows, NULL values and repeated values
        g = "HOT" if i % 3 == 0 else f"G{rng.randint(0, 9)}"
        v = None if rng.random() < 0.08 else Decimal(rng.randint(0, 40)) / 4
        out.append((g, f"{i:05d}", v, rng.choice([None, rng.randint(1, 1000)])))
    return out


def _frame(spark):
    return spark.createDataFrame(_rows(), "g string, k string, v decimal(6,2), w int")


def test_positions_running_and_neighbours_match_windows(spark):
    df = _frame(spark)
    order = [F.col("v").desc_nulls_first(), F.col("k").asc()]
    got = ordered_positions(
        df, ["g"], order, position="pos", group_size="n", running=[("w", "cum")],
        neighbors=[("v", "prev", "next")], num_partitions=5,
    )
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.select(
        "g", "k", F.row_number().over(w).alias("pos"), F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"),
        F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.lag("v").over(w).alias("prev"), F.lead("v").over(w).alias("next"),
    )
    cols = ["g", "k", "pos", "n", "cum", "prev", "next"]
    assert sorted(got.select(*cols).collect()) == sorted(expected.select(*cols).collect())


def test_equal_count_buckets_match_ntile(spark):
    df = _frame(spark)
    for k in (4, 10, 700):
        order = [F.col("v").asc_nulls_last(), F.col("k").asc()]
        got = equal_count_buckets(df, ["g"], order, k, "b", num_partitions=3).select("k", "b")
        expected = df.select("k", F.ntile(k).over(Window.partitionBy("g").orderBy(*order)).alias("b"))
        assert sorted(got.collect()) == sorted(expected.collect())
    # no grouping column: one global order
    order = [F.col("v").asc_nulls_last(), F.col("k").asc()]
    got = equal_count_buckets(df, [], order, 4, "b").select("k", "b")
    expected = df.select("k", F.ntile(4).over(Window.orderBy(*order)).alias("b"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_percent_ranks_match_rank_formula(spark):
    df = _frame(spark).withColumn("s", F.substring("k", 5, 1))
    got = with_percent_ranks(df, "v", {"nat": ["g"], "st": ["s", "g"]}).select("k", "nat", "st").collect()
    rows = {r["k"]: r for r in df.collect()}

    def pct(key_rows, row):
        vals = [r["v"] for r in key_rows]
        n = len(vals)
        if row["v"] is None:
            below = sum(v is not None for v in vals)
        else:
            below = sum(v is not None and v < row["v"] for v in vals)
        if n == 1:
            return Decimal("0.0")
        return (Decimal(100 * below) / Decimal(n - 1)).quantize(Decimal("0.1"), ROUND_HALF_UP)

    for r in got:
        row = rows[r["k"]]
        same_g = [x for x in rows.values() if x["g"] == row["g"]]
        same_sg = [x for x in same_g if x["s"] == row["s"]]
        assert r["nat"] == pct(same_g, row)
        assert r["st"] == pct(same_sg, row)


def test_rounded_mean_is_exact_half_up(spark):
    data = [("a", Decimal("1.00")), ("a", Decimal("2.00")), ("a", Decimal("2.01")),
            ("b", Decimal("0.01")), ("b", Decimal("0.00")),
            ("c", Decimal("-0.01")), ("c", Decimal("0.00")), ("d", None)]
    df = spark.createDataFrame(data, "g string, v decimal(6,2)")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(rounded_mean("v").alias("m")).collect()}
    assert got == {"a": 1.67, "b": 0.01, "c": -0.01, "d": None}
    # 100.00 over 20,001 rows rounds to 0.00, not 0.01
    many = spark.range(20001).select(F.when(F.col("id") == 0, F.lit(100)).otherwise(0).cast("decimal(6,2)").alias("v"))
    assert many.agg(rounded_mean("v")).first()[0] == 0.0


def test_latest_per_key_keeps_newest_even_when_null(spark):
    df = spark.createDataFrame(
        [("a", 2022, 5.0), ("a", 2023, None), ("b", 2023, 1.0), ("b", 2023, 3.0), ("b", 2022, 9.0)],
        "k string, year int, v double",
    )
    got = latest_per_key(df, ["k"], [F.col("year").desc(), F.col("v").desc_nulls_last()]).collect()
    assert sorted((r["k"], r["year"], r["v"]) for r in got) == [("a", 2023, None), ("b", 2023, 3.0)]


def test_nearest_neighbours_match_brute_force(spark):
    import numpy as np

    from vitalgrid.operators.neighbors import nearest_neighbours

    rng = np.random.default_rng(1)
    n = 300
    pts = rng.normal(size=(n, 3)).round(1)
    pts[: n // 3] = pts[0]  # a third of the points share one profile: many exact ties
    keys = [f"k{i:05d}" for i in range(n)]
    df = spark.createDataFrame([(k, *map(float, p)) for k, p in zip(keys, pts)], "key string, a double, b double, c double")
    got = nearest_neighbours(df, "key", ["a", "b", "c"], 5, band_size=16).collect()
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
    mine = {}
    for r in got:
        mine.setdefault(r["key"], {})[r["peer_rank"]] = (r["peer_key"], r["distance"])
    for i, k in enumerate(keys):
        expected = sorted((d[i, j], keys[j]) for j in range(n) if j != i)[:5]
        assert [mine[k][r][0] for r in range(1, 6)] == [e[1] for e in expected]
        assert all(abs(mine[k][r][1] - expected[r - 1][0]) < 1e-12 for r in range(1, 6))


def test_nearest_neighbours_look_into_few_boxes():
    import numpy as np
    import pyarrow as pa

    from vitalgrid.operators import neighbors

    points = np.random.default_rng(3).uniform(size=(20_000, 3))
    box = neighbors._box_of(points, neighbors._cuts(points, 200))
    boxes = np.unique(box)
    low, high = (np.array([edge(points[box == b], axis=0) for b in boxes]) for edge in (np.min, np.max))
    search = neighbors._within_boxes(["x", "y", "z"], 5, boxes, np.zeros(len(boxes)), low, high)
    here = points[box == boxes[0]]
    found = search(pa.table({
        "_key": np.arange(len(here)), "x": here[:, 0], "y": here[:, 1], "z": here[:, 2],
        "_asks": np.ones(len(here), bool), "_box": np.full(len(here), boxes[0]),
    }))
    assert len(boxes) > 100 and len(here) <= 200
    assert sum(map(len, found["_visits"].to_pylist())) < 5 * len(here)


def test_nearest_neighbours_within_groups(spark):
    from vitalgrid.operators.neighbors import nearest_neighbours

    rng = random.Random(5)
    rows = [(f"k{i:03d}", "ABBCCCCC"[i % 8] if i else "alone", float(rng.randint(0, 9)), float(rng.randint(0, 9)))
            for i in range(200)]
    df = spark.createDataFrame(rows, "key string, part string, a double, b double")
    got = nearest_neighbours(df, "key", ["a", "b"], 3, band_size=8, within=F.col("part")).collect()
    expected = set()
    for key, part, a, b in rows:
        near = sorted((((a - c) ** 2 + (b - d) ** 2) ** 0.5, k) for k, p, c, d in rows if p == part and k != key)
        expected |= {(key, rank, k, d) for rank, (d, k) in enumerate(near[:3], 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_positions_are_kept_as_compact_files(spark, capsys):
    df = spark.range(50).select((F.col("id") % 3).alias("g"), "id")
    ordered_positions(df, ["g"], [F.col("id").asc()]).explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan


def test_equal_count_buckets_of_counted_rows_match_ntile(spark):
    df = _frame(spark)
    counted = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    for k in (4, 10, 700):
        order = [F.col("v").asc_nulls_last()]
        got = equal_count_buckets(counted, ["g"], order, k, "b", num_partitions=3, times="n").select("g", "v", "b", "n")
        expected = df.select("g", "v", F.ntile(k).over(Window.partitionBy("g").orderBy(*order)).alias("b"))
        expected = expected.groupBy("g", "v", "b").agg(F.count(F.lit(1)).alias("n"))
        assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)


def test_gathered_rows_get_more_tasks_as_they_grow(spark):
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.range(few * 100).selectExpr("id div 2 AS k")
    got = gather(df, "k", task_rows=20).select("k", F.spark_partition_id().alias("task")).collect()
    assert len({r.task for r in got}) > 2 * few
    assert len({(r.k, r.task) for r in got}) == len({r.k for r in got}) == few * 50


def test_percent_ranks_read_the_rows_once_for_all_levels(spark):
    seen = spark.sparkContext.accumulator(0)

    def watch(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    df = _frame(spark)
    with_percent_ranks(df.mapInArrow(watch, df.schema), "v", {"nat": ["g"], "st": ["w", "g"]})
    assert seen.value == df.count()
