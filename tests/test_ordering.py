"""Skew-safe numbering and running aggregates against plain windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from forklens.operators.ordering import number_within, running_min, running_totals


def _data(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds a third of the rows; the rest spread over 50 groups.
        g = 0 if i % 3 == 0 else rng.randint(1, 50)
        rows.append((g, rng.randint(0, 200), f"k{i:05d}", rng.randint(-5, 9)))
    return spark.createDataFrame(rows, "g int, t int, k string, v int").repartition(7)


def test_number_within_matches_row_number(spark):
    df = _data(spark)
    ours = number_within(df, ["g"], ["t", "k"], "n").select("k", "n")
    w = Window.partitionBy("g").orderBy("t", "k")
    plain = df.select("k", F.row_number().over(w).alias("n"))
    assert sorted(ours.collect()) == sorted(plain.collect())


def test_running_totals_exclusive_and_inclusive(spark):
    df = _data(spark)
    incl = running_totals(df, ["g"], ["t", "k"], {"s": F.col("v")}).select("k", "s")
    excl = running_totals(df, ["g"], ["t", "k"], {"s": F.col("v")}, inclusive=False).select("k", "s")
    w = Window.partitionBy("g").orderBy("t", "k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = df.select("k", F.sum("v").over(w).cast("bigint").alias("s"), "v")
    expected_incl = sorted((r.k, r.s) for r in plain.collect())
    expected_excl = sorted((r.k, r.s - r.v) for r in plain.collect())
    assert sorted(map(tuple, incl.collect())) == expected_incl
    assert sorted(map(tuple, excl.collect())) == expected_excl


def test_running_min_in_descending_order(spark):
    df = _data(spark).withColumn("x", F.when(F.col("v") > 5, F.col("k")))
    ours = running_min(df, ["g"], [F.col("t").desc(), F.col("k").desc()], {"m": F.col("x")}).select("k", "m")
    w = Window.partitionBy("g").orderBy(F.col("t").desc(), F.col("k").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    plain = df.select("k", F.min("x").over(w).alias("m"))
    assert sorted(ours.collect(), key=str) == sorted(plain.collect(), key=str)
