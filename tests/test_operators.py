"""Operators against brute-force versions on small frames with odd rows."""

import random

from pyspark.sql import functions as F

from campuslake.operators.dedupe import last_wins
from campuslake.operators.upsert import upsert, upsert_partitions


def test_last_wins_with_a_hot_key_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(("hot" if rng.random() < 0.4 else f"k{rng.randrange(30)}"), rng.randrange(3), i, rng.random())
            for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, arrived_at int, row_no bigint, v double").withColumn(
        "source_file", F.lit("f"))
    got = {r.key: r.v for r in last_wins(df, ["key"], ["v"]).collect()}
    best = {}
    for k, a, n, v in rows:
        if k not in best or (a, n) > best[k][0]:
            best[k] = ((a, n), v)
    assert got == {k: v for k, (_, v) in best.items()}


def test_upsert_of_some_columns_keeps_the_others(spark):
    schema = "unitid int, year int, a int, b string, c int"
    current = spark.createDataFrame([(1, 2020, 1, "x", 5), (2, 2020, 2, "y", 6), (3, 2021, 3, "z", 7)], schema)
    incoming = spark.createDataFrame([(1, 2020, None, 50), (4, 2020, 9, 90)], "unitid int, year int, a int, c int")
    changed = [(1, 2020, None, "x", 50), (2, 2020, 2, "y", 6), (4, 2020, 9, None, 90)]
    key = ["unitid", "year"]
    assert sorted(map(tuple, upsert(current, incoming, key).collect())) == sorted([*changed, (3, 2021, 3, "z", 7)])
    assert sorted(map(tuple, upsert_partitions(current, incoming, key, "year").collect())) == changed
