"""Domain-neutral operators on small made-up rows, including NULL keys and ties."""

from pyspark.sql import functions as F

from payrail.operators.temporal import (
    flag_group, latest_per_key, not_superseded, ordered_join, previous_matching,
)


def test_latest_per_key_and_previous_matching(spark):
    df = spark.createDataFrame([(1, 1, "a", True), (1, 2, "b", False), (1, 3, "c", True),
                                (1, 4, "d", False), (2, 1, "x", False)],
                               "k int, id int, v string, sent boolean")
    prev = previous_matching(["k"], ["id"], F.col("sent"), F.col("v"))
    got = {r.k: (r.id, r.prev) for r in
           latest_per_key(df.withColumn("prev", prev), ["k"], ["id"]).collect()}
    assert got == {1: (4, "c"), 2: (1, None)}


def test_not_superseded_keeps_null_keys(spark):
    rows = spark.createDataFrame([(1, "a", "E"), (2, "a", "ok"), (3, None, "E"), (5, "b", "E")],
                                 "outbox_id int, key string, result string")
    errors = rows.where(F.col("result") == "E")
    got = sorted(r.outbox_id for r in not_superseded(errors, rows, ["key"]).collect())
    assert got == [3, 5]


def test_flag_group_and_ordered_join(spark):
    df = spark.createDataFrame([("p", 3, "x"), ("p", 1, "y"), ("p", 2, "x"), ("q", 1, None)],
                               "g string, o int, v string")
    flagged = flag_group(df, ["g"], F.sum("o"), lambda t: t > 5)
    assert sorted(r.o for r in flagged.collect()) == [1, 2, 3]
    joined = {r.g: r.j for r in df.groupBy("g").agg(
        ordered_join(F.col("v"), F.col("o"), ",").alias("j")).collect()}
    assert joined == {"p": "y,x,x", "q": ""}
    distinct = df.groupBy("g").agg(ordered_join(F.col("v"), F.col("o"), ",", True).alias("j"))
    assert {r.g: r.j for r in distinct.collect()}["p"] == "y,x"


def test_number_within_key_equals_row_number(spark):
    import random

    from pyspark.sql import Window

    from payrail.operators.temporal import number_within_key

    rng = random.Random(3)
    # Key 1 holds most rows; NULL keys and NULL times are included.
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), rng.choice([None] + list(range(0, 500))), i)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, t int, id int")
    order = [F.col("t"), F.col("id")]
    got = number_within_key(df, ["k"], F.floor(F.col("t") / 50), order)
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    joined = got.join(expected, "id")
    assert joined.count() == 2000
    assert joined.where(F.col("seq") != F.col("rn")).count() == 0
