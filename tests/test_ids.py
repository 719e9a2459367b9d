import random

from marquee.operators.ids import assign_ids


def test_ids_are_dense_and_follow_the_order(spark):
    # Sparse, unordered keys spread over a wide range, as request seq values are.
    rng = random.Random(7)
    keys = rng.sample(range(1, 10**15, 9_999_991), 3000)
    df = spark.createDataFrame([(k, k % 5) for k in keys], "seq bigint, pos int")
    rows = assign_ids(df, ["seq", "pos"], 100, "new_id", partitions=7).collect()
    got = sorted((r.seq, r.new_id) for r in rows)
    assert [i for _, i in got] == list(range(101, 101 + len(keys)))


def test_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "seq bigint")
    assert assign_ids(df, ["seq"], 0, "new_id").count() == 0


def test_ids_with_a_repeated_leading_key(spark):
    df = spark.createDataFrame([(1, p) for p in range(50)] + [(2, 0)], "seq bigint, pos int")
    rows = assign_ids(df, ["seq", "pos"], 0, "new_id", partitions=4).collect()
    got = sorted((r.seq, r.pos, r.new_id) for r in rows)
    assert [i for *_, i in got] == list(range(1, 52))
