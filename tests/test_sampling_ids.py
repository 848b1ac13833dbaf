"""Hashed sampling operators against a plain-Python brute force, and dense ids."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.operators import sampling as G
from ordermart.operators.ids import assign_ids


def u(salt, key, seed=42):
    return int(hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def pick(x, values, weights):
    running = Decimal(0)
    for v, w in zip(values[:-1], weights[:-1]):
        running += Decimal(str(w))
        if x < float(running):
            return v
    return values[-1]


@pytest.fixture(scope="module")
def keys(spark):
    # Odd keys on purpose: 0, negatives and a large id.
    ids = list(range(0, 400)) + [-5, 2**40]
    return spark.createDataFrame([(i,) for i in ids], "customer_id long")


def test_unit_hash_matches_md5(keys):
    got = {r[0]: r[1] for r in keys.select("customer_id", G.unit_hash("customer_id", "region")).collect()}
    assert all(got[k] == u("region", k) for k in got)
    assert all(0 <= v < 1 for v in got.values())


def test_assign_weighted(keys):
    got = {r[0]: r[1] for r in G.assign_weighted(keys, "customer_id").collect()}
    assert got == {k: pick(u("region", k), G.REGION_VALUES, G.REGION_WEIGHTS) for k in got}


def test_assign_uniform_days(keys):
    df = G.assign_uniform_days(keys.withColumnRenamed("customer_id", "order_id"), "order_id")
    for r in df.collect():
        off = int(u("order_day", r["order_id"]) * 730)
        assert r["day_offset"] == off and r["sim_date"] == dt.date(2022, 4, 1) + dt.timedelta(days=off)


def test_flag_sample(keys):
    for r in G.flag_sample(keys, "customer_id").collect():
        k = r["customer_id"]
        flagged = u("churn", k) < 0.142
        assert r["flagged"] == flagged
        day = 180 + int(u("churn_day", k) * 520)
        assert r["churn_dt_sim"] == (dt.date(2022, 4, 1) + dt.timedelta(days=day) if flagged else None)


def test_fan_out_repeats_repeated_rows(spark, keys):
    doubled = keys.unionByName(keys.where("customer_id < 3"))
    got = doubled.transform(lambda d: G.fan_out(d, "customer_id")).groupBy("customer_id").count()
    counts = {r[0]: r[1] for r in got.collect()}
    for k, n in counts.items():
        base = pick(u("n_orders", k), G.ORDER_COUNTS, G.ORDER_COUNT_WEIGHTS)
        assert n == base * (2 if k < 3 else 1)


def test_sample_per_key_distinct_deterministic_and_even(spark):
    orders = spark.range(0, 40000).select(F.col("id").alias("order_id"))
    products = spark.range(100, 140).select(F.col("id").alias("product_id"))
    a = G.sample_order_lines(orders, products)
    b = G.sample_order_lines(orders.repartition(7), products.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    per_order = a.groupBy("order_id").agg(F.count("*").alias("n"), F.count_distinct("product_id").alias("d"))
    bad = per_order.where("n != d").count()
    assert bad == 0
    ks = {r[0]: r[1] for r in per_order.select("order_id", "n").collect()}
    assert all(ks[o] == 1 + int(u("n_lines", o) * 4) for o in list(ks)[:2000])
    shares = [r[1] for r in a.groupBy("product_id").count().collect()]
    total = sum(shares)
    assert len(shares) == 40
    assert all(abs(s / total - 1 / 40) <= 0.2 / 40 for s in shares)


def test_sample_per_key_small_pool(spark):
    orders = spark.range(0, 200).select(F.col("id").alias("order_id"))
    products = spark.createDataFrame([(7,), (9,)], "product_id long")
    got = G.sample_order_lines(orders, products)
    per_order = got.groupBy("order_id").agg(F.count("*").alias("n"), F.count_distinct("product_id").alias("d"))
    assert per_order.where("n != d or n > 2").count() == 0


def test_assign_ids_dense_and_partition_independent(spark):
    rows = [(i * 7 % 1000, dt.date(2024, 1, 1) + dt.timedelta(days=(i * 13) % 50)) for i in range(1000)]
    df = spark.createDataFrame(rows, "order_id long, order_date date")
    expected = {oid: i + 1 for i, (oid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    for parts in (1, 5, 16):
        got = {r[0]: r[2] for r in assign_ids(df.repartition(parts), ["order_date", "order_id"], partitions=parts).collect()}
        assert got == expected


def test_sample_per_key_takes_most_of_a_pool(spark):
    rows = spark.range(300).toDF("order_id")
    pool = spark.range(100, 112).toDF("product_id")
    got = G.sample_per_key(rows, "order_id", pool, "product_id", F.lit(10)).collect()
    by_row = {}
    for r in got:
        by_row.setdefault(r.order_id, set()).add(r.product_id)
    assert len(got) == 3000 and len(by_row) == 300 and all(len(v) == 10 for v in by_row.values())
