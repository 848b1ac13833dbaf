"""Streaming jobs: exact after the whole stream, across stops, restarts and late rows."""

import datetime as dt
from decimal import Decimal as D

from ordermart.sources.tables import ORDERS_SCHEMA
from ordermart.streaming import live_revenue as LR
from ordermart.streaming import order_dedup as OD
from tests.fixtures import ORDERS, edge_tables
from tests.helpers import diff_rows


def _arrive(spark, rows, landing, name):
    spark.createDataFrame(rows, ORDERS_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def _run(q):
    q.awaitTermination()


def test_live_revenue_survives_restart_and_late_rows(spark, tmp_path):
    t = edge_tables(spark)
    root = str(tmp_path)
    landing, out, ckpt = f"{root}/landing", f"{root}/monthly", f"{root}/ckpt"
    totals = LR.write_line_totals(t.order_items, f"{root}/totals")
    # First arrivals, then a stop; the second run brings an order from 2023
    # that arrives a year late and a repeat status variant that must not count.
    _arrive(spark, ORDERS[:4], landing, "a")
    _arrive(spark, ORDERS[4:6], landing, "b")
    _run(LR.start_live_revenue(spark, f"{landing}/*", totals, out, ckpt, max_files_per_trigger=1))
    first = {r["month"]: r for r in LR.read_live_revenue(spark, out).collect()}
    assert set(first) == {"2023-01", "2024-01", "2023-04", "2024-03"}
    late = ORDERS[6:] + [(111, 1, dt.date(2023, 1, 3), " completed", dt.datetime(2024, 9, 1))]
    _arrive(spark, late, landing, "c")
    _run(LR.start_live_revenue(spark, f"{landing}/*", totals, out, ckpt, max_files_per_trigger=1))
    # A restart with nothing new changes nothing.
    _run(LR.start_live_revenue(spark, f"{landing}/*", totals, out, ckpt))
    got = LR.read_live_revenue(spark, out)
    every = spark.createDataFrame(ORDERS + late[-1:], ORDERS_SCHEMA)
    expected = LR.monthly_revenue_batch(every, t.order_items)
    assert diff_rows(got.collect(), expected.collect()) == []
    by_month = {r["month"]: r for r in got.collect()}
    assert by_month["2024-01"]["orders"] == 2 and by_month["2024-01"]["lines"] == 3
    assert by_month["2024-01"]["net_revenue"] == D("2490.095000")
    assert "2024-02" not in by_month  # the only completed February order has no lines


def test_order_dedup_replaces_with_later_smaller_id(spark, tmp_path):
    root = str(tmp_path)
    landing, out, ckpt = f"{root}/landing", f"{root}/kept", f"{root}/ckpt"
    day = dt.date(2024, 1, 20)
    _arrive(spark, [(102, 1, day, "completed", dt.datetime(2024, 1, 20, 9)), (200, 2, day, "completed", dt.datetime(2024, 1, 20, 9))], landing, "a")
    _run(OD.start_order_dedup(spark, f"{landing}/*", out, ckpt))
    assert [r["order_id"] for r in OD.read_kept_orders(spark, out).orderBy("customer_id").collect()] == [102, 200]
    # A smaller id for the same customer and day arrives much later; a larger one too.
    _arrive(spark, [(101, 1, day, "cancelled", dt.datetime(2024, 6, 1)), (300, 2, day, "completed", dt.datetime(2024, 6, 1))], landing, "b")
    _run(OD.start_order_dedup(spark, f"{landing}/*", out, ckpt))
    kept = {r["customer_id"]: (r["order_id"], r["status"]) for r in OD.read_kept_orders(spark, out).collect()}
    assert kept == {1: (101, "cancelled"), 2: (200, "completed")}
    # Compaction folds the log into a snapshot; later batches are read on top of it.
    upto = OD.compact_kept_orders(spark, out)
    assert upto >= 1
    _arrive(spark, [(100, 1, day, "returned", dt.datetime(2024, 7, 1)), (201, 2, day, "completed", dt.datetime(2024, 7, 1))], landing, "c")
    _run(OD.start_order_dedup(spark, f"{landing}/*", out, ckpt))
    kept = {r["customer_id"]: (r["order_id"], r["status"]) for r in OD.read_kept_orders(spark, out).collect()}
    assert kept == {1: (100, "returned"), 2: (200, "completed")}
    assert OD.compact_kept_orders(spark, out) > upto


def test_order_dedup_equals_batch_dedup(spark, tmp_path):
    from ordermart.operators.joins import dedup_orders

    root = str(tmp_path)
    landing, out, ckpt = f"{root}/landing", f"{root}/kept", f"{root}/ckpt"
    rows = ORDERS + [(99, 1, dt.date(2024, 1, 20), "returned", dt.datetime(2025, 1, 1))]
    for i in range(0, len(rows), 3):
        _arrive(spark, rows[i:i + 3], landing, f"p{i}")
    _run(OD.start_order_dedup(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=2))
    expected = dedup_orders(spark.createDataFrame(rows, ORDERS_SCHEMA))
    assert diff_rows(OD.read_kept_orders(spark, out).collect(), expected.collect()) == []


def test_a_batch_reads_only_the_line_totals_of_its_orders(spark, tmp_path):
    t = edge_tables(spark)
    root = str(tmp_path)
    totals = LR.write_line_totals(t.order_items, f"{root}/totals", width=2)
    assert totals.select("order_bucket").distinct().count() > 2
    LR.order_keys(t.orders.where("order_id = 100"), width=2).write.parquet(f"{root}/arrived")
    sums = LR.monthly_revenue(spark.read.parquet(f"{root}/arrived"), totals)
    assert "dynamicpruning" in sums._jdf.queryExecution().executedPlan().toString()
    # The whole stream with that bucket width equals the batch result.
    _arrive(spark, ORDERS, f"{root}/landing", "a")
    _run(LR.start_live_revenue(spark, f"{root}/landing/*", totals, f"{root}/monthly", f"{root}/ckpt", width=2))
    expected = LR.monthly_revenue_batch(t.orders, t.order_items)
    assert diff_rows(LR.read_live_revenue(spark, f"{root}/monthly").collect(), expected.collect()) == []
