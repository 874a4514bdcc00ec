"""Tasks get no more rows as the tables grow: there are more tasks instead."""

import pytest

from tidemark.functions.casts import type_orders
from tidemark.operators.dedupe import order_state
from tidemark.plans import orders
from tidemark.plans.common import prepare
from tidemark.schemas import ORDER_TEXT_SCHEMA
from tidemark.streaming.lines import ORDER_LINE_SCHEMA


@pytest.fixture()
def prepared(spark):
    prepare(spark)
    return spark


def test_order_state_is_dealt_to_many_tasks(prepared):
    plan = order_state(prepared.createDataFrame([], ORDER_LINE_SCHEMA).repartition(2))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan and ", 200), ENSURE_REQUIREMENTS" in plan


@pytest.mark.parametrize("job", [orders.order_batch_quality, orders.daily_sales_restatements, orders.order_amount_quantiles])
def test_order_lines_are_dealt_out_before_tasks_collect_them(prepared, scratch, job):
    prepared.createDataFrame([], ORDER_LINE_SCHEMA).write.parquet(f"{scratch}/order_drops.parquet")
    plan = job(prepared, scratch)._jdf.queryExecution().executedPlan().toString()
    reading = next(part for part in plan.split("Exchange")[1:] if "FileScan" in part)
    assert "order_id" in reading and not any(step in reading for step in ("Sort", "Aggregate", "Window"))


def test_merging_orders_deals_them_out_before_sorting(prepared):
    lines = prepared.createDataFrame([], ORDER_LINE_SCHEMA).repartition(2)
    plan = order_state(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.index("hashpartitioning(order_id"):] and "WindowGroupLimit" not in plan


def test_scan_tasks_take_few_files(prepared, scratch):
    prepared.range(0, 100, 1, 100).write.parquet(f"{scratch}/files")
    assert prepared.read.parquet(f"{scratch}/files").rdd.getNumPartitions() >= 25


def test_casts_read_a_field_with_one_match_and_one_cast(prepared):
    plan = type_orders(prepared.createDataFrame([], ORDER_TEXT_SCHEMA).repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 3 and "trim" not in plan and "timestamp" not in plan
