"""Physical plans of the report jobs: no row-at-a-time Python, no cross products, no window
or sort that gathers a whole table in one partition."""

import json

import pytest
from vitrina.plans import jobs

REPORTS = [
    "users_with_roles", "users_with_roles_edu", "user_by_email", "active_user_by_email", "role_memberships",
    "users_per_role", "find_case_duplicate_emails", "product_full_details", "category_rollup",
    "product_stock_summary", "reorder_report", "merge_order_changes", "order_status_counts", "daily_order_revenue",
    "customer_order_summary", "reconcile_order_totals", "late_order_changes", "order_fulfilment_times",
    "sales_by_category", "enrich_order_lines_frame", "sample_orders_by_status", "check_not_null", "check_types",
    "check_domains", "check_email_format", "check_unique_keys", "check_foreign_keys", "check_delete_restrict",
    "check_stock_batch", "admit_order_items", "detect_cancellations", "restock_cancelled", "flatten_carts",
    "latest_carts", "cart_subtotals", "resolve_cart_links", "approx_distinct_buyers_by_variant",
    "reconcile_payments", "default_address_per_user",
]
FORBIDDEN = ("CartesianProductExec", "BroadcastNestedLoopJoinExec", "BatchEvalPythonExec", "ArrowEvalPythonExec")


def _nodes(df):
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


@pytest.mark.parametrize("name", REPORTS)
def test_plan_stays_distributed(spark, sf0001, name):
    nodes = _nodes(getattr(jobs, name)(spark, sf0001))
    classes = [n["class"].rsplit(".", 1)[-1] for n in nodes]
    assert not [c for c in classes if c in FORBIDDEN]
    for n in nodes:
        if n["class"].endswith("WindowExec"):
            assert n.get("partitionSpec"), f"{name}: window over the whole table"
        if n["class"].endswith("SortExec") and n.get("global") is True:
            pytest.fail(f"{name}: global sort")


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = jobs.sales_by_category(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<variant_id:bigint,quantity:int,unit_price:decimal(10,2)>" in plan or \
        "struct<variant_id:bigint,quantity:int,unit_price:decimal(10,2)>" in plan


def test_order_reports_read_their_own_columns_and_shuffle_the_feed_once(spark, sf0001):
    plan = jobs.order_status_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<change_id:bigint,order_id:bigint,total:decimal(10,2),status:string>" in plan
    assert plan.count("hashpartitioning(order_id") == 1
    whole = jobs.whole_current_orders(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert whole.count("Exchange ") == 1
