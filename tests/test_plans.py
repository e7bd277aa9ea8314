"""Physical plans stay on JVM operators and never pair rows without a key."""

from __future__ import annotations

import pytest

from orderlens.plans import queries as q

READ_ONLY_QUERIES = [
    "declined_legitimate_report",
    "report_with_normalized_keys",
    "orders_with_payments",
    "report_summary_by_state_method",
    "report_monthly_by_state",
    "declined_legitimate_pivot_by_state",
    "declined_legitimate_orders",
    "declined_legitimate_by_region",
    "top_customers_declined_legitimate",
    "stratified_sample_report",
    "approval_rate_by_method_month",
    "retry_recovery",
    "fraud_score_calibration",
    "payment_amount_anomalies",
    "approx_latency_quantiles",
    "top_products_per_state",
    "revenue_running_total_by_state",
    "revenue_rollup_region_state",
    "customer_lifetime_summary",
    "product_revenue_by_month",
    "orphan_payments",
    "orders_without_payment",
    "duplicate_order_ids",
    "exact_duplicate_payments",
    "key_mismatch_case_space",
    "invalid_state_codes",
    "column_null_profile",
    "payment_amount_mismatch",
    "payments_before_order",
    "unpaid_orders",
    "attempts_per_order_distribution",
    "declined_legitimate_share_by_state",
    "scan_orders_csv",
    "scan_payments_json",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_keyless_join_or_python(spark, small_dir, name):
    df = getattr(q, name)(spark, small_dir)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert not [node for node in FORBIDDEN if node in plan]
