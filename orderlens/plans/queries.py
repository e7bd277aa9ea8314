"""Named queries over a folder of stored tables.

Each function takes a session and the folder holding ``pedidos.parquet``,
``pagamentos.parquet``, ``estados.parquet`` and the raw-line tables, reads
what it needs and returns a lazy DataFrame. They are thin: all the work is in
the operators, which take DataFrames and can run on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import customers, expressions, incidents, matching
from orderlens.operators import models as model_ops
from orderlens.operators import orders as order_ops
from orderlens.operators import payments as payment_ops
from orderlens.operators import outcomes, quality, versions
from orderlens.operators import report as report_ops
from orderlens.operators import summaries
from orderlens.plans import erasure
from orderlens.plans.monthly_close import close_months
from orderlens.plans.monthly_report import build_monthly_report
from orderlens.plans.report_job import audit_report, publish_report, replace_report
from orderlens.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS
from orderlens.session import new_work_dir
from orderlens.sinks.publish import publish_parquet
from orderlens.sources import text
from orderlens.sources.tables import (
    read_order_lines,
    read_orders,
    read_payment_lines,
    read_payments,
    read_states,
)

DEFAULT_YEAR = 2025


def _report(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return report_ops.declined_legitimate_report(read_orders(spark, base_dir), read_payments(spark, base_dir), year)


def _unsorted_report(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report rows without the final sort, for aggregations that ignore order."""
    orders = report_ops.filter_order_year(read_orders(spark, base_dir), year)
    payments = report_ops.filter_declined_legitimate(read_payments(spark, base_dir))
    return report_ops.project_report(report_ops.join_orders_payments(orders, payments))


def declined_legitimate_report(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's declined-but-legitimate report, sorted."""
    return _report(spark, base_dir, year)


def report_with_normalized_keys(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The report with ids matched regardless of case and outer spaces, state and method cleaned."""
    return report_ops.report_with_normalized_keys(read_orders(spark, base_dir), read_payments(spark, base_dir), year)


def orders_of_year(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Orders created in the calendar year, as stored."""
    return report_ops.filter_order_year(read_orders(spark, base_dir), year)


def declined_legitimate_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declined payments judged legitimate, of any date, as stored."""
    return report_ops.filter_declined_legitimate(read_payments(spark, base_dir))


def orders_with_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order row with every payment row of the same exact id."""
    return report_ops.orders_with_payments(read_orders(spark, base_dir), read_payments(spark, base_dir))


def report_preview(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The first twenty report rows in report order with a fixed tie-break."""
    return report_ops.report_preview(_unsorted_report(spark, base_dir, year))


def report_summary_by_state_method(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report totals per state and method, as row sums and as sums over distinct orders."""
    return summaries.report_summary_by_state_method(_unsorted_report(spark, base_dir, year))


def report_monthly_by_state(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report rows, distinct orders and totals per creation month and state."""
    return summaries.report_monthly_by_state(_unsorted_report(spark, base_dir, year))


def declined_legitimate_pivot_by_state(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report rows per state, one column per payment method."""
    return summaries.declined_legitimate_pivot_by_state(_unsorted_report(spark, base_dir, year))


def declined_legitimate_by_region(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report rows, distinct orders and totals per region and creation month."""
    return summaries.declined_legitimate_by_region(_unsorted_report(spark, base_dir, year), read_states(spark, base_dir))


def declined_legitimate_orders(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The report reduced to one row per order."""
    return summaries.declined_legitimate_orders(_unsorted_report(spark, base_dir, year))


def top_customers_declined_legitimate(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The ten customers with the most orders in the year's report."""
    orders = report_ops.filter_order_year(read_orders(spark, base_dir), year).select("ID_PEDIDO", "ID_CLIENTE")
    payments = report_ops.filter_declined_legitimate(read_payments(spark, base_dir)).select("id_pedido")
    pairs = report_ops.join_orders_payments(orders, payments)
    return summaries.top_customers(pairs, 10)


def stratified_sample_report(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """A reproducible 10% sample of the report rows, drawn within each state."""
    return summaries.stratified_sample(_unsorted_report(spark, base_dir, year), fraction=0.1, seed=7)


def approval_rate_by_method_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts and approval rate per processing month and method."""
    return payment_ops.approval_rate_by_method_month(read_payments(spark, base_dir))


def retry_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per declined order id, whether and when a later attempt was approved."""
    return payment_ops.retry_recovery(read_payments(spark, base_dir))


def fraud_score_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed fraud rate per tenth of the fraud score."""
    return payment_ops.fraud_score_calibration(read_payments(spark, base_dir))


def payment_amount_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments more than four standard deviations from their method's mean."""
    return payment_ops.payment_amount_anomalies(read_payments(spark, base_dir))


def payment_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and 95th percentile of order-to-payment latency per method."""
    return payment_ops.payment_latency_percentiles(read_orders(spark, base_dir), read_payments(spark, base_dir))


def approx_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate latency quantiles per method."""
    return payment_ops.approx_latency_quantiles(read_orders(spark, base_dir), read_payments(spark, base_dir))


def heavy_hitter_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids holding an outsized share of payment rows."""
    return payment_ops.heavy_hitter_ids(read_payments(spark, base_dir))


def approx_distinct_customers_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct customers and exact rows per state."""
    return payment_ops.approx_distinct_customers_by_state(read_orders(spark, base_dir))


def top_products_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, the three products with the highest revenue."""
    return order_ops.top_products_per_state(read_orders(spark, base_dir), 3)


def customer_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's orders in time order with position and gap."""
    return order_ops.customer_order_history(read_orders(spark, base_dir))


def revenue_running_total_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue per state with its running total."""
    return order_ops.revenue_running_total_by_state(read_orders(spark, base_dir))


def revenue_rollup_region_state(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """A year's revenue rolled up from state to region to grand total."""
    return order_ops.revenue_rollup_region_state(read_orders(spark, base_dir), read_states(spark, base_dir), year)


def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: orders, revenue, first and last order, states."""
    return order_ops.customer_lifetime_summary(read_orders(spark, base_dir))


def product_revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue per normalised product and month."""
    return order_ops.product_revenue_by_month(read_orders(spark, base_dir))


def orphan_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose id matches no order exactly."""
    return quality.orphan_payments(read_orders(spark, base_dir), read_payments(spark, base_dir))


def orders_without_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids with no payment under the exact key."""
    return quality.orders_without_payment(read_orders(spark, base_dir), read_payments(spark, base_dir))


def duplicate_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids held by more than one row, with versions and differing columns."""
    return quality.duplicate_order_ids(read_orders(spark, base_dir))


def exact_duplicate_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment rows delivered more than once."""
    return quality.exact_duplicate_payments(read_payments(spark, base_dir))


def key_mismatch_case_space(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment id spellings that match an order only after trimming and lower-casing."""
    return quality.key_mismatch_case_space(read_orders(spark, base_dir), read_payments(spark, base_dir))


def invalid_state_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """State values that are not valid codes."""
    return quality.invalid_state_codes(read_orders(spark, base_dir), read_states(spark, base_dir))


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row, null and distinct counts for each order and payment column."""
    return quality.column_null_profile(read_orders(spark, base_dir), read_payments(spark, base_dir))


def payment_amount_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose approved payments do not add up to the order total."""
    return quality.payment_amount_mismatch(read_orders(spark, base_dir), read_payments(spark, base_dir))


def payments_before_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments processed before their order was created."""
    return quality.payments_before_order(read_orders(spark, base_dir), read_payments(spark, base_dir))


def unpaid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with no approved payment."""
    return quality.unpaid_orders(read_orders(spark, base_dir), read_payments(spark, base_dir))


def attempts_per_order_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many orders have zero, one, two or more payment attempts."""
    return quality.attempts_per_order_distribution(read_orders(spark, base_dir), read_payments(spark, base_dir))


def declined_legitimate_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, the share of order-payment pairs that were declined but legitimate."""
    return quality.declined_legitimate_share_by_state(read_orders(spark, base_dir), read_payments(spark, base_dir))


def scan_orders_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered order lines parsed into the seven order columns."""
    return text.parse_order_lines(read_order_lines(spark, base_dir))


def scan_payments_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered payment JSON lines parsed into the six payment columns."""
    return text.parse_payment_lines(read_payment_lines(spark, base_dir))


def report_incremental_by_month(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The report published by creation month, refreshed in the months each load of landing files touches."""
    return build_monthly_report(
        spark,
        read_orders(spark, base_dir),
        read_payments(spark, base_dir),
        read_order_lines(spark, base_dir),
        read_payment_lines(spark, base_dir),
        read_states(spark, base_dir),
        (new_work_dir(spark, "orders-table"), new_work_dir(spark, "payments-table")),
        new_work_dir(spark, "monthly-report"),
        year,
    )


def publish_report_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the 2024 report, then the 2025 report, to one target; returns what it holds."""
    target = new_work_dir(spark, "report")
    publish_parquet(_report(spark, base_dir, 2024), target)
    publish_parquet(_report(spark, base_dir, 2025), target)
    return spark.read.parquet(target)


def report_audit(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Publishes the year's report, reads it back and returns one row of checks."""
    target = new_work_dir(spark, "report")
    publish_parquet(_report(spark, base_dir, year), target)
    return audit_report(spark.read.parquet(target), year)


def orders_curated_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the curated order table partitioned by month and returns it."""
    target = new_work_dir(spark, "orders-curated")
    curated = order_ops.curated_orders(read_orders(spark, base_dir), read_states(spark, base_dir))
    write_by_month(curated, target)
    return spark.read.schema(curated.schema).parquet(target).select(*ORDER_COLUMNS, "mes")


def payments_curated_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the curated payment table partitioned by processing month and returns it."""
    target = new_work_dir(spark, "payments-curated")
    curated = payment_ops.curated_payments(read_payments(spark, base_dir))
    write_by_month(curated, target, order_key="id_pedido")
    return spark.read.schema(curated.schema).parquet(target).select(*PAYMENT_COLUMNS, "mes")


def write_by_month(curated: DataFrame, target: str, order_key: str = "ID_PEDIDO") -> None:
    """Writes (or refreshes) a month-partitioned table, replacing only the months present.

    Rows are range-partitioned on (month, ``order_key``): each task holds a
    contiguous slice of one or two months, so a month is written by several
    tasks in parallel and no task writes files for every month.
    """
    (
        curated.repartitionByRange("mes", order_key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("mes")
        .parquet(target)
    )


def fraud_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trains the fraud model on payments before the cut-off, keeps it, and scores the newer ones."""
    model_path = new_work_dir(spark, "fraud-model")
    return model_ops.fraud_classifier(read_payments(spark, base_dir), read_orders(spark, base_dir), model_path)


def score_isotonic_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud score calibrated into a probability by isotonic regression."""
    return model_ops.isotonic_score_calibration(read_payments(spark, base_dir))


def fraud_threshold_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fraud-score threshold with the best F1 against the verdict."""
    return model_ops.fraud_threshold_search(read_payments(spark, base_dir))


def customer_segments_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers clustered into four behaviour segments."""
    return model_ops.customer_segments(read_orders(spark, base_dir), read_payments(spark, base_dir), k=4)


def fraud_struct_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment's fraud verdict and score, read from the nested record."""
    return expressions.fraud_struct_fields(read_payments(spark, base_dir))


def payment_flag_logic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment's three-valued declined-legitimate flag."""
    return expressions.payment_flag_logic(read_payments(spark, base_dir))


def order_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order's UTC creation year."""
    return expressions.order_year(read_orders(spark, base_dir))


def order_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order row's total, price times quantity."""
    return expressions.order_total(read_orders(spark, base_dir))


def payment_customer_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment with how busy its customer was in the 24 hours before."""
    return customers.payment_velocity(read_payments(spark, base_dir), read_orders(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that the same customers buy, with support, confidence and lift."""
    return customers.products_bought_together(read_orders(spark, base_dir))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered again in each later month."""
    return customers.cohort_retention(read_orders(spark, base_dir))


def orphan_payments_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every orphan payment with the order it most likely belongs to, and the rule that found it."""
    return matching.match_orphan_payments(read_orders(spark, base_dir), read_payments(spark, base_dir))


def report_monthly_close(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Closes every delivered month in turn: the report is issued anew, or kept where the month lacks files."""
    target = new_work_dir(spark, "report")
    return close_months(read_order_lines(spark, base_dir), read_payment_lines(spark, base_dir), target, year)


def payment_decline_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment method and hour, whether legitimate payments were declined far more often than in the weeks before."""
    return incidents.decline_incidents(read_payments(spark, base_dir))


def declined_legitimate_outcome(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """What became of each order of the year whose legitimate payment was declined: paid, bought again or lost."""
    affected = declined_legitimate_orders(spark, base_dir, year)
    return outcomes.decline_outcomes(affected, read_orders(spark, base_dir), read_payments(spark, base_dir))


def legitimate_decline_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often legitimate payments are declined per combination of state, method, product and hour."""
    return outcomes.decline_drivers(read_orders(spark, base_dir), read_payments(spark, base_dir), read_states(spark, base_dir))


def customer_erasure(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Publishes the report, then erases customers without orders since 2024 from it and from a copy of the tables."""
    report = new_work_dir(spark, "report")
    publish_parquet(_report(spark, base_dir, year), report)
    tables = {
        "pedidos": read_orders(spark, base_dir),
        "pagamentos": read_payments(spark, base_dir),
        "pedidos_linhas": read_order_lines(spark, base_dir),
        "pagamentos_linhas": read_payment_lines(spark, base_dir),
    }
    customers = erasure.inactive_customers(erasure.order_rows(tables["pedidos"], tables["pedidos_linhas"]))
    return erasure.erase_customers(tables, customers, new_work_dir(spark, "tables"), report)
