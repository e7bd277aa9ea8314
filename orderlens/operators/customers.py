"""Customer behaviour: payment velocity, products bought together and how many customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import product_key, utc_clock
from orderlens.operators.joins import join_unique_key
from orderlens.schemas import PAYMENT_COLUMNS

DAY_MICROS = 24 * 3600 * 1_000_000
MIN_SUPPORT = 0.01

# Reference SQL (DuckDB): each payment against all earlier payments of its customer.
PAYMENT_CUSTOMER_VELOCITY_SQL = """
WITH c AS (SELECT ID_PEDIDO, CASE WHEN count(DISTINCT ID_CLIENTE) = 1 THEN min(ID_CLIENTE) END AS ID_CLIENTE
           FROM pedidos GROUP BY 1),
p AS (SELECT row_number() OVER () AS n, d.*, c.ID_CLIENTE
      FROM (SELECT DISTINCT * FROM pagamentos WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL) d
      LEFT JOIN c ON d.id_pedido = c.ID_PEDIDO),
v AS (SELECT a.n, count(*) AS attempts, count(*) FILTER (WHERE NOT b.status) AS declined,
             count(DISTINCT b.id_pedido) AS orders
      FROM p a JOIN p b ON a.ID_CLIENTE = b.ID_CLIENTE AND b.data_processamento < a.data_processamento
                        AND b.data_processamento >= a.data_processamento - INTERVAL 24 HOUR
      GROUP BY 1)
SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude, ID_CLIENTE,
       CASE WHEN ID_CLIENTE IS NOT NULL THEN coalesce(attempts, 0) END AS attempts_24h,
       CASE WHEN ID_CLIENTE IS NOT NULL THEN coalesce(declined, 0) END AS declined_24h,
       CASE WHEN ID_CLIENTE IS NOT NULL THEN coalesce(orders, 0) END AS orders_24h
FROM p LEFT JOIN v USING (n)
"""

# Reference SQL (DuckDB): every pair of products that enough customers share.
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT ID_CLIENTE, upper(nfc_normalize(trim(PRODUTO))) AS p FROM pedidos
           WHERE ID_CLIENTE IS NOT NULL AND trim(PRODUTO) <> ''),
n AS (SELECT count(DISTINCT ID_CLIENTE) AS n FROM b),
s AS (SELECT p, count(*) AS k FROM b GROUP BY 1),
j AS (SELECT x.p AS produto_a, y.p AS produto_b, count(*) AS customers_both
      FROM b x JOIN b y ON x.ID_CLIENTE = y.ID_CLIENTE AND x.p <> y.p GROUP BY 1, 2)
SELECT produto_a, produto_b, customers_both, customers_both / n AS support, customers_both / a.k AS confidence,
       (customers_both / a.k) / (c.k / n) AS lift
FROM j JOIN s a ON produto_a = a.p JOIN s c ON produto_b = c.p, n WHERE customers_both / n >= {MIN_SUPPORT}
"""

# Reference SQL (DuckDB): customers by first month and months since.
CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT ID_CLIENTE, CAST(date_trunc('month', timezone('UTC', DATA_CRIACAO)) AS DATE) AS mes
           FROM pedidos WHERE ID_CLIENTE IS NOT NULL AND DATA_CRIACAO IS NOT NULL),
f AS (SELECT ID_CLIENTE, min(mes) AS first FROM m GROUP BY 1),
c AS (SELECT first, count(*) AS customers FROM f GROUP BY 1),
g AS (SELECT first, customers, unnest(range(0, date_diff('month', first, (SELECT max(mes) FROM m)) + 1)) AS later FROM c)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(later AS INTEGER) AS months_after, customers AS cohort_customers,
       count(m.mes) AS active_customers, count(m.mes) / customers AS retention
FROM g JOIN f USING (first) LEFT JOIN m ON m.ID_CLIENTE = f.ID_CLIENTE AND date_diff('month', first, m.mes) = later
GROUP BY first, later, customers
"""


def payment_velocity(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Every distinct payment with its customer's payments in the 24 hours before it.

    Adds ``ID_CLIENTE`` (null unless the order's rows name exactly one), ``attempts_24h``,
    ``declined_24h`` and ``orders_24h`` (distinct order ids). Payments of the same microsecond do
    not count each other.

    Only the same and the previous day can matter to a payment, so a customer's history is dealt out
    by day and a busy customer fills many small groups instead of one task. Within a day the counts
    are running totals: a payment adds to them at its time and takes itself out a day later. Of an order
    with several payments, each one hands over to the next, so the order counts once.
    """
    named = payments.dropna(subset=["id_pedido", "data_processamento"]).select(*PAYMENT_COLUMNS).distinct()
    owners = orders.groupBy("ID_PEDIDO").agg(F.min("ID_CLIENTE").alias("_low"), F.max("ID_CLIENTE").alias("_high"))
    owners = owners.select(F.col("ID_PEDIDO").alias("_order"), F.when(F.col("_low") == F.col("_high"), F.col("_low")).alias("ID_CLIENTE"))
    owned = join_unique_key(named, "id_pedido", owners, "_order", "left").select(
        F.struct(*PAYMENT_COLUMNS).alias("_payment"), "ID_CLIENTE", F.unix_micros("data_processamento").alias("_at")
    )
    known = owned.where(F.col("ID_CLIENTE").isNotNull()).withColumn("_day", F.floor(F.col("_at") / DAY_MICROS))

    of_order = Window.partitionBy("ID_CLIENTE", "_day", "_order").orderBy("_at")
    history = known.select(
        "ID_CLIENTE", F.explode(F.array("_day", F.col("_day") + 1)).alias("_day"), F.col("_payment.id_pedido").alias("_order"),
        "_at", F.when(~F.col("_payment.status"), 1).otherwise(0).alias("_declined"),
    ).withColumn("_next", F.lead("_at").over(of_order))
    leaves = F.col("_at") + DAY_MICROS
    changes = [
        F.struct(F.col("_at"), F.lit(1).alias("attempts"), F.col("_declined").alias("declined"), F.lit(1).alias("orders")),
        F.struct(leaves.alias("_at"), F.lit(-1).alias("attempts"), (-F.col("_declined")).alias("declined"), F.lit(0).alias("orders")),
        F.struct(F.least("_next", leaves).alias("_at"), F.lit(0).alias("attempts"), F.lit(0).alias("declined"), F.lit(-1).alias("orders")),
    ]
    counted = ["attempts", "declined", "orders"]
    events = history.select("ID_CLIENTE", "_day", F.explode(F.array(*changes)).alias("_change")).select("ID_CLIENTE", "_day", "_change.*")
    events = events.where(F.col("_at") < (F.col("_day") + 1) * DAY_MICROS).groupBy("ID_CLIENTE", "_day", "_at")
    events = events.agg(*[F.sum(c).alias(c) for c in counted])

    before = Window.partitionBy("ID_CLIENTE", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    totals = known.unionByName(events, allowMissingColumns=True).select(
        "_payment", "ID_CLIENTE", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_24h") for c in counted]
    )
    unknown = owned.where(F.col("ID_CLIENTE").isNull()).select("_payment", "ID_CLIENTE")
    rated = totals.where(F.col("_payment").isNotNull()).unionByName(unknown, allowMissingColumns=True)
    return rated.select("_payment.*", "ID_CLIENTE", *[f"{c}_24h" for c in counted])


def products_bought_together(orders: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Ordered pairs of products that at least ``min_support`` of all customers have both bought.

    Columns ``produto_a``, ``produto_b``, ``customers_both``, ``support``, ``confidence`` and ``lift``.
    A pair is never more frequent than its rarer product, so rare products are dropped before any
    pair is formed; customers with the same remaining products are counted together.
    """
    bought = orders.select("ID_CLIENTE", product_key("PRODUTO").alias("produto")).dropna().distinct()
    customers = bought.agg(F.count_distinct("ID_CLIENTE")).first()[0]
    share = F.col("customers") / F.lit(customers)
    frequent = bought.groupBy(F.col("produto").alias("_known")).agg(F.count("*").alias("customers")).where(share >= min_support)
    kept = join_unique_key(bought, "produto", frequent.select("_known"), "_known")
    baskets = kept.groupBy("ID_CLIENTE").agg(F.array_sort(F.collect_list("produto")).alias("basket")).groupBy("basket").count()
    first = baskets.select("basket", "count", F.posexplode("basket").alias("at", "produto_a"))
    later = F.slice("basket", F.col("at") + 2, F.size("basket"))
    pairs = first.select("produto_a", F.explode(later).alias("produto_b"), "count").groupBy("produto_a", "produto_b")
    pairs = pairs.agg(F.sum("count").alias("customers_both")).where(F.col("customers_both") / F.lit(customers) >= min_support)
    both = pairs.unionByName(pairs.select(F.col("produto_b").alias("produto_a"), F.col("produto_a").alias("produto_b"), "customers_both"))
    of_a, of_b = (frequent.select(F.col("_known").alias(f"_{x}"), F.col("customers").alias(f"_of_{x}")) for x in "ab")
    joined = both.join(of_a, F.col("produto_a") == F.col("_a")).join(of_b, F.col("produto_b") == F.col("_b"))
    confidence = F.col("customers_both") / F.col("_of_a")
    return joined.select(
        "produto_a", "produto_b", "customers_both", (F.col("customers_both") / F.lit(customers)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("_of_b") / F.lit(customers))).alias("lift"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and number of months since: customers of the cohort and how many ordered then.

    Every cohort has a row for each month up to the latest one, also where nobody ordered.
    """
    clock = utc_clock("DATA_CRIACAO")
    dated = orders.select("ID_CLIENTE", (F.year(clock) * 12 + F.month(clock) - 1).alias("mes")).dropna()
    # A customer has few different months, however many orders.
    months = dated.groupBy("ID_CLIENTE").agg(F.collect_set("mes").alias("months")).withColumn("first", F.array_min("months"))
    active = months.select("first", F.explode("months").alias("mes")).groupBy("first", "mes").agg(F.count("*").alias("active_customers"))
    cohorts = active.groupBy("first").agg(
        F.max(F.when(F.col("mes") == F.col("first"), F.col("active_customers"))).alias("cohort_customers"),
        F.map_from_entries(F.collect_list(F.struct("mes", "active_customers"))).alias("active"),
        F.max("mes").alias("last"),
    )
    # One row per cohort from here on, so a window over all of them is small.
    latest = F.max("last").over(Window.partitionBy())
    grid = cohorts.withColumn("latest", latest).withColumn("mes", F.explode(F.sequence("first", "latest")))
    count = F.coalesce(F.try_element_at("active", "mes"), F.lit(0))
    return grid.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        (F.col("mes") - F.col("first")).alias("months_after"), "cohort_customers",
        count.alias("active_customers"), (count / F.col("cohort_customers")).alias("retention"),
    )
