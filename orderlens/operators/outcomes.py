"""What wrong declines cost and what causes them."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import cleaned_code, cleaned_method, declined_legitimate, normalized_key, product_key, utc_clock
from orderlens.operators.joins import join_unique_key
from orderlens.operators.summaries import DECLINED_LEGITIMATE_ORDERS_SQL
from orderlens.sinks.scratch import saved

DAY_MICROS = 24 * 3600 * 1_000_000
ATTRIBUTES = ["UF", "metodo", "produto", "hora"]
MIN_SHARE = 0.01

# Reference SQL (DuckDB): each unpaid order against all paid orders of its customers and products.
DECLINED_LEGITIMATE_OUTCOME_SQL = f"""
WITH d AS ({DECLINED_LEGITIMATE_ORDERS_SQL}),
p AS (SELECT id_pedido AS id, coalesce(bool_or(status), false) AS paid,
             min(data_processamento) FILTER (WHERE NOT status AND NOT avaliacao_fraude.fraude) AS declined_at
      FROM pagamentos GROUP BY 1),
o AS (SELECT ID_PEDIDO AS id, lower(trim(ID_PEDIDO)) AS k, ID_CLIENTE AS c, DATA_CRIACAO AS made,
             nullif(upper(nfc_normalize(trim(PRODUTO))), '') AS produto FROM pedidos),
r AS (SELECT a.id, arg_min(b.id, (epoch_us(b.made), b.id)) AS reorder_id
      FROM d JOIN p ON d.id_pedido = p.id AND NOT p.paid JOIN o a ON a.id = p.id
      JOIN o b ON a.c = b.c AND a.produto = b.produto AND a.k <> b.k
              AND b.made > p.declined_at AND b.made <= p.declined_at + INTERVAL 168 HOUR
      JOIN p q ON q.id = b.id AND q.paid GROUP BY 1)
SELECT d.id_pedido, UF, data_pedido, valor_total, declined_at,
       CASE WHEN paid THEN 'paid' WHEN reorder_id IS NOT NULL THEN 'reordered' ELSE 'lost' END AS outcome, reorder_id
FROM d JOIN p ON d.id_pedido = p.id LEFT JOIN r ON r.id = d.id_pedido
"""

# Reference SQL (DuckDB): the cube of all four attributes.
LEGITIMATE_DECLINE_DRIVERS_SQL = """
WITH p AS (SELECT id_pedido, nullif(upper(trim(strip_accents(forma_pagamento))), '') AS metodo, status, data_processamento AS t
           FROM pagamentos WHERE status IS NOT NULL AND data_processamento IS NOT NULL AND NOT avaliacao_fraude.fraude
           QUALIFY t = min(t) OVER (PARTITION BY id_pedido)),
x AS (SELECT ID_PEDIDO AS id, e.uf AS UF, metodo, nullif(upper(nfc_normalize(trim(PRODUTO))), '') AS produto,
             hour(t)::INT AS hora, NOT status AS declined
      FROM (SELECT ID_PEDIDO, PRODUTO, upper(trim(UF)) AS state FROM pedidos) o JOIN p USING (id_pedido)
      LEFT JOIN estados e ON e.uf = state),
t AS (SELECT count(DISTINCT id) AS n, count(DISTINCT id) FILTER (WHERE declined) AS d FROM x),
g AS (SELECT UF, metodo, produto, hora, count(DISTINCT id) AS orders, count(DISTINCT id) FILTER (WHERE declined) AS declined_orders
      FROM x GROUP BY CUBE (UF, metodo, produto, hora)
      HAVING grouping(UF, metodo, produto, hora) < 15 AND (grouping(UF) = 1 OR UF IS NOT NULL)
         AND (grouping(metodo) = 1 OR metodo IS NOT NULL) AND (grouping(produto) = 1 OR produto IS NOT NULL))
SELECT UF, metodo, produto, hora, orders, declined_orders, declined_orders / orders AS decline_rate,
       declined_orders / orders / nullif(d / n, 0) AS lift
FROM g, t WHERE orders / n >= 0.01
"""


def decline_outcomes(affected: DataFrame, orders: DataFrame, payments: DataFrame, days: int = 7) -> DataFrame:
    """What became of each order in ``affected``, one row per order whose legitimate payment was declined.

    ``outcome`` is ``paid`` if any payment of the order was approved; else ``reordered`` if within ``days``
    of the first wrong decline (``declined_at``) the customer made another order of the same product that
    was paid, the earliest being ``reorder_id``; else ``lost``. Another spelling of the same id is not
    another order. Orders without customer or product have no reorder.
    """
    declined = declined_legitimate()
    attempts = payments.where(F.col("id_pedido").isNotNull() & (F.col("status") | declined)).groupBy(F.col("id_pedido").alias("_id"))
    attempts = attempts.agg(F.bool_or("status").alias("_paid"), F.min(F.when(declined, F.col("data_processamento"))).alias("declined_at"))
    attempts = saved(attempts, "order-attempts")
    known = affected.join(attempts, F.col("id_pedido") == F.col("_id"))

    unpaid = saved(known.where("NOT _paid AND declined_at IS NOT NULL").select("_id", "declined_at"), "unpaid-orders")
    product = product_key("PRODUTO").alias("_product")
    missed = join_unique_key(orders, "ID_PEDIDO", unpaid, "_id").select("ID_CLIENTE", product, "_id", F.unix_micros("declined_at").alias("_since"))
    missed = saved(missed.dropna().distinct(), "missed-sales")
    bought = join_unique_key(orders, "ID_PEDIDO", attempts.where("_paid").select("_id"), "_id")
    bought = bought.select("ID_CLIENTE", product, F.unix_micros("DATA_CRIACAO").alias("_at"), "ID_PEDIDO").dropna()
    bought = bought.join(missed, ["ID_CLIENTE", "_product"], "left_semi").distinct()

    reorders = next_orders(missed, bought, days * DAY_MICROS).withColumnRenamed("_id", "_missed")
    outcome = F.when(F.col("_paid"), "paid").when(F.col("reorder_id").isNotNull(), "reordered").otherwise("lost")
    return known.join(reorders, F.col("_id") == F.col("_missed"), "left").select(
        "id_pedido", "UF", "data_pedido", "valor_total", "declined_at", outcome.alias("outcome"), "reorder_id"
    )


def next_orders(missed: DataFrame, bought: DataFrame, span: int) -> DataFrame:
    """For each ``_id`` in ``missed``, the first order in ``bought`` after ``_since``, at most ``span`` later.

    Both tables hold ``ID_CLIENTE`` and ``_product``, which must agree; orders without a match are left out.
    The history of a customer and product is dealt out in stretches of ``span``. A missed order looks at its
    own stretch and the next one, so a busy customer fills many small groups and no two tables are paired.
    """
    group = ["ID_CLIENTE", "_product", "_stretch"]
    # The latest comes first, so that a running minimum is the next order in time.
    backwards = Window.partitionBy(*group).orderBy(F.desc("_at"), F.desc("ID_PEDIDO"))
    order = F.struct("_at", F.col("ID_PEDIDO").alias("_order"))
    offers = bought.withColumn("_stretch", F.floor(F.col("_at") / span)).withColumn("_key", normalized_key("ID_PEDIDO"))
    # Should the next order be the missed one in another spelling, the next with another id counts.
    offers = offers.withColumn("_change", F.when(F.lead("_key").over(backwards) != F.col("_key"), order))
    another = F.min("_change").over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    offers = offers.select(*group, (-F.col("_at")).alias("_back"), F.struct(order.alias("first"), F.col("_key").alias("key"), another.alias("another")).alias("_offer"))

    own = F.floor(F.col("_since") / span)
    asked = missed.withColumn("_stretch", F.explode(F.array(own, own + 1))).withColumn("_back", -F.col("_since"))
    later = Window.partitionBy(*group).orderBy("_back").rangeBetween(Window.unboundedPreceding, -1)
    seen = offers.unionByName(asked, allowMissingColumns=True).withColumn("_next", F.min("_offer").over(later))
    found = F.when(F.col("_next.key") != normalized_key("_id"), F.col("_next.first")).otherwise(F.col("_next.another"))
    near = seen.where("_id IS NOT NULL").withColumn("_found", found).where(F.col("_found._at") <= F.col("_since") + span)
    return near.groupBy("_id").agg(F.min("_found").alias("_found")).select("_id", F.col("_found._order").alias("reorder_id"))


def _without_rare(pairs: DataFrame, attribute: str, least: float) -> DataFrame:
    """Values of ``attribute`` that fewer than ``least`` orders hold become null."""
    counts = pairs.select("ID_PEDIDO", attribute).dropna().distinct().groupBy(F.col(attribute).alias("_known")).count()
    frequent = counts.where(F.col("count") >= least).select("_known")
    return join_unique_key(pairs, attribute, frequent, "_known", "left").withColumn(attribute, F.col("_known")).drop("_known")


def decline_drivers(orders: DataFrame, payments: DataFrame, states: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """How often legitimate payments are declined per combination of state, method, product and hour.

    Only an order's first legitimate payments count, so retries carry no weight. A row stands for one to
    four attributes, the unused ones being null, that at least ``min_share`` of all orders hold; ``lift``
    compares its ``decline_rate`` with that of all orders and is null if nothing was declined. A combination
    is never more frequent than its rarest value, so rare values go before any is formed, and orders with
    equal attributes are counted together.
    """
    judged = payments.where(~F.col("avaliacao_fraude.fraude")).dropna(subset=["id_pedido", "status", "data_processamento"])
    first = judged.groupBy(F.col("id_pedido").alias("_id")).agg(F.min("data_processamento").alias("_first"))
    tried = join_unique_key(judged, "id_pedido", first, "_id").where("data_processamento = _first")
    tried = tried.select(
        "_id", cleaned_method("forma_pagamento").alias("metodo"), F.hour(utc_clock("_first")).alias("hora"), (~F.col("status")).alias("declined")
    ).distinct()

    codes = F.broadcast(states.select(F.col("uf").alias("_uf")).distinct())
    placed = orders.select("ID_PEDIDO", cleaned_code("UF").alias("_state"), product_key("PRODUTO").alias("produto"))
    placed = placed.join(codes, F.col("_state") == F.col("_uf"), "left").select("ID_PEDIDO", F.col("_uf").alias("UF"), "produto")
    pairs = placed.join(tried, F.col("ID_PEDIDO") == F.col("_id")).select("ID_PEDIDO", *ATTRIBUTES, "declined")
    pairs = saved(pairs.distinct(), "judged-orders")

    total, declined = pairs.agg(F.count_distinct("ID_PEDIDO"), F.count_distinct(F.when(F.col("declined"), F.col("ID_PEDIDO")))).first()
    for attribute in ("metodo", "produto"):
        pairs = _without_rare(pairs, attribute, min_share * total)
    # An order has few different pairs once rare values are gone.
    held = F.array_sort(F.collect_set(F.struct(*ATTRIBUTES, "declined")))
    alike = pairs.groupBy("ID_PEDIDO").agg(held.alias("pairs")).groupBy("pairs").count()

    chosen = [used for n in range(1, len(ATTRIBUTES) + 1) for used in combinations(ATTRIBUTES, n)]
    choices = F.array(*[F.struct(*[F.when(F.lit(a in used), F.col(a)).alias(a) for a in ATTRIBUTES]) for used in chosen])
    # A chosen attribute without a value leaves a smaller combination, which its order holds anyway.
    each = alike.select("pairs", "count", F.inline("pairs")).select("pairs", "count", "declined", F.explode(choices).alias("of"))
    each = each.groupBy("pairs", "count", "of").agg(F.bool_or("declined").alias("declined"))
    counts = each.groupBy("of").agg(
        F.sum("count").alias("orders"), F.sum(F.when(F.col("declined"), F.col("count")).otherwise(0)).alias("declined_orders")
    )
    counts = counts.select("of.*", "orders", "declined_orders", (F.col("declined_orders") / F.col("orders")).alias("decline_rate"))
    some = F.coalesce(*[F.col(a).cast("string") for a in ATTRIBUTES]).isNotNull()
    usual = F.lit(declined) / F.lit(total)
    return counts.where(some & (F.col("orders") / F.lit(total) >= min_share)).withColumn("lift", F.try_divide("decline_rate", usual))
