"""Finding the order that an orphan payment most likely belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import normalized_key, order_total
from orderlens.operators.joins import join_unique_key
from orderlens.operators.quality import ORPHAN_PAYMENTS_SQL, UNPAID_ORDERS_SQL, orphan_payments, unpaid_orders
from orderlens.schemas import PAYMENT_COLUMNS
from orderlens.sinks.scratch import saved

DAY_MICROS = 86_400_000_000

#: A payment and an order total closer than this are the same amount.
HALF_A_CENT = 0.005

# Reference SQL (DuckDB): compares every orphan id with every order id, and every orphan amount with every unpaid order.
ORPHAN_PAYMENTS_MATCHED_SQL = f"""
WITH f AS (SELECT * EXCLUDE (normalized_match), lower(trim(id_pedido)) AS k FROM ({ORPHAN_PAYMENTS_SQL})),
o AS (SELECT lower(trim(ID_PEDIDO)) AS ok, min(ID_PEDIDO) AS id FROM pedidos WHERE ID_PEDIDO IS NOT NULL GROUP BY 1),
s AS (SELECT k AS sk, min(id) FILTER (k = ok) AS same, min(id) FILTER (levenshtein(k, ok) = 1) AS typo
      FROM (SELECT DISTINCT k FROM f), o GROUP BY 1),
u AS (SELECT ID_PEDIDO AS id, DATA_CRIACAO AS made, VALOR_UNITARIO * QUANTIDADE AS total FROM pedidos
      WHERE ID_PEDIDO IN (SELECT ID_PEDIDO FROM ({UNPAID_ORDERS_SQL}))),
a AS (SELECT v, t, arg_min(id, (-epoch_us(made), id)) AS amount
      FROM (SELECT DISTINCT valor_pagamento AS v, data_processamento AS t FROM f) JOIN u ON made <= t AND abs(total - v) < 0.005
      GROUP BY ALL)
SELECT f.* EXCLUDE (k), coalesce(same, typo, amount) AS matched_id,
       CASE WHEN same IS NOT NULL THEN 'spelling' WHEN typo IS NOT NULL THEN 'typo' WHEN amount IS NOT NULL THEN 'amount' END AS matched_by
FROM f LEFT JOIN s ON k = sk LEFT JOIN a ON valor_pagamento = v AND data_processamento = t
"""


def match_orphan_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every payment row without an order of its exact id, with ``matched_id`` and ``matched_by``.

    The first rule that finds an order counts: ``spelling`` (equal ids but for case and outer spaces),
    ``typo`` (one character replaced, added or missing), ``amount`` (the latest earlier order of the same
    total that nobody has paid). Both columns are null where none does. Among several orders the smallest
    id wins. Copies of a payment are matched once and counted out again at the end.
    """
    orphans = orphan_payments(orders, payments).groupBy(*PAYMENT_COLUMNS).agg(F.count("*").alias("_copies"))
    orphans = saved(orphans.withColumn("_key", normalized_key("id_pedido")), "orphans")
    known = orders.dropna(subset=["ID_PEDIDO"]).groupBy(normalized_key("ID_PEDIDO").alias("_known")).agg(F.min("ID_PEDIDO").alias("_order"))

    keys = orphans.select("_key").distinct()
    spelled = saved(keys.join(known, F.col("_key") == F.col("_known"), "left").select("_key", "_order"), "orphan-ids")
    typos = one_character_off(spelled.where("_order IS NULL").select("_key"), known)
    by_id = spelled.where("_order IS NOT NULL").withColumn("_rule", F.lit("spelling")).unionByName(typos.withColumn("_rule", F.lit("typo")))
    by_id = by_id.withColumnRenamed("_key", "_id")
    matched = saved(join_unique_key(orphans, "_key", by_id, "_id", "left"), "orphans-by-id")

    unpaid = unpaid_orders(orders, payments).select(F.col("ID_PEDIDO").alias("_unpaid"))
    open_orders = join_unique_key(orders, "ID_PEDIDO", unpaid, "_unpaid")
    offers = open_orders.select("ID_PEDIDO", order_total().alias("total"), F.col("DATA_CRIACAO").alias("at"))
    wanted = matched.where("_order IS NULL").select(F.col("valor_pagamento").alias("_amount"), F.col("data_processamento").alias("_time"))
    by_amount = latest_of_equal_amount(wanted.dropna().distinct(), offers.dropna())
    same = (F.col("valor_pagamento") == F.col("_amount")) & (F.col("data_processamento") == F.col("_time")) & F.col("_order").isNull()
    found = matched.join(by_amount, same, "left")
    rule = F.coalesce("_rule", F.when(F.col("_offer").isNotNull(), F.lit("amount")))
    counted = found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return counted.select(*PAYMENT_COLUMNS, F.coalesce("_order", "_offer").alias("matched_id"), rule.alias("matched_by"))


def _halves(text: str) -> Column:
    """Both halves of a text, for each length that the shorter text of a pair may have.

    One changed character leaves the first or the second half of the shorter text as it is.
    """
    parts = []
    for shorter in (F.length(text), F.length(text) - 1):
        first = F.floor(shorter / 2).cast("int")
        parts.append(F.concat_ws(":", shorter, F.lit("first"), F.left(F.col(text), first)))
        parts.append(F.concat_ws(":", shorter, F.lit("second"), F.right(F.col(text), shorter - first)))
    return F.explode(F.array(*parts))


def _shortened(text: str) -> Column:
    """The text itself and every text that one character less makes of it."""
    size, whole = F.length(text), F.col(text)
    less = F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), lambda i: F.concat(F.left(whole, i - 1), F.substring(whole, i + 1, size)))
    return F.explode(F.array_distinct(F.array_append(less, whole)))


def one_character_off(keys: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``_key``, the smallest ``_order`` whose ``_known`` differs by one character; others are left out.

    Two such texts share a shortened form, so no two tables are compared pair by pair. Shortened forms
    multiply the rows by the length of an id; they are made only of known ids that share a half with
    some key. A half that many ids share keeps them all but pairs none of them.
    """
    halves = saved(keys.select(_halves("_key").alias("_half")).distinct(), "orphan-id-halves")
    near = known.select("_known", "_order", _halves("_known").alias("_half")).join(halves, "_half", "left_semi")
    near = near.select("_known", "_order").distinct()
    pairs = keys.select("_key", _shortened("_key").alias("_short")).join(near.withColumn("_short", _shortened("_known")), "_short")
    return pairs.where(F.levenshtein("_key", "_known", 1) == 1).groupBy("_key").agg(F.min("_order").alias("_order"))


def latest_of_equal_amount(wanted: DataFrame, offers: DataFrame) -> DataFrame:
    """For each (``_amount``, ``_time``), the latest offer of that amount made by then, as ``_offer``; others are left out.

    ``offers`` holds ``ID_PEDIDO``, ``total`` and ``at``. Different values of the same amount, such as 0.3 and
    0.1 * 3, are paired first. The history of an amount is then dealt out by day: a row looks at its own
    day, and at the last offer of the days before, so a frequent price fills many small groups.
    """
    cent = lambda value: F.floor(F.col(value) * 100)
    near = F.explode(F.array(*[F.try_add(cent("_amount"), F.lit(k)) for k in (-1, 0, 1)]))
    amounts = wanted.select("_amount").distinct().withColumn("_cent", near)
    totals = offers.select("total").distinct().withColumn("_cent", cent("total"))
    equal = amounts.join(totals, "_cent").where(F.abs(F.col("total") - F.col("_amount")) < HALF_A_CENT).select("_amount", "total").distinct()
    equal = saved(equal, "equal-amounts")

    # Of orders made at the same time the smallest id counts.
    made = offers.join(equal.select("total").distinct(), "total", "left_semi").groupBy("total", F.unix_micros("at").alias("_at"))
    made = made.agg(F.min("ID_PEDIDO").alias("_id")).withColumn("_made", F.struct("_at", "_id"))
    asked = wanted.join(equal, "_amount").withColumn("_at", F.unix_micros("_time"))
    events = made.unionByName(asked, allowMissingColumns=True).withColumn("_day", F.floor(F.col("_at") / DAY_MICROS))
    # The default frame ends with all rows of the same time, so an order made at the payment's time counts.
    today = Window.partitionBy("total", "_day").orderBy("_at")
    latest = events.withColumn("_made", F.max("_made").over(today)).where(F.col("_time").isNotNull())

    days = events.groupBy("total", "_day").agg(F.max("_made").alias("_last"))
    earlier = Window.partitionBy("total").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("total", "_day", F.max("_last").over(earlier).alias("_before"))
    best = latest.join(days, ["total", "_day"]).withColumn("_made", F.coalesce("_made", "_before")).where("_made IS NOT NULL")
    first = F.min_by("_made._id", F.struct(-F.col("_made._at"), F.col("_made._id")))
    return best.groupBy("_amount", "_time").agg(first.alias("_offer"))
