"""What a new report changes in the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.landing import REPORT_FROM_LANDING_MERGED_SQL
from orderlens.operators.report import DECLINED_LEGITIMATE_REPORT_SQL
from orderlens.schemas import REPORT_COLUMNS

# Reference SQL (DuckDB): the 2025 report before and after the landing files are merged in.
REPORT_CHANGES_SQL = f"""
WITH r AS (SELECT *, 1 AS b, 0 AS a FROM ({DECLINED_LEGITIMATE_REPORT_SQL})
           UNION ALL SELECT *, 0, 1 FROM ({REPORT_FROM_LANDING_MERGED_SQL})),
i AS (SELECT id_pedido AS id, sum(b) AS ib, sum(a) AS ia FROM r GROUP BY 1),
g AS (SELECT {", ".join(REPORT_COLUMNS)}, CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after
      FROM r GROUP BY ALL HAVING sum(b) <> sum(a))
SELECT g.*, CASE WHEN ib = 0 THEN 'new' WHEN ia = 0 THEN 'gone' ELSE 'changed' END AS order_change
FROM g JOIN i ON g.id_pedido IS NOT DISTINCT FROM i.id
"""


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each different report row whose number of copies changed, with ``rows_before`` and ``rows_after``.

    ``order_change`` tells whether the row's order is ``new`` in the report, ``gone`` from it or
    ``changed``. Nulls equal each other. Copies are counted before any order's rows come together, so an
    order with very many payments is a few rows by then. Equal reports give no rows.
    """
    old = before.select(*REPORT_COLUMNS, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
    new = after.select(*REPORT_COLUMNS, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    counted = old.unionByName(new).groupBy(*REPORT_COLUMNS).agg(F.sum("_old").alias("rows_before"), F.sum("_new").alias("rows_after"))
    order = Window.partitionBy("id_pedido")
    change = F.when(F.sum("rows_before").over(order) == 0, "new").when(F.sum("rows_after").over(order) == 0, "gone").otherwise("changed")
    return counted.withColumn("order_change", change).where(F.col("rows_before") != F.col("rows_after"))
