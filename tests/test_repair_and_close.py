"""Quarantine repair and the monthly close on small made-up files."""

from __future__ import annotations
from orderlens.plans.monthly_close import close_months
from orderlens.schemas import LINE_SCHEMA, ORDER_HEADER, REPORT_COLUMNS

ID = "00000000-0000-4000-8000-00000000000"


def test_a_month_without_files_is_refused_and_made_up_for_later(spark, tmp_path):
    order = lambda k: f"{ID}{k};A;1;2;2025-01-31T00:00:00;SP;7"
    payment = lambda k: f'{{"id_pedido":"{ID}{k}","status":false,"avaliacao_fraude":{{"fraude":false}}}}'
    files = {
        "pedidos-2025-01.csv.gz": [order(1)],
        "a/pedidos-2025-02.csv.gz": [order(2), order(3)],
        "a/pagamentos-2025-02.json.gz": [payment(2), payment(1), payment(1)],
        "b/pagamentos-2025-03.json.gz": [payment(3)],
        "pedidos-2025-04.csv.gz": [],
        "b/pagamentos-2025-04.json.gz": [payment(4)],
        "old-pedidos-2025-04.csv.gz": [order(4)],
    }
    orders, payments = [], []
    for name, texts in files.items():
        lines = [ORDER_HEADER, *texts] if "pedidos" in name else texts
        (orders if "pedidos" in name else payments).extend((name, k, text) for k, text in enumerate(lines, 1))
    target = str(tmp_path / "report")
    runs = close_months(spark.createDataFrame(orders, LINE_SCHEMA), spark.createDataFrame(payments, LINE_SCHEMA), target)
    assert [tuple(r) for r in runs.collect()] == [
        ("2025-01", 1, 0, False, 0, 0), ("2025-02", 1, 1, True, 3, 2), ("2025-03", 0, 1, False, 3, 2), ("2025-04", 1, 1, True, 4, 3),
    ]
    assert spark.read.parquet(target).columns == REPORT_COLUMNS
    none = spark.createDataFrame([], LINE_SCHEMA)
    assert close_months(none, none, str(tmp_path / "none")).count() == 0
