"""The file-to-file report job on gzip files full of edge cases, in two session time zones."""

from __future__ import annotations

import gzip
from datetime import datetime

import pytest

from orderlens.plans.report_job import MissingInput, run_report_job

# Made-up delivery files for the test: each line exercises one rule.
ORDER_FILE = """ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE
first;A;10.0;1;2025-01-01T00:00:00;BA;1
last;A;10.0;2;2025-12-31T23:59:59.999999;BA;1
before;A;10.0;1;2024-12-31T23:59:59;BA;1
after;A;10.0;1;2026-01-01T00:00:00;BA;1
offset;A;10.0;1;2025-12-31T23:30:00-03:00;BA;1
baddate;A;10.0;1;03/01/2025;BA;1
comma;A;1,5;2;2025-02-01T00:00:00;CE;1
nostate;A;0.1;3;2025-03-01T00:00:00;;1
retry;A;7.0;1;2025-04-01T00:00:00;DF;1
unassessed;A;1.0;1;2025-05-01T00:00:00;ES;1
quoted;A;1.0;1;2025-05-01T00:00:00;ES;1
upper;A;1.0;1;2025-05-01T00:00:00;ES;1
unpaid;A;1.0;1;2025-05-01T00:00:00;ES;1
millis;A;1.0;1;2025-05-01T00:00:00;GO;1
micros;A;1.0;1;2025-05-02T00:00:00;GO;1
largest;A;1.0;1;2025-05-03T00:00:00;GO;1
;A;1.0;1;2025-05-01T00:00:00;ES;1
"""

PAYMENT_FILE = """{"id_pedido":"first","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false,"score":0.99}}
{"id_pedido":"last","forma_pagamento":"PIX","status":false,"data_processamento":"2026-01-02T01:02:03.000004","avaliacao_fraude":{"fraude":false}}
{"id_pedido":"before","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"after","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"offset","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"baddate","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"comma","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"nostate","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"retry","forma_pagamento":"BOLETO","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"retry","forma_pagamento":"BOLETO","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"retry","forma_pagamento":"PIX","status":true,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"unassessed","forma_pagamento":"PIX","status":false}
{"id_pedido":"quoted","forma_pagamento":"PIX","status":"false","avaliacao_fraude":{"fraude":false}}
{"id_pedido":"UPPER","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"orphan","forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":null,"forma_pagamento":"PIX","status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"millis","data_processamento":1751900000000,"status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"micros","data_processamento":1751900000000000,"status":false,"avaliacao_fraude":{"fraude":false}}
{"id_pedido":"largest","data_processamento":9223372036854775807,"status":false,"avaliacao_fraude":{"fraude":false}}
{not json
"""

EXPECTED = [
    ("nostate", None, "PIX", 0.30000000000000004, datetime(2025, 3, 1)),
    ("first", "BA", "PIX", 10.0, datetime(2025, 1, 1)),
    ("last", "BA", "PIX", 20.0, datetime(2025, 12, 31, 23, 59, 59, 999999)),
    ("comma", "CE", "PIX", None, datetime(2025, 2, 1)),
    ("retry", "DF", "BOLETO", 7.0, datetime(2025, 4, 1)),
    ("retry", "DF", "BOLETO", 7.0, datetime(2025, 4, 1)),
    ("millis", "GO", None, 1.0, datetime(2025, 5, 1)),
    ("micros", "GO", None, 1.0, datetime(2025, 5, 2)),
    ("largest", "GO", None, 1.0, datetime(2025, 5, 3)),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_report_job_on_edge_files(spark, tmp_path, zone):
    orders_dir, payments_dir = tmp_path / "pedidos", tmp_path / "pagamentos"
    orders_dir.mkdir()
    payments_dir.mkdir()
    with gzip.open(orders_dir / "pedidos-2025-01.csv.gz", "wt") as f:
        f.write(ORDER_FILE)
    with gzip.open(payments_dir / "pagamentos-2025-01.json.gz", "wt") as f:
        f.write(PAYMENT_FILE)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        result = run_report_job(spark, str(orders_dir), str(payments_dir), str(tmp_path / "relatorio"), 2025)
        got = sorted(map(tuple, result.report.collect()), key=repr)
        audit = result.audit
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == sorted(EXPECTED, key=repr)
    assert result.report.columns == ["id_pedido", "UF", "forma_pagamento", "valor_total", "data_pedido"]
    assert (audit.row_count, audit.wrong_year_rows, audit.sort_inversions, audit.distinct_orders) == (9, 0, 0, 8)
    assert audit.column_names == "id_pedido,UF,forma_pagamento,valor_total,data_pedido"


def test_command_line_job_prints_the_audit(spark, tmp_path, capsys):
    import json

    from orderlens.__main__ import main

    orders_dir, payments_dir = tmp_path / "pedidos", tmp_path / "pagamentos"
    orders_dir.mkdir()
    payments_dir.mkdir()
    with gzip.open(orders_dir / "pedidos-2025-01.csv.gz", "wt") as f:
        f.write(ORDER_FILE)
    with gzip.open(payments_dir / "pagamentos-2025-01.json.gz", "wt") as f:
        f.write(PAYMENT_FILE)
    code = main(
        ["report", "--orders", str(orders_dir), "--payments", str(payments_dir), "--output", str(tmp_path / "out")]
    )
    audit = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 0 and audit["row_count"] == 9 and audit["sort_inversions"] == 0


def test_an_empty_input_folder_leaves_the_published_report_alone(spark, tmp_path):
    orders_dir, payments_dir, empty = tmp_path / "pedidos", tmp_path / "pagamentos", tmp_path / "empty"
    for folder in (orders_dir, payments_dir, empty):
        folder.mkdir()
    (orders_dir / "pedidos-2025-01.csv").write_text(ORDER_FILE.split("\n", 1)[1].replace(";", "|"))
    (payments_dir / "pagamentos-2025-01.json").write_text(PAYMENT_FILE)
    target = str(tmp_path / "relatorio")
    job = lambda orders, payments, **options: run_report_job(spark, str(orders), str(payments), target, 2025, "|", False, **options)
    assert job(orders_dir, payments_dir).audit.row_count == len(EXPECTED)
    for orders, payments, options in [(orders_dir, empty, {}), (empty, payments_dir, {}), (orders_dir, payments_dir, {"order_files": "x*"})]:
        with pytest.raises(MissingInput):
            job(orders, payments, **options)
    assert spark.read.parquet(target).count() == len(EXPECTED)
