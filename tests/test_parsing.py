"""Parsing of raw order lines and payment JSON lines, including malformed input."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from orderlens.functions import cleaned_method
from orderlens.sources.text import parse_order_lines, parse_payment_lines, read_order_files, read_payment_files


def lines(spark, texts, name="lote=x/pedidos-2025-07.csv.gz"):
    return spark.createDataFrame(
        [(name, i + 1, t) for i, t in enumerate(texts)], "arquivo string, linha bigint, texto string"
    )


def test_order_lines_bind_by_position_and_null_bad_values(spark):
    # Made-up delivery lines, including deliberately malformed ones.
    df = lines(
        spark,
        [
            "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente",
            "a;Caneta ;1.5;2;2025-07-01T10:00:00;sp;7",
            "b;X;1,5;2.0;03/01/2025;RJ;x",
            "c;Y;3;dois;2025-07-01T23:30:00-03:00",
            "",
            "d;Z;;;2025-12-31T23:59:59.999999;MG;8;extra",
            "#### fim do arquivo",
        ],
    )
    rows = {r.ID_PEDIDO: r for r in parse_order_lines(df).collect()}
    assert set(rows) == {"a", "b", "c", "d", "#### fim do arquivo"}
    assert rows["a"].PRODUTO == "Caneta " and rows["a"].UF == "sp" and rows["a"].VALOR_UNITARIO == 1.5
    assert rows["a"].DATA_CRIACAO == datetime(2025, 7, 1, 10)
    assert rows["b"].VALOR_UNITARIO is None and rows["b"].QUANTIDADE is None
    assert rows["b"].DATA_CRIACAO is None and rows["b"].ID_CLIENTE is None
    assert rows["c"].VALOR_UNITARIO == 3.0 and rows["c"].QUANTIDADE is None
    assert rows["c"].DATA_CRIACAO == datetime(2025, 7, 2, 2, 30) and rows["c"].UF is None
    assert rows["d"].VALOR_UNITARIO is None and rows["d"].ID_CLIENTE == 8
    assert rows["d"].DATA_CRIACAO == datetime(2025, 12, 31, 23, 59, 59, 999999)
    assert rows["#### fim do arquivo"].PRODUTO is None


def test_first_line_is_skipped_even_when_it_is_data(spark):
    df = lines(spark, ["a;P;1.0;1;2025-01-01T00:00:00;SP;1", "b;P;1.0;1;2025-01-01T00:00:00;SP;1"])
    assert [r.ID_PEDIDO for r in parse_order_lines(df).collect()] == ["b"]


def test_payment_lines_null_wrong_types_only(spark):
    # Made-up payment lines, including truncated and mistyped ones.
    df = lines(
        spark,
        [
            '{"id_pedido":"a","status":"false","valor_pagamento":"12.5","forma_pagamento":"PIX",'
            '"data_processamento":"2025-07-07T15:17:12.198545","avaliacao_fraude":{"fraude":0,"score":0.3}}',
            '{"id_pedido":"b","Status":false,"parcelas":3,"avaliacao_fraude":{"score":0.5}}',
            '{"id_pedido":"c","forma_pa',
            "",
            '{"valor_pagamento":10,"status":true,"id_pedido":"D","avaliacao_fraude":null}',
        ],
        name="lote=y/pagamentos-2025-07.json.gz",
    )
    rows = parse_payment_lines(df).collect()
    assert len(rows) == 4
    by_id = {r.id_pedido: r for r in rows}
    a = by_id["a"]
    assert a.status is None and a.valor_pagamento is None and a.forma_pagamento == "PIX"
    assert a.data_processamento == datetime(2025, 7, 7, 15, 17, 12, 198545)
    assert a.avaliacao_fraude.fraude is None and abs(a.avaliacao_fraude.score - 0.3) < 1e-6
    assert by_id["b"].status is None and by_id["b"].avaliacao_fraude.fraude is None
    assert by_id["D"].valor_pagamento == 10.0 and by_id["D"].status is True and by_id["D"].avaliacao_fraude is None
    assert by_id[None] == tuple([None] * 6)


def test_raw_files_round_trip(spark, tmp_path):
    import gzip

    orders_dir = tmp_path / "pedidos" / "lote=1"
    orders_dir.mkdir(parents=True)
    with gzip.open(orders_dir / "pedidos-2025-07.csv.gz", "wt") as f:
        f.write("ID_PEDIDO;PRODUTO\n\na;P;1.0;2;2025-07-01T00:00:00;SP;1\n")
    with gzip.open(orders_dir / "pedidos-2025-08.csv.gz", "wt") as f:
        f.write("b;P;1.0;2;2025-08-01T00:00:00;SP;1\nc;P;1.0;2;2025-08-01T00:00:00;SP;1\n")
    pay_dir = tmp_path / "pagamentos"
    pay_dir.mkdir()
    (pay_dir / "pagamentos-2025-07.json").write_text('{"id_pedido":"a","status":false}\n\n{"id_pedido":"b"}\n')
    orders = read_order_files(spark, str(tmp_path / "pedidos"))
    assert sorted(r.ID_PEDIDO for r in orders.collect()) == ["a", "c"]
    assert sorted(r.id_pedido for r in read_payment_files(spark, str(pay_dir)).collect()) == ["a", "b"]


def test_separator_and_header_are_parameters(spark):
    df = lines(spark, ["a|P|2.5|4|2025-07-01T00:00:00|SP|1", "b|Q|1|1|2025-07-01T00:00:00|RJ|2"])
    rows = parse_order_lines(df, separator="|", header=False).collect()
    assert [(r.ID_PEDIDO, r.VALOR_UNITARIO, r.QUANTIDADE) for r in rows] == [("a", 2.5, 4), ("b", 1.0, 1)]


def test_raw_file_inventory_lists_header_only_files(spark, tmp_path):
    import gzip

    from orderlens.sources.text import raw_file_inventory

    folder = tmp_path / "pedidos"
    folder.mkdir()
    with gzip.open(folder / "pedidos-2025-07.csv.gz", "wt") as f:
        f.write("ID_PEDIDO;PRODUTO\n")
    with gzip.open(folder / "pedidos-2025-08.csv.gz", "wt") as f:
        f.write("ID_PEDIDO\na;P\n\nb;P\n")
    inv = {r.arquivo.rsplit("/", 1)[-1]: (r.lines, r.data_rows) for r in raw_file_inventory(spark, str(folder)).collect()}
    assert inv == {"pedidos-2025-07.csv.gz": (1, 0), "pedidos-2025-08.csv.gz": (4, 2)}


def test_order_files_can_be_pruned_by_name(spark, tmp_path):
    import gzip

    folder = tmp_path / "pedidos"
    folder.mkdir()
    for month in ("2024-12", "2025-01"):
        with gzip.open(folder / f"pedidos-{month}.csv.gz", "wt") as f:
            f.write(f"header\n{month};P;1.0;1;{month}-01T00:00:00;SP;1\n")
    rows = read_order_files(spark, str(folder), file_glob="pedidos-2025-*").collect()
    assert [r.ID_PEDIDO for r in rows] == ["2025-01"]


def test_payment_values_of_another_json_type(spark):
    # Made-up lines: numbers where text belongs, a time in seconds, quoted numbers and flags.
    df = lines(
        spark,
        [
            '{"id_pedido":120,"forma_pagamento":5.5,"data_processamento":1700000000,"status":"false"}',
            '{"id_pedido":"a","valor_pagamento":"NaN","avaliacao_fraude":{"fraude":0,"score":"Infinity"}}',
            '{"id_pedido":"b","valor_pagamento":12,"data_processamento":"15:17:12","avaliacao_fraude":[true]}',
            '{"id_pedido":"c","data_processamento":"2025","status":null,"Status":true}',
        ],
        name="lote=z/pagamentos-2025-07.json.gz",
    )
    number, quoted, partial, year = parse_payment_lines(df).collect()
    assert (number.id_pedido, number.forma_pagamento, number.status) == ("120", "5.5", None)
    assert number.data_processamento == datetime(2023, 11, 14, 22, 13, 20)
    assert quoted.valor_pagamento is None and tuple(quoted.avaliacao_fraude) == (None, None)
    assert partial.valor_pagamento == 12.0 and partial.data_processamento is None and partial.avaliacao_fraude is None
    assert year.data_processamento is None and year.status is None


def test_times_in_any_unit_never_stop_a_job(spark):
    # Made-up lines: a time in seconds, milliseconds, microseconds, the largest and smallest whole numbers, and more digits.
    values = ["1751900000", "1751900000000", "1751900000000000", str(2**63 - 1), str(-(2**63)), "1" * 30, "-62135510400", "-62135596800"]
    values += ['"9999-12-31T23:59:59-05:00"', '"0000-06-01T00:00:00"', '"9999-12-31T23:59:59.999999"']
    df = lines(spark, [f'{{"id_pedido":"a","data_processamento":{v}}}' for v in values], name="lote=z/pagamentos-2025-07.json.gz")
    rows = parse_payment_lines(df).collect()
    assert {r.id_pedido for r in rows} == {"a"}
    first, year_one, last = datetime(2025, 7, 7, 14, 53, 20), datetime(1, 1, 2), datetime(9999, 12, 31, 23, 59, 59, 999999)
    assert [r.data_processamento for r in rows] == [first, *[None] * 5, year_one, None, None, None, last]


def test_numbers_in_text_fields_keep_their_spelling(spark):
    texts = ['{"id_pedido": 1.50,"forma_pagamento":1e3}', '{"x":{"id_pedido":7},"id_pedido":"1.5"}', '{"id_pedido":true,"forma_pagamento":-0.0}']
    rows = parse_payment_lines(lines(spark, texts, name="lote=z/pagamentos-2025-07.json.gz")).collect()
    assert [(r.id_pedido, r.forma_pagamento) for r in rows] == [("1.50", "1e3"), ("1.5", None), ("true", "-0.0")]


def test_any_accent_is_removed(spark):
    row = spark.range(1).select(cleaned_method(F.lit(" Cartão_Crédito ")).alias("a"), cleaned_method(F.lit("ÅÝŠåýš")).alias("b")).first()
    assert tuple(row) == ("CARTAO_CREDITO", "AYSAYS")
