"""Fixed, explicit schemas of the order and payment data.

Field names stay in Portuguese because they are the field names of the
delivered files: ``pedidos`` are orders, ``pagamentos`` payment attempts and
``estados`` the Brazilian state reference.
"""

from pyspark.sql import types as T

ORDER_COLUMNS = [
    "ID_PEDIDO",
    "PRODUTO",
    "VALOR_UNITARIO",
    "QUANTIDADE",
    "DATA_CRIACAO",
    "UF",
    "ID_CLIENTE",
]

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("ID_PEDIDO", T.StringType()),
        T.StructField("PRODUTO", T.StringType()),
        T.StructField("VALOR_UNITARIO", T.DoubleType()),
        T.StructField("QUANTIDADE", T.LongType()),
        T.StructField("DATA_CRIACAO", T.TimestampType()),
        T.StructField("UF", T.StringType()),
        T.StructField("ID_CLIENTE", T.LongType()),
    ]
)

FRAUD_SCHEMA = T.StructType(
    [
        T.StructField("fraude", T.BooleanType()),
        T.StructField("score", T.FloatType()),
    ]
)

PAYMENT_COLUMNS = [
    "id_pedido",
    "forma_pagamento",
    "valor_pagamento",
    "status",
    "data_processamento",
    "avaliacao_fraude",
]

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("id_pedido", T.StringType()),
        T.StructField("forma_pagamento", T.StringType()),
        T.StructField("valor_pagamento", T.DoubleType()),
        T.StructField("status", T.BooleanType()),
        T.StructField("data_processamento", T.TimestampType()),
        T.StructField("avaliacao_fraude", FRAUD_SCHEMA),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("uf", T.StringType()),
        T.StructField("regiao", T.StringType()),
    ]
)

# Delivered files kept as rows: file path, line number (from 1) and line text.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("linha", T.LongType()),
        T.StructField("texto", T.StringType()),
    ]
)

# The published report: its readers rely on these names, this case and this order.
REPORT_COLUMNS = ["id_pedido", "UF", "forma_pagamento", "valor_total", "data_pedido"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("id_pedido", T.StringType()),
        T.StructField("UF", T.StringType()),
        T.StructField("forma_pagamento", T.StringType()),
        T.StructField("valor_total", T.DoubleType()),
        T.StructField("data_pedido", T.TimestampType()),
    ]
)

# The header an order file is expected to start with.
ORDER_HEADER = ";".join(ORDER_COLUMNS)

# Payment methods the shop accepts, in their canonical spelling.
PAYMENT_METHODS = ["CARTAO_CREDITO", "PIX", "BOLETO"]
