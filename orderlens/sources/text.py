"""Parsing of the raw delivery formats.

Orders arrive as ``;``-separated text files (seven fields by position, no
quoting, a header line) and payments as JSON Lines. Both are parsed here as
column expressions over a column of line text, so the same parser serves raw
files read with Spark's text source and the tables of already delivered lines
(``arquivo``, ``linha``, ``texto``). Bad values never fail a job: each field
that does not parse becomes null on its own.

Field rules for orders: an empty field is null; strings stay untrimmed; the
price must be a plain decimal number with ``.``; quantity and customer must be
integers; the creation time must be ISO 8601 ``yyyy-MM-ddTHH:mm:ss`` with an
optional fraction and offset, read as UTC when there is no offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS

ORDER_SEPARATOR = ";"

# A plain decimal number: optional sign, digits with an optional '.' fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# ISO 8601 local date-time with optional fraction and optional offset.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
OFFSET_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _field(fields: Column, i: int) -> Column:
    """The ``i``-th (0-based) field, null when missing or empty."""
    value = F.get(fields, i)
    return F.when(value != F.lit(""), value)


def parse_decimal(text: Column) -> Column:
    """A double from a plain decimal string, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """A bigint from an integer string (overflow gives null), else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def _within_calendar(time: Column) -> Column:
    """``time`` where it lies in the UTC years 1 to 9999, else null: clients fail on others, and on the very first day."""
    return F.when(F.unix_micros(time).between(-62_135_510_400_000_000, 253_402_300_799_999_999), time)


def parse_utc_timestamp(text: Column) -> Column:
    """An ISO 8601 date-time of the years 1 to 9999; without an offset it is read as UTC."""
    with_zone = F.when(text.rlike(OFFSET_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), _within_calendar(with_zone.try_cast("timestamp")))


def epoch_seconds(seconds: Column) -> Column:
    """The time a whole number of seconds after 1970 began (UTC); null beyond the years 1 to 9999.

    A sender that writes milliseconds or microseconds there gives such a null, never a failure.
    """
    return _within_calendar(F.timestamp_micros(F.try_multiply(seconds, F.lit(1_000_000))))


ColumnOrStr = Column | str


def _c(c: ColumnOrStr) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_field_count(text: ColumnOrStr, separator: str = ORDER_SEPARATOR) -> Column:
    """Number of ``separator``-separated fields in a line."""
    return F.size(F.split(_c(text), _pattern(separator), -1))


def _pattern(separator: str) -> str:
    """The separator as a literal regular expression for ``split``."""
    return "".join(f"\\{ch}" if not ch.isalnum() else ch for ch in separator)


def order_fields(text: ColumnOrStr, separator: str = ORDER_SEPARATOR) -> list[Column]:
    """The seven order columns parsed from one line, in schema order."""
    fields = F.split(_c(text), _pattern(separator), -1)
    return [
        _field(fields, 0).alias("ID_PEDIDO"),
        _field(fields, 1).alias("PRODUTO"),
        parse_decimal(_field(fields, 2)).alias("VALOR_UNITARIO"),
        parse_integer(_field(fields, 3)).alias("QUANTIDADE"),
        parse_utc_timestamp(_field(fields, 4)).alias("DATA_CRIACAO"),
        _field(fields, 5).alias("UF"),
        parse_integer(_field(fields, 6)).alias("ID_CLIENTE"),
    ]


def _typed(record: Column, path: str, cast: str, json_types: str) -> Column:
    """The value at ``path`` when its JSON type matches the pattern ``json_types``, else null."""
    value = F.try_variant_get(record, path, "variant")
    return F.when(F.schema_of_variant(value).rlike(f"^({json_types})"), F.try_variant_get(record, path, cast))


NUMBER = "BIGINT|DECIMAL|DOUBLE|FLOAT"


def _text_as_written(text: Column, key: str, parsed: Column) -> Column:
    """``parsed``, or the number behind ``"key":`` as the line spells it (``1.50``) where it means the same."""
    number = F.regexp_extract(text, rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(number.try_cast("double") == parsed.try_cast("double"), number).otherwise(parsed)


def complete_object(text: ColumnOrStr) -> Column:
    """The line as a variant if it is one complete JSON object without repeated keys, else null.

    It is parsed as the only element of a list, so a second value on the line makes it invalid.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit("]"))), "$", "array<variant>")
    first = F.get(listed, F.lit(0))
    return F.when((F.size(listed) == 1) & F.schema_of_variant(first).startswith("OBJECT"), first)


def with_payment_fields(df: DataFrame, text: str, keep: tuple[str, ...] = (), complete: str | None = None) -> DataFrame:
    """``keep`` columns plus the six payment columns parsed from ``text``.

    Keys bind by exact name. The id and the method are text; a value of another
    JSON type there becomes its text as written. Elsewhere a value of the wrong
    JSON type is null on its own. The processing time is ISO 8601, read as UTC, or
    a whole number of seconds since 1970; times beyond year 9999 are null. A line that is not one complete JSON
    object, or repeats a key, yields nulls; ``complete`` names a column that says
    whether it was one. The line is parsed as the only element of a list, so a
    second value on the line makes it invalid.
    """
    t = F.col(text)
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))), "$", "array<variant>")
    plain = F.from_json(t, "id_pedido string, forma_pagamento string")
    texts = F.struct(*[_text_as_written(t, c, plain[c]).alias(c) for c in ("id_pedido", "forma_pagamento")])
    parsed = df.select(*keep, texts.alias("_texts"), listed.alias("_list"))
    whole = (F.size("_list") == 1) & F.schema_of_variant(F.get("_list", F.lit(0))).startswith("OBJECT")
    record = parsed.select(*keep, "_texts", F.when(whole, F.get("_list", F.lit(0))).alias("_record"))
    found = F.col("_record")
    seconds = epoch_seconds(_typed(found, "$.data_processamento", "bigint", "BIGINT"))
    time = parse_utc_timestamp(_typed(found, "$.data_processamento", "string", "STRING"))
    fraud = F.struct(
        _typed(found, "$.avaliacao_fraude.fraude", "boolean", "BOOLEAN").alias("fraude"),
        _typed(found, "$.avaliacao_fraude.score", "double", NUMBER).cast("float").alias("score"),
    )
    held = F.schema_of_variant(F.try_variant_get(found, "$.avaliacao_fraude", "variant")).startswith("OBJECT")
    fields = {
        "id_pedido": F.when(found.isNotNull(), F.col("_texts.id_pedido")),
        "forma_pagamento": F.when(found.isNotNull(), F.col("_texts.forma_pagamento")),
        "valor_pagamento": _typed(found, "$.valor_pagamento", "double", NUMBER),
        "status": _typed(found, "$.status", "boolean", "BOOLEAN"),
        "data_processamento": F.coalesce(time, seconds),
        "avaliacao_fraude": F.when(held, fraud),
    }
    flag = [found.isNotNull().alias(complete)] if complete else []
    return record.select(*keep, *[fields[c].alias(c) for c in PAYMENT_COLUMNS], *flag)


def parse_order_lines(
    lines: DataFrame, keep: tuple[str, ...] = (), separator: str = ORDER_SEPARATOR, header: bool = True
) -> DataFrame:
    """Order rows from delivered lines (``arquivo``, ``linha``, ``texto``).

    With ``header`` the first line of every file is the header slot and is
    skipped unchecked; blank lines yield nothing; every other line yields one
    row. ``keep`` names input columns to carry along (such as ``arquivo`` and
    ``linha``).
    """
    data = lines.where(F.col("texto") != F.lit(""))
    if header:
        data = data.where(F.col("linha") != 1)
    return data.select(*keep, *order_fields("texto", separator))


def parse_payment_lines(lines: DataFrame, keep: tuple[str, ...] = (), complete: str | None = None) -> DataFrame:
    """Payment rows from delivered JSON lines; blank lines yield nothing."""
    data = lines.where(F.col("texto") != F.lit(""))
    return with_payment_fields(data, "texto", keep, complete)


def read_text_lines(
    spark: SparkSession, path: str, first_line_flag: bool = False, file_glob: str | None = None
) -> DataFrame:
    """Lines of every text file under ``path`` (gzip is decoded), with their file.

    Columns: ``arquivo`` (file path) and ``texto``; with ``first_line_flag``
    also ``primeira`` (true for each file's first line). Gzip files cannot be
    split, so one task reads each; plain files may be split, and the first
    line is the first row of the split starting at offset 0. That row is found
    with a per-file minimum over a per-row id, which is deterministic for a
    given set of files. The result has one row per file, which the driver lists
    anyway, and is broadcast, so the lines themselves are never shuffled.
    ``file_glob`` keeps only matching file names (for example one month's
    files), so the others are never opened.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    # _metadata.file_path is a URI (percent-encoded); decode it to the plain path that
    # file listings show, keeping literal "+" signs, which form decoding would turn into spaces.
    plain_path = F.try_url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    raw = (
        reader.text(path)
        .select(
            plain_path.alias("arquivo"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("texto"),
        )
    )
    if not first_line_flag:
        return raw.select("arquivo", "texto")
    numbered = raw.withColumn("_row", F.monotonically_increasing_id())
    firsts = (
        numbered.where(F.col("_block") == 0)
        .groupBy(F.col("arquivo").alias("_file"))
        .agg(F.min("_row").alias("_first"))
    )
    flagged = numbered.join(F.broadcast(firsts), F.col("arquivo") == F.col("_file"), "left")
    return flagged.select("arquivo", "texto", (F.col("_row") == F.col("_first")).alias("primeira"))


def read_order_files(
    spark: SparkSession,
    path: str,
    separator: str = ORDER_SEPARATOR,
    header: bool = True,
    file_glob: str | None = None,
) -> DataFrame:
    """Orders from raw separated-text files (plain or gzip) under ``path``.

    Fields bind by position to the seven order columns; with ``header`` each
    file's first line is skipped unchecked. The month is only in the file
    name, so ``file_glob`` (such as ``"pedidos-2025-*"``) is the way to read a
    year's files without opening the others. Payment files must not be
    pruned this way: a payment may be processed in any year.
    """
    lines = read_text_lines(spark, path, first_line_flag=header, file_glob=file_glob)
    data = lines.where(F.col("texto") != F.lit(""))
    if header:
        data = data.where(~F.coalesce(F.col("primeira"), F.lit(False)))
    return data.select(*order_fields("texto", separator))


def list_files(spark: SparkSession, path: str, file_glob: str | None = None) -> DataFrame:
    """Files under ``path`` (recursively) with their size, without reading their content.

    Uses Spark's ``binaryFile`` source; only ``path`` and ``length`` are
    selected, so file bodies are never loaded. An empty result means the
    input folder holds no matching file, which a job should treat as an error
    rather than as zero rows.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(path).select(F.col("path").alias("arquivo"), F.col("length").alias("bytes"))


def raw_file_inventory(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Per raw text file under ``path``: its size, line count and data rows (non-blank, header excluded).

    Files holding only a header, or nothing at all, are listed with zero
    rows, because the listing comes from the file system rather than from the
    rows read.
    """
    files = list_files(spark, path)
    lines = read_text_lines(spark, path, first_line_flag=header)
    data = F.col("texto") != F.lit("")
    if header:
        data = data & ~F.coalesce(F.col("primeira"), F.lit(False))
    counts = lines.groupBy(F.col("arquivo").alias("_file")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(data).alias("data_rows")
    )
    joined = files.join(counts, F.col("arquivo") == F.col("_file"), "left")
    return joined.select(
        "arquivo",
        "bytes",
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.col("data_rows"), F.lit(0)).alias("data_rows"),
    )


def read_payment_files(spark: SparkSession, path: str) -> DataFrame:
    """Payments from raw JSON Lines files (plain or gzip) under ``path``."""
    lines = read_text_lines(spark, path)
    return with_payment_fields(lines.where(F.col("texto") != F.lit("")), "texto")


def file_month(arquivo: ColumnOrStr) -> Column:
    """The ``YYYY-MM`` a delivered file's name carries (``...-YYYY-MM.csv.gz``)."""
    return F.regexp_extract(_c(arquivo), r"([0-9]{4}-[0-9]{2})\.[a-z]+(\.gz)?$", 1)


__all__ = [
    "complete_object",
    "ORDER_COLUMNS",
    "file_month",
    "list_files",
    "raw_file_inventory",
    "order_field_count",
    "order_fields",
    "parse_order_lines",
    "parse_payment_lines",
    "read_order_files",
    "read_payment_files",
    "read_text_lines",
    "with_payment_fields",
]
