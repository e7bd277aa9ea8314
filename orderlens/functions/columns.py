"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and runs on the executors. Times are handled as UTC whatever
the session time zone is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A UUID in its textual form: hex digits grouped 8-4-4-4-12, any letter case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(year: int, month: int = 1, day: int = 1) -> Column:
    """A timestamp literal for midnight UTC of the given day."""
    return F.lit(datetime(year, month, day, tzinfo=timezone.utc))


def in_calendar_year(ts: ColumnOrName, year: int) -> Column:
    """True when ``ts`` lies in calendar year ``year`` (UTC); null stays null.

    Written as a half-open range rather than ``year(ts) == year`` so that the
    bounds reach the Parquet scan as pushed filters and row groups can be
    skipped.
    """
    c = _col(ts)
    return (c >= utc_instant(year)) & (c < utc_instant(year + 1))


def utc_clock(ts: ColumnOrName) -> Column:
    """The UTC wall-clock time of ``ts`` as ``timestamp_ntz``.

    Calendar fields taken from the result (year, month, day, hour) are UTC
    fields whatever ``spark.sql.session.timeZone`` is.
    """
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def utc_month(ts: ColumnOrName) -> Column:
    """``'yyyy-MM'`` of ``ts`` in UTC."""
    return F.date_format(utc_clock(ts), "yyyy-MM")


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.to_date(utc_clock(ts))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (may be negative)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds from ``start`` to ``end`` as a double with microsecond precision."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return micros.cast("double") / F.lit(1_000_000.0)


def declined_legitimate(status: ColumnOrName = "status", fraud: ColumnOrName = "avaliacao_fraude.fraude") -> Column:
    """Declined (``status`` false) although the fraud check said legitimate.

    Three-valued: a null status, verdict or fraud record yields null, which a
    filter treats as false.
    """
    return ~_col(status) & ~_col(fraud)


def order_total(price: ColumnOrName = "VALOR_UNITARIO", quantity: ColumnOrName = "QUANTIDADE") -> Column:
    """Unit price times quantity, unrounded; null when either is null."""
    return _col(price) * _col(quantity)


def normalized_key(key: ColumnOrName) -> Column:
    """An order id compared regardless of outer spaces and letter case."""
    return F.lower(F.trim(_col(key)))


def cleaned_code(value: ColumnOrName) -> Column:
    """Trimmed and upper-cased text, with an empty result becoming null."""
    v = F.upper(F.trim(_col(value)))
    return F.when(v != F.lit(""), v)


def without_accents(value: ColumnOrName) -> Column:
    """Replaces accented letters by their base letters: decomposes them and removes the marks."""
    return F.regexp_replace(_unicode_form(value, "decompose"), r"\p{M}+", "")


def cleaned_method(value: ColumnOrName) -> Column:
    """Payment method trimmed, upper-cased and stripped of accents; empty is null."""
    return cleaned_code(without_accents(value))


def _unicode_form(value: ColumnOrName, method: str) -> Column:
    """A string composed or decomposed by ICU, in the JVM.

    Spark has no built-in normaliser, so this calls ICU (bundled with Spark
    for collations) through ``reflect``. ASCII text, which is the same in every
    form, and nulls bypass the call.
    """
    c = _col(value)
    safe = F.coalesce(c, F.lit(""))  # Spark may evaluate the call ahead of the condition
    changed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit(method), safe, F.lit(False))
    return F.when(c.rlike(r"[^\x00-\x7F]"), changed).otherwise(c)


def nfc(value: ColumnOrName) -> Column:
    """Unicode NFC composition of a string."""
    return _unicode_form(value, "compose")


def cleaned_product(value: ColumnOrName) -> Column:
    """Product name trimmed and NFC-composed; an empty result becomes null."""
    v = nfc(F.trim(_col(value)))
    return F.when(v != F.lit(""), v)


def product_key(value: ColumnOrName) -> Column:
    """Product name compared regardless of case, outer spaces and composition."""
    v = F.upper(nfc(F.trim(_col(value))))
    return F.when(v != F.lit(""), v)


def is_uuid(value: ColumnOrName) -> Column:
    """True when the text is a UUID (8-4-4-4-12 hex digits, any case)."""
    return _col(value).rlike(UUID_PATTERN)
