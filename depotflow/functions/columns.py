"""Column expressions shared by the models.  All are native Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Marker the surrogate key writes for a NULL part.
NULL_KEY_PART = "__NULL__"

# The yyyy-MM-dd date inside the last path segment of a landing file.
FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})[^/]*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_id(c: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and upper-case; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def clean_text(c: ColumnOrName) -> Column:
    """Trim leading and trailing spaces only; tabs, inner blanks and case stay."""
    return F.trim(_col(c))


def file_date(path: ColumnOrName) -> Column:
    """The date written in a landing file's name, e.g. sales_2026-03-10.csv."""
    # The pattern already fixes the layout, so a plain cast (Spark's fast
    # date parser) replaces a formatter-based parse; no match gives NULL.
    return F.regexp_extract(_col(path), FILE_DATE_PATTERN, 1).try_cast("date")


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the parts joined by '-'.

    Each part is cast to text (dates as yyyy-MM-dd), trimmed and upper-cased;
    a NULL part is written as __NULL__.  The separator is not escaped, so the
    formula stays compatible with keys already stored.
    """
    texts = [F.coalesce(F.upper(F.trim(_col(p).cast("string"))), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def to_money(c: ColumnOrName, precision: int = 12) -> Column:
    """Round a double half away from zero to cents, from its shortest decimal text."""
    return _col(c).cast(f"decimal({precision},2)")


def default_discount(c: ColumnOrName) -> Column:
    """Discount fraction rounded to two decimals; NULL counts as 0."""
    return F.coalesce(_col(c), F.lit(0.0)).cast("decimal(5,2)")


def net_sale_amount(amount: ColumnOrName, discount: ColumnOrName) -> Column:
    """amount * (1 - discount) in decimal arithmetic, rounded once to cents.

    The discount is the unrounded fraction (NULL counts as 0).  Amounts of
    up to 13 digits before the point and discounts of up to 17 decimals enter the
    product whole.
    """
    exact_amount = _col(amount).cast("decimal(25,12)")
    exact_discount = F.coalesce(_col(discount), F.lit(0.0)).cast("decimal(20,17)")
    return (exact_amount * (F.lit(1).cast("decimal(1,0)") - exact_discount)).cast("decimal(15,2)")


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def timestamp_to_epoch_nanos(c: ColumnOrName) -> Column:
    """Nanoseconds since 1970-01-01 of a zoneless timestamp, read as UTC."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _col(c))
    return micros * F.lit(1000)


def epoch_nanos_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch nanoseconds to a zoneless timestamp, truncated toward zero to
    microseconds.  Decimal division keeps all 19 digits, the cast to long
    truncates toward zero, and nothing depends on the session time zone."""
    micros = (_col(c).cast("decimal(20,0)") / F.lit(1000)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def epoch_nanos_to_date(c: ColumnOrName) -> Column:
    return F.to_date(epoch_nanos_to_timestamp(c))


def delivery_delay_days(expected: ColumnOrName, actual: ColumnOrName) -> Column:
    """Signed calendar days from expected to actual delivery; NULL if either is NULL."""
    return F.datediff(_col(actual), _col(expected)).cast("int")


def week_start(day: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    return F.to_date(F.date_trunc("week", _col(day)))


def to_quantity(c: ColumnOrName) -> Column:
    """Quantities are whole numbers; the input is already integral."""
    return _col(c).cast("long")


def shard_file_name(c: ColumnOrName) -> Column:
    """``sales_2026_03_10`` written as ``sales_2026-03-10``, the landing-file
    form whose date the file-date rule reads."""
    return F.regexp_replace(_col(c), r"^(.*)_(\d{4})_(\d{2})_(\d{2})$", "$1_$2-$3-$4")
