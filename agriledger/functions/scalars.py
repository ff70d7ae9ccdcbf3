"""Column functions shared by the pipelines.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Labels of the income lines in the classified layout, derived from a category.
CROP_TYPE = "Crop Buying and Selling"
MACHINERY_TYPE = "Machinery Buying Selling"
AGRI_INPUTS_TYPE = "Agri Inputs Selling"

# Growing seasons by month: October-March Robi, April-June Kharif I, July-September Kharif II.
ROBI, KHARIF_1, KHARIF_2 = "Robi", "Kharif I", "Kharif II"

USD_LIMIT = 10000.0
#: Units that exact sums are split by.
SUM_STEP = float(1 << 20)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_literal(value: str) -> str:
    """A text value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_date(c: Column | str, actual: T.DataType | None = None) -> Column:
    """A transaction date as a zone-less timestamp.

    Dates and timestamps are cast; text may use ``/`` or ``-`` separators and
    one-digit months or days (``2022/1/5``). Text that is not a date raises.
    """
    c = _col(c)
    if actual is None or isinstance(actual, T.StringType):
        text = F.translate(F.trim(c), "/", "-")
        return text.cast("timestamp_ntz")
    return c.cast("timestamp_ntz")


def id_string_sql(c: str) -> str:
    """SQL text of :func:`id_string` for a column name or SQL expression."""
    return f"coalesce(CAST({c} AS STRING), 'None')"


def id_string(c: str) -> Column:
    """An id as text; a null becomes the text ``None`` so it still groups and counts."""
    return F.expr(id_string_sql(c))


def to_int_sql(c: str, actual: T.DataType | None = None) -> str:
    """SQL text of :func:`to_int`."""
    if actual is not None and isinstance(actual, T.StringType):
        return f"CAST(CAST({c} AS DOUBLE) AS BIGINT)"
    return f"CAST({c} AS BIGINT)"


def to_int(c: str, actual: T.DataType | None = None) -> Column:
    """An integer truncated toward zero; text such as ``2.7`` is read through a double."""
    return F.expr(to_int_sql(c, actual))


def round_half_even(c: Column | str, digits: int = 4) -> Column:
    """Round half to even on the scaled value, as NumPy's ``round`` does."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def to_usd_sql(amount: str, rate: str, digits: int | None = None) -> str:
    """SQL text of :func:`to_usd` for column names or SQL expressions."""
    usd = f"CASE WHEN {rate} <> 0 THEN ({amount}) / {rate} END"
    if digits is None:
        return usd
    scale = f"{float(10 ** digits)!r}D"
    return f"rint(({usd}) * {scale}) / {scale}"


def to_usd(amount: str, rate: str, digits: int | None = None) -> Column:
    """``amount / rate``; null when either is null or the rate is zero; with ``digits``,
    rounded half to even on the scaled value, as NumPy's ``round`` does."""
    return F.expr(to_usd_sql(amount, rate, digits))


def floored(value: Column | str, revenue_usd: Column | str, profit_usd: Column | str) -> Column:
    """``value`` set to 0 where ``revenue_usd`` is 0 or ``profit_usd`` is negative; a null stays null."""
    zero = (_col(revenue_usd) == 0) | (_col(profit_usd) < 0)
    return F.when(F.coalesce(zero, F.lit(False)), F.lit(0.0)).otherwise(_col(value).cast("double"))


def season(date: Column | str) -> Column:
    """Growing season of a date; null for a null date."""
    month = F.month(_col(date))
    return (F.when((month <= 3) | (month >= 10), F.lit(ROBI))
            .when(month <= 6, F.lit(KHARIF_1))
            .when(month <= 9, F.lit(KHARIF_2)))


def season_start(date: Column | str) -> Column:
    """First day of the growing season a date falls in: 1 October, 1 April or 1 July. The
    months January to March belong to the season begun in the October before."""
    day = F.to_date(_col(date))
    month = F.month(day)
    began = F.when(month <= 3, F.add_months(F.trunc(day, "year"), -3)).when(month <= 6, F.add_months(F.trunc(day, "year"), 3))
    return began.otherwise(F.trunc(day, "quarter"))


def override_region(region: Column | str, franchisee: Column | str,
                    rules: list[tuple[str, str, str]]) -> Column:
    """Replace the region for (franchisee, region, new_region) rules; exact text match on both."""
    out = _col(region)
    for owner, old, new in rules:
        out = F.when((_col(franchisee) == owner) & (_col(region) == old), F.lit(new)).otherwise(out)
    return out


def transaction_type_sql(category: str) -> str:
    """SQL text of :func:`transaction_type`."""
    return (f"CASE WHEN {category} = 'Crop' THEN '{CROP_TYPE}' "
            f"WHEN {category} = 'Machinery' THEN '{MACHINERY_TYPE}' ELSE '{AGRI_INPUTS_TYPE}' END")


def transaction_type(category: str) -> Column:
    """Classified transaction type from a category: exact ``Crop`` and ``Machinery`` map to
    their own types, anything else (other spellings and null included) to agri inputs."""
    return F.expr(transaction_type_sql(category))


def month_start(date: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.to_date(_col(date)), "month")


def exceeds(c: Column | str, limit: float = 3.0) -> Column:
    """Strict two-sided test ``|c| > limit``; null never qualifies."""
    return F.coalesce(F.abs(_col(c)) > F.lit(limit), F.lit(False))


def scaled_sum(c: Column | str, digits: int = 4) -> Column:
    """Exact sum of values already rounded to ``digits`` decimals, 0 when all are null.

    Each value is a whole number of 10^-digits units, and is split into a multiple of
    ``SUM_STEP`` units and the rest. Both parts are summed exactly, so the result does not
    depend on the order Spark adds partial sums in, and neither part can overflow: the rests
    are small, and the multiples are added as doubles. Only where a sum passes 9e17 are its
    last digits rounded.
    """
    scale = float(10 ** digits)
    units = F.rint(_col(c) * F.lit(scale))
    multiple = F.rint(units / F.lit(SUM_STEP))
    rest = F.when(F.abs(units) < float("inf"), units - multiple * F.lit(SUM_STEP)).cast("long")
    return F.coalesce((F.sum(multiple) * F.lit(SUM_STEP) + F.coalesce(F.sum(rest), F.lit(0))) / F.lit(scale), F.lit(0.0))
