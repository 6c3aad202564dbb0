"""Column expressions used across the reports.

Everything here compiles to Spark built-in expressions, so it stays inside
whole-stage code generation; none of it is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(ts: ColumnOrName) -> Column:
    """Calendar month of a timestamp as text, e.g. ``2003-08``; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_key(ts: ColumnOrName) -> Column:
    """Calendar month of a timestamp as the integer ``yyyy * 100 + MM``; NULL stays NULL.

    Grouping on this integer is cheaper than on the text label; turn it into
    the label with :func:`month_key_label` once per group.
    """
    ts = _col(ts)
    return F.year(ts) * 100 + F.month(ts)


def month_key_label(key: ColumnOrName) -> Column:
    """The ``yyyy-MM`` label of a :func:`month_key` value, equal to :func:`month_label`."""
    key = _col(key)
    return F.concat(
        F.lpad((key / 100).cast("int").cast("string"), 4, "0"), F.lit("-"), F.lpad((key % 100).cast("string"), 2, "0")
    )


def days_before(ts: ColumnOrName, days: int) -> Column:
    """``ts`` minus exactly ``days`` times 24 hours, keeping the time of day."""
    return _col(ts) - F.make_dt_interval(F.lit(days))


def whole_amount(amount: ColumnOrName) -> Column:
    """A decimal rounded half away from zero to a whole number, as a 64-bit integer."""
    return F.round(_col(amount), 0).cast("long")


def padded(text: ColumnOrName, width: int) -> Column:
    """Right-pad with spaces, or cut, to exactly ``width`` characters."""
    return F.rpad(_col(text), width, " ")


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def salutation(title: ColumnOrName, last: ColumnOrName, fallback: str = "Dear") -> Column:
    """Title and surname, or ``fallback`` and surname when the title is NULL or empty.

    A title made only of spaces counts as a title; nothing is trimmed.
    """
    title, last = _col(title), _col(last)
    has_title = title.isNotNull() & (title != F.lit(""))
    return F.when(has_title, F.concat(title, F.lit(" "), last)).otherwise(
        F.concat(F.lit(fallback + " "), last)
    )


def address_number(line: ColumnOrName) -> Column:
    """Text before the first space character; the whole line when it has none."""
    return F.substring_index(_col(line), " ", 1)


def address_street(line: ColumnOrName) -> Column:
    """Text after the first space character; the whole line when it has none."""
    line = _col(line)
    cut = F.instr(line, " ")
    return F.when(cut > 0, F.substring(line, cut + 1, F.length(line))).otherwise(line)


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName, places: int) -> Column:
    """``numerator / denominator`` rounded half up to ``places``, as a double.

    Both inputs are non-negative counts.  The rounding is done in integer
    arithmetic, so ``29 / 200`` gives exactly ``0.15``; a zero denominator
    gives NULL.
    """
    num, den = _col(numerator).cast("long"), _col(denominator).cast("long")
    scale = 10**places
    # floor((2 * scale * num + den) / (2 * den)) is num / den rounded half up.
    # A non-integer quotient of two integers lies at least 1 / den from the
    # next integer, far more than a double's error for counts below 2**40.
    scaled = F.when(den > 0, F.floor((num * (2 * scale) + den).cast("double") / (den * 2).cast("double")))
    return scaled.cast("double") / F.lit(float(scale))
