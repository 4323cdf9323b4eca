"""Strict parsing of the raw text fields of post lines and messages.

Every parser is a native Spark expression that yields null instead of
failing, so one malformed field never stops a job and whole-stage code
generation stays intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Python's str.split() and str.strip() understand it: ASCII
# white space, the information separators 0x1C-0x1F, NEL, no-break space and
# the Unicode space characters.
_WHITESPACE_CHARACTERS = (
    " \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_LONG_TEXT = r"^[+-]?[0-9]+$"
_DATE_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_TIME_TEXT = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(rows: DataFrame) -> DataFrame:
    """The same rows, unpacked from an array of one, so that no later filter or expression computes their columns again."""
    return rows.select(F.inline(F.array(F.struct(*map(F.col, rows.columns)))))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(_col(c), F.lit(_WHITESPACE_CHARACTERS))


def split_ws(c) -> Column:
    """The pieces of a text between white-space characters, with an empty one between two neighbours.

    White space becomes plain spaces first: splitting by a pattern compiles it for every row.
    """
    spaced = F.translate(_col(c), _WHITESPACE_CHARACTERS, " " * len(_WHITESPACE_CHARACTERS))
    return F.split(spaced, " ")


def strict_long(c) -> Column:
    """Trimmed text read as a decimal 64-bit integer (optional sign, ASCII digits).

    '7.0', '1,204', 'many', '' and out-of-range values give null.
    """
    return long_of_trimmed(strip_ws(c))


def long_of_trimmed(t) -> Column:
    """Already trimmed text read as a decimal 64-bit integer, else null."""
    t = _col(t)
    return F.when(t.rlike(_LONG_TEXT), t.try_cast("bigint"))


def strict_double(c) -> Column:
    """Trimmed text read as a finite decimal number, else null (NaN and inf reject)."""
    t = strip_ws(c)
    number = F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))
    # Text like 1e999 is a decimal number, but too large for a double.
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def split_timestamp(c) -> tuple[Column, Column]:
    """First and last white-space separated token of a timestamp text.

    A single token fills both; null or blank text gives two nulls.
    """
    t = strip_ws(c)
    parts = split_ws(t)
    present = t.isNotNull() & (t != F.lit(""))
    return (
        F.when(present, F.element_at(parts, 1)),
        F.when(present, F.element_at(parts, -1)),
    )


def _int_group(t: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(t, pattern, idx).try_cast("int")


def parse_date(date_text) -> Column:
    """`yyyy-M-d` with one- or two-digit month and day; impossible dates give null."""
    t = strip_ws(date_text)
    y = _int_group(t, _DATE_TEXT, 1)
    m = _int_group(t, _DATE_TEXT, 2)
    d = _int_group(t, _DATE_TEXT, 3)
    month_ok = t.rlike(_DATE_TEXT) & (y >= 1) & m.between(1, 12)
    # Nested CASE keeps make_date from seeing an invalid month or day.
    return F.when(
        month_ok,
        F.when(
            d.between(1, F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))),
            F.make_date(y, m, d),
        ),
    )


def _time_parts(time_text) -> tuple[Column, Column, Column, Column]:
    t = strip_ws(time_text)
    h = _int_group(t, _TIME_TEXT, 1)
    mi = _int_group(t, _TIME_TEXT, 2)
    s = _int_group(t, _TIME_TEXT, 3)
    ok = t.rlike(_TIME_TEXT) & h.between(0, 23) & mi.between(0, 59) & s.between(0, 59)
    return ok, h, mi, s


def parse_date_time(date_text, time_text) -> tuple[Column, Column, Column]:
    """(date, time text, UTC timestamp); the timestamp is null if either part fails.

    The timestamp is built from epoch seconds, so it does not depend on the
    session time zone.
    """
    date = parse_date(date_text)
    ok, h, mi, s = _time_parts(time_text)
    time = F.when(ok, F.format_string("%02d:%02d:%02d", h, mi, s))
    seconds = (
        F.unix_date(date).cast("bigint") * F.lit(86400)
        + h.cast("bigint") * 3600
        + mi.cast("bigint") * 60
        + s.cast("bigint")
    )
    ts = F.when(date.isNotNull() & ok, F.timestamp_seconds(seconds))
    return date, time, ts


def strip_newlines(c, replacement: str = "") -> Column:
    """Replace each CRLF pair, lone CR and lone LF by `replacement`; null stays null."""
    return F.regexp_replace(_col(c), "\r\n|\r|\n", replacement.replace("\\", "\\\\").replace("$", "\\$"))


def with_parsed_date_time(df, date_text: str, time_text: str, prefix: str = "_") -> "DataFrame":
    """Add `{prefix}date`, `{prefix}time` and `{prefix}ts` parsed from two text columns.

    The parse runs in stages (trim, extract, validate), one projection each,
    so every sub-expression is computed once per row.
    """
    d_t, t_t = f"{prefix}dtxt", f"{prefix}ttxt"
    staged = df.withColumns({d_t: strip_ws(date_text), t_t: strip_ws(time_text)})
    staged = staged.withColumns(
        {
            d_t: F.when(F.col(d_t).rlike(_DATE_TEXT), F.split(d_t, "-")),
            t_t: F.when(F.col(t_t).rlike(_TIME_TEXT), F.split(t_t, ":")),
        }
    )
    parts = {"y": (d_t, 0), "mo": (d_t, 1), "d": (d_t, 2), "h": (t_t, 0), "mi": (t_t, 1), "s": (t_t, 2)}
    staged = staged.withColumns({f"{prefix}{name}": F.get(text, F.lit(i)).try_cast("int") for name, (text, i) in parts.items()})
    y, mo, d = F.col(f"{prefix}y"), F.col(f"{prefix}mo"), F.col(f"{prefix}d")
    h, mi, s = F.col(f"{prefix}h"), F.col(f"{prefix}mi"), F.col(f"{prefix}s")
    month_ok = y.isNotNull() & (y >= 1) & mo.between(1, 12) & d.isNotNull()
    date = F.when(
        month_ok,
        F.when(d.between(1, F.dayofmonth(F.last_day(F.make_date(y, mo, F.lit(1))))), F.make_date(y, mo, d)),
    )
    time_ok = h.between(0, 23) & mi.between(0, 59) & s.between(0, 59)
    staged = staged.withColumns(
        {
            f"{prefix}date": date,
            f"{prefix}time": F.when(time_ok, F.format_string("%02d:%02d:%02d", h, mi, s)),
            f"{prefix}secs": F.when(time_ok, h.cast("bigint") * 3600 + mi.cast("bigint") * 60 + s.cast("bigint")),
        }
    )
    ts = F.timestamp_seconds(F.unix_date(F.col(f"{prefix}date")).cast("bigint") * 86400 + F.col(f"{prefix}secs"))
    staged = staged.withColumn(f"{prefix}ts", ts)
    helpers = [d_t, t_t, f"{prefix}y", f"{prefix}mo", f"{prefix}d", f"{prefix}h", f"{prefix}mi", f"{prefix}s", f"{prefix}secs"]
    return staged.drop(*helpers)


def with_parsed_timestamp(df, timestamp: str = "timestamp", prefix: str = "_") -> "DataFrame":
    """Add `{prefix}date_text`, `{prefix}time_text`, `{prefix}date`, `{prefix}time`, `{prefix}ts`."""
    date_text, time_text = split_timestamp(timestamp)
    staged = df.withColumns({f"{prefix}date_text": date_text, f"{prefix}time_text": time_text})
    return with_parsed_date_time(staged, f"{prefix}date_text", f"{prefix}time_text", prefix)
