"""Column expressions used by the jobs.

Every helper returns a Spark ``Column`` built from built-in functions, so the
work stays inside whole-stage code generation and no row goes through Python.
Parsers are total: text that does not match the expected form gives NULL
instead of failing the job, which is what ANSI casts would otherwise do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000

# Text shapes accepted by the parsers. They end in \z, not $, so that text
# with a trailing line break does not match.
# Integer text: an optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Money text for decimal(10,4): up to six digits, optionally a point and up to four digits.
DECIMAL_10_4_TEXT = r"^[0-9]{1,6}(\.[0-9]{1,4})?\z"
# Price text for decimal(12,2): up to ten digits, optionally a point and up to two digits.
PRICE_TEXT = r"^[0-9]{1,10}(\.[0-9]{1,2})?\z"
# Plain decimal number text, optionally signed, optionally with an exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Timestamp text as landed by the marketplace exports (read as UTC).
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Text shown for a seller without any punctuality band.
NOT_FOUND_LABEL = "Nao localizado"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text

def normalize_code(c: Column | str) -> Column:
    """Trim and lower-case a category code (``'  Micro '`` -> ``'micro'``)."""
    return F.lower(F.trim(_col(c)))


def normalize_title(c: Column | str) -> Column:
    """Title-case each space-separated word, trim, and collapse runs of spaces.

    Only the space character separates words and is collapsed; tabs stay.
    """
    return F.regexp_replace(F.trim(F.initcap(_col(c))), " +", " ")


def compose_address(line1: Column | str, line2: Column | str, line3: Column | str) -> Column:
    """Join three nullable address lines with ``' | '``.

    ``line1 + ' | '`` when set, then ``line2`` when set, then ``' | ' + line3``
    when set; all NULL gives the empty string. A lone first line keeps its
    trailing separator.
    """
    return F.concat(
        F.coalesce(F.concat(_col(line1), F.lit(" | ")), F.lit("")),
        F.coalesce(_col(line2), F.lit("")),
        F.coalesce(F.concat(F.lit(" | "), _col(line3)), F.lit("")),
    )


def coalesce_default(c: Column | str, default: str = NOT_FOUND_LABEL) -> Column:
    """Substitute a fixed text for NULL."""
    return F.coalesce(_col(c), F.lit(default))


def nested_to_string(c: Column | str) -> Column:
    """Print a nested value the way a string cast does: ``{a, b}`` and ``[x, y]``."""
    return _col(c).cast("string")


# ---------------------------------------------------------------- numbers

def parse_int(c: Column | str) -> Column:
    """Integer text (optional sign, digits only, in int range) to int, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def parse_decimal_10_4(c: Column | str) -> Column:
    """Plain money text to an exact ``decimal(10,4)``; a decimal comma gives NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_10_4_TEXT), c.try_cast("decimal(10,4)"))


def parse_price(c: Column | str) -> Column:
    """Price text with at most two decimals to an exact ``decimal(12,2)``, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PRICE_TEXT), c.try_cast("decimal(12,2)"))


def parse_double(c: Column | str) -> Column:
    """Decimal number text to the nearest double, anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def parse_decimal_comma(c: Column | str) -> Column:
    """Read ``41,88`` as 41.88: comma to point, then a strict double parse."""
    return parse_double(F.regexp_replace(F.trim(_col(c)), ",", "."))


def guard_range(c: Column | str, bound: float) -> Column:
    """Replace a value whose magnitude exceeds ``bound`` by 0.0; NULL stays NULL."""
    c = _col(c)
    return F.when(F.abs(c) > F.lit(bound), F.lit(0.0)).otherwise(c)


def percent_half_up(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` rounded half-up to two places, as ``decimal(5,2)``.

    Computed on integers, so ties round the same way on every engine; a zero
    or NULL ``whole`` gives NULL.
    """
    part, whole = _col(part).cast("long"), _col(whole).cast("long")
    hundredths = F.floor((part * 20000 + whole) / (whole * 2))
    return F.when(whole > 0, (hundredths.cast("decimal(12,0)") / 100).cast("decimal(5,2)"))


def percent_text(p: Column | str) -> Column:
    """Print a percentage shortest, with one fraction digit at least: 100.0, 66.67, 3.1."""
    return _col(p).cast("double").cast("string")


def format_label(label: Column | str, p: Column | str) -> Column:
    """Build ``label(p%)`` such as ``B | BOM(66.67%)``."""
    return F.concat(_col(label), F.lit("("), percent_text(p), F.lit("%)"))


# ---------------------------------------------------------------- time

def parse_utc_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as UTC; anything else (``N/D``, day 30 of
    February, ``0000-00-00 00:00:00``) becomes NULL instead of failing."""
    c = _col(c)
    return F.when(
        c.rlike(TIMESTAMP_SHAPE),
        F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(TIMESTAMP_PATTERN + " Z")),
    )


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds (integer or fractional) to a timestamp, microseconds kept."""
    c = _col(c)
    return F.timestamp_micros(F.round(c.cast("double") * 1_000_000).cast("long"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def day_diff(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar days between the UTC dates of two timestamps (time of day ignored)."""
    return F.datediff(utc_date(later), utc_date(earlier))


def parse_date(c: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Text to a date by pattern; unparsable text gives NULL."""
    return F.try_to_date(_col(c), pattern)


def run_date(as_of: dt.date | None = None, timezone: str = "America/Sao_Paulo") -> Column:
    """The run date: the given ``as_of``, else today's date in ``timezone``."""
    if as_of is not None:
        return F.lit(as_of)
    return F.to_date(F.from_utc_timestamp(F.current_timestamp(), timezone))


def run_timestamp(at: dt.datetime | None = None) -> Column:
    """The run time: the given instant, else the query's current timestamp."""
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
