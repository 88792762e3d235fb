"""Column expressions that clean raw broker and statement text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and give the same answer with ANSI mode on or off and in any
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain number: optional sign, digits, at most one dot, at least one digit.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

# Broker time stamps: yyyy-MM-dd HH:mm:ss, yyyy.MM.dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss.
BROKER_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[ T]|[0-9]{4}[.][0-9]{2}[.][0-9]{2} )"
    r"[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# Export files: yyyy-MM-dd HH:mm:ss, yyyy.MM.dd HH:mm:ss or yyyy-MM-ddTHH:mm:ssZ (UTC).
EXPORT_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2} |[0-9]{4}[.][0-9]{2}[.][0-9]{2} )[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    r"|^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)

# Statement records: yyyy.MM.dd HH:mm:ss (date and time already joined by one space).
STATEMENT_TIME = r"^[0-9]{4}[.][0-9]{2}[.][0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_symbol(c: str | Column) -> Column:
    """Delete every lower-case 'm' (the broker's suffix), then upper-case.

    XAUUSDm -> XAUUSD, amzn -> AZN, EURUSD.m -> EURUSD. ; null stays null.
    """
    return F.upper(F.translate(col_(c), "m", ""))


def normalize_side(c: str | Column) -> Column:
    """Lower-case the side without trimming or validating it."""
    return F.lower(col_(c))


def trimmed_side(c: str | Column) -> Column:
    """Side with surrounding spaces removed, so ' buy', 'BUY', 'buy' agree."""
    return F.trim(F.lower(col_(c)))


def is_plain_number(c: str | Column) -> Column:
    return col_(c).rlike(PLAIN_NUMBER)


def to_decimal(c: str | Column, dtype: T.DecimalType) -> Column:
    """Read a plain number as a decimal, rounding half up; anything else is null.

    The shape check comes first because a cast alone would accept padded
    text, and a cast to double would accept 'NaN'.
    """
    c = col_(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast(dtype)).otherwise(
        F.lit(None).cast(dtype))


def _normalised_time(c: Column) -> Column:
    # 2024.03.04 08:15:00 and 2024-03-04T08:15:00Z both become 2024-03-04 08:15:00
    return F.regexp_replace(F.translate(c, ".T", "- "), "Z$", "")


def parse_time_lenient(c: str | Column, pattern: str = EXPORT_TIME) -> Column:
    """Parse a time in one of the accepted shapes; other text becomes null.

    Impossible dates such as 2024-02-30 or hour 25 also become null.
    """
    c = col_(c)
    return F.when(c.rlike(pattern), _normalised_time(c).try_cast("timestamp_ntz"))


def parse_time_strict(c: str | Column, what: str = "time") -> Column:
    """Parse a broker time; null or empty gives null, other bad text fails the job."""
    c = col_(c)
    malformed = F.raise_error(F.concat(F.lit(f"malformed {what}: "), c)).cast("timestamp_ntz")
    return F.when(c != "", F.coalesce(parse_time_lenient(c, BROKER_TIME), malformed))


def is_stopout(stop_loss: str | Column = "stop_loss", exit_price: str | Column = "exit_price") -> Column:
    """A stop-out closes exactly at the stop loss; missing prices never match."""
    sl, px = col_(stop_loss), col_(exit_price)
    return F.coalesce(sl.isNotNull() & px.isNotNull() & (sl == px), F.lit(False))


def is_win(pnl: str | Column = "pnl") -> Column:
    return F.coalesce(col_(pnl) > 0, F.lit(False))


def is_loss(pnl: str | Column = "pnl") -> Column:
    return F.coalesce(col_(pnl) < 0, F.lit(False))


def money_sum(c: str | Column = "pnl") -> Column:
    """Sum of the non-null values, 0 when there are none, as money."""
    from tradelens.schemas import MONEY
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast(MONEY)


def exact_mean(c: Column) -> Column:
    """Mean as a double, from the exact decimal sum divided by the count."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null when whole is 0."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


def account_from_path(path: str | Column) -> Column:
    """The numeric folder holding a file, e.g. mailbox/2000001/x.eml -> 2000001."""
    return F.regexp_extract(col_(path), r"([0-9]+)/[^/]*$", 1).try_cast("bigint")
