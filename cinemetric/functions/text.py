"""Text parsing expressions for ``::``-delimited deliveries and titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "::"

# Text of the bracket pair that ends a title, when it is non-empty and holds
# no bracket itself: 'A (b) (1995)' -> '1995', 'A (TV)' -> 'TV'.  \z anchors at
# the very end, so a trailing space or line break gives no year.
RELEASE_YEAR_PATTERN = r"[(]([^()]+)[)]\z"

# A base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number with '.' as the separator and no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_delimiter(line, replacement: str = "\t") -> Column:
    """Replace every '::' with ``replacement``, left to right without overlap."""
    return F.replace(_col(line), F.lit(DELIMITER), F.lit(replacement))


def strip_trailing_cr(line) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_fixed(line, n: int = 3) -> Column:
    """Split into exactly ``n`` fields on '::'; the last keeps the remainder.

    Missing fields are empty strings, never null.
    """
    parts = F.split(_col(line), DELIMITER, n)
    return F.array(*[F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)])


def parse_long(text) -> Column:
    """Base-10 64-bit integer, or null if the text is not one (no error)."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def parse_decimal(text) -> Column:
    """Decimal number with a '.' separator as a double, else null ('NaN' is null)."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def extract_release_year(title) -> Column:
    """Text inside the bracket pair that ends the title, or null."""
    return F.nullif(F.regexp_extract(_col(title), RELEASE_YEAR_PATTERN, 1), F.lit(""))


def ending_bracket_pair(title) -> Column:
    """The bracket pair that ends the title, brackets included, or null.

    The pair may be empty and may hold other pairs: 'A ()' gives '()' and
    'A (b (1995))' gives '(b (1995))'.  It begins at the last '(' after which as
    many brackets open as close.  A ')' that closes nothing is no pair.
    """
    t = _col(title)
    plain = F.regexp_extract(t, r"([(][^()]*[)])\z", 1)

    def balanced(at: Column) -> Column:
        rest = F.substring(t, at, F.length(t))
        return rest.startswith("(") & (F.length(F.replace(rest, F.lit("("))) == F.length(F.replace(rest, F.lit(")"))))

    begin = F.array_max(F.filter(F.sequence(F.lit(1), F.length(t)), balanced))
    return F.when(plain != "", plain).when(t.endswith(")"), F.substring(t, begin, F.length(t)))


def strip_enclosing(text) -> Column:
    """Drop the first and last character (code points)."""
    t = _col(text)
    return F.substring(t, F.lit(2), F.greatest(F.length(t) - 2, F.lit(0)))
