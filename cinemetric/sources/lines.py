"""Parsing of ``::``-delimited delivery lines into typed rows.

Two readings of a rating line exist:

* ``scan_rating_fields`` is lenient: four typed columns, a field that is
  absent or not a number of its type becoming null;
* ``parse_rating_line`` is strict: a line is good only with exactly four
  fields, integer ids and time, and a decimal rating in [0.5, 5]; every other
  line gets a reason and goes to quarantine.

Catalogue lines split at the first two delimiters only, so titles and
genres keep any further ``::`` and quotes are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.functions.text import (
    DELIMITER,
    extract_release_year,
    parse_decimal,
    parse_long,
    split_fixed,
    strip_trailing_cr,
)

RATING_FIELDS = ["user_id", "film_id", "rating", "ts"]

RATING_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("film_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)


def _field(parts: Column, i: int) -> Column:
    return F.trim(F.get(parts, i))


def scan_rating_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Four typed columns per line; bad or absent fields are null, extra fields ignored."""
    parts = F.split(strip_trailing_cr(F.col(line)), DELIMITER, -1)
    return lines.withColumns(
        {
            "user_id": parse_long(_field(parts, 0)),
            "film_id": parse_long(_field(parts, 1)),
            "rating": parse_decimal(_field(parts, 2)),
            "ts": parse_long(_field(parts, 3)),
        }
    )


def parse_rating_line(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the four typed fields and ``reason`` (null for a good line)."""
    clean = strip_trailing_cr(F.col(line))
    parts = F.split(clean, DELIMITER, -1)
    f = [_field(parts, i) for i in range(4)]
    uid, fid, rating, ts = parse_long(f[0]), parse_long(f[1]), parse_decimal(f[2]), parse_long(f[3])
    reason = (
        F.when(F.trim(clean) == F.lit(""), F.lit("empty line"))
        .when(F.size(parts) != 4, F.lit("expected 4 fields"))
        .when(uid.isNull(), F.lit("bad user_id"))
        .when(fid.isNull(), F.lit("bad film_id"))
        .when(rating.isNull(), F.lit("bad rating"))
        .when(ts.isNull(), F.lit("bad ts"))
        .when(~rating.between(0.5, 5.0), F.lit("rating out of range"))
    )
    return lines.withColumns({"user_id": uid, "film_id": fid, "rating": rating, "ts": ts, "reason": reason})


def scan_item_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """``f1, f2, f3``: the line (one trailing CR removed) split at the first two '::'; not trimmed."""
    a = split_fixed(strip_trailing_cr(F.col(line)), 3)
    return lines.withColumns({"f1": a[0], "f2": a[1], "f3": a[2]})


def parse_catalogue_line(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed film fields and ``reason`` (null for a good line).

    A line is good when its trimmed first field is a base-10 integer and its
    trimmed second field is non-empty.
    """
    a = split_fixed(strip_trailing_cr(F.col(line)), 3)
    f1, f2, f3 = F.trim(a[0]), F.trim(a[1]), F.trim(a[2])
    film_id = parse_long(f1)
    reason = (
        F.when(F.trim(strip_trailing_cr(F.col(line))) == F.lit(""), F.lit("empty line"))
        .when(film_id.isNull(), F.lit("bad film_id"))
        .when(f2 == F.lit(""), F.lit("empty title"))
    )
    return lines.withColumns(
        {
            "film_id": film_id,
            "title": f2,
            "genres": f3,
            "release_year": extract_release_year(f2),
            "reason": reason,
        }
    )
