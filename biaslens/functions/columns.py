"""Column expressions used across the jobs.

All of these are built from ``pyspark.sql.functions`` so they run inside the
JVM under whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The year movie ages are measured from.
AS_OF_YEAR = 2020

# A valid star rating is a multiple of one half from 0.5 to 5.
MIN_STARS = 0.5
MAX_STARS = 5.0

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_stars(rating) -> Column:
    """True when ``rating`` is a multiple of 0.5 from 0.5 to 5 (false for null)."""
    r = _col(rating)
    return F.coalesce(
        (r >= F.lit(MIN_STARS)) & (r <= F.lit(MAX_STARS)) & (F.floor(r * 2) == r * 2),
        F.lit(False),
    )


def is_valid_rating(rating, timestamp) -> Column:
    """A usable rating: valid stars and a known time."""
    return is_valid_stars(rating) & _col(timestamp).isNotNull()


def release_year(title) -> Column:
    """The four characters before a title's last one, as an integer, when all are ASCII digits.

    ``Name (1995)`` gives 1995 and ``Name (1994-1996)`` gives 1996.  Null, short titles,
    ``(????)`` and a blank after the closing parenthesis give null, without an error.
    """
    t = _col(title)
    n = F.length(t)
    four = F.when(n >= 5, F.substring(t, n - 4, 4))
    return F.when(four.rlike("^[0-9]{4}$"), four.cast("int")).cast("int")


def movie_age(year, as_of_year: int = AS_OF_YEAR) -> Column:
    """Years from release to ``as_of_year``."""
    return (F.lit(as_of_year) - _col(year)).cast("int")


def epoch_to_utc_date(seconds) -> Column:
    """Calendar date (UTC) of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def split_fixed(text, sep: str, n: int, i: int) -> Column:
    """Field ``i`` (0-based) of ``text`` split into at most ``n`` fields on the literal ``sep``.

    The last field keeps the unsplit remainder and missing fields are empty strings.
    """
    parts = F.split(_col(text), _regex_literal(sep), n)
    return F.coalesce(F.get(parts, i), F.lit(""))


def _regex_literal(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch)
    return "".join(out)


def strip_outer_blanks(text) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(_col(text), r"^[ \t]+|[ \t]+$", "")


def clean_line(line) -> Column:
    """Normalise a raw text line: one leading byte-order mark, trailing carriage returns, outer blanks."""
    c = F.regexp_replace(_col(line), "^\ufeff", "")
    c = F.regexp_replace(c, "\r+$", "")
    return strip_outer_blanks(c)


def positive_long(text) -> Column:
    """Digits-only text as a BIGINT from 1 to 2^63-1, else null."""
    t = _col(text)
    v = t.try_cast("bigint")
    return F.when(t.rlike(r"^[0-9]+\z") & (v >= 1), v)


def round_half_away(x, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` does this for doubles)."""
    return F.round(_col(x), digits)


def format_fixed(x, digits: int = 5) -> Column:
    """Text with exactly ``digits`` decimals after rounding half away from zero; null stays null."""
    r = round_half_away(x, digits)
    return F.when(r.isNotNull(), F.format_string(f"%.{digits}f", r))


def parameter_grid(start: float, stop: float, step: float) -> list[float]:
    """Inclusive arithmetic grid ``start, start+step, ...`` that tolerates rounding at the end."""
    n = int((stop - start) / step + 1e-10) + 1
    return [start + step * i for i in range(n)]


def split_genres(genres) -> Column:
    """Pieces of a genre list split on every ``|``; pieces keep case and blanks, empty pieces stay."""
    return F.split(_col(genres), "[|]", -1)
