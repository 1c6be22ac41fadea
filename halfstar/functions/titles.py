"""Release year and decade, parsed from a movie's title."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a release year in parentheses. The pipes are literals inside the character classes.
YEAR_PATTERN = r"\([1|2][0|9][0-9][0-9]\)"

# Years outside this range are clamped to the first or last decade.
FIRST_DECADE = 1910
LAST_DECADE = 2000
DECADES = tuple(f"{start}s" for start in range(FIRST_DECADE, LAST_DECADE + 10, 10))


def release_year(title_col: str = "title") -> Column:
    """Extract the year from the first `YEAR_PATTERN` match; null if that match contains a pipe.

    The pattern matches 400 distinct years, which bounds the size of any table keyed by year.
    """
    year_match = F.regexp_extract(title_col, YEAR_PATTERN, 0)
    return F.regexp_substr(year_match, F.lit("[0-9]{4}")).cast("int")


def decade_index(year_col: str = "release_year") -> Column:
    """Return the index of the year's decade in `DECADES`; null for a null year."""
    clamped = f"least(greatest({year_col}, {FIRST_DECADE}), {LAST_DECADE})"
    return F.expr(
        f"if({year_col} IS NULL, NULL, int(({clamped} - {FIRST_DECADE}) div 10))"
    )


def decade(year_col: str = "release_year") -> Column:
    """Return the year's decade label, e.g. '1990s'; null for a null year."""
    return F.get(F.expr(f"array{DECADES}"), decade_index(year_col))


def decade_flags(year_col: str = "release_year") -> dict[str, Column]:
    """Return the indicator columns `d1910s` to `d2000s`; all are false for a null year."""
    index = decade_index(year_col)
    return {f"d{label}": index.eqNullSafe(i) for i, label in enumerate(DECADES)}
