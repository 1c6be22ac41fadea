"""Column expressions for genres, which the catalogue stores as pipe-delimited tags."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard genres, and the placeholder tag for movies without a genre.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "IMAX",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)
NO_GENRES = "(no genres listed)"

# Genres whose display name differs from their tag.
DISPLAY_NAMES = {"Film-Noir": "Film Noir"}


def flag_column_name(tag: str) -> str:
    """Return the indicator column name for a tag, e.g. `scifi` for 'Sci-Fi'."""
    return "nogenres" if tag == NO_GENRES else re.sub(r"\W", "", tag).lower()


def tags(genres_col: str = "genres") -> Column:
    """Split a pipe-delimited string into non-empty tags, without normalizing or deduplicating."""
    return F.array_remove(F.split(genres_col, r"\|"), "")


def tag_flags(
    vocabulary: Sequence[str] = (NO_GENRES, *GENRES),
    genres_col: str = "genres",
    whole_tags: bool = False,
) -> dict[str, Column]:
    """Return one indicator per vocabulary tag, keyed by column name; null for null input.

    Tags are matched as case-sensitive substrings, so 'Live-Action' sets `action`. With
    `whole_tags`, a tag must exactly match one of the movie's tags.
    """
    names = [flag_column_name(tag) for tag in vocabulary]
    if "" in names or len(set(names)) < len(names):
        raise ValueError(
            f"The tags {list(vocabulary)} do not give distinct column names"
        )
    if whole_tags:
        movie_tags = tags(genres_col)
        return {
            name: F.array_contains(movie_tags, tag)
            for name, tag in zip(names, vocabulary)
        }
    text = F.col(genres_col)
    return {name: text.contains(tag) for name, tag in zip(names, vocabulary)}


def genre_mask(genres_col: str = "genres") -> Column:
    """Return a bitmask with bit i set if the string contains `GENRES[i]`; 0 for null.

    Joins and shuffles can carry the four-byte mask instead of the string; `bit_or` merges masks.
    """
    bits = (
        f"if(contains({genres_col}, '{genre}'), {1 << i}, 0)"
        for i, genre in enumerate(GENRES)
    )
    return F.expr(" | ".join(bits))


def display_name(genre_col: str = "genre") -> Column:
    """Return the genre's display name."""
    name_map = F.create_map(
        *(F.lit(text) for pair in DISPLAY_NAMES.items() for text in pair)
    )
    return F.coalesce(F.try_element_at(name_map, genre_col), genre_col)
