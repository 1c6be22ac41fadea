"""Reference SQL for the `catalogue` queries."""

from halfstar.functions.genres import GENRES, NO_GENRES, flag_column_name
from halfstar.functions.titles import DECADES
from halfstar.plans.common_sql import (
    VALID_RATINGS_CTE,
    GENRE_FLAGS,
    RATING_DATE,
    catalogue,
)

_TAGS_CTE = """pieces AS (
    SELECT movie_id, unnest(tags) AS tag, generate_subscripts(tags, 1)::INT AS position
    FROM (SELECT movie_id, [tag FOR tag IN string_split(genres, '|') IF tag <> ''] AS tags
          FROM movies))"""

_WHOLE_TAG_COLUMNS = ", ".join(
    f"contains('|' || genres || '|', '|{tag}|') AS \"{flag_column_name(tag)}\""
    for tag in (NO_GENRES, *GENRES)
)
_DECADE_FLAGS = ", ".join(
    f"coalesce(decade = '{label}', false) AS d{label}" for label in DECADES
)

MOVIE_ATTRIBUTES = f"""
WITH {catalogue()}
SELECT movie_id, release_year, decade, {GENRE_FLAGS} FROM catalogue"""

WHOLE_TAG_FLAGS = f"SELECT movie_id, {_WHOLE_TAG_COLUMNS} FROM movies"

MOVIE_TAGS = f"WITH {_TAGS_CTE} SELECT movie_id, position, tag FROM pieces"

GENRE_VOCABULARY = f"""
WITH {_TAGS_CTE}
SELECT tag, count(*) AS n_uses, row_number() OVER (ORDER BY tag)::INT AS place
FROM pieces GROUP BY tag"""

GENRE_BRIDGE = f"""
WITH {_TAGS_CTE}
SELECT movie_id, tag, list_contains(string_split(genres, '|'), tag) AS whole_tag
FROM movies JOIN (SELECT DISTINCT tag FROM pieces) ON contains(genres, tag)"""

RATINGS_ENRICHED = f"""
WITH {catalogue()}
SELECT ratings.*, {RATING_DATE} AS rating_date, title, genres, release_year, decade
FROM ratings LEFT JOIN catalogue USING (movie_id)"""

DECADE_DUMMIES = f"""
WITH {VALID_RATINGS_CTE}, {catalogue()}
SELECT counted.*, release_year, {_DECADE_FLAGS}
FROM counted LEFT JOIN catalogue USING (movie_id)"""
