"""Helpers for building small tables and comparing results."""

import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.functions.genres import GENRES
from halfstar.sources.tables import SCHEMAS, create_local_table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples, using the schema of the input table `name`."""
    fields = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in fields)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir, **tables):
    """Write input tables from tuples as Parquet files and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def make_dataframe(spark, name, rows):
    """Build a DataFrame from tuples, using the schema of the input table `name`."""
    return create_local_table(spark, rows, SCHEMAS[name])


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert two DataFrames or Arrow tables match in columns, types and rows (in any row order)."""
    tables = [
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    ]
    assert tables[0].schema.names == tables[1].schema.names
    assert tables[0].schema.types == tables[1].schema.types
    pd.testing.assert_frame_equal(
        *map(_to_sorted_pandas, tables), rtol=0, atol=tolerance
    )


def _to_sorted_pandas(table):
    pdf = table.to_pandas(integer_object_nulls=True)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_index = pdf.round(6).sort_values([field.name for field in sort_fields]).index
    return pdf.loc[sorted_index].reset_index(drop=True)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def load_valid_ratings(data_dir):
    """Load ratings into pandas, keeping only half-star values from 0.5 to 5."""
    ratings = pd.read_parquet(f"{data_dir}/ratings.parquet")
    return ratings[ratings.rating.isin(np.arange(1, 11) / 2)].reset_index(drop=True)


def load_movie_indicators(data_dir):
    """Load `year` and 0/1 genre and decade indicators into pandas, indexed by movie id."""
    rows = {}
    for movie in pq.read_table(f"{data_dir}/movies.parquet").to_pylist():
        match = re.search(r"\(([1|2][0|9][0-9][0-9])\)", movie["title"] or "")
        year = int(match[1]) if match and match[1].isdigit() else np.nan
        decade = np.clip(year // 10 * 10, 1910, 2000)
        rows[movie["movie_id"]] = {
            "year": year,
            **{genre: float(genre in (movie["genres"] or "")) for genre in GENRES},
            **{f"{start}s": float(decade == start) for start in range(1910, 2010, 10)},
        }
    return pd.DataFrame.from_dict(rows, orient="index")


def reference_effects(train, rows, movie_penalty, user_penalty):
    """Compute the global mean and each row's regularized movie and user effects in pandas."""
    mean = train.rating.mean()
    by_movie = (train.rating - mean).groupby(train.movie_id)
    movie_effects = by_movie.sum() / (by_movie.size() + movie_penalty)
    by_user = (train.rating - mean - train.movie_id.map(movie_effects)).groupby(
        train.user_id
    )
    user_effects = by_user.sum() / (by_user.size() + user_penalty)
    return (
        mean,
        rows.movie_id.map(movie_effects).fillna(0),
        rows.user_id.map(user_effects).fillna(0),
    )


def rmse(predictions, ratings):
    """Return the root mean squared error between two arrays or series."""
    return float(np.sqrt(np.mean((np.asarray(predictions) - np.asarray(ratings)) ** 2)))


def find_large_shuffle_keys(*dfs):
    """Return the keys of hash shuffles that use more than the session's eight partitions."""
    plans = " ".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    shuffles = re.findall(
        r"hashpartitioning\(([^()]*), (\d+)\)", re.sub(r"#\d+L?", "", plans)
    )
    return {keys for keys, n_partitions in shuffles if int(n_partitions) > 8}


def spy_on_first_argument(monkeypatch, module, name):
    """Patch a module's function and return a list that records each call's first argument."""
    calls, original = [], getattr(module, name)

    def spy(first_arg, *args, **kwargs):
        calls.append(first_arg)
        return original(first_arg, *args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return calls
