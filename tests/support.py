"""Helpers for building small test inputs and comparing results."""

import csv
import datetime as dt
import io
from collections import Counter
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from chatterlake.sources.location import Location
from chatterlake.sources.snapshot import TABLE_SCHEMAS
from chatterlake.sqltext import expand_includes

DAY = dt.date(2024, 1, 15)
MIDNIGHT = 1_705_276_800
SNAPSHOT_KINDS = ["typical", "odd", "empty"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def days_ago(days):
    return DAY - dt.timedelta(days=days)


def timestamp_at(seconds):
    """Return the naive UTC timestamp ``seconds`` after the start of DAY."""
    return dt.datetime.combine(DAY, dt.time()) + dt.timedelta(seconds=seconds)


def _to_arrow_table(columns, records):
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(records), schema)


def table(spark, name, records):
    """Create a DataFrame with the schema of a snapshot table. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(TABLE_SCHEMAS[name], records))


def make_df(spark, rows, **columns):
    """Create a DataFrame from tuples with the given column types."""
    return spark.createDataFrame(
        _to_arrow_table(columns, [dict(zip(columns, row)) for row in rows])
    )


def write_snapshot(folder, **tables):
    """Write the given records to a snapshot folder. Unspecified tables are empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(columns, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_snapshot_records(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder, sql):
    """Run DuckDB SQL against a snapshot folder, expanding any included library statements."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.execute(expand_includes(sql))


def to_multiset(rows):
    """Convert rows or a DataFrame to a tuple multiset, rounding floats to 10 significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{cell:.10g}") if isinstance(cell, float) else cell for cell in row
        )
        for row in rows
    )


def assert_matches_statement(result, folder, name):
    cursor = run_sql(folder, f"FROM ${{{name}}}")
    assert result.columns == [column[0] for column in cursor.description]
    actual = to_multiset(result)
    expected = to_multiset(cursor.fetchall())
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def get_file_mtimes(location):
    """Map each data file under a location to its modification time."""
    paths = Path(location.uri.removeprefix("file:")).rglob("part-*")
    return {path: path.stat().st_mtime_ns for path in paths}


def read_plain_parquet(location, columns):
    """Read a folder's Parquet files directly, as an external reader would."""
    files = list(map(str, Path(location.uri.removeprefix("file:")).rglob("*.parquet")))
    return to_multiset(
        files and duckdb.sql(f"SELECT {columns} FROM read_parquet({files})").fetchall()
    )


def stops_at_move(number, write):
    """Run ``write``, failing all file moves after the first ``number``. Return True if interrupted."""
    move_counter = count()
    original_move_to = Location.move_to

    def move_or_fail(source, target):
        if next(move_counter) >= number:
            raise InterruptedError("power cut")
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_fail):
        try:
            write()
        except InterruptedError:
            return True
    return False


def parse_csv_records(content):
    """Parse CSV bytes with Python's ``csv`` module, skipping blank records."""
    text = io.StringIO(content.decode("utf-8", "ignore"), newline="\n")
    return [record for record in csv.reader(text) if record]


def parse_csv_dicts(content):
    """Parse CSV bytes into one dict per data record, keyed by header name."""
    header, *records = parse_csv_records(content) or [[]]
    return [dict(zip(header, record + [None] * len(header))) for record in records]


def item(seq, item_id, **fields):
    """Build a valid HN story dated DAY, with ``fields`` overriding the defaults."""
    defaults = {
        "run_day": DAY,
        "time": MIDNIGHT,
        "type": "story",
        "fetched_at": timestamp_at(90_000),
    }
    return {"seq": seq, "id": item_id, **defaults, **fields}


def make_x_row(seq, name, **fields):
    """Build a valid tweet dated DAY, with ``fields`` overriding the defaults."""
    return {
        "seq": seq,
        "user_name": name,
        "run_day": DAY,
        "date": "2024-01-15 10:00:00",
        **fields,
    }


def make_post(post_id, **fields):
    """Build a stored story dated DAY, with ``fields`` overriding the defaults."""
    return {
        "post_id": post_id,
        "run_day": DAY,
        "created_at": timestamp_at(0),
        "post_type": "story",
        **fields,
    }


def user(name, platform, **fields):
    return {
        "username": name,
        "platform": platform,
        "user_id": f"{platform}-{name}",
        **fields,
    }
