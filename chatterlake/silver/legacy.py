"""Migrate a legacy lake written by single-node jobs, with string timestamps and schema drift."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.model import POST_SCHEMA, USER_SCHEMA, USER_KEY
from chatterlake.session import run_concurrently
from chatterlake.sources.lake import Lake
from chatterlake.sources.location import Location
from chatterlake.sources.mixed_parquet import read_mixed_schemas
from chatterlake.sources.table import Table

_DAY_PARTITION_COLUMNS = {"year": "int", "month": "int", "day": "int"}


def import_lake(legacy_root: str, lake: Lake) -> dict[str, int]:
    """Cast and import legacy posts and users into ``lake``; return the rows added per table.

    The legacy lake has ``silver/posts`` partitioned by year, month and day, and ``silver/users``
    by platform. It is never modified, and all its Parquet footers are validated before the first
    write. Rows are neither filtered nor trimmed, but keys already in ``lake`` are skipped, so the
    import is idempotent, even after later daily runs. A missing table is treated as empty; a
    missing lake raises an error.
    """
    if not Location(lake.spark, legacy_root).exists():
        raise FileNotFoundError(f"no lake at {legacy_root}")
    legacy = Location(lake.spark, legacy_root) / "silver"
    if legacy.qualified == (lake.root / "silver").qualified:
        raise ValueError("the old and the new lake must be different folders")
    posts = read_mixed_schemas(
        legacy / "posts",
        {**POST_SCHEMA, **_DAY_PARTITION_COLUMNS},
        list(_DAY_PARTITION_COLUMNS),
    )
    posts = posts.withColumn("run_day", F.make_date(*_DAY_PARTITION_COLUMNS))
    users = read_mixed_schemas(legacy / "users", USER_SCHEMA, ["platform"])
    imports = {
        "posts": partial(_append_missing, lake.posts, posts, lake.posts.taken_keys),
        "users": partial(
            _append_missing, lake.users, users, lambda: lake.users.read()[USER_KEY]
        ),
    }
    return dict(zip(imports, run_concurrently(lake.spark, imports.values())))


def _append_missing(
    table: Table, rows: DataFrame, taken_keys: Callable[[], DataFrame]
) -> int:
    """Append rows with new keys using a null-safe anti join. A new table needs no shuffle."""
    basis = table.basis()
    existing_keys = taken_keys()
    stored_keys = existing_keys.toDF(
        *[f"stored_{key}" for key in existing_keys.columns]
    )
    keys_match = [
        F.col(key).eqNullSafe(F.col(f"stored_{key}")) for key in existing_keys.columns
    ]
    new_rows = rows.join(stored_keys, keys_match, "left_anti")
    return table.append(new_rows, regroup=table.location.exists(), basis=basis).rows
