"""Read Parquet tables whose files have inconsistent schemas.

Writers that infer types per file store integer columns containing nulls as doubles, and omit
all-null columns or leave them untyped. Spark uses one schema per scan, so files are grouped by
footer schema and each group is scanned separately. Executors list the files and read the footers
in a single query, regardless of the number of files.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chatterlake.functions.numbers import to_bigint
from chatterlake.model import Columns, to_ddl
from chatterlake.operators.keyed import union_all
from chatterlake.sources.location import Location
from chatterlake.sources.scratch import discard, materialize
from chatterlake.sources.table import STRICT_READ_OPTIONS, create_literal_df

# The types Spark uses when reading unsigned integers.
_UNSIGNED_TO_SPARK_TYPE = {
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
}


def read_mixed_schemas(
    table: Location, columns: Columns, partition_by: Sequence[str]
) -> DataFrame:
    """Read a partitioned table and cast it to ``columns``, including the partition columns.

    Missing columns are null. Doubles cast to bigint become null on overflow, and strings that
    cannot be parsed as the target type become null. A partition like ``platform=`` has the empty
    string as its value. Unreadable files raise an error even if the session is configured to
    ignore them. A missing table is read as empty.
    """
    spark = table.spark
    partition_ddl = to_ddl({name: columns[name] for name in partition_by})
    folders = table.glob("/".join(f"{name}=*" for name in partition_by))
    path_groups = defaultdict(list)
    for folder, path, schema in _discover_schemas(
        table, folders, columns.keys() - set(partition_by)
    ):
        # Spark's partition discovery rejects empty values, so read those folders separately.
        path_groups[schema, folder if "=/" in f"{folder}/" else None].append(
            (table / path).pattern
        )

    def read_group(schema: str, folder: str | None, paths: list[str]) -> DataFrame:
        reader = spark.read.schema(f"{schema}{partition_ddl}").options(
            **STRICT_READ_OPTIONS
        )
        if folder is None:
            df = reader.option("basePath", table.uri).parquet(*paths)
        else:
            partition_values = (
                F.lit(unquote(part.partition("=")[2])) for part in folder.split("/")
            )
            df = reader.parquet(*paths, recursiveFileLookup=True)
            df = df.withColumns(dict(zip(partition_by, partition_values)))
        source_types = dict(df.dtypes)
        return df.select(
            *[
                _cast_column(name, source_types.get(name), dtype)
                for name, dtype in columns.items()
            ]
        )

    scans = [read_group(*group_key, paths) for group_key, paths in path_groups.items()]
    return union_all(scans) if scans else create_literal_df(spark, [], columns)


def _discover_schemas(
    table: Location, folders: Sequence[str], column_names: Collection[str]
) -> list[tuple]:
    """Return (folder, path, schema) per folder, or per file where a folder's schemas differ."""
    if not folders:
        return []
    footers_df = materialize(
        _read_footer_schemas(table, folders, column_names), "footers"
    )
    uniformity_df = footers_df.groupBy("folder").agg(
        F.expr("min(schema) = max(schema) AS is_uniform")
    )
    path = F.expr("IF(is_uniform, folder, folder || '/' || file)")
    schema_rows = (
        footers_df.join(uniformity_df, "folder")
        .select("folder", path, "schema")
        .distinct()
        .collect()
    )
    discard(footers_df)
    return sorted(schema_rows)


def _read_footer_schemas(
    table: Location, folders: Sequence[str], column_names: Collection[str]
) -> DataFrame:
    """Return ``folder``, ``file`` and ``schema`` per file, limited to typed ``column_names``."""
    uri = table.arrow_uri
    unsigned_types = _UNSIGNED_TO_SPARK_TYPE
    sorted_columns = sorted(column_names)

    # Nested functions are pickled by value, so executors do not need this package installed.
    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for folder in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            file_infos = file_system.get_file_info(FileSelector(f"{root}/{folder}"))
            if files := [
                info.base_name for info in file_infos if info.base_name[0] not in "_."
            ]:
                yield pa.record_batch({"folder": [folder] * len(files), "file": files})

    def read_schema_ddl(file_system: FileSystem, path: str) -> str:
        try:
            schema = pq.read_schema(path, filesystem=file_system)
        except (OSError, pa.ArrowException) as error:
            raise OSError(f"cannot read {path}: {error}") from error
        arrow_types = {
            name: schema.field(name).type
            for name in sorted_columns
            if name in schema.names
        }
        return "".join(
            f"`{name}` {unsigned_types.get(str(dtype)) or from_arrow_type(dtype).simpleString()}, "
            for name, dtype in arrow_types.items()
            if not pa.types.is_null(dtype)
        )

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = (
                "/".join([root, row["folder"], row["file"]])
                for row in batch.to_pylist()
            )
            schemas = [read_schema_ddl(file_system, path) for path in paths]
            yield batch.append_column("schema", pa.array(schemas, pa.string()))

    n_tasks = table.spark.sparkContext.defaultParallelism
    return (
        create_literal_df(
            table.spark, [{"folder": name} for name in folders], {"folder": "string"}
        )
        .repartition(n_tasks, "folder")
        .mapInArrow(list_files, "folder string, file string")
        .repartition(n_tasks, "folder", "file")
        .mapInArrow(read_footers, "folder string, file string, schema string")
    )


def _cast_column(name: str, source_type: str | None, target_type: str) -> Column:
    value = F.lit(None) if source_type is None else F.col(name)
    if source_type in ("float", "double") and target_type == "bigint":
        return to_bigint(value).alias(name)
    return value.try_cast(target_type).alias(name)
