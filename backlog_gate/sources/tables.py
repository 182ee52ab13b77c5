"""Readers and writers for the tables and reports passed between pipeline stages.

Stages write Parquet. CSV with a header is used to exchange tables with users and external scorers.
Writers overwrite only previous output, so jobs are safe to rerun.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from backlog_gate.errors import DataCheckError
from backlog_gate.execution import repartition_by_cores
from backlog_gate.functions.csv import (
    QUOTING,
    first_parse_error,
    first_record,
    join_fields,
    parse_record,
    split_fields,
    split_records,
)
from backlog_gate.functions.values import (
    MISSING_MARKERS,
    folder_name,
    is_bad_number,
    to_number_lenient,
)
from backlog_gate.operators.columns import (
    missing_as_null,
    quoted,
    source_order,
    with_columns_evaluated_once,
)
from backlog_gate.operators.ordering import explode_by_k, number_rows
from backlog_gate.storage import (
    has_success_marker,
    materialize,
    create_overwrite_writer,
)

# Integer columns produced by the stages, cast back to their types when read from CSV.
_INTEGER_COLUMN_TYPES = {
    "record_no": "long",
    "row_no": "long",
    "text_len": "int",
    "priority_ordinal": "int",
}

# Cap the size of output files, since the reader loads one whole CSV file into memory at a time.
_RECORDS_PER_CSV_FILE = 100_000


def is_csv(path: str) -> bool:
    """Return whether the path has a CSV extension. Other paths are treated as Parquet."""
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def with_row_numbers(scan_df: DataFrame) -> DataFrame:
    """Add ``row_no`` to a file scan, ordered by file path and then by position within the file.

    A scan that already has source order columns is returned unchanged.
    """
    if source_order(scan_df):
        return scan_df
    order_cols = {
        "_file": F.input_file_name(),
        "_block": F.input_file_block_start(),
        "_line": F.monotonically_increasing_id(),
    }
    return number_rows(
        scan_df.withColumns(order_cols), list(order_cols), "row_no"
    ).drop(*order_cols)


def read_stage_table(
    spark: SparkSession, path: str, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Read CSV with a header into string columns, converting missing values to null.

    Column names are case-sensitive, and only the first of any duplicates is kept. Raises
    `DataCheckError` if a file is malformed or headers differ between files. If no file has a
    header, the result has no columns.
    """
    records, columns = _read_records(spark, path, markers)
    return records.select(*(value.alias(name) for name, value in columns.items()))


def read_score_table(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV like `read_stage_table`, inferring each column's type from all of its values.

    Integer columns without nulls become bigint, other numeric columns become double, and the rest
    remain strings. Spark's schema inference would treat a null marker such as ``N/A`` as text.
    """
    records, columns = _read_records(spark, path)

    def build_type_checks(value: Column) -> Column:
        is_integer = F.isnotnull(value.try_cast("long"))
        return F.struct(F.every(is_integer), F.every(~is_bad_number(value)))

    (type_flags,) = records.agg(
        F.array(*map(build_type_checks, columns.values()))
    ).first()
    numeric_cols = {
        name: value.cast("long") if all_integer else to_number_lenient(value)
        for (name, value), (all_integer, all_numeric) in zip(
            columns.items(), type_flags
        )
        if all_numeric
    }
    return records.select(
        *(value.alias(name) for name, value in (columns | numeric_cols).items())
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage's output. CSV row order is significant, so it is preserved as ``row_no``."""
    if not is_csv(path):
        return spark.read.parquet(path)
    records, columns = _read_records(spark, path)
    columns |= {
        name: columns[name].cast(_INTEGER_COLUMN_TYPES[name])
        for name in columns
        if name in _INTEGER_COLUMN_TYPES
    }
    select_cols = [value.alias(name) for name, value in columns.items()]
    if source_order(df := records.select(*select_cols)):
        return df
    return number_rows(records, ["_file", "_index"], "row_no").select(
        *select_cols, "row_no"
    )


def raise_if_malformed_files(errors_df: DataFrame) -> None:
    """Raise `DataCheckError` if ``errors_df`` contains any (file name, error) rows."""
    if errors_by_file := dict(errors_df.take(20)):
        raise DataCheckError(f"Some CSV files can't be read: {errors_by_file}")


def _read_records(
    spark: SparkSession, path: str, markers: Sequence[str] = MISSING_MARKERS
) -> tuple[DataFrame, dict[str, Column]]:
    """Parse and validate CSV files once, returning materialized records and a name-to-column map.

    Fields are stored by position, since Spark resolves column names case-insensitively.
    """
    files = spark.read.text(path, wholetext=True)
    headers = with_columns_evaluated_once(files, header=first_record("value")).filter(
        "header != ''"
    )
    (header,) = headers.select(split_fields(F.col("header"))).first() or [[]]
    fields = [f"_{position}" for position in range(max(len(header), 1))]
    partition_cols = [name for name in files.columns[1:] if name not in header]

    split_df = with_columns_evaluated_once(
        files.withColumn("_file", F.input_file_name()),
        _records=split_records("value", len(fields)),
    )
    header_mismatch = split_fields(F.get("_records", 0)) != F.lit(header).cast(
        "array<string>"
    )
    error = F.coalesce(
        F.when(header_mismatch, "other_header"),
        first_parse_error("_records", len(fields)),
    )
    valid_records = F.when(F.isnull("_fault"), F.col("_records"))
    parsed_record = parse_record(
        "_record", ", ".join(f"{field} string" for field in fields)
    )
    records = materialize(
        with_columns_evaluated_once(split_df, _fault=error)
        .select("*", F.posexplode_outer(valid_records).alias("_index", "_record"))
        .filter("_index > 0 OR _fault IS NOT NULL")
        .select(
            *partition_cols,
            "_file",
            "_index",
            "_fault",
            F.inline(F.array(parsed_record)),
        )
    )
    raise_if_malformed_files(records.select("_file", "_fault").dropna())

    columns = {
        name or f"_c{header.index(name)}": fields[header.index(name)] for name in header
    }
    columns |= {name: name for name in partition_cols}
    return missing_as_null(records, fields, markers), {
        k: F.col(v) for k, v in columns.items()
    }


def write_stage_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write CSV files with headers, preserving whitespace and serializing nested values as JSON."""
    json_cols = {
        field.name: F.to_json(quoted(field.name))
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    }
    writer = create_overwrite_writer(df.withColumns(json_cols), path).partitionBy(
        *partition_by
    )
    writer.options(**QUOTING, maxRecordsPerFile=_RECORDS_PER_CSV_FILE).csv(
        path,
        header=True,
        lineSep="\n",
        quoteAll=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    create_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(quoted, df.columns)) if partition_by else stored_df


def write_per_k(top_k_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by set size (e.g. ``k=50``) in a single pass."""
    return write_table(top_k_df, path, partition_by=["k"])


def write_csv_per_k(top_k_df: DataFrame, path: str, *order: Column | str) -> None:
    """Write CSV partitioned by ``k``, with rows sorted by ``order``."""
    write_stage_table(top_k_df.orderBy("k", *order), path, partition_by=["k"])


def write_top_sets_csv(
    ranked: DataFrame, ks: Sequence[int], position: str, path: str, *order: Column | str
) -> None:
    """Write rows with ``position`` <= k as sorted CSV for each k, shuffling each row only once."""
    top_k_df = explode_by_k(ranked.repartitionByRange(*order), ks, position)
    write_stage_table(
        top_k_df.sortWithinPartitions("k", *order), path, partition_by=["k"]
    )


def write_csv_per_group(
    headers: DataFrame, records: DataFrame, group_col: str, path: str
) -> None:
    """Write CSV files with a separate schema per group, partitioned as ``GROUP=VALUE/part=N``.

    ``headers`` has each group's ``fields``; ``records`` has ``fields`` and a 1-based ``record_no``.
    Large groups are split into several parts, each with its own header row.
    """
    records = records.withColumn(
        "part", F.expr(f"record_no div {_RECORDS_PER_CSV_FILE}")
    )
    partitions = (
        records.select(group_col, "part")
        .union(headers.select(group_col, F.lit(0)))
        .distinct()
    )
    lines = (
        records.unionByName(
            headers.join(partitions, group_col).withColumn("record_no", F.lit(0))
        )
        .repartition(group_col, "part")
        .sortWithinPartitions(group_col, "part", "record_no")
        .select(group_col, "part", join_fields("fields"))
    )
    create_overwrite_writer(lines, path).partitionBy(group_col, "part").text(path)


def write_report(report: DataFrame, path: str) -> None:
    """Write a report as JSON Lines, including null fields."""
    create_overwrite_writer(report, path).json(path, ignoreNullFields=False)


def write_report_per(reports: DataFrame, group_col: str, path: str) -> None:
    """Write JSON reports partitioned by ``group_col``, as ``report=VALUE``."""
    partitioned_df = _repartition_by_folder(reports, group_col, "report")
    create_overwrite_writer(partitioned_df, path).partitionBy("report").json(
        path, ignoreNullFields=False
    )


def write_per_group_and_k(top_k_df: DataFrame, group_col: str, path: str) -> None:
    """Write Parquet partitioned by ``group_col`` and set size, as ``folder=VALUE/k=K``."""
    create_overwrite_writer(
        _repartition_by_folder(top_k_df, group_col, "folder"), path
    ).parquet(path, partitionBy=["folder", "k"])


def _repartition_by_folder(
    df: DataFrame, group_col: str, partition_col: str
) -> DataFrame:
    """Derive ``partition_col`` from ``group_col`` and repartition by it for one file per value."""
    return repartition_by_cores(
        df.withColumn(partition_col, folder_name(F.col(group_col).cast("string"))),
        partition_col,
    )


def reuse_or_compute(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, building and writing it first if it has no success marker.

    A partially written table is rebuilt. A complete table is reused regardless of its age.
    """
    return (
        spark.read.parquet(path)
        if has_success_marker(spark, path)
        else write_table(build(), path)
    )
