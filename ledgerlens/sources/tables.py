"""Readers for job inputs. Each raises ``FileNotFoundError`` if its input is missing."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regexp_replace, when

from ledgerlens.functions.numbers import parse_number, parse_integer
from ledgerlens.functions.times import parse_time
from ledgerlens.schema import MISSING_TOKENS, TRANSACTION_HEADERS, require_columns
from ledgerlens.sources import files
from ledgerlens.sources.outputs import CSV_READ_OPTIONS, SCHEMA_FILE, resolve
from ledgerlens.sources.scratch import materialize

ROW_POSITION = "row_position"
QUOTE_BLOCK_LINES = 1 << 16
_MIN_SPLIT_BYTES = 4 << 20


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet file or directory, optionally with an explicit schema."""
    reader = spark.read.schema(schema) if schema else spark.read
    return _load(spark, reader.format("parquet"), path)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_parquet(spark, get_table_path(data_dir, name), schema)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to split across all cores, to parallelize expensive parsing.

    Larger scans are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < parallelism and files.is_smaller_than(
        df, parallelism * _MIN_SPLIT_BYTES
    ):
        return df.repartition(parallelism)
    return df


def with_row_position(df: DataFrame) -> DataFrame:
    """Add the file path hash and row index to a Parquet scan to distinguish duplicates. Stable across task retries."""
    return df.withColumn(
        ROW_POSITION,
        expr(
            "named_struct('file', xxhash64(_metadata.file_path), 'row', _metadata.row_index)"
        ),
    )


def read_csv(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read CSV columns by header name and cast them to ``types``. Unparseable values become null.

    Source feed headers such as ``CustomerId`` are also accepted. Multiline fields are supported only for job
    outputs, which span many files; an external input may be a single file that must remain splittable.
    ``MISSING_TOKENS`` such as ``NA`` become null only in external inputs, so job outputs round-trip losslessly.
    """
    path = resolve(spark, path)
    reader = spark.read.format("csv").options(**CSV_READ_OPTIONS, enforceSchema=False)
    is_job_output = files.exists(spark, f"{path}/{SCHEMA_FILE}")
    raw_df = _load(spark, reader.option("multiLine", is_job_output), path)
    raw_df = raw_df.withColumnsRenamed(
        {header: name for name, header in TRANSACTION_HEADERS.items()}
    )
    require_columns(raw_df, types, "CSV")
    if not is_job_output:
        raw_df = raw_df.withColumns(
            {name: when(~col(name).isin(*MISSING_TOKENS), col(name)) for name in types}
        )
    return raw_df.select(
        *[
            _cast_column(name, data_type).alias(name)
            for name, data_type in types.items()
        ]
    )


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read scoring requests from JSON Lines files, keyed by ``file_name`` and ``line_no``."""
    return read_lines(spark, path).withColumnRenamed("line_text", "request_body")


def read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read the text files at ``path`` as ``(file_name, line_no, line_text)``, with 1-based line numbers.

    Lines are numbered within each file split and then offset by the line count of the preceding splits, so
    large files are still read in parallel. ``file_name`` is the file's full path. ``separator`` is the
    line delimiter and defaults to any standard line ending.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(
        resolve(spark, path), lineSep=separator
    )
    lines_df = materialize(
        text_df.selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets_df = (
        lines_df.groupBy("file_name", "split_start")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn(
            "shift", F.sum("lines").over(cumulative_window) - col("last_serial")
        )
    )
    return lines_df.join(offsets_df, ["file_name", "split_start"]).selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    )


def read_raw_csv_records(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read unparsed CSV records, each numbered by its first line. ``multiline`` allows newlines in quoted fields.

    Spark's multiline CSV reader uses a single task per file. To keep the read parallel, quotes are counted in
    blocks of lines instead: a line preceded by an odd number of quotes continues the previous record.
    """
    if not multiline:
        return read_lines(spark, path)
    lines_df = read_lines(spark, path, "\n").selectExpr(
        "*",
        f"line_no DIV {QUOTE_BLOCK_LINES} AS block",
        """regexp_count(line_text, '"') % 2 AS flips""",
    )
    block_keys = ["file_name", "block"]
    block_offset = F.sum("flips").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("flips")
    offsets_df = (
        lines_df.groupBy(block_keys)
        .agg(F.sum("flips").alias("flips"))
        .select(*block_keys, block_offset.alias("shift"))
    )
    prior_quote_toggles = (
        col("shift")
        + F.sum("flips").over(Window.partitionBy(block_keys).orderBy("line_no"))
        - col("flips")
    )
    quote_state_df = lines_df.join(offsets_df, block_keys).withColumn(
        "before", prior_quote_toggles
    )
    multiline_df = (
        quote_state_df.filter("before % 2 = 1 OR flips = 1")
        .groupBy("file_name", expr("before DIV 2"))
        .agg(expr("sort_array(collect_list(struct(line_no, line_text))) AS parts"))
        .selectExpr(
            "file_name",
            "parts[0].line_no AS line_no",
            r"array_join(parts.line_text, '\n') AS line_text",
        )
    )
    records_df = (
        quote_state_df.filter("before % 2 = 0 AND flips = 0")
        .select(multiline_df.columns)
        .union(multiline_df)
    )
    return records_df.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))


def _load(spark: SparkSession, reader: DataFrameReader, path: str) -> DataFrame:
    try:
        return reader.load(resolve(spark, path))
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise FileNotFoundError(f"No data files at {path}") from error
        raise


def _cast_column(name: str, kind: str) -> Column:
    if kind in ("int", "bigint"):
        return parse_integer(col(name), kind)
    if kind == "double":
        return parse_number(col(name))
    return (
        parse_time(name)
        if kind == "timestamp"
        else expr(f"try_cast(`{name}` AS {kind})")
    )
