"""File I/O for delimited, plain-text and Parquet data."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, nullif, regexp_replace
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.functions.expressions import quoted

# RFC 4180 quoting: quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so cap the rows per output file.
CSV_ROWS_PER_FILE = 1_000_000

# Expected entry name prefixes in Spark's table and model output directories.
TABLE_ENTRY_PREFIXES = ("part-", "_", ".")
MODEL_ENTRY_PREFIXES = ("metadata", "stages", "_", ".")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    sep: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Read delimited files with a header row, inferring the schema if none is given.

    Empty or malformed fields become null. Pass ``multi_line=False`` when no field contains a line break,
    so Spark can split a large file across tasks.
    """

    def create_reader() -> DataFrameReader:
        return spark.read.options(
            **CSV_OPTIONS, sep=sep, multiLine=multi_line, mode="PERMISSIVE"
        )

    df = create_reader().csv(path, schema=schema, inferSchema=schema is None)
    if not multi_line:
        return df
    if df.dtypes[-1][1] == "string":
        # A trailing CR may be part of a string value, so treat it as a line ending only if the header also has one.
        first_file = df.inputFiles()[:1]
        header = (
            create_reader().csv(unquote(first_file[0]), lineSep="\n").columns
            if first_file
            else []
        )
        if not "".join(header).endswith("\r"):
            return df
    return read_delimited_records(create_reader(), path, df.schema)


def read_delimited_records(
    reader: DataFrameReader | DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Read delimited records with LF or CRLF line endings, preserving line breaks inside quoted fields.

    When Spark detects CRLF line endings, it also normalizes CRLF within fields. To avoid this, split records on LF,
    then strip the trailing CR from the last field and drop CR-only lines before casting the first and last fields.
    """
    first, last = schema[0], schema[-1]
    raw_fields = [
        StructField(field.name, StringType()) if field in (first, last) else field
        for field in schema
    ]
    raw_df = reader.option("lineSep", "\n").csv(path, schema=StructType(raw_fields))
    first_col = col(quoted(first.name))
    last_col = col(quoted(last.name))
    is_blank = first_col.eqNullSafe("\r") & (
        concat_ws("", *map(quoted, schema.names)) == "\r"
    )
    trimmed_last = nullif(regexp_replace(last_col, r"\r\z", ""), lit(""))
    cast_columns = {
        first.name: first_col.try_cast(first.dataType),
        last.name: trimmed_last.try_cast(last.dataType),
    }
    return raw_df.filter(~is_blank).withColumns(cast_columns)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite ``path`` with delimited files that round-trip through :func:`read_csv`."""
    validate_overwrite_path(df.sparkSession, path)
    df.write.options(**CSV_OPTIONS, sep=sep, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as one ``text`` row per line, splitting on LF, CR or CRLF."""
    return spark.read.text(path).withColumnRenamed("value", "text")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame backed by the written files."""
    validate_overwrite_path(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save the model to ``path``, overwriting any existing model."""
    validate_overwrite_path(spark, path, MODEL_ENTRY_PREFIXES)
    model.write().overwrite().save(path)


def validate_overwrite_path(
    spark: SparkSession, path: str, prefixes: Sequence[str] = TABLE_ENTRY_PREFIXES
) -> None:
    """Raise if ``path`` contains anything other than previous output, to prevent data loss from a mistyped path."""
    for name in list_entry_names(spark, path):
        if not name.startswith(tuple(prefixes)):
            raise FileExistsError(
                f"{path} holds {name}, which is no earlier output. Choose another location."
            )


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names. A file path lists only its own name, and a missing path returns an empty list."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def list_committed_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the names of the subdirectories of ``path`` that contain a ``_SUCCESS`` marker."""
    fs, marker_glob = get_hadoop_fs_and_path(spark, f"{path}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or []
    ]


def get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location in any storage accessible to Spark."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
