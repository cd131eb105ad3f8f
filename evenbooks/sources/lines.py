"""Read the data lines of export files into `file_name` and `line_text` columns.

Files are read as text because a load must account for every line, and Spark's CSV reader silently drops
whitespace-only lines and repairs malformed quoting. Large files are still split across tasks.
"""

from collections.abc import Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbooks.errors import ControlError
from evenbooks.sources.files import HadoopFileSystem

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively read all UTF-8 files under `folders`, skipping each file's header and any empty lines."""
    require_visible_files(spark, folders)
    raw_df = (
        _session_with_one_file_per_task(spark)
        .read.options(**_TEXT_OPTIONS)
        .text(list(folders))
    )
    # The lower 33 bits of this ID are the row index within the partition.
    is_header = _in_first_split() & (F.monotonically_increasing_id() % 2**33 == 0)
    lines = (
        raw_df.select(*_line_columns(), is_header.alias("is_header"))
        .filter("NOT is_header")
        .drop("is_header")
    )
    empty_in_caller_session = spark.range(0).select(
        *[F.lit(None).cast("string").alias(name) for name in lines.columns]
    )
    return drop_empty_lines(empty_in_caller_session.union(lines))


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Streaming version of `read_lines`. Options such as `maxFilesPerTrigger` are passed to the file source.

    A streaming query may pack several files into one partition, so headers are detected in Python.
    """

    # Nested so that it is pickled by value and executors don't need this package installed.
    def skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_hash = pa.nulls(1, pa.int64())
        for batch in filter(len, batches):
            path_hashes = batch["start_of"]
            previous_hashes = pa.concat_arrays([last_hash, path_hashes[:-1]])
            last_hash = path_hashes[-1:]
            is_data_line = pc.or_kleene(
                pc.is_null(path_hashes), pc.equal(path_hashes, previous_hashes)
            )
            yield batch.drop_columns("start_of").filter(is_data_line)

    require_visible_files(spark, [folder])
    raw_df = spark.readStream.options(**_TEXT_OPTIONS, **options).text(folder)
    first_split_path_hash = F.when(_in_first_split(), F.xxhash64("_metadata.file_path"))
    tagged_df = raw_df.select(*_line_columns(), first_split_path_hash.alias("start_of"))
    return drop_empty_lines(
        tagged_df.mapInArrow(skip_headers, tagged_df.drop("start_of").schema)
    )


def count_files(spark: SparkSession, folders: Sequence[str]) -> int:
    """Count the distinct file names under `folders`, recursively."""
    paths = spark.read.options(**_TEXT_OPTIONS).text(list(folders)).inputFiles()
    return len({path.rpartition("/")[2] for path in paths})


def require_visible_files(spark: SparkSession, folders: Sequence[str]) -> None:
    """Raise `ControlError` if Spark would skip a non-empty data file because its name starts with `_` or `.`."""
    hidden_paths = [
        entry.path
        for folder in folders
        for entry in HadoopFileSystem(spark, folder).files_below(folder, "[_.]*")
        if entry.size and entry.name != "_SUCCESS" and not entry.name.endswith(".crc")
    ]
    if hidden_paths:
        raise ControlError(
            f"Spark cannot read files whose names start with '_' or '.': {', '.join(hidden_paths)}"
        )


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Strip one trailing carriage return from each line and drop any lines left empty."""
    text = F.col("line_text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return lines.filter(~text.isin("", "\r")).withColumn("line_text", stripped_text)


def _session_with_one_file_per_task(spark: SparkSession) -> SparkSession:
    """Clone the session with a file open cost high enough that each task reads at most one file."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level configs can't be set at runtime and already apply to the new session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _in_first_split() -> Column:
    return F.col("_metadata.file_block_start") == 0


def _line_columns() -> list[Column]:
    # Spark returns the file name URI-encoded, so "+" is literal and must not be decoded as a space.
    name_column = "_metadata.file_name"
    decoded_name = F.expr(
        f"if(contains({name_column}, '%'), url_decode(replace({name_column}, '+', '%2B')), {name_column})"
    )
    return [decoded_name.alias("file_name"), F.col("value").alias("line_text")]
