"""Folders of CSV files with differing headers, landed in one typed table.

A stream of whole files does the work: its checkpoint records which files were read, so a
later run reads only new ones, and its sink commits the rows of a batch together with the
record of the files they came from. A stopped run therefore neither loses nor doubles a file.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)

FILE = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
RECORD = "record STRING, file_name STRING, n_rows BIGINT, error STRING"
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _landed_schema(schema: StructType) -> StructType:
    """What the sink stores: rows of the files, and one more record for each file read."""
    return StructType(StructType.fromDDL(RECORD).fields + [f for f in schema.fields if f.name != "file_name"])


def parse_files(files: Iterator[pa.RecordBatch], landed: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows of each CSV file with columns found by header name, and a record of the file.

    Quoted empty text stays text, an unquoted empty field is null. A file that does not parse
    gives no rows; its record carries the error.
    """
    columns = {f.name: f.type for f in landed if f.name not in ("record", "file_name", "n_rows", "error")}
    convert = csv.ConvertOptions(column_types=columns, include_columns=list(columns), include_missing_columns=True,
                                 null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False)
    for batch in files:
        tables = []
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            error, rows = None, None
            try:
                rows = csv.read_csv(pa.BufferReader(content.as_buffer()), convert_options=convert,
                                    read_options=csv.ReadOptions(block_size=max(len(content.as_buffer()), 1 << 20)),
                                    parse_options=csv.ParseOptions(newlines_in_values=True))
            except pa.ArrowInvalid as invalid:
                error = str(invalid)
            n = 0 if rows is None else rows.num_rows
            tables.append(pa.Table.from_pylist(
                [{"record": "file", "file_name": name, "n_rows": n, "error": error}], schema=landed))
            if n:
                known = {"record": pa.repeat("row", n), "file_name": pa.repeat(name, n),
                         "n_rows": pa.nulls(n, pa.int64()), "error": pa.nulls(n, pa.string())}
                tables.append(pa.table([known[c] if c in known else rows[c] for c in landed.names], schema=landed))
        if tables:
            yield from pa.concat_tables(tables).combine_chunks().to_batches()


@contextmanager
def _listed_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Files are looked up by one task per core.

    By default each file gets a task of its own, whose report to the driver is many times the file's entry.
    """
    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING, before)


def land_csv_folder(spark: SparkSession, folder: str, schema: StructType, target: str,
                    files_per_batch: int = 10_000) -> DataFrame:
    """Add the new CSV files under ``folder`` to the table at ``target`` and return all of it.

    Files are matched to ``schema`` by header name; columns that a file lacks are null, and
    ``file_name`` is the file's path within the folder. Each file is parsed whole by one task,
    so it has to fit there. Files that do not parse are skipped and listed by ``files_read``.
    A missing folder or a file without a byte adds nothing.
    """
    inside = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    landed = _landed_schema(schema)
    arrow = to_arrow_schema(landed)
    # Files stay in the stream's record however old they are: a late delivery may carry an old date.
    reader = (spark.readStream.format("binaryFile").schema(FILE).option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.csv").option("maxFileAge", "36500d")
              .option("maxFilesPerTrigger", files_per_batch))
    try:
        files = reader.load(folder).select(
            F.col("path").substr(F.locate(inside, F.col("path")) + len(inside), F.length("path")).alias("file_name"),
            "content")
        with _listed_in_few_tasks(spark):
            (files.mapInArrow(lambda batches: parse_files(batches, arrow), landed)
             .writeStream.format("parquet").partitionBy("record").option("path", f"{target}/table")
             .option("checkpointLocation", f"{target}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("no folder %s: nothing to land", folder)
    bad = files_read(spark, target).where("error is not null").count()
    if bad:
        log.warning("%d files under %s could not be read", bad, folder)
    return _records(spark, target, landed, "row").select(*schema.names)


def files_read(spark: SparkSession, target: str) -> DataFrame:
    """One row per file read into ``target``: its rows, and the error of one that did not parse."""
    return _records(spark, target, StructType.fromDDL(RECORD), "file").drop("record")


def _records(spark: SparkSession, target: str, schema: StructType, record: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(f"{target}/table").where(F.col("record") == record)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)

