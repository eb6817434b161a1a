"""Flat JSON records in two formats: JSON Lines, or one array per file for loading in a browser."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from civitally.operators.joins import join_dimension
from civitally.operators.shaping import SchemaLike, to_struct_type
from civitally.workspace import materialize

# This library and downstream consumers both parse each array as a whole, so arrays must stay small.
RECORDS_PER_ARRAY = 100_000

_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_BYTE_ORDER_MARK = "\ufeff"


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.options(**_TIME_FORMAT, ignoreNullFields=False).json(path)


def read_json_lines(
    spark: SparkSession, path: str | list[str], schema: SchemaLike
) -> DataFrame:
    """Read JSON Lines files. Missing fields are null, and a malformed line raises an error that names its file."""
    return spark.read.schema(schema).options(**_TIME_FORMAT, mode="FAILFAST").json(path)


def write_json_arrays(
    df: DataFrame, path: str, records_per_file: int = RECORDS_PER_ARRAY
) -> None:
    """Write one JSON array per file, with one record per line. Each task batches the records of its own partition."""

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in batch.column(0).to_pylist()
        )
        while chunk := list(islice(records, records_per_file)):
            yield pa.record_batch({"value": ["[\n" + ",\n".join(chunk) + "\n]"]})

    arrays = df.select(
        F.to_json(F.struct("*"), _TIME_FORMAT).alias("record")
    ).mapInArrow(to_json_arrays, "value string")
    arrays.write.option("maxRecordsPerFile", 1).text(path)


def read_json_records(spark: SparkSession, path: str, schema: SchemaLike) -> DataFrame:
    """Read every file under ``path``, in either format. A malformed file raises an error that names it.

    Files containing a multiline array are parsed whole, and all others line by line. The list of multiline files is
    joined as a DataFrame, so this scales to any number of files.
    """

    def read_text(whole_files: bool) -> DataFrame:
        raw_df = spark.read.text(path, wholetext=whole_files, recursiveFileLookup=True)
        content = F.ltrim("value", F.lit(f"{_BYTE_ORDER_MARK} \t\r\n")).alias("content")
        return raw_df.select(
            content,
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start",
        )

    lines = read_text(whole_files=False).filter("content != ''")
    array_start_lines = lines.filter("file_block_start = 0").filter(
        F.col("content").rlike(r"(?s)\A\[(?!.*\]\s*\z)")
    )
    multiline_files = materialize(
        array_start_lines.select("file_path", "file_size").distinct(),
        largest=F.max("file_size"),
    )
    if not multiline_files.rows:
        return _parse_records(lines, to_struct_type(schema))

    def flag_multiline(df: DataFrame) -> DataFrame:
        return join_dimension(
            df,
            multiline_files.frame.selectExpr("file_path", "true AS spans"),
            "file_path",
            multiline_files.rows,
        )

    # The file size predicate prunes files before the scan, so larger JSON Lines files are never read whole.
    multiline_df = flag_multiline(
        read_text(whole_files=True).filter(
            F.col("file_size") <= multiline_files.measures["largest"]
        )
    ).filter("spans")
    return _parse_records(
        flag_multiline(lines).filter("spans IS NULL").unionByName(multiline_df),
        to_struct_type(schema),
    )


def _parse_records(text_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``content`` value, a JSON record or an array of records, into one row per record."""
    # Spark's multiline reader stops at the closing bracket and silently drops any trailing content. Wrapping the
    # array in an object turns trailing content into a syntax error.
    json_array = F.expr("if(startswith(content, '['), content, '[' || content || ']')")
    wrapped = F.concat(F.lit('{"records":'), json_array, F.lit(',"complete":true}'))
    envelope_schema = (
        StructType()
        .add("records", ArrayType(schema))
        .add("complete", "boolean")
        .add("damaged", "string")
    )
    parsed = F.from_json(
        wrapped,
        envelope_schema,
        {**_TIME_FORMAT, "columnNameOfCorruptRecord": "damaged"},
    )
    envelope = F.col("text")
    error = F.raise_error(F.concat(F.lit("malformed JSON in "), "file_path"))
    return text_df.select(parsed.alias("text"), "file_path").select(
        F.inline(
            F.when(
                envelope["complete"] & envelope["damaged"].isNull(), envelope["records"]
            ).otherwise(error)
        )
    )
