"""CSV staging files: UTF-8 with a header, quoted so that any string round-trips unchanged."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from civitally.operators.shaping import SchemaLike

# Multiline CSV files aren't splittable (one task reads each file), so limit the file size.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write CSV files to a new folder. Nulls are written as empty fields and empty strings as a pair of quotes."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: SchemaLike) -> DataFrame:
    """Read staged CSV files, failing on any header or value that doesn't match the schema."""
    # Spark reads any value equal to nullValue as null, even when quoted. A random sentinel ensures that only
    # unquoted empty fields are read as null.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)
