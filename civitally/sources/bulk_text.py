"""Tab-separated text for database bulk loaders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.functions.text import format_bulk_field


def to_bulk_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a ``line`` of unquoted fields in column order, with null markers and escaped separators."""
    fields = [format_bulk_field(df[field.name], field.dataType) for field in df.schema]
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def write_bulk_text(df: DataFrame, path: str) -> None:
    """Write UTF-8 files without a header to a new folder."""
    to_bulk_lines(df).write.text(path, lineSep="\n")
