"""Row-level validation that quarantines invalid rows with a reason, so one bad row never fails its whole batch."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, VarcharType

from civitally.functions.columns import first_matching_label


@dataclass(frozen=True)
class ValidationRules:
    """Rules that determine which rows a target table accepts.

    ``refusals`` maps each rejection reason to its condition; the first matching reason is reported.
    ``conversions`` holds the casts applied to valid rows.
    """

    refusals: Mapping[str, Column]
    conversions: Mapping[str, Column] = field(default_factory=dict)

    @property
    def reason(self) -> Column:
        return first_matching_label(self.refusals)

    def accepted(self, df: DataFrame) -> DataFrame:
        return df.filter(self.reason.isNull()).withColumns(dict(self.conversions))

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rejected rows with their raw values and a ``reason`` column."""
        return df.withColumn("reason", self.reason).filter(F.col("reason").isNotNull())


def derive_validation_rules(
    source_schema: StructType, target_schema: StructType, keys: Sequence[str]
) -> ValidationRules:
    """Derive not-null checks, type casts and string length limits from the target schema."""
    reject_conditions, casts = {}, {}
    for target_field in target_schema:
        name = target_field.name
        data_type = target_field.dataType
        value = F.col(target_field.name)
        if name in keys or not target_field.nullable:
            reject_conditions[f"missing_{name}"] = value.isNull()
        if isinstance(data_type, VarcharType):
            reject_conditions[f"{name}_too_long"] = (
                F.length(value.cast("string")) > data_type.length
            )
            data_type = StringType()
        if data_type != source_schema[name].dataType:
            casts[name] = value.try_cast(data_type)
            reject_conditions[f"bad_{name}"] = value.isNotNull() & casts[name].isNull()
    return ValidationRules(reject_conditions, casts)
