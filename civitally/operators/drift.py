"""Schema evolution for incoming data whose columns were added, dropped, reordered or widened."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from civitally.operators.shaping import conform_to_schema, to_dataframe_schema

ADDED = "added"
DROPPED = "dropped"
WIDENED = "widened"
REFUSED = "refused"

_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}
_SIGNIFICAND_BITS = {FloatType: 24, DoubleType: 53}


@dataclass(frozen=True)
class SchemaDrift:
    """One difference between the incoming schema and the table's. The type is None on a side that lacks the column."""

    column: str
    change: str
    table_type: str | None
    offered_type: str | None


def can_represent_losslessly(target_type: DataType, source_type: DataType) -> bool:
    """Return whether ``target_type`` can represent every value of ``source_type`` exactly.

    This is stricter than Spark's own type widening, which coerces bigint to double and numbers to strings.
    """
    match target_type, source_type:
        case (
            (_, NullType())
            | (DoubleType(), FloatType())
            | (TimestampNTZType(), DateType())
        ):
            return True
        case ArrayType(), ArrayType():
            return can_represent_losslessly(
                target_type.elementType, source_type.elementType
            )
        case MapType(), MapType():
            return (
                target_type.keyType == source_type.keyType
                and can_represent_losslessly(
                    target_type.valueType, source_type.valueType
                )
            )
        case StructType(), StructType():
            field_pairs = zip(target_type, source_type, strict=False)
            return target_type.names == source_type.names and all(
                can_represent_losslessly(a.dataType, b.dataType) for a, b in field_pairs
            )
        case NumericType(), IntegralType() | DecimalType():
            (target_scale, target_min, target_max), (
                source_scale,
                source_min,
                source_max,
            ) = _exact_numeric_range(target_type), _exact_numeric_range(source_type)
            return (
                target_scale >= source_scale
                and target_min <= source_min
                and source_max <= target_max
            )
    return target_type == source_type


def evolve_schema(
    table_schema: StructType, incoming_schema: StructType
) -> tuple[StructType | None, list[SchemaDrift]]:
    """Return a merged schema that fits both existing and incoming rows, and the drift between the two schemas.

    Columns are matched by name, case-insensitively as in Spark. New columns are appended and dropped ones are retained.
    Where types differ, the one that can represent the other losslessly is used. If neither can, the merged schema is
    None and only the ``REFUSED`` changes are listed.
    """
    incoming_fields = {
        field.name.lower(): field for field in to_dataframe_schema(incoming_schema)
    }
    merged_fields, drifts = [], []
    for table_field in to_dataframe_schema(table_schema):
        table_type = table_field.dataType
        incoming_type = getattr(
            incoming_fields.pop(table_field.name.lower(), None), "dataType", None
        )
        merged_type = (
            table_type
            if incoming_type is None
            or can_represent_losslessly(table_type, incoming_type)
            else incoming_type
        )
        merged_fields.append(StructField(table_field.name, merged_type))
        if incoming_type is None:
            drifts.append(
                SchemaDrift(table_field.name, DROPPED, table_type.simpleString(), None)
            )
        elif table_type.simpleString() != incoming_type.simpleString():
            change = (
                WIDENED
                if can_represent_losslessly(merged_type, table_type)
                else REFUSED
            )
            drifts.append(
                SchemaDrift(
                    table_field.name,
                    change,
                    table_type.simpleString(),
                    incoming_type.simpleString(),
                )
            )
    if incompatible_drifts := [drift for drift in drifts if drift.change == REFUSED]:
        return None, incompatible_drifts
    drifts += [
        SchemaDrift(field.name, ADDED, None, field.dataType.simpleString())
        for field in incoming_fields.values()
    ]
    return StructType([*merged_fields, *incoming_fields.values()]), drifts


def cast_to_evolved_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to the schema that ``evolve_schema`` returned for it, using that schema's column name casing."""
    canonical_names = {name.lower(): name for name in schema.names}
    return conform_to_schema(
        df.toDF(*(canonical_names[name.lower()] for name in df.columns)), schema
    )


def _exact_numeric_range(data_type: NumericType) -> tuple[int, int, int]:
    """Return a type's scale and the integer bounds within which it represents every value of that scale exactly."""
    if isinstance(data_type, DecimalType):
        max_value = 10 ** (data_type.precision - data_type.scale) - 1
        return data_type.scale, -max_value, max_value
    if bits := _INTEGER_BITS.get(type(data_type)):
        return 0, -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    return (
        0,
        -(2 ** _SIGNIFICAND_BITS[type(data_type)]),
        2 ** _SIGNIFICAND_BITS[type(data_type)],
    )
