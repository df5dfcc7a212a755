"""Schemas for shopping events at each pipeline stage, from CSV export to warehouse."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def joined(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas in order."""
    return StructType([field for schema in schemas for field in schema])


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def warehouse_schema(schema: StructType) -> StructType:
    """Map an operational schema to warehouse types: integers to ``bigint``, ``timestamp_ntz`` to ``timestamp``."""

    def to_warehouse_type(data_type: DataType) -> DataType:
        if isinstance(data_type, IntegralType):
            return LongType()
        return TimestampType() if isinstance(data_type, TimestampNTZType) else data_type

    return columns(
        **{field.name: to_warehouse_type(field.dataType) for field in schema}
    )


# Events have no primary key and every field is nullable, so event tables may contain duplicate rows.
EVENT = columns(
    event_id=StringType(),
    name=StringType(),
    event_name=StringType(),
    category=StringType(),
    item_id=StringType(),
    item_quantity=IntegerType(),
    event_time=TimestampNTZType(),
)
EVENT_FIELDS = tuple(EVENT.names)
TEXT_FIELDS = tuple(
    field.name for field in EVENT if isinstance(field.dataType, StringType)
)
WAREHOUSE_EVENT = warehouse_schema(EVENT)

EXPORT_LINE = columns(file_id=LongType(), line_no=LongType(), line_text=StringType())
SOURCE_ROW = joined(columns(row_seq=LongType()), EVENT)
CHANGE = joined(
    columns(
        change_id=LongType(),
        change_type=StringType(),
        row_seq=LongType(),
        committed_at=TimestampType(),
    ),
    EVENT,
)

POSITION = columns(partition_id=LongType(), msg_offset=LongType())
POSITION_FIELDS = tuple(POSITION.names)
MESSAGE = joined(
    POSITION,
    columns(msg_time=TimestampType(), msg_key=BinaryType(), msg_value=BinaryType()),
)
POSITIONED_EVENT = joined(POSITION, WAREHOUSE_EVENT)
COMMIT = columns(
    commit_id=LongType(),
    group_name=StringType(),
    partition_id=LongType(),
    next_offset=LongType(),
    committed_at=TimestampType(),
)
