"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from holdfast.columns import PRODUCT_FLAGS, STORED_FEATURES

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaError(ValueError):
    """A required column is missing or has an incompatible type."""


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _feature_type(name: str) -> DataType:
    if name == "age" or name in PRODUCT_FLAGS:
        return INT
    return DOUBLE if name.startswith(("tx_vol", "max_tx", "proxy_ltv")) else BIGINT


_SOURCE_SCHEMAS = {
    "app_users": _struct(
        user_id=BIGINT, age=INT, gender=STRING, city=STRING, registration_date=DATE
    ),
    "app_events": _struct(
        event_id=BIGINT,
        user_id=BIGINT,
        event_timestamp=TIMESTAMP_NTZ,
        event_type=STRING,
        status=STRING,
        load_date=DATE,
    ),
    "card_transactions": _struct(
        tx_id=BIGINT,
        user_id=BIGINT,
        tx_date=TIMESTAMP_NTZ,
        category=STRING,
        amount=MONEY,
        status=STRING,
        terminal_type=STRING,
        load_date=DATE,
    ),
    "user_products": _struct(
        user_id=BIGINT, purchase_date=TIMESTAMP_NTZ, product_type=STRING
    ),
    "acquisition": _struct(id=BIGINT, user_id=BIGINT, channel=STRING),
    "pltv_predictions": _struct(user_id=BIGINT, pltv_predicted=DOUBLE),
    "user_segments": _struct(user_id=BIGINT, segment=STRING),
    "feature_store": _struct(
        user_id=BIGINT,
        **{name: _feature_type(name) for name in STORED_FEATURES},
        gender=STRING,
    ),
    "channel_romi": _struct(
        channel=STRING,
        users=BIGINT,
        avg_pltv=DOUBLE,
        cac_kzt=DOUBLE,
        romi_pct=DOUBLE,
        net_value_per_user=DOUBLE,
    ),
}

_MODEL_SCHEMAS = {
    "risk_scores": _struct(user_id=BIGINT, run_date=DATE, churn_prob=DOUBLE),
    "model_trees": _struct(
        tree_id=BIGINT,
        splits=ArrayType(_struct(feature=STRING, border=DOUBLE, category=STRING)),
        leaf_values=ArrayType(DOUBLE),
        leaf_weights=ArrayType(DOUBLE),
    ),
}

# Offer experiment records from the campaign system, and users' follow-up activity.
_EXPERIMENT_SCHEMAS = {
    "retention_offers": _struct(
        offer_id=BIGINT, user_id=BIGINT, arm=STRING, sent_on=DATE
    ),
    "followup_activity": _struct(
        activity_id=BIGINT, user_id=BIGINT, activity_time=TIMESTAMP_NTZ, load_date=DATE
    ),
}

# Derived tables maintained for downstream jobs. A source is not required to provide them.
_DERIVED_SCHEMAS = {
    "clean_events": StructType(
        [*_SOURCE_SCHEMAS["app_events"], *_struct(event_date=DATE)]
    ),
    "clean_transactions": StructType(
        [*_SOURCE_SCHEMAS["card_transactions"], *_struct(tx_day=DATE)]
    ),
    "last_activity": _struct(
        user_id=BIGINT,
        last_event=TIMESTAMP_NTZ,
        last_tx=TIMESTAMP_NTZ,
        last_any=TIMESTAMP_NTZ,
        last_load_date=DATE,
    ),
    "daily_activity": _struct(
        user_id=BIGINT,
        activity_date=DATE,
        evt_cnt=BIGINT,
        error_evt=BIGINT,
        tx_cnt=BIGINT,
        failed_tx=BIGINT,
        tx_vol=DecimalType(28, 2),
    ),
    "experiment_arms": _struct(
        user_id=BIGINT, enrolled_on=DATE, segment=STRING, churn_prob=DOUBLE, arm=STRING
    ),
}

LOG_TABLES = ("app_events", "card_transactions")
SOURCE_TABLES = tuple(_SOURCE_SCHEMAS)
INPUT_TABLES = (*SOURCE_TABLES, *_MODEL_SCHEMAS, *_EXPERIMENT_SCHEMAS)
SCHEMAS = _SOURCE_SCHEMAS | _MODEL_SCHEMAS | _EXPERIMENT_SCHEMAS | _DERIVED_SCHEMAS

# Columns that exist only in some deployments.
OPTIONAL_COLUMNS = {
    "channel_romi": ("users", "avg_pltv", "cac_kzt", "romi_pct", "net_value_per_user"),
}

# Maps each declared type to the source types that may be cast to it.
_COMPATIBLE_TYPES = {
    BIGINT: (ByteType, ShortType, IntegerType),
    INT: (ByteType, ShortType),
    DOUBLE: (NumericType,),
    TIMESTAMP_NTZ: (DateType, TimestampType),
}


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return actual.scale <= expected.scale
    return actual.simpleString() == expected.simpleString() or isinstance(
        actual, _COMPATIBLE_TYPES.get(expected, ())
    )


def _build_cast_expr(field: StructField) -> str:
    expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
    if field.dataType == DOUBLE:
        expr = f"nanvl({expr}, CAST(NULL AS DOUBLE))"
    return f"{expr} AS `{field.name}`"


def conform_to_schema(
    df: DataFrame,
    table_name: str,
    columns: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Select ``columns`` (by default all declared columns) and cast them to their declared types.

    NaN is converted to null so that downstream steps handle only one kind of missing value.
    ``optional`` columns are included if present.

    Raises:
        SchemaError: If columns are missing or have incompatible types. The message lists them all.
    """
    schema = SCHEMAS[table_name]
    actual_types = {field.name: field.dataType for field in df.schema}
    optional_cols = {*optional, *OPTIONAL_COLUMNS.get(table_name, ())}
    fields, errors = [], []
    for name in dict.fromkeys([*(columns or schema.names), *optional]):
        expected = schema[name].dataType
        if name not in actual_types:
            if name not in optional_cols:
                errors.append(f"{name} is missing")
        elif _is_compatible_type(actual_types[name], expected):
            fields.append(schema[name])
        else:
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, expected {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"Table {table_name}: {'; '.join(errors)}")
    return df.selectExpr(*map(_build_cast_expr, fields))


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a ``SchemaError`` listing any ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"Missing {description}: {', '.join(missing)}")
