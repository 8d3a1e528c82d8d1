"""Infer the types of string columns in a single aggregation, using a small bitmask per column and task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_INTEGER = r"[+-]?[0-9]+"
_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The value pattern for each type. Within a family, each type can represent all values of the preceding types.
_FAMILIES = (
    {
        "int": _INTEGER,
        "bigint": _INTEGER,
        "decimal(38,0)": _INTEGER,
        "double": r" *(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|-?Inf(?:inity)?) *",
    },
    {"date": _DAY, "timestamp": rf"{_DAY}[ T][0-9]{{2}}:[0-9]{{2}}.*"},
    {"boolean": "(?i:true|false)"},
)
_BITS = {
    data_type: 1 << index
    for index, data_type in enumerate(
        data_type for family in _FAMILIES for data_type in family
    )
}


def _compatible_types_mask_sql(value: str) -> str:
    """Return SQL for the bitmask of types compatible with a value. Empty values fit any type and yield null."""
    when_clauses = [
        rf"WHEN {value} RLIKE r'\A{pattern}\z' AND try_cast({value} AS {data_type}) IS NOT NULL "
        f"THEN {sum(_BITS[compatible_type] for compatible_type in list(family)[index:])}"
        for family in _FAMILIES
        for index, (data_type, pattern) in enumerate(family.items())
    ]
    return (
        f"CASE WHEN nvl({value}, '') = '' THEN NULL {' '.join(when_clauses)} ELSE 0 END"
    )


def infer_types(rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the narrowest type that fits all values of each string column. Empty columns remain strings."""
    masks = rows.selectExpr(
        *[
            f"nvl(bit_and({_compatible_types_mask_sql(f'`{name}`')}), 0)"
            for name in columns
        ]
    ).first()
    inferred_types = [
        next((data_type for data_type, bit in _BITS.items() if mask & bit), "string")
        for mask in masks or ()
    ]
    return dict(zip(columns, inferred_types, strict=True))


def with_inferred_types(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to their inferred types. Empty strings become null in the converted columns."""
    target_types = {
        name: data_type
        for name, data_type in infer_types(rows, columns).items()
        if data_type != "string"
    }
    return rows.withColumns(
        {
            name: expr(f"CAST(nullif(`{name}`, '') AS {data_type})")
            for name, data_type in target_types.items()
        }
    )
