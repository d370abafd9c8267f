"""One column type that covers many JSON values."""

from __future__ import annotations

import re

from pyspark.sql.types import ArrayType, BooleanType, DataType, DecimalType, DoubleType, LongType, StructType


def merged_type(variant_schema: str) -> DataType:
    """The schema that ``schema_of_variant_agg`` reports, parsed."""
    quoted_or_object = re.compile("`(?:[^`]|``)*`|OBJECT<")
    return DataType.fromDDL(quoted_or_object.sub(lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], variant_schema))


def covering_type(merged: DataType) -> str:
    """A column type, as text, that loses no value of a merged JSON type.

    Whole numbers of 64 bits are ``bigint`` and all others ``double``; where kinds mix, or nothing but null
    occurs, values are kept as text.  Fields of objects stand in byte order of their names.
    """
    if isinstance(merged, StructType):
        fields = sorted(merged.fields, key=lambda f: f.name.encode())
        return f"struct<{','.join(f'{f.name}:{covering_type(f.dataType)}' for f in fields)}>"
    if isinstance(merged, ArrayType):
        return f"array<{covering_type(merged.elementType)}>"
    if isinstance(merged, (LongType, BooleanType)):
        return merged.simpleString()
    return "double" if isinstance(merged, (DecimalType, DoubleType)) else "string"
