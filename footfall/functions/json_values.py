"""Strict JSON parsing and type-aware value extraction.

``from_json`` cannot distinguish a missing key from a null value, coerces numbers to strings and
discards an entire array if one element has the wrong type. Values are therefore kept as
``VARIANT``, which is SQL null only for a missing key, until their type has been checked.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from footfall.functions.binding import let
from footfall.functions.times import parse_time

OBJECT_TYPE = MapType(StringType(), VariantType())
ARRAY_TYPE = ArrayType(VariantType())

# Maximum nesting depth accepted by Spark's JSON parser.
MAX_DEPTH = 1_000

# Catch-all struct field that stores object members not declared in the schema, as JSON.
OTHER_FIELDS = StructField(
    "other_fields",
    ArrayType(
        StructType(
            [StructField("name", StringType()), StructField("json", StringType())]
        )
    ),
)

# Captures the text before the next numeric literal outside a string, then the literal itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


@dataclass(frozen=True)
class Origin:
    """The JSON path of a value within the source ``text`` it was parsed from."""

    text: Column
    steps: tuple[Column | str, ...] = ("$",)

    def member(self, name: str) -> "Origin":
        return Origin(self.text, (*self.steps[:-1], f"{self.steps[-1]}['{name}']"))

    def element(self, index: Column) -> "Origin":
        return Origin(self.text, (*self.steps[:-1], f"{self.steps[-1]}[", index, "]"))

    def number(self) -> Column:
        """Return the numeric literal at this path verbatim. Parsing would turn 1.50 into 1.5."""
        quoted = F.regexp_replace(self.text, _NEXT_NUMBER_PATTERN, '$1"$2"')
        return F.call_function(
            "get_json_object", quoted, F.concat(*map(F.lit, self.steps))
        )


def parse_document(text: Column) -> Column:
    """Parse exactly one JSON value for :func:`root` and :func:`element`, or return null.

    Spark's parsers ignore trailing content after the first value. To detect it, ``text`` is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is the second
    element only if the first value consumed the entire text.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    return let(
        F.try_parse_json(wrapped),
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "bigint") == sentinel, parsed
        ),
    )


def root(parsed: Column, schema: StructType | MapType) -> Column:
    """Cast a parsed document to ``schema``, returning null if it is not a JSON object."""
    return parsed.try_cast(ArrayType(schema))[0]


def element(parsed: Column, name: str, index: Column) -> Column:
    """Return the element at ``index`` of the document's array field ``name``."""
    path = F.concat(F.lit(f"$[0].{name}["), index.cast("string"), F.lit("]"))
    return F.try_variant_get(parsed, path, "variant")


def json_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text`` as ``schema``, returning null unless it is exactly one JSON object."""
    return root(parse_document(text), schema)


def member(value: Column, path: str) -> Column:
    """Return the value at a dotted path in an object, or SQL null if the key is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def is_integer(value: Column) -> Column:
    """Check whether the value is a 64-bit integer written without a fraction or exponent."""
    return F.schema_of_variant(value) == "BIGINT"


def as_string(value: Column) -> Column:
    """Extract a JSON string. Only strings cast to binary, so other types return null."""
    return value.try_cast("binary").cast("string")


def as_text(value: Column, origin: Origin | None = None) -> Column:
    """Return a string's content, or the JSON text of a number or boolean.

    In the rare case that a number has several textual representations, the original literal is
    read from ``origin``, if provided.
    """
    type_name = F.schema_of_variant(value)
    text = value.try_cast("string")
    # A variant renders 97.0 as 97, but its type is still decimal.
    is_whole_decimal = type_name.endswith(",0)") & text.try_cast("bigint").isNotNull()
    literal = F.when(is_whole_decimal, F.concat(text, F.lit(".0"))).when(
        ~type_name.endswith(">"), text
    )
    if origin:
        is_ambiguous = type_name.startswith("D") | (type_name == "BIGINT") & (
            text == "0"
        )
        literal = F.coalesce(F.when(is_ambiguous, origin.number()), literal)
    return F.when(value.isNotNull(), F.coalesce(as_string(value), literal))


def as_time(value: Column) -> Column:
    """Parse a JSON string with a full date and time. Numeric epoch values return null."""
    return let(as_string(value), parse_time)


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Quoted numbers return null."""
    return F.when(is_number(value), value.try_cast("double"))


def as_integer(value: Column) -> Column:
    return F.when(is_integer(value), value.try_cast("bigint"))


def as_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


_SCALAR_READERS = {
    TimestampType: as_time,
    DoubleType: as_number,
    LongType: as_integer,
    BooleanType: as_boolean,
}


def to_variant_schema(dtype: DataType) -> DataType:
    """Replace the non-struct types in ``dtype`` with variants, preserving struct nesting."""
    if not isinstance(dtype, StructType):
        return VariantType()
    if OTHER_FIELDS in dtype.fields:
        return OBJECT_TYPE
    return StructType(
        [StructField(field.name, to_variant_schema(field.dataType)) for field in dtype]
    )


def cast_variant(
    value: Column, dtype: DataType, origin: Origin | None = None
) -> Column:
    """Cast a value of type ``to_variant_schema(dtype)`` to ``dtype``.

    Values with a type mismatch become null without affecting sibling fields or elements.
    """
    if isinstance(dtype, StructType):
        fields = [
            _cast_field(value, dtype, field, origin).alias(field.name)
            for field in dtype
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        elements = value.try_cast(ArrayType(to_variant_schema(dtype.elementType)))
        return F.transform(
            elements,
            lambda e, i: cast_variant(
                e, dtype.elementType, origin and origin.element(i)
            ),
        )
    if isinstance(dtype, StringType):
        return as_text(value, origin)
    return _SCALAR_READERS[type(dtype)](value)


def _cast_field(
    parent: Column, schema: StructType, field: StructField, origin: Origin | None
) -> Column:
    if field == OTHER_FIELDS:
        declared_names = [name for name in schema.names if name != field.name]
        extra_fields = F.map_filter(parent, lambda name, _: ~name.isin(declared_names))
        extra_json = F.transform_values(extra_fields, lambda _, value: F.to_json(value))
        return F.map_entries(extra_json).cast(field.dataType)
    value = parent[field.name]
    if OTHER_FIELDS in schema.fields:
        value = value.try_cast(to_variant_schema(field.dataType))
    return cast_variant(value, field.dataType, origin and origin.member(field.name))
