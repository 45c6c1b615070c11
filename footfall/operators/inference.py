"""Evolve a known schema with fields added by clients, and conform DataFrames to a target schema.

Spark's built-in inference is unsuitable for stable table schemas: it would change the types of
known fields based on the data at hand and create a column for every key it encounters.
"""

from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StructField,
    StructType,
)

from footfall.functions import json_values as js
from footfall.functions.binding import let
from footfall.runtime import checkpointed
from footfall.schemas import INTEGER, DOUBLE, STRING, TIME

# Limits on which fields become columns. The rest are kept in their parent's ``other_fields``.
# An object with more new fields than this is assumed to have dynamic keys, such as IDs.
MAX_FIELDS_PER_OBJECT = 100
# Maximum number of columns added per load (most frequent first), and their maximum nesting depth.
MAX_NEW_COLUMNS = 300
MAX_NEW_DEPTH = 8

# Path segment that represents the elements of an array.
_ARRAY_ELEMENT = None
_PATH_VALUES_TYPE = "array<struct<path:array<string>,value:variant>>"
_SCALAR_TYPES = {"BIGINT": INTEGER, "BOOLEAN": BooleanType(), "TIME": TIME}
_CONTAINER_TYPES = {"OBJECT", "ARRAY"}

Path = tuple[str | None, ...]


class _InferenceStats:
    """JSON type counts for each new path, and the paths of objects that need ``other_fields``."""

    def __init__(self):
        self.kinds: dict[Path, Counter] = {}
        self.overflowing: set[Path] = set()

    def give_up(self, path: Path) -> None:
        """Exclude the field containing ``path`` and mark its parent as needing ``other_fields``."""
        while path[-1] is _ARRAY_ELEMENT:
            path = path[:-1]
        self.kinds.pop(path, None)
        self.overflowing.add(path[:-1])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by exact field name. Missing or incompatible values become null."""
    return df.select(
        _conform_value(F.struct("*"), df.schema, schema).alias("row")
    ).select("row.*")


def with_missing_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Ensure that ``df`` has every field of ``schema``, without guaranteeing field order.

    If all fields are present, ``df`` is returned unchanged, since rebuilding nested values would
    prevent Spark's nested column pruning.
    """
    return df if _has_all_fields(df.schema, schema) else conform_to_schema(df, schema)


def evolve_schema(
    schema: StructType, lines: DataFrame, reserved: Collection[str] = ()
) -> StructType:
    """Extend ``schema`` with new fields found at any depth in the JSON ``line`` column.

    Existing fields keep their types, so a few malformed records cannot turn ``events`` into a
    string. A new field becomes a struct, array or scalar based on which is most common among its
    values, and conflicting scalar types fall back to string. A field is not added until it has a
    non-null value.

    An object gets ``other_fields`` for fields that cannot become columns: those that exceed the
    module's limits, and those whose names collide, case-insensitively, with another field or with
    a ``reserved`` name at the top level.
    """
    return _evolve_type(
        schema,
        (),
        _discover_new_fields(schema, lines),
        {name.lower() for name in reserved},
    )


def _has_all_fields(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        return all(
            field.name in source_type.names
            and _has_all_fields(source_type[field.name].dataType, field.dataType)
            for field in target_type
        )
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return _has_all_fields(source_type.elementType, target_type.elementType)
    return source_type == target_type


def _conform_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        fields = [
            (
                _conform_value(
                    value[field.name], source_type[field.name].dataType, field.dataType
                ).alias(field.name)
                if field.name in source_type.names
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in target_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return F.transform(
            value,
            lambda e: _conform_value(
                e, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, NumericType) and target_type == INTEGER:
        return F.when(value % 1 == 0, value.try_cast(target_type))
    if isinstance(source_type, NumericType) and target_type == DOUBLE:
        return value.cast(target_type)
    if target_type == STRING and not isinstance(source_type, StructType | ArrayType):
        return value.cast(target_type)
    return F.lit(None).cast(target_type)


def _discover_new_fields(schema: StructType, lines: DataFrame) -> _InferenceStats:
    """Collect type statistics for fields that are not in ``schema``.

    A single pass extracts the unknown fields. Only those selected as columns are then expanded, one
    nesting level at a time. Selection runs in Spark, so few paths are collected to the driver.
    """
    root_path = F.array().cast("array<string>")
    unknown_fields = let(
        js.json_object(F.col("line"), js.OBJECT_TYPE),
        lambda field_map: _extract_unknown_fields(field_map, schema, root_path),
    )
    value = F.col("value")
    json_type = F.when(js.as_time(value).isNotNull(), "TIME").otherwise(
        F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    )
    stats = _InferenceStats()
    level_df = lines.select(F.inline(unknown_fields))
    for _ in range(MAX_NEW_DEPTH):
        level_df = checkpointed(level_df.filter(~F.is_variant_null(value)))
        if level_df.isEmpty():
            return stats
        selected_paths = _select_new_fields(
            level_df.groupBy("path", json_type.alias("kind")).count(), stats
        )
        counts_by_path = {
            tuple(row.path): Counter(row.kinds) for row in selected_paths.collect()
        }
        stats.kinds |= counts_by_path
        container_paths = [
            path
            for path, type_counts in counts_by_path.items()
            if _CONTAINER_TYPES & type_counts.keys()
        ]
        if not container_paths:
            return stats
        level_df = level_df.join(F.broadcast(selected_paths), "path", "left_semi")
        level_df = level_df.select(F.inline(_extract_children(value, F.col("path"))))
    for path in container_paths:
        stats.give_up(path)
    return stats


def _select_new_fields(type_counts: DataFrame, stats: _InferenceStats) -> DataFrame:
    """Return the ``path`` and ``kinds`` of the fields to add at one nesting level.

    Parents of the excluded fields are recorded in ``stats.overflowing``.
    """
    paths = checkpointed(
        type_counts.groupBy("path")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("kind", "count"))).alias(
                "kinds"
            ),
            F.sum("count").alias("uses"),
        )
        .withColumn("parent", F.slice("path", 1, F.size("path") - 1))
    )
    is_named = F.element_at("path", -1).isNotNull()
    # There are few parents, since each is a known struct or a previously selected path.
    parents = paths.filter(is_named).groupBy("parent").count()
    selected_paths = checkpointed(
        paths.filter(is_named)
        .join(
            parents.filter(F.col("count") <= MAX_FIELDS_PER_OBJECT),
            "parent",
            "left_semi",
        )
        .orderBy(F.desc("uses"), "path")
        .limit(max(0, MAX_NEW_COLUMNS - len(stats.kinds)))
        .unionByName(paths.filter(~is_named))
    )
    overflow_parents = (
        paths.join(F.broadcast(selected_paths), "path", "left_anti")
        .select("parent")
        .distinct()
    )
    stats.overflowing.update(tuple(parent) for (parent,) in overflow_parents.collect())
    return selected_paths


def _extract_unknown_fields(
    field_map: Column, schema: StructType, path: Column
) -> Column:
    if schema.fields == [js.OTHER_FIELDS]:
        # This object is already known to have dynamic keys, so skip inference.
        return F.lit(None).cast(_PATH_VALUES_TYPE)
    unknown_fields = F.map_filter(field_map, lambda name, _: ~name.isin(schema.names))
    path_values = [_extract_field_values(unknown_fields, path)]
    for field in schema:
        if (
            isinstance(field.dataType, StructType | ArrayType)
            and field != js.OTHER_FIELDS
        ):
            child_path = _append_path_segment(path, field.name)
            path_values.append(
                _extract_nested_unknown_fields(
                    field_map[field.name], field.dataType, child_path
                )
            )
    return F.flatten(F.array_compact(F.array(*path_values)))


def _extract_nested_unknown_fields(
    value: Column, known_type: DataType, path: Column
) -> Column:
    if isinstance(known_type, StructType):
        return let(
            value.try_cast(js.OBJECT_TYPE),
            lambda m: _extract_unknown_fields(m, known_type, path),
        )
    if isinstance(known_type, ArrayType):
        per_element = F.transform(
            value.try_cast(js.ARRAY_TYPE),
            lambda element: _extract_nested_unknown_fields(
                element,
                known_type.elementType,
                _append_path_segment(path, _ARRAY_ELEMENT),
            ),
        )
        return F.flatten(F.array_compact(per_element))
    return F.lit(None).cast(_PATH_VALUES_TYPE)


def _extract_children(value: Column, path: Column) -> Column:
    elements = F.transform(
        value.try_cast(js.ARRAY_TYPE), lambda e: _found(path, _ARRAY_ELEMENT, e)
    )
    return F.coalesce(
        _extract_field_values(value.try_cast(js.OBJECT_TYPE), path), elements
    )


def _extract_field_values(field_map: Column, path: Column) -> Column:
    return F.transform(
        F.map_entries(field_map),
        lambda entry: _found(path, entry["key"], entry["value"]),
    )


def _found(path: Column, segment: Column | None, value: Column) -> Column:
    return F.struct(
        _append_path_segment(path, segment).alias("path"), value.alias("value")
    )


def _append_path_segment(path: Column, segment: Column | str | None) -> Column:
    return F.concat(path, F.array(F.lit(segment).cast("string")))


def _evolve_type(
    known_type: DataType | None,
    path: Path,
    stats: _InferenceStats,
    reserved: Collection[str] = (),
) -> DataType | None:
    """Return the type at ``path`` including new nested fields, or ``None`` if it is empty."""
    data_type = (
        _infer_initial_type(stats.kinds.get(path)) if known_type is None else known_type
    )
    if isinstance(data_type, ArrayType):
        element_type = _evolve_type(
            None if known_type is None else data_type.elementType,
            (*path, _ARRAY_ELEMENT),
            stats,
        )
        return None if element_type is None else ArrayType(element_type)
    if not isinstance(data_type, StructType):
        return data_type
    needs_other_fields = (
        path in stats.overflowing or js.OTHER_FIELDS in data_type.fields
    )
    fields = [
        StructField(
            field.name, _evolve_type(field.dataType, (*path, field.name), stats)
        )
        for field in data_type
        if field != js.OTHER_FIELDS
    ]
    for name in sorted(
        p[-1] for p in stats.kinds if p[:-1] == path and p[-1] is not _ARRAY_ELEMENT
    ):
        unavailable_names = {
            "",
            js.OTHER_FIELDS.name,
            *reserved,
            *(field.name.lower() for field in fields),
        }
        if name.lower() in unavailable_names:
            needs_other_fields = True
        elif (child_type := _evolve_type(None, (*path, name), stats)) is not None:
            fields.append(StructField(name, child_type))
    fields += [js.OTHER_FIELDS] if needs_other_fields else []
    return StructType(fields) if fields else None


def _infer_initial_type(type_counts: Counter | None) -> DataType | None:
    """Infer the type of a new path. The caller resolves struct fields and array element types."""
    if not type_counts:
        return None
    scalar_types = type_counts.keys() - _CONTAINER_TYPES
    if max(type_counts["OBJECT"], type_counts["ARRAY"]) >= sum(
        type_counts[name] for name in scalar_types
    ):
        return (
            StructType()
            if type_counts["OBJECT"] >= type_counts["ARRAY"]
            else ArrayType(STRING)
        )
    for name, data_type in _SCALAR_TYPES.items():
        if scalar_types == {name}:
            return data_type
    return DOUBLE if scalar_types <= {"BIGINT", "DECIMAL", "DOUBLE"} else STRING
