"""Lake-only loads of raw files with a declared, inferred or evolving schema. None validates visits."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions import json_values as js
from footfall.jobs.guards import require_files
from footfall.operators.inference import evolve_schema
from footfall.schemas import VISIT
from footfall.sinks.tables import Table
from footfall.sinks.warehouse import lake_table
from footfall.sources.files import read_visit_files


def load_declared(
    spark: SparkSession, source: str, lake: str, force_recreate: bool = False
) -> Table:
    """Overwrite the lake from a directory's ``*.jsonl`` files, using the declared visit schema."""
    lines = read_visit_files(spark, source)
    table = lake_table(spark, lake)
    if not force_recreate:
        require_files(lines, source, [table])
    table.replace(parse_json_objects(lines, table.schema), force_recreate)
    return table


def load_inferred(
    spark: SparkSession, source: str, lake: str, force_recreate: bool = False
) -> Table:
    """Overwrite the lake from a directory's ``*.jsonl`` files, inferring any undeclared fields.

    Visit fields keep their declared types, so an id stays a string even if it looks like a
    timestamp. Inferred fields may change between runs. ``force_recreate`` is only needed to
    truncate the lake, or to overwrite a directory that is not a table.
    """
    lines = read_visit_files(spark, source)
    table = lake_table(spark, lake)
    if not force_recreate:
        table = table.as_stored()
        require_files(lines, source, [table])
    table = replace(table, schema=evolve_schema(VISIT, lines, table.reserved_names))
    table.replace(parse_json_objects(lines, table.schema), force=True)
    return table


def append_with_schema_evolution(
    spark: SparkSession, source: str, lake: str, load_id: str
) -> Table:
    """Append a directory's ``*.jsonl`` files to the lake, adding any new fields to its schema.

    Existing files are not rewritten, and their rows read as null in the new fields. The append is
    idempotent for a given ``load_id``.
    """
    lines = read_visit_files(spark, source)
    table = lake_table(spark, lake).as_stored()
    table = replace(
        table, schema=evolve_schema(table.schema, lines, table.reserved_names)
    )
    table.publish()
    table.append(parse_json_objects(lines, table.schema), load_id)
    return table


def parse_json_objects(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into rows of ``schema``, skipping any line that is not a single JSON object.

    Values that do not match the schema become null.
    """
    line = F.col("line")
    json_objects = F.array_compact(
        F.array(js.json_object(line, js.to_variant_schema(schema)))
    )
    rows = F.transform(
        json_objects, lambda obj: js.cast_variant(obj, schema, js.Origin(line))
    )
    return lines.select(F.inline(rows))
