"""Many-to-one joins that handle skewed join keys by broadcasting or salting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from footfall.runtime import checkpointed, unique_column_name

HOT_KEYS = 1_000
ROWS_PER_SALT = 100_000
MAX_BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16


class Dimension:
    """A dimension table, unique on ``key``, checkpointed and sized once for reuse across joins."""

    def __init__(self, df: DataFrame, key: str):
        self.rows = checkpointed(df)
        self.key = key
        self.is_small = fits_broadcast(self.rows)

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` to this dimension.

        ``how`` is one of ``"left"``, ``"inner"``, ``"left_semi"`` or ``"left_anti"``.

        A small dimension is broadcast to avoid shuffling the facts. Otherwise, fact rows are
        counted per key and up to ``HOT_KEYS`` of the most frequent keys are salted, with one salt
        value per ``ROWS_PER_SALT`` rows. A single join then handles both salted and unsalted keys.
        """
        key = self.key
        if self.is_small:
            return facts.join(F.broadcast(self.rows), key, how)
        hot_key_col, num_salts_col, salt_col = (
            unique_column_name(facts, name) for name in ("_hot", "_salts", "_salt")
        )
        salt_counts = facts.groupBy(F.col(key).alias(hot_key_col)).agg(
            F.ceil(F.count("*") / ROWS_PER_SALT).alias(num_salts_col)
        )
        ranked_keys = salt_counts.filter(F.col(num_salts_col) > 1).orderBy(
            F.desc(num_salts_col), hot_key_col
        )
        hot_keys = F.broadcast(checkpointed(ranked_keys.limit(HOT_KEYS)))
        num_salts = F.coalesce(num_salts_col, F.lit(1))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = df.join(
                hot_keys, F.col(key).eqNullSafe(F.col(hot_key_col)), "left"
            )
            return joined_df.withColumn(salt_col, salt).drop(hot_key_col, num_salts_col)

        # Salt by input partition ID, which is stable across task retries and needs no data column.
        salted_facts = with_salt(facts, F.pmod(F.spark_partition_id(), num_salts))
        replicated_dimension = with_salt(
            self.rows, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_facts.join(replicated_dimension, [key, salt_col], how).drop(
            salt_col
        )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a dimension that is used only once. See :meth:`Dimension.join`."""
    return Dimension(dimension, key).join(facts, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within ``MAX_BROADCAST_BYTES``."""
    row_size = _ROW_OVERHEAD_BYTES + _size(F.struct(*df.columns), df.schema)
    return df.agg(F.zeroifnull(F.sum(row_size))).first()[0] <= MAX_BROADCAST_BYTES


def _size(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of ``value`` in bytes, erring on the high side."""
    base_size = F.lit(_FIELD_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return base_size + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (_size(value[field.name], field.dataType) for field in data_type), base_size
        )
    if isinstance(data_type, ArrayType):
        array_size = F.aggregate(
            value, base_size, lambda acc, x: acc + _size(x, data_type.elementType)
        )
        return F.coalesce(array_size, base_size)
    return base_size
