"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs every request records the same conversation repeatedly as it grows. Each turn
gets a rolling hash of the conversation up to that point. A conversation whose final hash matches an
intermediate hash of another is a prefix of it, and is removed with an anti-join.

Everything runs in the JVM. Turn hashes are shuffled once, and turn texts are shuffled once for
rendering. Long conversations are split into parts, so no task has to hold an entire one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import join_dimension
from footfall.runtime import StagingArea

TURNS_PER_PART = 4_096

# Two independent 64-bit hashes make the collision risk negligible across billions of prefixes.
_LANES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role that the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    learned_role: str = "assistant"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the conversations kept by :func:`deduplicate_conversations`.

    The input has ``conv_id, turn, role, text``. The result has ``conv_id``, ``part``, ``n_turns``,
    ``n_copies``, ``text`` and ``spans``: the zero-based ``start`` and ``end`` character offsets of
    each response, including its end-of-turn marker. A new ``part`` starts every ``TURNS_PER_PART``
    turn numbers, so nearly every conversation fits in one row.
    """
    turns = _clean_turns(turns)
    hashed = _hash_parts(turns)
    deduped = (
        hashed.select("chat", "place")
        .join(_drop_prefix_conversations(hashed), "chat")
        .drop("chat")
    )
    unique_turns = F.transform(
        F.collect_set(F.struct("turn", "role", "text")),
        lambda row: _hash_turn(row.turn, row.role, row.text).withField(
            "text", row.text
        ),
    )
    parts = turns.groupBy("place").agg(F.sort_array(unique_turns).alias("turns"))

    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn.role, F.lit(template.after_role)
        )

    def render_turn(turn: Column) -> Column:
        suffix = F.lit(template.end_of_turn + template.between_turns)
        return F.concat(render_header(turn), turn.text, suffix)

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(render_header(turn))
        end = start + F.length(turn.text) + len(template.end_of_turn)
        appended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.role == template.learned_role, appended).otherwise(
            acc.spans
        )
        return F.struct(
            (end + len(template.between_turns)).alias("length"), spans.alias("spans")
        )

    initial_acc = F.struct(F.lit(0), F.array()).cast(
        "struct<length int, spans array<struct<start int, end int>>>"
    )
    return parts.join(deduped, "place").select(
        "place.conv_id",
        "place.part",
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.aggregate("turns", initial_acc, add_span).spans.alias("spans"),
    )


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    Conversations are compared by their roles and texts in ``turn`` order, not by the turn numbers
    themselves. Among identical conversations, the one with the lowest id is kept.

    Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered by role
    and then by text hash; rows with a null turn number sort first. A null text is treated as empty,
    a null role becomes ``unknown``, and all rows with a null id form one conversation.
    """
    return _drop_prefix_conversations(_hash_parts(_clean_turns(turns))).select(
        "chat.conv_id", "n_copies"
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    """Fill null roles and texts, and add the ``place`` struct as a null-safe join key."""
    part = F.coalesce(F.expr(f"CAST(turn AS BIGINT) DIV {TURNS_PER_PART}"), F.lit(0))
    # Staged rows are read back as nullable. Mismatched join key types would reshuffle the texts.
    key_type = f"struct<conv_id {dict(turns.dtypes)['conv_id']}, part bigint>"
    return turns.select(
        F.struct("conv_id", part).cast(key_type).alias("place"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def _hash_turn(turn: Column, role: Column, text: Column) -> Column:
    """Build a struct of turn number, role and text hashes, which is also the turn's sort key."""
    hashes = (F.xxhash64(F.lit(lane), text).alias(lane) for lane in _LANES)
    return F.struct(turn.alias("turn"), role.alias("role"), *hashes)


def _hash_parts(turns: DataFrame) -> DataFrame:
    """Return one row per ``place`` with its ``chat`` key and the ordered turn hashes per lane."""
    sorted_turns = F.sort_array(
        F.collect_set(_hash_turn(*map(F.col, ("turn", "role", "text"))))
    )
    chat = F.struct(F.isnull("place.conv_id").alias("no_id"), "place.conv_id")

    def hash_lane(lane: str) -> Column:
        return F.transform(
            "turns", lambda turn: F.xxhash64(turn[lane], turn.role)
        ).alias(lane)

    parts = turns.groupBy("place").agg(sorted_turns.alias("turns"))
    return StagingArea(parts.select("place", *map(hash_lane, _LANES))).rows.withColumn(
        "chat", chat
    )


def _drop_prefix_conversations(parts: DataFrame) -> DataFrame:
    prefixes = _prefix_hashes(parts)
    all_but_last = F.slice("prefixes", 1, F.size("prefixes") - 1)
    return (
        prefixes.filter("is_last")
        .groupBy(F.element_at("prefixes", -1).alias("hash"))
        .agg(F.min("chat").alias("chat"), F.count("*").alias("n_copies"))
        .join(
            prefixes.select(F.explode(all_but_last).alias("hash")).distinct(),
            "hash",
            "anti",
        )
        .drop("hash")
    )


def _prefix_hashes(parts: DataFrame) -> DataFrame:
    """Return each part's ``chat`` key, ``is_last`` flag and rolling hashes (``prefixes``).

    The first element is the hash of all preceding parts. Each subsequent element XORs in the hash
    of a turn and its position. Only the rare multi-part conversations need data from other rows,
    and then only a few numbers per part.
    """
    chat_window = Window.partitionBy("chat")
    preceding_window = chat_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def hash_with_positions(lane: str) -> Column:
        offset = F.zeroifnull("before")
        return F.transform(
            lane, lambda turn, position: F.xxhash64(turn, offset + position)
        )

    def combine_hashes(lane: str) -> Column:
        return F.aggregate(
            hash_with_positions(lane), F.lit(0).cast("bigint"), _xor
        ).alias(lane)

    def compute_rolling_hashes(lane: str) -> Column:
        return F.aggregate(
            hash_with_positions(lane),
            F.array(F.zeroifnull(f"carried.{lane}")),
            lambda acc, turn_hash: F.array_append(
                acc, _xor(F.element_at(acc, -1), turn_hash)
            ),
        ).alias(lane)

    offsets = parts.select("chat", "place", F.size(_LANES[0]).alias("size")).select(
        "place",
        F.sum("size").over(preceding_window).alias("before"),
        (F.col("place") != F.max("place").over(chat_window)).alias("goes_on"),
    )
    is_multipart = F.isnotnull("before") | F.col("goes_on")
    parts = join_dimension(parts, offsets.filter(is_multipart), "place")
    part_hashes = parts.filter(is_multipart).select(
        "chat", "place", *map(combine_hashes, _LANES)
    )
    seed = F.struct(
        *(F.bit_xor(lane).over(preceding_window).alias(lane) for lane in _LANES)
    )
    return join_dimension(
        parts, part_hashes.select("place", seed.alias("carried")), "place"
    ).select(
        "chat",
        F.coalesce(~F.col("goes_on"), F.lit(True)).alias("is_last"),
        F.arrays_zip(*map(compute_rolling_hashes, _LANES)).alias("prefixes"),
    )


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)
