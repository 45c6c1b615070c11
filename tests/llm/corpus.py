"""Synthetic texts and document DataFrames for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

# Per synthetic language: its stop words, and the syllables used to generate all other words.
_LANGUAGES = {
    "en": ("the of and to in is that it for was", "th er ing ea sh ow ly wh ight ck"),
    "de": (
        "der die und in den von zu das mit ist",
        "sch ung ei ch keit ver ü tz pf en",
    ),
    "nl": ("de het een en van in dat is op te", "sch ij oe aa ver lijk ui ch ee en"),
    "fr": ("de la le et les des en un du que", "eau é ou tion ç oi eux ai ment è"),
    "es": ("de la que el en y los del se las", "ción ñ ll os ado ue rr mente í as"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "12 + 34 = 46 ~ \x00 ~~",
    "\n\nsame line\nsame line\n \nsame line \n \n",
    "nbsp\xa0em line next\x85sep\x1c\x1fzero​width﻿",
    "İstanbul ΟΔΟΣ Straße é ́x ǅ ﬁ 中文没有空格 😀👩‍💻 it's WE'LL",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w> x</w>",
    "a b c d e " * 3,
    "ab" * 30_000,
]


def prose(seed: int, words: int = 200, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    stop_words, syllables = (part.split() for part in _LANGUAGES[lang])

    def sample_word() -> str:
        if rng.random() < 0.4:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    lengths = [min(12, words - start) for start in range(0, words, 12)]
    return " ".join(
        " ".join(sample_word() for _ in range(n)).capitalize() + "." for n in lengths
    )


def documents(spark: SparkSession, texts, lang: str | None = "en") -> DataFrame:
    """Create a DataFrame of documents from texts or (id, text) pairs, in at most two partitions.

    Texts without an ID use their zero-based index.
    """
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    docs = frame(spark, rows, "doc_id bigint, text string").coalesce(2)
    return docs.withColumn("lang", F.lit(lang).cast("string"))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' own columns or require quoting."""
    default_names = [
        "_derived",
        "count",
        "label",
        "draw",
        "rank",
        "row",
        "doc",
        "first",
        "a.b c",
    ]
    return df.withColumns(dict.fromkeys([*default_names, *names], F.lit("clash")))
