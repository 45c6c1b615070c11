"""Apply one training-data operator to a corpus folder, and write its result to a new folder."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.errors import FootfallError
from footfall.llm import queries, token_files, warc
from footfall.llm.vocabularies import Vocabulary
from footfall.session import get_session

_TABLE_QUERIES = {
    "quality-scores": queries.quality_scores,
    "quality-verdicts": queries.quality_verdicts,
    "languages": queries.languages,
    "toxicity": queries.toxicity_scores,
    "near-copies": queries.near_copy_groups,
    "benchmark-leaks": queries.benchmark_leaks,
    "chats": queries.formatted_chats,
}


def _write_tokens(spark: SparkSession, corpus: str, output: str) -> None:
    docs = queries.table(spark, corpus, "documents")
    vocabulary = Vocabulary.load(queries.TOKENIZER)
    token_files.write(docs, output, vocabulary, queries.END_OF_DOCUMENT)


def _write_archives(spark: SparkSession, corpus: str, output: str) -> None:
    warc.write_pages(queries.table(spark, corpus, "pages"), output)


_FILE_WRITERS = {
    "token-files": _write_tokens,
    "archive-pages": _write_archives,
    "deduplicate-archives": warc.deduplicate,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected operator and return the process exit code."""
    parser = argparse.ArgumentParser(prog="python -m footfall.llm", description=__doc__)
    parser.add_argument("operator", choices=[*_TABLE_QUERIES, *_FILE_WRITERS])
    parser.add_argument(
        "source", help="the corpus folder, or the archives to deduplicate"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = get_session(f"footfall {args.operator}")
    try:
        if args.operator in _TABLE_QUERIES:
            _TABLE_QUERIES[args.operator](spark, args.source).write.parquet(args.output)
        else:
            _FILE_WRITERS[args.operator](spark, args.source, args.output)
    except FootfallError as error:
        print(f"{args.operator}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
