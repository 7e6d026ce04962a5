"""From raw documents to training tokens: filter by language, deduplicate, decontaminate, pseudonymise and tokenise.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus's Parquet tables. All stages
but the last preserve the input columns, and all return an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.decontamination import drop_contaminated
from pixelframe.llm.language_id import fit_profiles, filter_known_languages
from pixelframe.llm.near_duplicates import drop_duplicates
from pixelframe.llm.pseudonyms import pseudonymise
from pixelframe.llm.queries import (
    read_documents,
    load_multilingual_tokenizer,
    get_pseudonym_key,
    read,
)
from pixelframe.llm.tables import store
from pixelframe.runtime import spread
from pixelframe.session import start_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that match none of the language profiles fitted on the labelled documents in ``sf_dir``.

    Null texts and texts without letters are also dropped. A row's own ``lang`` is ignored, and duplicate rows get
    the same result.
    """
    return filter_known_languages(
        spread(docs), fit_profiles(read_documents(spark, sf_dir))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated rows, exact duplicates and near duplicates, keeping the smallest id per group (nulls last).

    Null and empty texts count as duplicates of each other.
    """
    return drop_duplicates(spread(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in ``text`` and adjust ``n_chars`` by the length change. All rows and nulls are preserved."""
    text = F.when(
        F.col("text").isNotNull(),
        pseudonymise("text", get_pseudonym_key(spark))["text"],
    )
    updates = {
        "text": text,
        "n_chars": F.col("n_chars") + F.zeroifnull(F.length(text) - F.length("text")),
    }
    return docs.withColumns(
        {name: value for name, value in updates.items() if name in docs.columns}
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the text).

    All rows are kept. Null and empty texts have no tokens.
    """
    tokens = load_multilingual_tokenizer().round_trip("text")
    ids = tokens["ids"]
    round_trips = tokens["decoded"] == F.coalesce("text", F.lit("")).cast("binary")
    return spread(docs).withColumns(
        {"token_ids": ids, "n_tokens": F.size(ids), "round_trips": round_trips}
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="where to write the tokenised documents as a new Parquet table"
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not give one"
    )
    args = parser.parse_args(argv)
    run(start_session(args.master), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
