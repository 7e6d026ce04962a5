"""Named queries ``(spark, sf_dir) -> DataFrame`` that run each operator on the full tables in a corpus directory."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.bpe import Tokenizer
from pixelframe.llm.decontamination import mark_overlap
from pixelframe.llm.language_id import fit_profiles
from pixelframe.llm.language_model import fit_language_model
from pixelframe.llm.near_duplicates import find_duplicate_clusters
from pixelframe.llm.neighbour_graph import build_graph
from pixelframe.llm.neighbour_search import nearest_neighbours
from pixelframe.llm.passages import deduplicate_passages
from pixelframe.llm.pseudonyms import pseudonymise
from pixelframe.llm.quality import score_quality
from pixelframe.llm.supervision import in_fold, sample_labelled_documents
from pixelframe.llm.toxicity import fit_lexicon
from pixelframe.runtime import spread
from pixelframe.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.pixelframe.pseudonyms.secret"
_INSECURE_DEMO_KEY = "public, for trial runs only"

log = logging.getLogger(__name__)


def read(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table_name))


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read(spark, sf_dir, "documents"))


def load_multilingual_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the byte-level BPE tokenizer from ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Tokenizer.from_file(
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{RANK_FILE}"
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key. If unset, use a public key that lets anyone reverse the pseudonyms."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so the pseudonyms protect nothing", PSEUDONYM_KEY_CONF
        )
    return key or _INSECURE_DEMO_KEY


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag those that duplicate an earlier one."""
    return find_duplicate_clusters(read_documents(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the labels, holding out one of three folds."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(3, 1)
    lexicon = fit_lexicon(
        sample_labelled_documents(
            docs, read(spark, sf_dir, "labels").filter(~held_out), "toxic"
        )
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        lexicon.assess("text")["score"].alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose id is divisible by 100."""
    vectors = read(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        build_graph(vectors), vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute document log10 probabilities under unigram and log-bilinear models, holding out one of seven folds."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(7, 2)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    columns = [
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return model.score(docs).select(*columns)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    overlap_df = mark_overlap(
        read_documents(spark, sf_dir), read(spark, sf_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, NULL, item_id::VARCHAR, text FROM benchmark),
split AS MATERIALIZED (
    SELECT row_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM texts),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE row_no IS NULL AND len(words) > 0),
windows AS (
    SELECT row_no, item_id, width, unnest(list_transform(range(1, len(words) - width + 2),
        lambda n: {start: n, phrase: array_to_string(words[n : n + width - 1], ' ')}), recursive := true)
    FROM split, widths WHERE row_no IS NOT NULL OR width = least(len(words), 10)),
hits AS (
    SELECT own.row_no, item.item_id, unnest(range(own.start, own.start + own.width)) AS place
    FROM windows own JOIN windows item USING (phrase) WHERE own.row_no IS NOT NULL AND item.row_no IS NULL)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE row_no IS NOT NULL GROUP BY row_no, doc_id, n_words"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate earlier ones, and report what was removed from each document."""
    cleaned = deduplicate_passages(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )
    has_repeats = (F.col("n_removed_words") > 0).alias("has_repeats")
    return cleaned.select(
        "doc_id",
        has_repeats,
        "n_removed_paragraphs",
        "n_removed_words",
        "removed",
        "text",
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of the token ids and the decoded bytes."""
    encoded = read_documents(spark, sf_dir).select(
        "doc_id", load_multilingual_tokenizer().round_trip("text").alias("tokens")
    )
    return encoded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms, and report the type and span of each replacement."""
    result = read_documents(spark, sf_dir).select(
        "doc_id", pseudonymise("text", get_pseudonym_key(spark)).alias("new")
    )
    return result.select(
        "doc_id",
        F.size("new.spans").cast("long").alias("n_replaced"),
        "new.spans",
        "new.text",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from profiles fitted with one of five folds held out."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(5, 0)
    prediction = fit_profiles(docs.filter(~held_out)).identify("text")
    columns = [
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    ]
    return docs.select("doc_id", *columns)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a ranking model fitted on the labels, holding out one of five folds."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(5, 0)
    examples = sample_labelled_documents(
        docs, read(spark, sf_dir, "labels").filter(~held_out), "quality"
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, examples, pass_mark=QUALITY_THRESHOLD)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "strength"
    )
