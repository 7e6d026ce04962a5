"""End-to-end pipeline tests and empty-input tests for every query. The card number is synthetic."""

import pytest

import corpus_pipeline
from pixelframe.llm import queries
from tests.llm import support
from tests.llm.support import replace_words, random_text
from tests.support.compare import collect_rows

CARD = "4111111111111111"
ITEM = random_text("item", 12)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    valid_rows = [
        (1, random_text(1, 200)),
        (2, random_text(2, 40)),
        (None, random_text(3, 40)),
        (4, f"{random_text(4, 40)} {CARD}"),
    ]
    valid_rows.append((5, random_text(5, 50_000)))
    unknown_lang_rows = [(10, None), (11, ""), (12, "12 34"), (13, "中文 文字")]
    duplicate_rows = [
        valid_rows[1],
        (20, random_text(2, 40)),
        (21, replace_words(random_text(1, 200), 50)),
    ]
    docs = (
        [(*row, "aa", "web") for row in valid_rows + duplicate_rows]
        + unknown_lang_rows
        + [(30, f"{random_text(30, 40)} {ITEM}", None)]
    )

    corpus_pipeline.main(
        [
            support.write_corpus_tables(
                tmp_path, documents=docs, benchmark=[(1, ITEM)]
            ),
            f"{tmp_path}/out",
        ]
    )

    result = spark.read.parquet(f"{tmp_path}/out")
    input_columns = [*support.SCHEMAS["documents"], *support.CONFLICTING_COLUMN_NAMES]
    assert result.columns == [*input_columns, "token_ids", "n_tokens", "round_trips"]
    texts = dict(collect_rows(result.select("doc_id", "text")))
    pseudonymised_text = texts.pop(4)
    assert texts == {doc_id: text for doc_id, text in valid_rows if doc_id != 4}
    assert (
        pseudonymised_text[:-16] == valid_rows[3][1][:-16]
        and pseudonymised_text[-16:].isdigit()
        and CARD not in pseudonymised_text
    )
    assert result.filter(
        "round_trips AND n_tokens = size(token_ids) AND n_tokens > 0"
    ).count() == len(valid_rows)


def test_pseudonymisation_updates_n_chars_and_preserves_nulls(spark):
    docs = support.make_corpus(
        spark, [*((n, f"on {n} May 1990") for n in range(1, 9)), (9, None)]
    )
    result = corpus_pipeline.replace_personal_data(
        spark, docs.selectExpr("*", "length(text) AS n_chars"), "unused"
    )
    rows = collect_rows(result)
    assert rows[-1] == (9, None, None) and all(
        len(text) == n_chars for _, text, n_chars in rows[:-1]
    )


def test_tokenise_overwrites_existing_columns_and_treats_null_as_empty(spark):
    docs = support.make_corpus(spark, [(None, None), (None, "")]).selectExpr(
        "*", "'old' AS token_ids", "'old' AS n_tokens"
    )
    assert [
        row[2:] for row in collect_rows(corpus_pipeline.tokenise(spark, docs, "unused"))
    ] == [([], 0, True)] * 2


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.toxicity_scores,
        queries.nearest_embeddings,
        queries.language_model_scores,
        queries.benchmark_overlap,
        queries.repeated_passages,
        queries.token_round_trip,
        queries.pseudonymised_documents,
        queries.document_languages,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert collect_rows(query(spark, support.write_corpus_tables(tmp_path))) == []
