"""Tests for byte-level BPE, using the pretokenization regex and tiktoken as references."""

import base64
import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelframe.batches import create_local_dataframe
from pixelframe.llm import bpe, pretokenizer, queries
from tests.llm import support
from tests.support.compare import get_executed_plan, collect_rows

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

edge_case_texts = st.lists(
    st.text("''  stmdrevlS1½.!\n\t\u00a0\x1c\u0301é😀", max_size=25),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return bpe.Vocabulary(ranks)


@pytest.fixture(scope="module")
def oracle(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(edge_case_texts)
def test_pretokenizer_matches_regex(texts):
    pieces, offsets = pretokenizer.split(pa.array(["sliced off", *texts])[1:])
    actual = [
        [piece.decode() for piece in pieces[start:end].to_pylist()]
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(PRETOKENIZE_PATTERN, text) for text in texts]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text("aen", max_size=80) | st.text("= ", max_size=80),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, oracle, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [oracle.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_character_classes_match_tiktoken(vocabulary, oracle):
    text = "".join(
        f"a{chr(code_point)}'s1{chr(code_point)}  "
        for code_point in range(0, 0x32400, 7)
        if code_point >> 11 != 0x1B
    )
    assert vocabulary.encode(
        pa.array([text])
    ).flatten().to_pylist() == oracle.encode_ordinary(text)


def test_cache_is_bounded_and_does_not_affect_encoding(ranks, oracle, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_PIECES", 50)
    vocabulary = bpe.Vocabulary(ranks)
    for text in (support.random_text(seed, 40) for seed in range(20)):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            oracle.encode_ordinary(text)
        ]
        assert len(vocabulary.cache) <= 90


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_token_offsets_and_decoding_of_invalid_ids(spark, oracle):
    tokenizer = queries.load_multilingual_tokenizer()
    text = "Zoë's 😀 <|endoftext|>"
    ids = oracle.encode_ordinary(text)
    offsets = list(accumulate(map(len, oracle.decode_tokens_bytes(ids)), initial=0))[
        :-1
    ]
    encoded = support.make_corpus(spark, [(1, text), (2, None), (3, text)]).coalesce(1)
    encoded = encoded.select(
        tokenizer.encode_with_offsets("text").alias("tokens")
    ).select("tokens.*")
    assert collect_rows(encoded) == [(ids, offsets), ([], []), (ids, offsets)]
    ids_df = create_local_dataframe(
        spark, [(None,), ([],), ([-1, None, 10**6],)], "ids array<int>"
    )
    assert collect_rows(ids_df.select(tokenizer.decode("ids"))) == [
        (b"",),
        (b"",),
        ("�".encode() * 3,),
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    tokenizer = queries.load_multilingual_tokenizer()
    # The corrupted text is synthetic test data.
    malformed_df = spark.sql("SELECT cast(x'61ff62' AS string) AS text")
    assert collect_rows(
        malformed_df.select(tokenizer.decode(tokenizer.encode("text")))
    ) == [("a�b".encode(),)]


def test_query_matches_tiktoken_and_encodes_each_text_once(spark, oracle, tmp_path):
    expected = []
    for doc_id, text in support.make_edge_case_rows():
        ids = oracle.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    result = queries.token_round_trip(
        spark,
        support.write_corpus_tables(tmp_path, documents=support.make_edge_case_rows()),
    )
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert (
        get_executed_plan(result).count("round_trip(")
        == get_executed_plan(result).count("EvalPython")
        == 1
    )
    assert Counter(collect_rows(result)) == Counter(expected)
