"""Tests for format-preserving pseudonymisation. All numbers, addresses and keys are synthetic."""

import re
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelframe.llm import queries
from pixelframe.llm.pseudonyms import Permutation, pseudonymise, replace_pii, restore
from pixelframe.runtime import default_conf
from tests.llm import support
from tests.support.compare import get_executed_plan, collect_rows

FORWARD = Permutation(b"made-up key")
BACKWARD = Permutation(b"made-up key", -1)
VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "DE89370400440532013000"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("ssn", "123-45-6789"),
    ("ipv4", "192.0.2.45"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202-555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("email", "Jo.Doe_7@mail2.example.com"),
    ("email", "renée@example.org"),
    ("date", "2024-02-29"),
    ("date", "29.02.2024"),
]


def format_mask(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value)))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_is_invertible_with_no_fixed_points(size):
    outputs = [FORWARD.number(value, size, "test") for value in range(size)]
    assert sorted(outputs) == list(range(size)) and all(
        output != value for value, output in enumerate(outputs)
    )
    assert [BACKWARD.number(output, size, "test") for output in outputs] == list(
        range(size)
    )


@pytest.mark.parametrize("kind, value", VALUES)
def test_pseudonym_is_different_valid_value_with_same_format(kind, value):
    text, spans = replace_pii(f"é ({value}).", FORWARD)
    assert spans == [(kind, 3, 3 + len(value))]
    assert value not in text and format_mask(text) == format_mask(f"é ({value}).")
    assert replace_pii(text, BACKWARD) == (f"é ({value}).", spans)
    assert replace_pii(value, Permutation(b"another made-up key"))[0] not in text


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(VALUES), max_size=4),
    st.sampled_from([" ", ", ", "\n", "!! "]),
)
def test_adjacent_values_are_replaced_independently(values, separator):
    text, _ = replace_pii(separator.join(value for _, value in values), FORWARD)
    assert text == separator.join(replace_pii(value, FORWARD)[0] for _, value in values)


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE89370400440532013001",
        "666-45-6789",
        "192.0.2.256 1.2.3.4.5",
        "2023-02-29 1850-01-01",
        "x4111111111111111 version 2.0 of 2024, +12 345, a@b",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert replace_pii(text, FORWARD) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    date_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d %B %Y",
        "%B %d, %Y",
        "%Y-%m-%dT00:00",
    ]
    date = datetime(1987, 3, 14)
    assert (
        len(
            {
                datetime.strptime(replace_pii(date.strftime(fmt), FORWARD)[0], fmt)
                for fmt in date_formats
            }
        )
        == 1
    )
    plain, spaced = (replace_pii(value, FORWARD)[0] for _, value in VALUES[:2])
    assert plain == spaced.replace(" ", "")
    assert (
        replace_pii("JO@EXAMPLE.COM", FORWARD)[0].lower()
        == replace_pii("jo@example.com", FORWARD)[0]
    )


def test_columns_round_trip_without_shuffle(spark):
    docs = support.make_corpus(
        spark, enumerate(f"call {value} now" for _, value in VALUES)
    )
    restored = docs.select(
        "doc_id", restore(pseudonymise("text", "key")["text"], "key")["text"]
    )
    assert collect_rows(restored) == collect_rows(
        docs
    ) and "Exchange" not in get_executed_plan(restored)
    with pytest.raises(ValueError, match="need a key"):
        pseudonymise("text", "")


def test_query_uses_key_from_session_conf_and_scans_full_text(spark, tmp_path):
    card = VALUES[0][1]
    docs = [
        *support.make_edge_case_rows(),
        (1, card),
        (2, f"{'1 word ' * 200_000}{card}"),
    ]
    with default_conf(spark, {queries.PSEUDONYM_KEY_CONF: "made-up key"}):
        result = queries.pseudonymised_documents(
            spark, support.write_corpus_tables(tmp_path, documents=docs)
        )
    pseudonym, _ = replace_pii(card, FORWARD)
    expected = [
        (doc_id, int(doc_id in (1, 2)), (text or "").replace(card, pseudonym))
        for doc_id, text in docs
    ]
    assert Counter(
        collect_rows(result.select("doc_id", "n_replaced", "text"))
    ) == Counter(expected)
