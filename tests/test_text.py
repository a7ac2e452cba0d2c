"""Tests for decoding, tokenization and unit splitting. Random and malformed texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from syntaxmill.functions import tokens
from syntaxmill.functions.text import decode_utf8
from syntaxmill.operators import corpus
from tests.brute_force import text
from tests.compare import assert_same_rows


def _create_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc int, text string")


def _random_texts(fragments, n, max_fragments):
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(n)
    ]


def test_tokenizes_example_sentences(spark):
    examples = {
        "The cat sat on the mat.": "The cat sat on the mat .",
        "It doesn't run.": "It does n't run .",
        "Kim's dog (a pug) won.": "Kim 's dog -LRB- a pug -RRB- won .",
        "Dr. Lee paid $3.50, twice.": "Dr. Lee paid $ 3.50 , twice .",
        'A "well-known" café': "A `` well-known '' café",
    }
    words_df = _create_documents_df(spark, examples).select(
        "text", tokens.treebank_words(col("text"))
    )
    assert_same_rows(words_df, examples.items())


def test_each_invalid_byte_sequence_decodes_to_one_replacement_character(spark):
    rng = random.Random(1)
    boundary_bytes = bytes.fromhex("41 80 8f 90 9f a0 bf c0 c2 e0 e1 ed f0 f1 f4 f5")
    contents = [
        bytes(rng.choices(boundary_bytes, k=rng.randint(0, 6))) for _ in range(20_000)
    ]
    df = spark.createDataFrame(list(enumerate(contents)), "n int, content binary")
    expected = [
        (n, content.decode(errors="replace")) for n, content in enumerate(contents)
    ]
    assert_same_rows(df.select("n", decode_utf8(col("content"))), expected)


def test_tokenization_matches_reference_on_random_texts(spark):
    fragments = [
        *"ans1.,:-'’\"“”([{}@/ \t\r\né_",
        "n't",
        "'S",
        "’ll",
        "Mr",
        "http://",
        "\x85",
        "😀",
    ]
    texts = _random_texts(fragments, 5_000, 14)
    expected = [
        (doc_id, line_no, idx, *token)
        for doc_id, document in enumerate(texts)
        for line_no, line in enumerate(text.split_lines(document))
        for idx, token in enumerate(text.tokenize(line), 1)
    ]
    assert_same_rows(corpus.tokenize(_create_documents_df(spark, texts)), expected)


@pytest.mark.parametrize("max_words", [1, 2, 4])
def test_unit_splitting_matches_reference_on_random_lines(spark, max_words):
    texts = _random_texts(["a ", "b ", ". ", "! ", "? ", "... ", "Dr. "], 1_000, 12)
    units_df = corpus.units(_create_documents_df(spark, texts), max_words).select(
        "doc", "unit_no", "words"
    )
    expected = [
        (doc_id, unit_no, " ".join(unit))
        for doc_id, line in enumerate(texts)
        for unit_no, unit in enumerate(text.split_into_units(line.split(), max_words))
    ]
    assert_same_rows(units_df, expected)


def test_word_shapes_match_reference_on_random_words(spark):
    words = set(
        _random_texts([*"aÉ1٣-ſK", "ing", "ED", "ly", "tIon", "ble", "S"], 3_000, 3)
    ) - {""}
    shapes_df = _create_documents_df(spark, words).select(
        "text", tokens.word_shape(col("text"))
    )
    assert_same_rows(shapes_df, [(word, text.shape(word)) for word in words])


def test_very_long_words_and_lines_preserve_token_counts(spark):
    n = 200_000
    texts = ["a-" * n + "a", "1." * n + "1", "x@y" + ".z" * n, "so on . " * n, "a_" * n]
    counts_df = (
        corpus.units(_create_documents_df(spark, texts)).groupBy("doc").sum("n_words")
    )
    assert_same_rows(counts_df, enumerate([1, 1, 1, 3 * n, 2 * n]))
