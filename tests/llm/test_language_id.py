import unicodedata
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
import regex
from pyspark.sql.functions import lit

from syntaxmill.llm import language_id, queries
from syntaxmill.llm.hypervectors import HypervectorSpace, bundle
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, generate_text, table

# Synthetic test data.
LABELLED_ROWS = [
    (1, "the weather of the north is rather cold in the winter", "en"),
    (2, "they think that this is the thing which they wanted", "en"),
    (3, "der schnee fällt und die kinder spielen nicht im garten", "de"),
    (4, "сегодня на улице очень холодно и идёт снег", "ru"),
    (5, "今日はとても寒いので雪が降っています", "ja"),
    (6, "unlabelled words", None),
    (7, "12 + 34", "digits"),
    (8, None, "nothing"),
]


def brute_force_vector(text, space):
    """Encode text as the sum over n-grams of the product of their rotated +1/-1 letter vectors."""

    @cache
    def get_bipolar_vector(letter):
        packed_words = space.letter_vectors(np.array([ord(letter)]))[0].tolist()
        return np.array(
            [1 - 2 * (word >> bit & 1) for word in packed_words for bit in range(64)]
        )

    text = unicodedata.normalize("NFC", text or "").lower()
    total = np.zeros(space.dimensions, int)
    if any(map(str.isalpha, text)):
        padded_text = f" {' '.join(regex.findall(r'[\p{L}\p{M}]+', text))} ".ljust(
            space.order
        )
        ngram_counts = Counter(
            padded_text[i : i + space.order]
            for i in range(len(padded_text) - space.order + 1)
        )
        for ngram, n in ngram_counts.items():
            rotated = [
                np.roll(get_bipolar_vector(letter), 64 * k)
                for k, letter in enumerate(reversed(ngram))
            ]
            total += n * np.prod(rotated, axis=0)
    return total


def unit(vector):
    return vector / (np.linalg.norm(vector) or 1)


@pytest.mark.parametrize(
    "space",
    [HypervectorSpace(), HypervectorSpace(64, 1), HypervectorSpace(320, 5, seed=7)],
)
def test_bundle_matches_brute_force(space):
    texts = [row[1] for row in EDGE_CASE_ROWS + LABELLED_ROWS] + [
        "a",
        "\N{COMBINING ACUTE ACCENT}",
        "हिन्दी",
    ]
    texts += ["x" * n for n in range(60, 68)]
    assert np.array_equal(
        bundle(texts, space), [brute_force_vector(text, space) for text in texts]
    )


def test_bundle_is_order_sensitive_and_case_insensitive():
    original_vector, reversed_vector, uppercase_vector = map(
        unit, bundle(["stop", "pots", "STOP!"], HypervectorSpace())
    )
    assert abs(original_vector @ reversed_vector) < 0.1 and np.array_equal(
        original_vector, uppercase_vector
    )


def test_predictions_match_brute_force(spark, tmp_path):
    training_rows = LABELLED_ROWS + EDGE_CASE_ROWS
    space = HypervectorSpace()
    language_id.save_profiles(
        spark, language_id.fit(table(spark, training_rows)), str(tmp_path)
    )
    profiles = language_id.load_profiles(spark, str(tmp_path))
    assert profiles.languages == ["de", "en", "ja", "ru", "xx"]
    single_partition_profiles = language_id.fit(
        table(spark, training_rows, n_partitions=1)
    )
    assert np.array_equal(single_partition_profiles.prototypes, profiles.prototypes)

    prototypes = {
        lang: unit(
            sum(
                unit(brute_force_vector(x[1], space))
                for x in training_rows
                if x[2] == lang
            )
        )
        for lang in profiles.languages
    }

    def predict_language(doc_id, text, *_):
        vector = unit(brute_force_vector(text, space))
        lang = max(prototypes, key=lambda lang: vector @ prototypes[lang])
        return (
            doc_id,
            lang if vector.any() else "und",
            max(vector @ prototypes[lang], 0),
        )

    rows = EDGE_CASE_ROWS + [
        (20, "очень холодно"),
        (21, "雪が降って"),
        (22, "die kinder"),
        (23, "42 ²"),
    ]
    actual = sort_rows(language_id.predict(table(spark, rows), profiles).collect())
    expected = sort_rows(
        (*row[:2], float(row[2])) for row in (predict_language(*row) for row in rows)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-4
    )
    assert {(20, "ru"), (21, "ja"), (22, "de"), (23, "und"), (1, "und")} <= {
        x[:2] for x in actual
    }


def test_breaks_ties_alphabetically_by_label(spark):
    documents = table(
        spark, [(n, generate_text(1, 30), lang) for n, lang in enumerate("cab")]
    )
    actual = language_id.predict(documents, language_id.fit(documents)).collect()
    assert {(row.lang_pred, round(row.score, 6), row.margin) for row in actual} == {
        ("a", 1, 0)
    }


def test_empty_input(spark):
    empty_profiles = language_id.fit(table(spark, []))
    actual = language_id.predict(table(spark, EDGE_CASE_ROWS), empty_profiles).collect()
    assert [row[1:] for row in actual] == [("und", 0, 0)] * len(EDGE_CASE_ROWS)
    assert language_id.predict(table(spark, []), empty_profiles).isEmpty()


def test_filter_by_language_preserves_all_columns(spark):
    documents = table(spark, LABELLED_ROWS).withColumns(
        {"score": lit("own"), "lang_pred": lit("own")}
    )
    filtered = language_id.filter_by_language(
        documents, language_id.fit(documents), ["ru", "ja"], min_score=0.5
    )
    assert sort_rows(filtered.collect()) == sort_rows(
        documents.filter("doc_id IN (4, 5)").collect()
    )


def test_rejects_label_count_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(
        language_id, "MAX_BROADCAST_BYTES", 3 * 8 * HypervectorSpace().dimensions
    )
    with pytest.raises(Exception, match="more than 3 different values"):
        language_id.fit(table(spark, LABELLED_ROWS))


def test_query_is_accurate_on_held_out_texts(spark, folder, generated):
    predictions = {
        row.doc_id: row for row in queries.predicted_languages(spark, folder).collect()
    }
    held_out = [row for row in generated if zlib.crc32(str(row[0]).encode()) % 4 == 2]
    assert len(predictions) == len(generated) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert {row.doc_id for row in predictions.values() if row.held_out} == {
        row[0] for row in held_out
    }
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == lang for doc_id, _, lang, _ in held_out]
        )
        > 0.97
    )
