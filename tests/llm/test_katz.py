import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from syntaxmill.llm import katz, ngram_ranges, queries, word_blocks
from tests.llm.corpus import EDGE_CASE_ROWS, split_lowercase_words, generate_text, table

END_TOKEN = " "


def brute_force_model(texts, order):
    """Fit a reference Katz backoff model and return its probability function and unigram counts."""
    counts_by_context = defaultdict(Counter)
    for text in texts:
        tokens = [END_TOKEN, *split_lowercase_words(text), END_TOKEN]
        for i in range(1, len(tokens)):
            for start in range(max(0, i - order + 1), i + 1):
                counts_by_context[tuple(tokens[start:i])][tokens[i]] += 1
    count_of_counts = Counter(
        (len(h), c)
        for h, word_counts in counts_by_context.items()
        for c in word_counts.values()
    )

    def discount_count(context_length, c):
        n_singletons = count_of_counts[context_length, 1]
        cutoff_mass = 6 * count_of_counts[context_length, 6]
        if c > 5 or n_singletons <= cutoff_mass:
            return c
        good_turing_ratio = (
            (c + 1)
            * count_of_counts[context_length, c + 1]
            / count_of_counts[context_length, c]
            / c
        )
        factor = (good_turing_ratio - cutoff_mass / n_singletons) / (
            1 - cutoff_mass / n_singletons
        )
        return c * factor if 0 < factor < 1 else c

    @cache
    def get_distribution(context):
        counts = counts_by_context[context]
        discounted_counts = {
            word: discount_count(len(context), c) for word, c in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        seen_probs = {word: count / total for word, count in discounted_counts.items()}
        lower_order_mass = (
            math.fsum(get_probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - math.fsum(seen_probs.values())) / (1 - lower_order_mass)

    def get_probability(context, word):
        seen_probs, backoff_weight = get_distribution(context)
        n_unseen = 1 + math.comb(count_of_counts[0, 1], 2) // (
            count_of_counts[0, 2] + 1
        )
        lower_order_prob = (
            get_probability(context[1:], word) if context else 1 / n_unseen
        )
        return seen_probs.get(word) or backoff_weight * lower_order_prob

    return get_probability, counts_by_context[()]


def assert_scores(scored_rows, rows, training_texts, order):
    get_probability, counts = brute_force_model(training_texts, order)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_scores(doc_id, text, *_):
        tokens = [END_TOKEN, *split_lowercase_words(text), END_TOKEN]
        ngrams = [
            (tuple(tokens[max(0, i - order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]
        return (
            doc_id,
            len(ngrams),
            sum(word in counts for _, word in ngrams),
            sum(
                math.log10((counts[word] + 0.1) / smoothed_total) for _, word in ngrams
            ),
            sum(math.log10(get_probability(*ngram)) for ngram in ngrams),
        )

    def sort_scores(results):
        return sorted(map(tuple, results), key=lambda row: (repr(row[:3]), row[3]))

    for actual, expected in zip(
        sort_scores(scored_rows),
        sort_scores(compute_scores(*row) for row in rows),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=1e-9
        )


@pytest.mark.parametrize("order, max_fan_out", [(1, 2), (2, 3), (4, 1024)])
def test_scores_match_brute_force(spark, tmp_path, monkeypatch, order, max_fan_out):
    monkeypatch.setattr(word_blocks, "MAX_FAN_OUT", max_fan_out)
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(katz, "TOKENS_PER_SHARD", 3000)
    training_rows = (
        [(n, generate_text(n, n % 70)) for n in range(100, 400)]
        + [(0, "always so")] * 9
        + [(0, None)]
    )
    rows = (
        EDGE_CASE_ROWS
        + training_rows[::7]
        + [(n, generate_text(n, 50)) for n in range(20)]
        + [(0, "always th so")]
    )
    katz.fit(table(spark, training_rows), str(tmp_path), order)
    actual = katz.score(
        table(spark, rows), katz.load_model(spark, str(tmp_path))
    ).collect()
    assert_scores(actual, rows, [text for _, text in training_rows], order)


def test_probabilities_sum_to_one_when_contexts_span_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(katz, "TOKENS_PER_SHARD", 700)
    skewed_text = " ".join(f"so very {word}" for word in generate_text(0, 1200).split())
    texts = (
        [generate_text(n, 40) for n in range(1, 40)] + ["always so"] * 9 + [skewed_text]
    )
    model = katz.fit(table(spark, list(enumerate(texts))), str(tmp_path), 3)
    contexts = spark.read.parquet(f"{tmp_path}/contexts/order=3")
    assert contexts.count() > contexts.select("id_0", "id_1").distinct().count()

    words = sorted({word for text in texts for word in text.split()})
    weights = dict.fromkeys(words, 1) | {"unseen": model.n_unseen_words}
    prefixes = ["so very", "always so", "th th", "new very"]
    rows = list(
        enumerate(f"{prefix} {word}" for prefix in prefixes for word in [*weights, ""])
    )
    actual = katz.score(table(spark, rows), model).collect()
    assert_scores(actual, rows, texts, 3)

    get_probability = brute_force_model(texts, 3)[0]
    text_probs = {rows[row.doc_id][1]: 10**row.score for row in actual}
    for first, second in map(str.split, prefixes):
        prefix_prob = get_probability((END_TOKEN,), first) * get_probability(
            (END_TOKEN, first), second
        )
        continuation_probs = (
            n
            * text_probs[f"{first} {second} {word}"]
            / get_probability((second, word), END_TOKEN)
            for word, n in weights.items()
        )
        assert (
            text_probs[f"{first} {second} "] + sum(continuation_probs)
        ) / prefix_prob == pytest.approx(1)


def test_random_strings_score_below_unseen_prose(spark, tmp_path):
    # Use random hex strings as synthetic gibberish.
    gibberish = " ".join(random.Random(n).randbytes(5).hex() for n in range(200))
    model = katz.fit(
        table(spark, [(n, generate_text(n, 200)) for n in range(100, 200)]),
        str(tmp_path),
    )
    rows = [(0, gibberish), *((n, generate_text(n, 200)) for n in range(1, 30))]
    worst, second_worst, *_ = (
        katz.score(table(spark, rows), model).orderBy("score").collect()
    )
    assert worst.doc_id == 0 and worst.score < second_worst.score - 100


def test_sort_and_lookup_handle_ids_that_overflow_packed_key():
    ngrams = np.random.default_rng(0).choice(np.uint64([0, 5, 2**33, 2**40]), (4, 500))
    unique_ngrams, inverse_indices = ngram_ranges.distinct(ngrams)
    assert unique_ngrams.T.tolist() == sorted(
        map(list, set(map(tuple, ngrams.T.tolist())))
    )
    (values,) = ngram_ranges.look_up_values(
        ngrams, unique_ngrams[:, 1:], np.arange(1, unique_ngrams.shape[1])
    )
    assert np.array_equal(values, inverse_indices)


def test_empty_input(spark, tmp_path):
    model = katz.fit(table(spark, []), str(tmp_path), 3)
    assert_scores(
        katz.score(table(spark, EDGE_CASE_ROWS), model).collect(), EDGE_CASE_ROWS, [], 3
    )
    assert katz.score(table(spark, []), model).collect() == []


def test_training_on_only_empty_texts(spark, tmp_path):
    model = katz.fit(table(spark, [(None, None), (1, "")]), str(tmp_path), 3)
    assert_scores(
        katz.score(table(spark, EDGE_CASE_ROWS), model).collect(),
        EDGE_CASE_ROWS,
        ["", ""],
        3,
    )


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, folder, generated):
    result = queries.language_model_scores(spark, folder)
    training_texts = {
        i: text for i, text, *_ in generated if zlib.crc32(str(i).encode()) % 10
    }
    assert_scores(
        result.drop("held_out", "train_tokens").collect(),
        generated,
        training_texts.values(),
        3,
    )
    held_out = result.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {row[0] for row in generated} - set(
        training_texts
    )
    assert held_out[0].train_tokens == sum(
        len(split_lowercase_words(t)) + 1 for t in training_texts.values()
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
