"""Compare every query that has an exact expected result with its brute-force reference."""

import inspect

import pytest

from syntaxmill.cli import QUERIES
from tests.brute_force import corpus_answers, job_answers, tree_answers
from tests.compare import assert_same_rows

ANSWER_FUNCTIONS = {
    name: function
    for module in (job_answers, corpus_answers, tree_answers)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if name in QUERIES
}


def test_only_queries_without_exact_results_lack_reference_implementation():
    assert set(QUERIES) - set(ANSWER_FUNCTIONS) == {
        "approx_corpus_size",
        "approx_frequent_dependencies",
        "approx_line_lengths",
        "fast_tagger",
        "job_output_concat",
        "latent_grammar_training",
        "network_url_fetch",
        "paced_fetch",
        "pruned_parse",
        "similar_words",
    }


@pytest.mark.parametrize("name", ANSWER_FUNCTIONS)
def test_query_matches_reference_on_edge_cases(result_of, odd, name):
    expected = list(ANSWER_FUNCTIONS[name](odd))
    assert expected
    assert_same_rows(result_of(QUERIES[name], odd.folder), expected)


@pytest.mark.parametrize("name", ANSWER_FUNCTIONS)
def test_query_matches_reference_on_generated_data(result_of, sample, name):
    assert_same_rows(
        result_of(QUERIES[name], sample.folder), ANSWER_FUNCTIONS[name](sample)
    )
