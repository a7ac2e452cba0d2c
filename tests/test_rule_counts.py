"""Tests for counting grammar rules over batches of trees."""

from syntaxmill.operators import estimation

TREES = [
    ("(ROOT (S (NP (DT a) (NN é)) (VP (VB b) (NP (NN c)))))", "x", 2),
    (None, "x", 7),
    ("(ROOT (NP (NP (NN c)) (NP (NN d))) (. .))", None, 3),
]


def test_computes_weighted_rule_counts_without_explode(spark):
    trees_df = spark.createDataFrame(
        TREES, "bracket string, genre string, weight int"
    ).coalesce(1)
    counts_df = estimation.count_rules(trees_df, ["genre"], "weight")
    assert {
        (genre, lhs, *rhs): count for genre, lhs, rhs, count in counts_df.collect()
    } == {
        ("x", "ROOT", "S"): 2,
        ("x", "S", "NP", "VP"): 2,
        ("x", "NP", "DT", "NN"): 2,
        ("x", "VP", "VB", "NP"): 2,
        ("x", "NP", "NN"): 2,
        (None, "ROOT", "NP", "."): 3,
        (None, "NP", "NP", "NP"): 3,
        (None, "NP", "NN"): 6,
    }
    assert "Generate" not in counts_df._jdf.queryExecution().sparkPlan().toString()
    assert estimation.count_rules(trees_df.filter("bracket IS NULL")).collect() == []
