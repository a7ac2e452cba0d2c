"""Incrementally update a grammar from a stream of annotated trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from syntaxmill.operators import estimation, treebank
from syntaxmill.schemas import INPUT_SCHEMAS
from syntaxmill.sources.stores import Store
from syntaxmill.streaming.runner import for_each_batch


class GrammarUpdater:
    """Merges each batch's rule counts into the previous grammar and publishes a full snapshot.

    Processed trees are never reread. `rules.read()` always returns one complete grammar.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.rules = Store(
            spark,
            f"{output}/grammar_rules",
            "lhs string, rhs array<string>, n bigint, cost bigint",
        )
        self.invalid_trees = Store(
            spark,
            f"{output}/invalid_trees",
            f"{INPUT_SCHEMAS['treebank']}, status string",
        )

    def follow(self, trees: DataFrame) -> DataStreamWriter:
        return for_each_batch(trees, self.output, self.take_batch)

    def take_batch(self, trees: DataFrame, batch_id: int) -> None:
        validated = treebank.validate_trees(trees)
        self.invalid_trees.write(treebank.filter_invalid(validated), batch_id)
        counts = estimation.count_rules(treebank.filter_valid(validated))
        previous_counts = self.rules.read(before=batch_id).drop("cost")
        self.rules.replace(
            estimation.estimate_rules(counts.unionByName(previous_counts)), batch_id
        )
