"""Estimate a Markovized grammar, which generalizes to unseen rules by generating children in turn.

A *step* is a transition from one child label to the next, with '' marking the start and end of the
phrase. Its probability is conditioned on the phrase label and the previous child (horizontal Markov
order 1; Klein and Manning, 2003). The cost of a phrase of any length is the sum of its step costs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    col,
    concat_ws,
    count,
    inline,
    lit,
    when,
    zeroifnull,
)

from syntaxmill.functions.binding import make_struct
from syntaxmill.operators.estimation import probability_to_cost
from syntaxmill.scratch import stage

BOUNDARY = ""
CONTEXT_COLUMNS = ["lhs", "prev_label"]


def count_steps(rule_counts: DataFrame) -> DataFrame:
    """Aggregate rule counts into `prev_label` to `next_label` transition counts per `lhs`."""
    steps = arrays_zip(
        array_prepend("rhs", BOUNDARY).alias("prev_label"),
        array_append("rhs", BOUNDARY).alias("next_label"),
    )
    transitions = rule_counts.select("lhs", "n", inline(steps))
    return transitions.groupBy(*CONTEXT_COLUMNS, "next_label").agg(
        F.sum("n").alias("n")
    )


def estimate_steps(step_counts: DataFrame) -> DataFrame:
    """Return `n`, `probability` and `cost` for each step between labels seen under an `lhs`.

    Uses Witten-Bell smoothing: the more distinct labels follow a child, the more weight goes to
    the backoff distribution of labels at any position in the phrase. Phrases cannot be empty, so
    the start-to-end step is excluded and its mass is redistributed over the other start steps.
    """
    counts = stage(step_counts)
    n = zeroifnull("n")
    n_distinct = col("n_kinds")
    contexts = counts.groupBy(*CONTEXT_COLUMNS).agg(
        F.sum("n").alias("total"), count("*").alias("n_kinds")
    )
    label_counts = counts.groupBy("lhs", "next_label").agg(
        F.sum("n").alias("n_anywhere")
    )
    backoff = col("n_anywhere") / F.sum("n_anywhere").over(
        Window.partitionBy(*CONTEXT_COLUMNS)
    )
    probability = (n + n_distinct * backoff) / (col("total") + n_distinct)
    return (
        contexts.join(label_counts, "lhs")
        .filter((col("prev_label") != BOUNDARY) | (col("next_label") != BOUNDARY))
        .join(counts, [*CONTEXT_COLUMNS, "next_label"], "left")
        .select(
            *CONTEXT_COLUMNS,
            "next_label",
            n.alias("n"),
            probability.alias("probability")
        )
        .withColumn("cost", probability_to_cost(col("probability")))
    )


def _continuation_symbol(label: Column) -> Column:
    """Build the symbol for one or more children following `label`.

    The symbol contains spaces, which excludes it from output trees.
    """
    return concat_ws(" ", "lhs", lit("after"), label)


def as_rules(steps: DataFrame) -> DataFrame:
    """Convert steps to equivalent rules (`lhs`, `rhs` array, `cost`) that any parsing job can load.

    Each step to a child yields two rules: one where the child ends the phrase, and one where a
    continuation symbol follows it. The cost of continuing is added to the rule that introduces
    the continuation and subtracted from the continuation's own rules. Each symbol's rule
    probabilities therefore sum to 1, and a phrase still costs exactly the sum of its steps.
    """
    prev_label = col("prev_label")
    next_label = col("next_label")
    cost = col("cost")
    context_costs = steps.groupBy(*CONTEXT_COLUMNS).agg(
        F.max(when(next_label == BOUNDARY, cost)).alias("stop_cost"),
        probability_to_cost(
            F.sum(when(next_label != BOUNDARY, col("probability")))
        ).alias("more_cost"),
    )
    context_costs = stage(context_costs)
    is_first = prev_label == BOUNDARY
    net_cost = cost - when(is_first, 0).otherwise(col("charged"))
    rules = array(
        make_struct(rhs=array(next_label), cost=net_cost + col("stop_cost")),
        make_struct(
            rhs=array(next_label, _continuation_symbol(next_label)),
            cost=net_cost + col("more_cost"),
        ),
    )
    symbol = when(is_first, col("lhs")).otherwise(_continuation_symbol(prev_label))
    return (
        steps.filter(next_label != BOUNDARY)
        .join(
            context_costs.selectExpr(*CONTEXT_COLUMNS, "more_cost AS charged"),
            CONTEXT_COLUMNS,
        )
        .join(
            context_costs.withColumnRenamed("prev_label", "next_label"),
            ["lhs", "next_label"],
        )
        .select(symbol.alias("lhs"), inline(rules))
    )
