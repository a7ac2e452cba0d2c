"""Minimum-cost path search using the Viterbi algorithm.

A *trellis* is an array of steps. Each step is a non-empty array of candidates, and each candidate
is a struct of a bigint `cost` and an integer `state`, in that order.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    concat,
    lit,
    size,
    transform,
)

from syntaxmill.functions.binding import let, prepend, make_struct

# Returns the cost of the transition from one state to the next.
TransitionCost = Callable[[Column, Column], Column]


def _single_state_step(state: Column) -> Column:
    return array(make_struct(cost=lit(0).cast("bigint"), state=state))


def _viterbi_step(
    prev_step: Column, candidates: Column, transition_cost: TransitionCost
) -> Column:
    """Compute each candidate's minimum cumulative `cost` and its backpointer (`source`)."""

    def find_best_transition(candidate: Column) -> Column:
        def score_transition(prev: Column, prev_idx: Column) -> Column:
            cost = (
                prev.cost
                + transition_cost(prev.state, candidate.state)
                + candidate.cost
            )
            return make_struct(cost=cost, source=prev_idx, state=candidate.state)

        return array_min(transform(prev_step, score_transition))

    return transform(candidates, find_best_transition)


def _backtrack(backpointers: Column) -> Column:
    """Reconstruct the path's indices from per-step backpointers, ordered last step first."""

    def prepend_predecessor(path: Column, step_backpointers: Column) -> Column:
        return prepend(step_backpointers[path[0]], path)

    return aggregate(
        backpointers, array(lit(0)).cast("array<int>"), prepend_predecessor
    )


def find_min_cost_path(
    trellis: Column, start: Column, end: Column, transition_cost: TransitionCost
) -> Column:
    """Return each step's 0-based candidate index on the minimum-cost path from `start` to `end`.

    Ties are broken by the lowest index in the last step, then in the previous step, and so on.
    """

    def forward_step(acc: Column, candidates: Column) -> Column:
        return let(
            _viterbi_step(acc.reached, candidates, transition_cost),
            lambda scored: make_struct(
                reached=scored, sources=prepend(scored.source, acc.sources)
            ),
        )

    initial_acc = make_struct(
        reached=array(
            make_struct(cost=lit(0).cast("bigint"), source=lit(0), state=start)
        ),
        sources=array().cast("array<array<int>>"),
    )
    steps = concat(trellis, array(_single_state_step(end)))
    path = aggregate(
        steps, initial_acc, forward_step, lambda acc: _backtrack(acc.sources)
    )
    return F.slice(path, 2, size(trellis))
