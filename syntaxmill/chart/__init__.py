"""The parser's cubic-time inner loop, vectorized over a block of units within a Spark task.

Spark handles grammar compilation, tokenization, deduplication and partitioning of the units, and
all downstream tree processing. Only the chart stays local to the task, because it is hundreds of
times larger than its unit and not worth shuffling.
"""
