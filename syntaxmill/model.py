"""The parser model: a probabilistic grammar, its lexicon and dependency rules."""

import hashlib
import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, xxhash64

from syntaxmill import chart
from syntaxmill.chart.grammar import ChartGrammar
from syntaxmill.chart.lexicon import ChartLexicon
from syntaxmill.filesystem import exists, rename_if_absent
from syntaxmill.functions import dependencies
from syntaxmill.functions.tokens import SHAPES, UNKNOWN
from syntaxmill.functions.trees import ROOT
from syntaxmill.operators import chart_tables, compilation
from syntaxmill.scratch import get_scratch_root, stage, staging_scope
from syntaxmill.session import (
    collect_if_small,
    register_modules_by_value,
    run_concurrently,
)
from syntaxmill.sharing import share
from syntaxmill.sources.tables import read_table, table_path, write_table
from syntaxmill.sources.versions import Versions

register_modules_by_value(chart)

# Larger lexicons are joined instead of broadcast; the result is the same.
MAX_BROADCAST_ENTRIES = 500_000
# Default sanity limits to catch an incorrect input table; real models stay far below them.
MAX_TAGS = 10_000
MAX_PHRASE_RULES = 2_000_000
MAX_COMPILED_ROWS = 8_000_000
MAX_DEPENDENCY_RULES = 10_000

UNSEEN_KEYS = [*SHAPES, UNKNOWN]


class ModelError(ValueError):
    """Raised when a model is invalid or exceeds a size limit."""


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a model table to the driver, raising `ModelError` if it exceeds `max_rows`."""
    collected = collect_if_small(rows, max_rows)
    if collected is None:
        raise ModelError(f"the model has more than {max_rows:,} {description}")
    return collected


def collect_arrow_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Like `collect_bounded`, but use Arrow for tables that may have millions of rows."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ModelError(f"the model has more than {max_rows:,} {description}")
    return table


class Lexicon:
    """The candidate tags for each word key. Requires an `UNK` entry so every word can be tagged.

    A lexicon with more than `max_tags` distinct tags is rejected regardless of its size.
    """

    def __init__(
        self,
        entries: DataFrame,
        max_shipped: int = MAX_BROADCAST_ENTRIES,
        max_tags: int = MAX_TAGS,
    ):
        self.entries, self.shipped = entries, None
        head = (
            entries.select("word_key", "tag", "cost").limit(max_shipped + 1).toArrow()
        )
        if head.num_rows <= max_shipped:
            self.tags = sorted(head["tag"].unique().to_pylist())
            self.shipped = share(entries.sparkSession, ChartLexicon(head))
            oov_entries = head.filter(
                pc.field("word_key").isin(UNSEEN_KEYS)
            ).to_pylist()
        else:
            self.tags = sorted(
                tag for (tag,) in entries.select("tag").distinct().take(max_tags + 1)
            )
            oov_entries = entries.filter(col("word_key").isin(UNSEEN_KEYS))
            oov_entries = collect_bounded(
                oov_entries, max_tags * len(UNSEEN_KEYS), "entries for shapes"
            )
        if len(self.tags) > max_tags:
            raise ModelError(f"the model has more than {max_tags:,} tags")
        self.unseen = sorted(
            (row["word_key"], row["cost"], row["tag"]) for row in oov_entries
        )
        if not any(key == UNKNOWN for key, _, _ in self.unseen):
            raise ModelError(f"the lexicon has no {UNKNOWN} entry")


class Grammar:
    """Phrase rules and a lexicon. Requires a rule for the start symbol `top`.

    Parsing a unit needs every rule, so each task holds the full grammar in memory. Grammars with
    more than `max_rules` rules are rejected.
    """

    def __init__(
        self,
        rules: DataFrame,
        lexicon: Lexicon,
        max_rules: int = MAX_PHRASE_RULES,
        top: str = ROOT,
    ):
        self.rules = rules
        self.lexicon = lexicon
        self.top = top
        self._steps = {}
        checksum = F.sum(xxhash64("lhs", "rhs", "cost").cast("decimal(38)"))
        summary = rules.agg(count("*"), bool_or(col("lhs") == top), checksum)
        n_rules, has_start_rule, self._checksum = summary.first()
        if n_rules > max_rules:
            raise ModelError(f"the model has more than {max_rules:,} phrase rules")
        if not has_start_rule:
            raise ModelError(f"the grammar has no {top} rule")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Grammar":
        """Load the `grammar_rules` and `lexicon` tables from a model folder's current version."""
        folder = Versions(spark, folder).current_folder()
        lexicon = Lexicon(read_table(spark, folder, "lexicon"))
        return cls(read_table(spark, folder, "grammar_rules"), lexicon)

    def _compile(self, k: int, folder: str) -> None:
        spark = self.rules.sparkSession
        tags = spark.createDataFrame(pa.table({"tag": self.lexicon.tags}))
        with staging_scope(spark):
            rules = stage(self.rules.select("lhs", "rhs", "cost"))
            run_concurrently(
                lambda: write_table(
                    chart_tables.symbols(rules, tags), folder, "symbols"
                ),
                lambda: write_table(
                    chart_tables.steps(rules, tags, k), folder, "steps"
                ),
            )

    def compiled(self, k: int = 1) -> tuple[DataFrame, DataFrame]:
        """Return the `symbols` and `steps` tables from `chart_tables` for `k`-best parsing.

        The tables are cached in the shared scratch folder, keyed by a hash of the rules and tags,
        so only the first job that uses a model compiles it. Both are published atomically.
        """
        spark = self.rules.sparkSession
        cache_key = repr(
            (chart_tables.FORMAT_VERSION, self._checksum, self.lexicon.tags, k)
        )
        cache_root = f"{get_scratch_root(spark).rstrip('/')}/compiled-grammars"
        folder = f"{cache_root}/{hashlib.sha256(cache_key.encode()).hexdigest()}"
        if not exists(spark, folder):
            temp_folder = f"{cache_root}/_draft-{uuid.uuid4().hex}"
            self._compile(k, temp_folder)
            rename_if_absent(spark, temp_folder, folder)
        return (
            spark.read.schema(chart_tables.SYMBOLS_SCHEMA).parquet(
                table_path(folder, "symbols")
            ),
            spark.read.schema(chart_tables.STEPS_SCHEMA).parquet(
                table_path(folder, "steps")
            ),
        )

    def steps(self, k: int = 1) -> Callable[[], ChartGrammar]:
        """Return a task-side accessor for the compiled grammar, distributed once for all jobs."""
        if k not in self._steps:
            symbols, steps = self.compiled(k)
            tables = run_concurrently(
                lambda: collect_arrow_bounded(
                    symbols, MAX_COMPILED_ROWS, "compiled symbols"
                ),
                lambda: collect_arrow_bounded(
                    steps, MAX_COMPILED_ROWS, "compiled steps"
                ),
            )
            self._steps[k] = share(
                self.rules.sparkSession, ChartGrammar(*tables, self.top, k)
            )
        return self._steps[k]


class DependencyRules:
    """Rules for selecting a phrase's head and labeling the other children's relations to it.

    The rules are embedded in an expression, so tables with more than `max_rules` rows are rejected.
    """

    def __init__(
        self,
        head_rules: DataFrame,
        dep_rules: DataFrame | None = None,
        max_rules: int = MAX_DEPENDENCY_RULES,
    ):
        self._heads = tuple(collect_bounded(head_rules, max_rules, "head rules"))
        self._relations = ()
        if dep_rules is not None:
            self._relations = tuple(collect_bounded(dep_rules, max_rules, "relations"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DependencyRules":
        """Load the `head_rules` and `dep_rules` tables from a model folder."""
        return cls(
            read_table(spark, folder, "head_rules"),
            read_table(spark, folder, "dep_rules"),
        )

    @property
    def head_ranks(self) -> Column:
        return dependencies.build_head_lookup(self._heads)

    def basic(self, tree: Column | str) -> Column:
        """Return a tree's basic dependency edges, one per word."""
        return dependencies.basic_edges(tree, self._heads, self._relations)

    def collapsed(self, tree: Column | str) -> Column:
        """Return a tree's collapsed edges, one per word, with a null relation for punctuation."""
        return dependencies.collapsed_edges(tree, self._heads, self._relations)


def save_rules(rules: DataFrame, folder: str) -> DataFrame:
    """Write grammar rules (`lhs`, `rhs` array, `cost` and any extra columns) to a model folder."""
    if "rule_id" not in rules.columns:
        rules = rules.select(compilation.rule_id(), "*")
    return write_table(rules, folder, "grammar_rules")


def save_lexicon(entries: DataFrame, folder: str) -> DataFrame:
    """Write lexicon entries (`word_key`, `tag`, `cost` and any extra columns) to a model folder."""
    if "entry_id" not in entries.columns:
        entries = entries.select(xxhash64("word_key", "tag").alias("entry_id"), "*")
    return write_table(entries, folder, "lexicon")
