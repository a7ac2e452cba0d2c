"""Learn latent subcategories of treebank labels by split-merge training (Petrov et al. 2006).

Each expectation-maximization (EM) pass is one Spark job over all distinct trees. The trees are
serialized into shards once, because every pass shuffles them. Word weights stay in a DataFrame,
and each shard is joined to the words it contains. Only the phrase rule counts, which every parser
task must hold in memory anyway, are collected to the driver.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    transform,
    when,
)

from syntaxmill.chart.subcategories import (
    OWN_WORD,
    Parameters,
    entry_lifts,
    pack_trees,
    compute_shard_expectations,
    smooth_counts,
    unpack_trees,
)
from syntaxmill.functions import trees
from syntaxmill.functions.binding import nested_literal, make_struct
from syntaxmill.model import (
    MAX_PHRASE_RULES,
    MAX_TAGS,
    UNSEEN_KEYS,
    ModelError,
    collect_arrow_bounded,
    collect_bounded,
)
from syntaxmill.operators import estimation
from syntaxmill.operators.skew import never_broadcast
from syntaxmill.scratch import stage
from syntaxmill.session import get_parallelism
from syntaxmill.sharing import share

TREES_PER_SHARD = 20_000
# Random perturbation that breaks symmetry after a split; otherwise EM cannot separate the halves.
NOISE = 0.5


def strip_subcategories(tree: Column) -> Column:
    """Remove subcategory suffixes from a tree parsed with a latent grammar."""
    return regexp_replace(tree, r"(\([^() ]+)\^[0-9]+ ", "$1 ")


def _entry_name() -> Column:
    return concat_ws("\t", "tag", "word_key").alias("name")


def _two_child_nodes(phrase: Column) -> Column:
    """Binarize a phrase into a chain of steps plus its leaves. Intermediate nodes have odd IDs."""
    children = phrase.children
    n = size(phrase.children)

    def get_suffix_node(i: Column) -> tuple[Column, Column]:
        symbol = array_join(F.slice(children.label, i + 1, n), " ")
        return symbol, 2 * get(children, i).node_id + (i < n - 1).cast("int")

    def make_step(child: Column, i: Column) -> Column:
        (suffix_symbol, suffix_id), (right_symbol, right_id) = get_suffix_node(
            i
        ), get_suffix_node(i + 1)
        name = concat_ws(
            "\t",
            when(i == 0, phrase.label).otherwise(suffix_symbol),
            child.label,
            right_symbol,
        )
        step_id = when(i == 0, 2 * phrase.node_id).otherwise(suffix_id)
        return make_struct(
            id=step_id, name=name, stand_in=name, left=2 * child.node_id, right=right_id
        )

    def make_leaf(child: Column) -> Column:
        name = concat_ws("\t", child.label, lower(child.word))
        null_id = lit(None).cast("int")
        return make_struct(
            id=2 * child.node_id,
            name=name,
            stand_in=child.label,
            left=null_id,
            right=null_id,
        )

    return concat(
        transform(F.slice(children, 1, greatest(n - 1, lit(1))), make_step),
        transform(F.filter(children, lambda child: child.word.isNotNull()), make_leaf),
    )


def _step_names(binarized_trees: DataFrame) -> list[str]:
    """Collect sorted step names: tab-separated parent, left and right symbols ('' if no right)."""
    steps = (
        binarized_trees.select(inline("nodes"))
        .filter("left IS NOT NULL")
        .select("name")
        .distinct()
    )
    return sorted(
        collect_arrow_bounded(steps, MAX_PHRASE_RULES, "phrase rules")[
            "name"
        ].to_pylist()
    )


class LatentGrammar:
    """A latent-variable grammar, initialized from the plain treebank grammar.

    Each call to `refine` at most doubles the number of subcategories.

    Words seen with a tag at least `min_word_count` times get their own weights; rarer words share
    per-tag weights. The `words` DataFrame holds the expected counts of the frequent words. The
    `counts` arrays hold those of the steps, and the per-tag totals for rare and frequent words.
    """

    def __init__(self, valid_trees: DataFrame, min_word_count: int = 5, seed: int = 0):
        self.spark = valid_trees.sparkSession
        self.random = np.random.default_rng(seed)
        distinct_trees = stage(
            valid_trees.groupBy("bracket").agg(F.count("*").alias("n"))
        )
        n_shards = max(
            get_parallelism(self.spark),
            math.ceil(distinct_trees.count() / TREES_PER_SHARD),
        )
        sharded = distinct_trees.withColumn(
            "shard", pmod(F.hash("bracket"), lit(n_shards))
        )
        nodes = flatten(transform(trees.phrases("bracket"), _two_child_nodes)).alias(
            "nodes"
        )
        binarized = stage(
            sharded.repartition(n_shards, "shard").select("shard", "n", nodes)
        )
        steps = _step_names(binarized)
        if not steps:
            raise ModelError("the treebank has no valid tree")
        packed = binarized.groupBy("shard").applyInArrow(
            lambda shard: pa.table(
                {"shard": shard["shard"][:1], "trees": [pack_trees(shard)]}
            ),
            "shard int, trees binary",
        )
        self._shards = stage(packed)

        self.plain_lexicon = stage(
            estimation.estimate_lexicon(estimation.count_words(valid_trees))
        )
        all_tags = self.plain_lexicon.select("tag").distinct()
        tags = sorted(tag for (tag,) in collect_bounded(all_tags, MAX_TAGS, "tags"))
        is_frequent = (col("n") >= min_word_count) & ~col("word_key").isin(UNSEEN_KEYS)
        tag_index = (array_position(lit(tags), col("tag")) - 1).alias("row")
        self.words = self.plain_lexicon.filter(is_frequent).select(
            _entry_name(), tag_index, array(lit(1.0)).alias("counts")
        )
        leaves = binarized.select("shard", inline("nodes")).filter("left IS NULL")
        word_shards = leaves.groupBy("name").agg(
            sort_array(collect_set("shard")).alias("shards")
        )
        self._holdings = stage(
            word_shards.join(never_broadcast(self.words), "name", "left_semi")
        )
        self.names = pa.array(steps + tags)
        self.counts = np.ones((len(steps), 1, 1, 1)), np.ones((len(tags), 1)), None

        parents = [name.split("\t")[0] for name in steps + tags]
        self.symbols = ["", *sorted(set(parents))]
        symbol_ids = {symbol: i for i, symbol in enumerate(self.symbols)}
        self.parents = np.array([symbol_ids[symbol] for symbol in parents])
        self.ends = np.array(
            [[symbol_ids[symbol] for symbol in name.split("\t")] for name in steps]
        )
        self.tags = self.parents[len(steps) :]

    def _maximize(self) -> Parameters:
        """Run the M-step: compute smoothed relative frequencies of steps and rare words."""
        steps, rare, frequent = self.counts
        sizes = np.zeros((len(self.symbols), rare.shape[1]))
        np.add.at(
            sizes,
            self.parents,
            np.concatenate([steps.sum(axis=(2, 3)), rare + frequent]),
        )
        parent_totals, tag_totals = np.split(sizes[self.parents], [len(steps)])
        probabilities = smooth_counts(
            steps, parent_totals[:, :, None, None]
        ), smooth_counts(rare, tag_totals)
        return Parameters(self.names, self.parents, *probabilities, sizes)

    def _expect(self, model: Parameters) -> DataFrame:
        get_model = share(self.spark, model)
        k = model.sizes.shape[1]
        shard_words = self._holdings.join(never_broadcast(self.words), "name")
        shard_words = shard_words.withColumn("shard", explode("shards")).drop("shards")

        def run_e_step(shard: pa.Table, words: pa.Table) -> pa.Table:
            return compute_shard_expectations(
                get_model(), unpack_trees(shard["trees"][0].as_py()), words
            )

        # Set the partition count explicitly so that Spark does not coalesce the small shards.
        shards = self._shards.repartition(get_parallelism(self.spark), "shard")
        per_shard = (
            shards.groupBy("shard")
            .cogroup(shard_words.groupBy("shard"))
            .applyInArrow(
                run_e_step, "kind bigint, row bigint, name string, counts array<double>"
            )
        )
        sums = array(*(F.sum(col("counts")[i]) for i in range(k))).alias("counts")
        return stage(per_shard.groupBy("kind", "row", "name").agg(sums))

    def _refit(self, n_passes: int) -> np.ndarray:
        """Run EM and return, per symbol, the loss from merging each subcategory with its sibling."""
        for _ in range(n_passes):
            model = self._maximize()
            expected_counts = self._expect(model)
            k = model.sizes.shape[1]
            self.words = expected_counts.filter(col("kind") == OWN_WORD).drop("kind")
            local_counts = expected_counts.filter(col("kind") < OWN_WORD).toArrow()
            kinds = local_counts["kind"].to_numpy()
            rows = local_counts["row"].to_numpy()
            values = pc.list_flatten(local_counts["counts"]).to_numpy().reshape(-1, k)
            shapes = (
                model.steps.shape,
                model.entries.shape,
                model.sizes.shape,
                model.entries.shape,
            )
            totals = list(map(np.zeros, shapes))
            for kind, total in enumerate(totals):
                total.reshape(-1, k)[rows[kinds == kind]] = values[kinds == kind]
            steps, rare, losses, frequent = totals
            self.counts = steps, rare, frequent
        return losses

    def _regroup(self, mapping: np.ndarray, noise: float = 0.0) -> None:
        """Remap counts by `mapping[symbol, old subcategory, new subcategory]` and apply noise."""
        steps, rare, _ = self.counts
        steps = np.einsum(
            "nplr,npx,nly,nrz->nxyz", steps, *mapping[self.ends.T], optimize=True
        )
        rare = np.einsum("np,npx->nx", rare, mapping[self.tags])
        steps, rare = (
            x * self.random.uniform(1 - noise, 1 + noise, x.shape)
            for x in (steps, rare)
        )
        seed = lit(int(self.random.integers(2**31)))

        def remap_count(weights: Column, new_idx: Column) -> Column:
            count = sum(
                weights[old_idx] * col("counts")[old_idx]
                for old_idx in range(mapping.shape[1])
            )
            return count * (1 + noise * F.hash(seed, "name", new_idx) / 2**31)

        tag_mappings = nested_literal(
            mapping[self.tags].swapaxes(1, 2).tolist(), "array<array<array<double>>>"
        )
        self.words = stage(
            self.words.withColumn(
                "counts", transform(tag_mappings[col("row")], remap_count)
            )
        )
        frequent = np.zeros(rare.shape)
        sums = (
            self.words.select("row", posexplode("counts"))
            .groupBy("row", "pos")
            .sum("col")
        )
        for tag_index, subcategory, total in sums.collect():
            frequent[tag_index, subcategory] = total
        self.counts = steps, rare, frequent

    def _split(self) -> None:
        """Split each subcategory in two, except for the root and missing-child symbols."""
        k = self.counts[1].shape[1]
        mapping = np.tile(np.eye(k).repeat(2, axis=1) / 2, (len(self.symbols), 1, 1))
        mapping[[self.symbols.index(""), self.symbols.index(trees.ROOT)]] = np.eye(
            k, 2 * k
        )
        self._regroup(mapping, NOISE)

    def _merge(self, losses: np.ndarray) -> None:
        """Undo the half of the splits with the lowest merge loss."""
        was_split = self._maximize().sizes[:, 1::2] > 0
        should_merge = losses <= np.median(losses[:, 1::2][was_split])
        indices = np.arange(should_merge.shape[1])
        self._regroup(
            np.eye(len(indices))[np.where(should_merge, indices - indices % 2, indices)]
        )

    def refine(self, n_passes: int = 12) -> None:
        """Run one split-merge cycle: split and refit, then merge and refit with fewer passes."""
        self._split()
        self._merge(self._refit(n_passes))
        self._refit(max(n_passes // 4, 1))

    def _labels(self, symbols: np.ndarray, subcategories: np.ndarray) -> pa.Array:
        names = pa.array(self.symbols).take(symbols)
        suffixed_names = pc.binary_join_element_wise(
            names, pa.array(subcategories).cast(pa.string()), "^"
        )
        return pc.if_else(
            pc.is_in(names, pa.array(["", trees.ROOT])), names, suffixed_names
        )

    def rules(self, min_variant_share: float = 1e-3) -> DataFrame:
        """Return the rules as `lhs`, `rhs`, `probability` and `cost`.

        Labels containing a space are intermediate symbols for a rule's remaining children. A step
        variant is pruned unless its expected count exceeds `min_variant_share` times that of the
        step's most frequent variant.
        """
        model = self._maximize()
        expected_counts = model.steps * model.sizes[self.ends[:, 0], :, None, None]
        keep_mask = expected_counts > min_variant_share * expected_counts.max(
            axis=(1, 2, 3), keepdims=True
        )
        step_indices, *subcategories = np.nonzero(keep_mask)
        labels = map(self._labels, self.ends[step_indices].T, subcategories)
        variants = self.spark.createDataFrame(
            pa.table([*labels, expected_counts[keep_mask]], ["lhs", "a", "b", "n"])
        )
        counts = variants.selectExpr("lhs", "array_remove(array(a, b), '') AS rhs", "n")
        return estimation.estimate_rules(counts).drop("n")

    def lexicon(self) -> DataFrame:
        """Return the full plain lexicon, with each entry reweighted per subcategory of its tag."""
        compute_lifts = partial(entry_lifts, sizes=self._maximize().sizes[self.tags])
        tags = self.names[len(self.ends) :]
        rare = pa.table(
            {"name": tags, "row": range(len(tags)), "counts": list(self.counts[1])}
        )
        frequent, rare = (
            counts.mapInArrow(compute_lifts, "name string, lifts array<double>")
            for counts in (self.words, self.spark.createDataFrame(rare))
        )
        exploded_lifts = posexplode(coalesce("lifts", "rare_lifts")).alias(
            "subcategory", "lift"
        )
        weighted = (
            self.plain_lexicon.select("*", _entry_name())
            .join(never_broadcast(frequent), "name", "left")
            .join(rare.toDF("tag", "rare_lifts"), "tag")
            .select("*", exploded_lifts)
            .filter(col("lift") > 0)
            .selectExpr(
                "word_key", "concat(tag, '^', subcategory) AS tag", "n * lift AS n"
            )
        )
        return estimation.estimate_conditional_probabilities(
            weighted, ["tag"], "word_key"
        ).drop("n")
