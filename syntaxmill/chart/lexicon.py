"""In-memory Arrow lookup that replaces the join in `tagging.look_up_words` for small lexicons."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class ChartLexicon:
    """Lexicon entries indexed by key. A word's candidate keys are always computed in Spark."""

    def __init__(self, entries: pa.Table):
        sort_cols = ["word_key", "cost", "tag"]
        entries = entries.sort_by([(name, "ascending") for name in sort_cols])
        key, cost, tag = (entries[name].combine_chunks() for name in sort_cols)
        runs = pc.run_end_encode(key)
        self.keys = runs.values
        self.tags = pa.ListArray.from_arrays(
            np.append(0, runs.run_ends),
            pa.StructArray.from_arrays([cost, tag], sort_cols[1:]),
        )

    def with_leaves(self, units: pa.RecordBatch) -> pa.RecordBatch:
        """Replace the space-delimited `words`, `own_keys` and `fallback_keys` with `leaves`."""
        input_cols = ["words", "own_keys", "fallback_keys"]
        words, *keys = (pc.split_pattern(units[name], " ") for name in input_cols)
        indices = pc.index_in(
            pa.concat_arrays([column.flatten() for column in keys]), self.keys
        )
        primary = indices[: len(indices) // 2]
        fallback = indices[len(indices) // 2 :]
        leaves = pa.StructArray.from_arrays(
            [
                words.flatten(),
                self.tags.take(pc.coalesce(primary, fallback)),
                primary.is_null(),
            ],
            ["word", "tags", "unknown"],
        )
        leaves = pa.ListArray.from_arrays(words.offsets, leaves)
        return units.append_column("leaves", leaves).drop_columns(input_cols)
