"""Language identification using hyperdimensional profiles.

A text's profile bundles the vectors of its letter n-grams; see `hypervectors`. A language's
prototype bundles the profiles of its labelled texts, each scaled to the same norm so that long
texts do not dominate. A text is assigned the language whose prototype has the highest cosine
similarity to its profile.

Texts are never shuffled. Training shuffles one vector per task and language, so skew by language
or source needs no special handling. All sums are over integers, so results do not depend on how
the rows are partitioned.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct
from pyspark.sql.types import StructType

from syntaxmill.llm import arrays
from syntaxmill.llm.hypervectors import WORD_BITS, HypervectorSpace, bundle
from syntaxmill.llm.tables import MAX_BROADCAST_BYTES
from syntaxmill.session import broadcast_by_value, collect_if_small

UNDETERMINED = "und"
# Vectors are scaled to this L2 norm before being rounded to integers.
VECTOR_SCALE = 2**16
SLICE_BYTES = 2**17

PROTOTYPES_SCHEMA = "lang string, n_texts bigint, vector array<bigint>"
PREDICTIONS_SCHEMA = "lang_pred string, score double, margin double"

Batches = Iterator[pa.RecordBatch]


class LanguageProfiles(NamedTuple):
    """Sorted `languages`, each with a training text count and a row in `prototypes`."""

    space: HypervectorSpace
    languages: list[str]
    n_texts: list[int]
    prototypes: np.ndarray


def max_languages(space: HypervectorSpace) -> int:
    """Return how many prototypes can be broadcast. Exceeding this suggests a wrong label column."""
    return MAX_BROADCAST_BYTES // (8 * space.dimensions)


def _too_many_languages_error(space: HypervectorSpace) -> ValueError:
    return ValueError(f"lang has more than {max_languages(space):,} different values")


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row as a column vector, using 1 for all-zero rows."""
    return np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.rint(vectors * (VECTOR_SCALE / _row_norms(vectors)))


def _sum_by_language(batches: Batches, space: HypervectorSpace) -> Batches:
    sums, n_texts = {}, Counter()
    for batch in arrays.slice_batches_by_bytes(batches, SLICE_BYTES):
        profiles = _normalize_vectors(bundle(batch["text"].to_pylist(), space)).astype(
            np.int64
        )
        for lang, profile in zip(batch["lang"].to_pylist(), profiles):
            if profile.any():
                sums[lang] = sums.get(lang, 0) + profile
                n_texts[lang] += 1
        if len(sums) > max_languages(space):
            raise _too_many_languages_error(space)
    for lang, vector in sums.items():
        yield pa.record_batch(
            {"lang": [lang], "n_texts": [n_texts[lang]], "vector": [vector]}
        )


def _collect_profiles(
    prototypes: DataFrame, space: HypervectorSpace
) -> LanguageProfiles:
    rows = collect_if_small(prototypes, max_languages(space))
    if rows is None:
        raise _too_many_languages_error(space)
    rows.sort(key=lambda row: row.lang)
    vectors = np.array([row.vector for row in rows], np.int64).reshape(
        -1, space.dimensions
    )
    return LanguageProfiles(
        space, [row.lang for row in rows], [row.n_texts for row in rows], vectors
    )


def fit(
    documents: DataFrame, space: HypervectorSpace = HypervectorSpace()
) -> LanguageProfiles:
    """Train a prototype for each `lang` from the full `text` of all its documents.

    Rows with a null `lang`, or whose text is null or has no letters, are skipped. Duplicate rows
    are each counted, and no other column is read. Empty input produces profiles with no languages.
    More than `max_languages` distinct labels raises an error.
    """
    if space.dimensions < 1 or space.dimensions % WORD_BITS or space.order < 1:
        raise ValueError(
            f"dimensions must be a multiple of {WORD_BITS}, and order at least 1"
        )
    labelled = documents.select(col("lang").cast("string"), "text").dropna()
    ordered_sums = sort_array(collect_list(struct("place", "sum")))["sum"]
    prototypes = (
        labelled.mapInArrow(partial(_sum_by_language, space=space), PROTOTYPES_SCHEMA)
        .select("lang", "n_texts", posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("n_texts").alias("n_texts"), F.sum("value").alias("sum"))
        .groupBy("lang")
        .agg(F.max("n_texts").alias("n_texts"), ordered_sums.alias("vector"))
    )
    return _collect_profiles(prototypes, space)


def save_profiles(spark: SparkSession, profiles: LanguageProfiles, folder: str) -> None:
    """Write profiles to a new folder, as the tables `prototypes` and `space`."""
    rows = zip(profiles.languages, profiles.n_texts, profiles.prototypes.tolist())
    spark.createDataFrame(list(rows), PROTOTYPES_SCHEMA).write.parquet(
        f"{folder}/prototypes"
    )
    spark.createDataFrame([profiles.space]).write.parquet(f"{folder}/space")


def load_profiles(spark: SparkSession, folder: str) -> LanguageProfiles:
    """Load profiles written by `save_profiles`."""
    space = HypervectorSpace(*spark.read.parquet(f"{folder}/space").first())
    return _collect_profiles(
        spark.read.schema(PROTOTYPES_SCHEMA).parquet(f"{folder}/prototypes"), space
    )


def _classify(batches: Batches, profiles: LanguageProfiles) -> Batches:
    prototypes = _normalize_vectors(profiles.prototypes)
    prototype_norms = _row_norms(prototypes).T
    labels = pa.array([*profiles.languages, UNDETERMINED])
    for batch in arrays.slice_batches_by_bytes(batches, SLICE_BYTES):
        vectors = bundle(batch["text"].to_pylist(), profiles.space).astype(float)
        similarities = vectors @ prototypes.T / (_row_norms(vectors) * prototype_norms)
        # Pad with two -inf columns so the top two scores exist even with fewer than two languages.
        similarities = np.pad(similarities, [(0, 0), (0, 2)], constant_values=-np.inf)
        label_indices = np.where(
            vectors.any(axis=1), similarities.argmax(axis=1), len(profiles.languages)
        )
        second_best, best = np.sort(similarities, axis=1)[:, -2:].clip(0, 1).T
        predictions = {
            "lang_pred": labels.take(label_indices),
            "score": best,
            "margin": best - second_best,
        }
        yield arrays.append_columns(batch.drop_columns("text"), **predictions)


def _with_predictions(rows: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    if len(profiles.languages) > max_languages(profiles.space):
        raise _too_many_languages_error(profiles.space)
    broadcast_profiles = broadcast_by_value(rows.sparkSession, profiles)
    schema = StructType(
        [*rows.drop("text").schema, *StructType.fromDDL(PREDICTIONS_SCHEMA)]
    )
    return rows.mapInArrow(
        lambda batches: _classify(batches, broadcast_profiles.value), schema
    )


def predict(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id` and the `PREDICTIONS_SCHEMA` columns per row, based only on its full `text`.

    `score` is the cosine similarity to the nearest prototype, clipped at 0, and `margin` is its
    difference from the second-best score. Ties go to the label that sorts first. Text that is null
    or has no letters is labelled `und` with a score of 0, as is all text if the profiles contain no
    languages. Null ids are passed through, duplicate rows each get a prediction, other columns are
    ignored, and empty input produces empty output.
    """
    return _with_predictions(documents.select("doc_id", "text"), profiles)


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    languages: list[str],
    min_score: float = 0.0,
) -> DataFrame:
    """Return rows predicted as one of `languages` with at least `min_score`, with all columns."""
    predicted = _with_predictions(
        documents.select(struct("*").alias("row"), "text"), profiles
    )
    is_match = col("lang_pred").isin(languages) & (col("score") >= min_score)
    return predicted.filter(is_match).select("row.*")
