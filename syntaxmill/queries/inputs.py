"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from syntaxmill.operators import corpus, treebank
from syntaxmill.sources.fetch import FetchPolicy
from syntaxmill.sources.pacing import Pacing
from syntaxmill.sources.recording import Recording
from syntaxmill.sources.tables import read_table


def read_web_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `url` and `text` of each readable document in `folder`."""
    return corpus.readable_documents(read_table(spark, folder, "web_texts")).select(
        "url", "text"
    )


def read_valid_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `tree_id` and canonical `bracket` of each valid tree in `folder`."""
    return treebank.valid_trees(
        read_table(spark, folder, "treebank").select("tree_id", "bracket")
    )


def load_http_recording(
    spark: SparkSession, folder: str, pacing: Pacing | None = None
) -> Recording:
    """Load the recorded HTTP responses in `folder`, using the default fetch limits."""
    return Recording(
        read_table(spark, folder, "http_answers"), FetchPolicy(pacing=pacing)
    )
