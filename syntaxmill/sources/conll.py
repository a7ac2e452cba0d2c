"""Read and write CoNLL-U files: one block of lines per sentence, followed by an empty line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract

from syntaxmill.filesystem import replace_folder
from syntaxmill.functions.render import render_conll_block
from syntaxmill.model import DependencyRules


def write_conll(
    trees: DataFrame, rules: DependencyRules, folder: str, key: str
) -> None:
    """Export trees to `<folder>/conll`. Each block is one row, so it never spans files."""
    blocks = trees.select(
        render_conll_block(col(key), rules.basic("bracket")).alias("block")
    )
    replace_folder(trees.sparkSession, f"{folder}/conll", blocks.write.text)


def read_conll(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `sent_id` and `block` of each sentence in `<folder>/conll`."""
    return spark.read.text(f"{folder}/conll", lineSep="\n\n").select(
        regexp_extract("value", r"^# sent_id = ([^\n]*)", 1).alias("sent_id"),
        concat("value", lit("\n")).alias("block"),
    )
