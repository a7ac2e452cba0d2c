"""Import edges from formatted dependency lists without reparsing the source documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode, regexp_extract, regexp_extract_all

LIST_PATTERN = r"\[[^\[\]]*\]"
EDGE_PATTERN = (
    r"(?<![^ ()\[\]])([^ ()\[\]]++)\(([^ ()]+)-([0-9]{1,9}), ([^ ()]+)-([0-9]{1,9})\)"
)
EDGE_GROUPS = {
    "relation": "string",
    "gov": "string",
    "gov_idx": "int",
    "dep": "string",
    "dep_idx": "int",
}


def parse_printed_edges(results: DataFrame) -> DataFrame:
    """Return one row per edge in `output`, indexed by `list_no` and `edge_no`.

    Any other text is ignored.
    """
    lists = posexplode(regexp_extract_all("output", lit(LIST_PATTERN), 0))
    edges = posexplode(regexp_extract_all("list", lit(EDGE_PATTERN), 0))
    edge_cols = {
        name: regexp_extract("edge", EDGE_PATTERN, group).cast(data_type)
        for group, (name, data_type) in enumerate(EDGE_GROUPS.items(), 1)
    }
    return (
        results.select("*", lists.alias("list_no", "list"))
        .select("*", edges.alias("edge_no", "edge"))
        .withColumns(edge_cols)
        .drop("output", "list", "edge")
    )
