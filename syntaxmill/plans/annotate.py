"""Annotate a corpus with trees, tags and dependencies, stored as tables that join on `unit_id`."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    sha2,
    try_divide,
    when,
)

from syntaxmill.functions.text import concat_in_order
from syntaxmill.model import DependencyRules, Grammar
from syntaxmill.operators import corpus, parsing
from syntaxmill.operators.skew import look_up, never_broadcast, exclude_keys
from syntaxmill.plans.downloads import Network, download
from syntaxmill.scratch import stage
from syntaxmill.sources.tables import write_table, write_tables
from syntaxmill.sources.versions import Version, Versions

log = logging.getLogger(__name__)


def _summarize_parses(trees: DataFrame) -> DataFrame:
    n_units = coalesce(F.sum("n_places"), lit(0))
    n_parsed = coalesce(F.sum(when(col("parsed"), col("n_places"))), lit(0))
    return trees.agg(
        n_units.alias("n_units"),
        n_parsed.alias("n_parsed"),
        try_divide(n_parsed, n_units).alias("parsed_share"),
    )


def _parse_and_stage(
    units: DataFrame, grammar: Grammar, rules: DependencyRules
) -> DataFrame:
    """Parse distinct units, add the incoming `edges` of all their words, and stage the result."""
    return stage(
        parsing.parse(units, grammar).withColumn("edges", rules.collapsed("bracket"))
    )


def _build_annotation_tables(parses: DataFrame) -> dict[str, DataFrame]:
    words = parses.select("unit_id", "parsed", inline("edges"))
    return {
        "trees": parses.drop("edges"),
        "tags": words.selectExpr(
            "unit_id", "parsed", "dep_idx AS idx", "dep AS word", "tag"
        ),
        "dependencies": words.dropna(subset="relation").drop("parsed", "tag"),
    }


def _places(downloads: DataFrame) -> DataFrame:
    return corpus.units(corpus.readable_documents(downloads).select("url", "text"))


def annotate_corpus(
    downloads: DataFrame, grammar: Grammar, rules: DependencyRules, output: str
) -> DataFrame:
    """Annotate every readable document and return one row per word occurrence.

    Publishes a new version in `output` with `units` (one row per occurrence), `trees`, `tags` and
    `dependencies` (per distinct unit), `unreadable_documents`, and a `summary` with the fraction
    of units that parsed successfully.
    """
    with Versions(downloads.sparkSession, output).publishing() as draft:
        folder = draft.folder
        unreadable = corpus.unreadable_documents(downloads)
        occurrences, _ = write_tables(
            folder, units=_places(downloads), unreadable_documents=unreadable
        )
        parses = _parse_and_stage(corpus.distinct_units(occurrences), grammar, rules)
        summary, *_ = write_tables(
            folder,
            summary=_summarize_parses(parses),
            **_build_annotation_tables(parses)
        )
    log.info("annotated %s: %s", output, summary.first().asDict())
    return (
        occurrences.join(never_broadcast(parses), "unit_id")
        .select("url", *corpus.DOCUMENT_ORDER, "parsed", inline("edges"))
        .withColumnsRenamed({"dep_idx": "idx", "dep": "word"})
        .withColumn("gov_idx", when(col("relation").isNotNull(), col("gov_idx")))
        .select(
            "url",
            *corpus.DOCUMENT_ORDER,
            "idx",
            "word",
            "tag",
            "relation",
            "gov_idx",
            "parsed"
        )
    )


def _load_tables(version: Version) -> dict[str, DataFrame]:
    names = "units", "trees", "tags", "dependencies", "unreadable_documents"
    return {name: version.table(name) for name in names}


def _detect_changes(
    downloads: DataFrame,
    previous: dict[str, DataFrame],
    incoming: DataFrame,
    new_parses: DataFrame,
) -> DataFrame:
    """Return each `url` with its `change` and `n_unseen`, the occurrence count of new units."""
    content_hash = sha2(concat_in_order(col("unit_id"), corpus.DOCUMENT_ORDER), 256)
    before = previous["units"].groupBy("url").agg(content_hash.alias("before"))
    after = (
        incoming.join(
            never_broadcast(new_parses.select("unit_id", "parsed")), "unit_id", "left"
        )
        .groupBy("url")
        .agg(content_hash.alias("after"), count("parsed").alias("n_unseen"))
    )
    was_readable = col("cause").isNull()
    change = (
        when(col("error").isNotNull(), when(was_readable, "stale").otherwise("missing"))
        .when(~was_readable, "recovered")
        .when(col("before").eqNullSafe(col("after")), "unchanged")
        .otherwise("changed")
    )
    for lookup_df in previous["unreadable_documents"], before, after:
        downloads = downloads.join(lookup_df, "url", "left")
    return downloads.select("url", change.alias("change"), "n_unseen")


def _build_refresh_report(
    changes: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    edge_counts = tables["dependencies"].groupBy("unit_id").count()
    per_unit = never_broadcast(tables["trees"].join(edge_counts, "unit_id", "left"))
    documents = (
        look_up(tables["units"], per_unit, ["unit_id"])
        .groupBy("url")
        .agg(
            count("*").alias("n_units"),
            F.sum("count").alias("n_edges"),
            concat_in_order(col("bracket"), corpus.DOCUMENT_ORDER, "\n").alias("trees"),
        )
    )
    report = (
        changes.join(never_broadcast(documents), "url", "left").fillna(0).fillna("")
    )
    return report.select("url", "change", "n_units", "n_unseen", "n_edges", "trees")


def refresh_corpus(
    urls: DataFrame,
    network: Network,
    grammar: Grammar,
    rules: DependencyRules,
    folder: str,
) -> DataFrame:
    """Re-download documents of an annotated corpus and update its tables incrementally.

    Only new units are parsed, and units no longer referenced by any document are removed. A failed
    download leaves its document unchanged and is listed in `failed_downloads`. All tables are
    published atomically as the folder's next version; the previous version is not modified.

    Returns each `url` with its `change` (`unchanged`, `changed`, `recovered`, `stale` or
    `missing`), and its `n_units`, `n_unseen`, `n_edges` and `trees` in the new version.
    """
    versions = Versions(urls.sparkSession, folder)
    draft = versions.draft()
    previous = _load_tables(versions.open(draft.number - 1))
    downloads = download(urls, network)
    refreshed_urls = downloads.filter("error IS NULL").select("url")
    incoming = stage(_places(downloads))
    occurrences = (
        previous["units"].join(refreshed_urls, "url", "left_anti").unionByName(incoming)
    )
    current_units = stage(corpus.distinct_units(occurrences))
    new_units = current_units.join(
        never_broadcast(previous["trees"]), "unit_id", "left_anti"
    )
    new_parses = _parse_and_stage(new_units, grammar, rules)
    changes = stage(_detect_changes(downloads, previous, incoming, new_parses))

    counts = never_broadcast(current_units.select("unit_id", "n_places"))
    orphaned_ids = stage(
        previous["trees"].select("unit_id").join(counts, "unit_id", "left_anti")
    )
    retained = {
        name: exclude_keys(previous[name], orphaned_ids, "unit_id")
        for name in ("tags", "dependencies")
    }
    retained["trees"] = previous["trees"].drop("n_places").join(counts, "unit_id")
    tables = {
        name: retained[name].select(new_rows.columns).union(new_rows)
        for name, new_rows in _build_annotation_tables(new_parses).items()
    }
    tables |= {
        "units": occurrences,
        "unreadable_documents": previous["unreadable_documents"].join(
            refreshed_urls, "url", "left_anti"
        ),
        "failed_downloads": corpus.unreadable_documents(downloads),
    }
    written = dict(zip(tables, write_tables(draft.folder, **tables)))
    write_table(_summarize_parses(written["trees"]), draft.folder, "summary")
    versions.commit(draft)
    return _build_refresh_report(changes, _load_tables(draft))
