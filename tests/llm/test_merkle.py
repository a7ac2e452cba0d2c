import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from syntaxmill.llm import merkle
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, generate_text, table

INTERNAL_COLUMNS = "part leaf position rank superblock presented id run place".split()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def hash_leaf(*values):
    return sha256(
        "".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values)
    )


def hash_row(doc_id, text, lang, source):
    return hash_leaf(doc_id, source, lang, None if text is None else len(text), text)


def reduce_nodes(nodes, arity):
    """Return the Merkle root and each input node's sibling hashes at every level."""
    indices, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, index in zip(paths, indices):
            start = index - index % arity
            path.append(
                ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + arity]))
            )
        nodes = [
            sha256("".join(nodes[i : i + arity])) for i in range(0, len(nodes), arity)
        ]
        indices = [index // arity for index in indices]
    return nodes[0], paths


def brute_force_proofs(leaves, arity=8):
    """Map each `(doc_id, lang, leaf)` to `(doc_id, lang, position, leaf, subroot, root, proof)`."""
    partitions = defaultdict(list)
    for doc_id, lang, leaf in sorted(
        leaves, key=lambda x: (x[0] is not None, x[0] or 0, x[2])
    ):
        partitions[lang].append((doc_id, leaf))
    langs = sorted(
        partitions, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        reduce_nodes([leaf for _, leaf in partitions[lang]], arity) for lang in langs
    ]
    root, upper_paths = reduce_nodes([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, lang, position, leaf, subroot, root, paths[position] + upper_path)
        for lang, (subroot, paths), upper_path in zip(langs, subtrees, upper_paths)
        for position, (doc_id, leaf) in enumerate(partitions[lang])
    ]


def make_documents(spark, rows):
    return table(spark, rows).withColumns(
        {name: lit("extra") for name in INTERNAL_COLUMNS}
    )


def assert_proofs(manifest, rows):
    leaves = [(row[0], row[2], hash_row(*row)) for row in rows]
    actual = merkle.build_proofs(manifest).collect()
    assert sort_rows(
        (*row[:6], list(map(tuple, row.proof))) for row in actual
    ) == sort_rows(brute_force_proofs(leaves, manifest.layout.arity))
    assert all(
        row.verified and merkle.fold(row.leaf, row.proof) == manifest.root
        for row in actual
    )


@pytest.mark.parametrize("arity, height", [(8, 1), (3, 2), (8, 3)])
def test_proofs_match_brute_force_across_superblock_layouts(
    spark, tmp_path, arity, height
):
    sizes = {
        "": 1,
        "B": 2,
        "a": 8,
        "b": 9,
        "c": 10,
        "é": 27,
        "😀": 64,
        "～": 65,
        "z": 82,
    }
    rows = EDGE_CASE_ROWS + [
        (-7 * n, f"t{n}", lang, "s") for lang, k in sizes.items() for n in range(k)
    ]
    layout = merkle.Layout(arity=arity, height=height)
    merkle.write_manifest(make_documents(spark, rows), str(tmp_path), layout)
    assert_proofs(merkle.load_manifest(spark, str(tmp_path)), rows)


def test_single_leaf_is_root_and_empty_input_has_no_root(spark, tmp_path):
    singleton = merkle.write_manifest(
        make_documents(spark, EDGE_CASE_ROWS[:1]), f"{tmp_path}/lone"
    )
    assert singleton.root == hash_row(*EDGE_CASE_ROWS[0])
    assert_proofs(singleton, EDGE_CASE_ROWS[:1])
    assert [
        row.verified
        for row in merkle.audit(make_documents(spark, []), singleton).collect()
    ] == [False]

    empty = merkle.write_manifest(make_documents(spark, []), f"{tmp_path}/empty")
    assert (
        empty.root is None
        and merkle.audit(make_documents(spark, EDGE_CASE_ROWS), empty).isEmpty()
    )


def test_audit_detects_modified_missing_and_added_documents(spark, tmp_path):
    manifest = merkle.write_manifest(
        make_documents(spark, EDGE_CASE_ROWS), str(tmp_path)
    )
    # Synthetic modifications for this test.
    changes = {
        EDGE_CASE_ROWS[0]: (1, "", "en", "a"),
        EDGE_CASE_ROWS[4]: (5, "ONE", "fr", "a"),
        EDGE_CASE_ROWS[10]: (10, "other", "en", "a"),
        EDGE_CASE_ROWS[13]: (None, "other", "en", "a"),
        EDGE_CASE_ROWS[-1]: None,
    }
    added_row = (99, generate_text(9, 9), "en", "a")
    modified_df = make_documents(
        spark,
        [*filter(None, (changes.get(row, row) for row in EDGE_CASE_ROWS)), added_row],
    )
    changed_hashes = {
        hash_row(*old): new and hash_row(*new) for old, new in changes.items()
    }

    audit_rows = merkle.audit(modified_df, manifest).collect()
    assert sort_rows((row.doc_id, row.leaf) for row in audit_rows) == sort_rows(
        (row[0], hash_row(*row)) for row in EDGE_CASE_ROWS
    )
    for row in audit_rows:
        assert row.presented == changed_hashes.get(row.leaf, row.leaf)
        assert row.folded_root == (
            row.presented and merkle.fold(row.presented, row.proof)
        )
        assert row.verified == (row.leaf not in changed_hashes)
    unlisted_hashes = {
        row.leaf
        for row in merkle.find_unlisted_documents(modified_df, manifest).collect()
    }
    assert unlisted_hashes == {*changed_hashes.values(), hash_row(*added_row)} - {None}


def test_tampered_leaf_invalidates_only_its_superblock(spark, tmp_path):
    rows = [(n, "text", "en", "a") for n in range(20)]
    manifest = merkle.write_manifest(
        make_documents(spark, rows), str(tmp_path), merkle.Layout(height=1)
    )
    tampered_df = manifest.leaves.withColumn(
        "leaf", expr("if(doc_id = 9, sha2('x', 256), leaf)")
    )
    failed_df = merkle.build_proofs(manifest._replace(leaves=tampered_df)).filter(
        "NOT verified"
    )
    assert sorted(row.doc_id for row in failed_df.collect()) == list(range(8, 16))
    with pytest.raises(FileExistsError):
        merkle.write_manifest(make_documents(spark, rows), str(tmp_path))
