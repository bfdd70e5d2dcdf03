import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_same_rows, rows_of
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    corpus,
    edge_case_corpus,
    generate_text,
)
from tillwise.llm.fingerprints import (
    diff_trees,
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from tillwise.runtime.frames import create_local_table

LINES = [generate_text(seed, 8) if seed % 25 else "" for seed in range(1, 200)]


def reference_root_hash(text):
    def hash_node(level, parts):
        return sha256(f"{level}:{' '.join(parts)}".encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sections[-1].append(f"{hash_node('paragraph', [line])}{len(line)}")
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(
        "document", [hash_node("section", leaves) for leaves in sections if leaves]
    )


def reference_similarity(text, other):
    """Compute length-weighted Jaccard similarity over all chunks, without building a Merkle tree."""

    def count_chunks(version):
        pattern = r"(?as).{16,48}?[!-/:-@\[-`{-~a-e]\s|.{24,64}?\s|.{1,64}"
        return Counter(
            chunk
            for line in (version or "").split("\n")
            for chunk in re.findall(pattern, f"{line}\n")
        )

    intersection = count_chunks(text) & count_chunks(other)
    union = count_chunks(text) | count_chunks(other)
    return sum(map(len, intersection.elements())) / sum(map(len, union.elements()))


def test_tree_comparison_matches_reference_and_chunks_long_paragraphs(spark):
    paragraph = generate_text(1, 3000)
    text = "\n".join(LINES)
    pairs = [
        (paragraph, f"{paragraph[:9000]} inserted {paragraph[9000:]}"),
        (text, text.replace(LINES[60], "changed")),
        (text, paragraph),
    ]
    pairs += [
        (text, "\n".join(LINES[::-1])),
        ("line\n" * 20_000, "line\n" * 5),
        ("x\ny", "y\nx\nx\nx"),
        (None, text),
    ]
    pairs_df = create_local_table(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "id int, old string, new string",
    )
    trees = pairs_df.withColumns({side: merkle_tree(side) for side in ("old", "new")})
    tree_columns = (col("old"), col("new"))
    actual = (
        trees.orderBy("id")
        .select(tree_similarity(*tree_columns), diff_trees(*tree_columns))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(
        [reference_similarity(*pair) for pair in pairs]
    )
    assert actual[0][0] > 0.95
    assert {(edit.change, edit.line) for edit in actual[1][1]} == {
        ("removed", 61),
        ("added", 61),
    }
    # Paragraph "x" ends a section, so line 3 of the new text matches line 1 of the old text at the section level.
    assert actual[5][1] == [("added", 2, 1, 2), ("added", 4, 1, 2)]


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    texts = [
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "ab",
        "\n",
        "\n".join(LINES),
        "line\n" * 50_000,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    trees = fingerprint_documents(edge_case_corpus(spark)).union(
        fingerprint_documents(corpus(spark, rows[len(EDGE_CASE_ROWS) :]))
    )
    roots = rows_of(trees, "doc_id", "tree.root")
    assert_same_rows(
        roots, [(doc_id, reference_root_hash(text)) for doc_id, text in rows]
    )
    assert len({root for _, root in roots}) == len({text or "" for _, text in rows})
    assert_native_plan(trees)


def test_insertion_changes_only_its_own_subtree(spark):
    versions = [
        "\n".join(LINES),
        "\n".join([*LINES[:3], "a new paragraph", *LINES[3:]]),
    ]
    old_hashes, new_hashes = (
        spark.range(1)
        .select(*(merkle_tree(lit(text))["sections"]["hash"] for text in versions))
        .first()
    )
    assert len(old_hashes) > 20 and len(set(old_hashes) - set(new_hashes)) <= 1


@pytest.mark.parametrize(
    ("text", "other", "expected"),
    [
        ("abc\nd", "abc\nd", 1),
        (None, "", 1),
        ("abc\nd", "abc\nxyz", 0.4),
        ("abc", "abd", 0),
        ("", "a", 0),
    ],
)
def test_similarity_weights_shared_paragraphs_by_length(spark, text, other, expected):
    trees = [merkle_tree(lit(version).cast("string")) for version in (text, other)]
    assert spark.range(1).select(tree_similarity(*trees)).first()[0] == pytest.approx(
        expected
    )


def test_locates_edits_using_only_merkle_trees(spark):
    edited = ["first", *LINES[:60], "changed", *LINES[61:150], *LINES[151:]]
    unchanged = [(2, "same"), (2, "same"), (6, None)]
    old = [(1, "\n".join(LINES)), *unchanged, (3, "gone"), (5, "x\nx\ny"), (None, "a")]
    new = [
        (1, "\n".join(edited)),
        *unchanged,
        (4, "new\ntext"),
        (5, "y\nx"),
        (None, "b"),
    ]
    edits = locate_edits(
        *(fingerprint_documents(corpus(spark, rows)) for rows in (old, new))
    )
    assert rows_of(edits) == [
        (1, "added", 1, 5),
        (1, "added", 62, 7),
        (1, "removed", 61, len(LINES[60])),
        (1, "removed", 151, len(LINES[150])),
        (3, "removed", 1, 4),
        (4, "added", 1, 3),
        (4, "added", 2, 4),
        (5, "removed", 2, 1),
    ]


def test_empty_tables(spark):
    trees = fingerprint_documents(corpus(spark, []))
    assert trees.isEmpty() and locate_edits(trees, trees).isEmpty()
