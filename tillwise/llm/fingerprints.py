"""Document Merkle trees built with native DataFrame operations: compare roots for equality, diff branches to find edits.

Each leaf is a paragraph (one line of text). A section ends after a blank line, or after a paragraph selected by its
hash with probability 1/8. Boundaries are therefore content-defined, and an insertion does not affect other sections.
Each level is hashed with SHA-256 and its own domain separation tag, so text cannot be mistaken for an internal node.

Each paragraph also stores short hashes of its chunks (`pieces`) of a few words, so most of a long paragraph still
matches after an edit. Chunk hashes are only used to locate edits; equality is determined by the levels above.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    count_if,
    expr,
    flatten,
    get,
    least,
    length,
    lit,
    min_by,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.corpus import select_id_and_text, text_or_empty
from tillwise.runtime.scratch import materialize

_HASH_DIGITS = 64
# A paragraph whose hash sorts before this threshold ends its section.
_SECTION_END = "2"
# Prefer to end a chunk at a word ending in punctuation or a-e, and fall back to any word boundary. This makes the
# boundaries content-defined, so they resynchronize quickly after an edit.
_CHUNK_PATTERN = r"(?s).{16,48}?[\p{Punct}a-e]\s|.{24,64}?\s|.{1,64}"


def merkle_tree(text: Column | str = "text") -> Column:
    """Build a text's Merkle tree: `root` and `sections` (`hash`, 1-based `first_line`, `paragraphs`, `pieces`).

    A paragraph is stored as its hash followed by its length in code points. Its chunks include the trailing newline
    and are stored as `(hash, n_chars)`. Roots are equal if and only if the texts are equal.
    Null text is treated as the empty string, whose tree has a single empty paragraph.
    """

    def build_chunk(chunk: Column) -> Column:
        return struct(xxhash64(chunk).alias("hash"), length(chunk).alias("n_chars"))

    def build_leaf(line: Column) -> Column:
        chunks = transform(
            regexp_extract_all(concat(line, lit("\n")), lit(_CHUNK_PATTERN), 0),
            build_chunk,
        )
        digest = concat(_digest("paragraph", line), length(line).cast("string"))
        return struct(digest.alias("hash"), chunks.alias("pieces"))

    def build_section(first_line: Column, leaves: Column) -> Column:
        digest = _digest("section", array_join(leaves["hash"], " "))
        children = leaves["hash"].alias("paragraphs"), leaves["pieces"].alias("pieces")
        return struct(digest.alias("hash"), first_line.alias("first_line"), *children)

    def split_sections(leaves: Column) -> Column:
        return _split_into_runs(
            leaves,
            lambda leaf, _: (leaf["hash"] < _SECTION_END)
            | (_leaf_length(leaf["hash"]) == 0),
            build_section,
        )

    def build_tree(sections: Column) -> Column:
        return struct(
            _digest("document", array_join(sections["hash"], " ")).alias("root"),
            sections.alias("sections"),
        )

    return _let(
        _let(transform(split(text_or_empty(text), "\n"), build_leaf), split_sections),
        build_tree,
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, tree)` for each input row, including duplicates. Drops other columns and does not shuffle."""
    return select_id_and_text(docs).select("doc_id", merkle_tree().alias("tree"))


def diff_trees(tree: Column, other: Column) -> Column:
    """Return the chunks `(change, line, piece, n_chars)` found only in `tree` ("removed") or only in `other` ("added").

    Matches top-down: equal sections first, then equal paragraphs in the unmatched sections, then equal chunks in the
    unmatched paragraphs. Moves are not edits, and among duplicate nodes the later occurrences are left unmatched.
    Line and chunk numbers are 1-based and refer to the text the chunk came from.
    """

    def build_node(
        digest: Column, change: Column, line: Column, **extra_fields: Column
    ) -> Column:
        fields = {"hash": digest, "change": change, "line": line} | extra_fields
        return struct(*(value.alias(name) for name, value in fields.items()))

    def get_sections(source_tree: Column, change: str) -> Column:
        return transform(
            source_tree["sections"],
            lambda x: build_node(
                x["hash"],
                lit(change),
                x["first_line"],
                hashes=x["paragraphs"],
                pieces=x["pieces"],
            ),
        )

    def get_paragraphs(section: Column) -> Column:
        change = section["change"]
        line = section["line"]
        chunks = section["pieces"]
        return transform(
            section["hashes"],
            lambda digest, i: build_node(digest, change, line + i, pieces=chunks[i]),
        )

    def get_chunks(paragraph: Column) -> Column:
        change = paragraph["change"]
        line = paragraph["line"]
        chunks = paragraph["pieces"]
        return transform(
            chunks,
            lambda x, i: build_node(
                x["hash"], change, line, piece=i + 1, n_chars=x["n_chars"]
            ),
        )

    nodes = _find_unmatched_in_array(
        concat(get_sections(tree, "removed"), get_sections(other, "added"))
    )
    for get_children in (get_paragraphs, get_chunks):
        nodes = _find_unmatched_in_array(flatten(transform(nodes, get_children)))
    return transform(nodes, lambda chunk: chunk.dropFields("hash"))


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two trees' branches, weighted by character count."""
    return when(tree["root"] == other["root"], 1.0).otherwise(
        similarity_from_diff(tree, diff_trees(tree, other))
    )


def similarity_from_diff(tree: Column, diff: Column) -> Column:
    """Compute `tree_similarity` from an existing `diff_trees(tree, other)` result."""

    def sum_chars(values: Column, get_length: Callable[[Column], Column]) -> Column:
        return aggregate(
            values, lit(0).cast("bigint"), lambda acc, x: acc + get_length(x)
        )

    def compute_similarity(chunks: Column) -> Column:
        n_original = sum_chars(
            flatten(tree["sections"]["paragraphs"]), lambda leaf: _leaf_length(leaf) + 1
        )
        n_removed = sum_chars(
            chunks,
            lambda chunk: when(
                chunk["change"] == "removed", chunk["n_chars"]
            ).otherwise(0),
        )
        n_added = sum_chars(
            chunks,
            lambda chunk: when(chunk["change"] == "added", chunk["n_chars"]).otherwise(
                0
            ),
        )
        return (n_original - n_removed) / (n_original + n_added)

    return _let(diff, compute_similarity)


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Find the paragraphs that differ between two `fingerprint_documents` snapshots, without needing the texts.

    Returns `(doc_id, change, line, n_chars)`. `line` refers to the old text when `change` is "removed" and to the new
    text when it is "added". Only documents and sections whose hashes differ are expanded. A document present in only
    one snapshot is reported as entirely added or removed, and moved paragraphs are not edits. Among duplicate
    paragraphs in changed sections, the later occurrences are left unmatched. Rows with a null id are ignored, and
    repeated ids are deduplicated by keeping the smallest root.
    """

    def get_roots(snapshot: DataFrame, change: str) -> DataFrame:
        valid_df = snapshot.filter("doc_id is not null")
        trees = valid_df.groupBy("doc_id").agg(
            min_by("tree", "tree.root").alias("tree")
        )
        return trees.selectExpr(
            "doc_id",
            f"'{change}' as change",
            "tree.root as hash",
            "1 as line",
            "tree.sections",
        )

    documents = materialize(
        _find_unmatched_nodes(
            get_roots(old_df, "removed").union(get_roots(new_df, "added"))
        )
    )
    sections = documents.selectExpr(
        "doc_id", "change", "inline(sections)"
    ).withColumnRenamed("first_line", "line")
    leaves = _find_unmatched_nodes(sections).selectExpr(
        "doc_id", "change", "line", "posexplode(paragraphs) as (at, hash)"
    )
    paragraphs = _find_unmatched_nodes(leaves.withColumn("line", expr("line + at")))
    return paragraphs.select(
        "doc_id", "change", "line", _leaf_length(col("hash")).alias("n_chars")
    )


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Match the removed and added nodes of one tree level one-to-one by hash, and return the unmatched nodes."""
    hash_window = Window.partitionBy("doc_id", "hash")
    n_pairs = least(
        *(
            count_if(col("change") == side).over(hash_window)
            for side in ("removed", "added")
        )
    )
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "hash", "change").orderBy("line")
    )
    return (
        nodes.withColumn("pairs", n_pairs)
        .withColumn("surplus", occurrence > col("pairs"))
        .filter("surplus")
    )


def _find_unmatched_in_array(nodes: Column) -> Column:
    """Apply the matching of `_find_unmatched_nodes` to an array holding the nodes of both trees.

    Relies on added nodes sorting before removed nodes with the same hash.
    """

    def get_unmatched_in_group(group: Column) -> Column:
        def slice_unmatched(n_added: Column) -> Column:
            n_removed = size(group) - n_added
            offset = when(n_added > n_removed, n_removed).otherwise(2 * n_added)
            return F.slice(group, offset + 1, F.abs(n_added - n_removed))

        unmatched = _let(
            size(F.filter(group, lambda node: node["change"] == "added")),
            slice_unmatched,
        )
        return when(size(group) == 1, group).otherwise(unmatched)

    def group_by_hash(sorted_nodes: Column) -> Column:
        def is_last(node: Column, i: Column) -> Column:
            return node["hash"] != get(sorted_nodes, i + 1)["hash"]

        return _split_into_runs(sorted_nodes, is_last, lambda _, group: group)

    def drop_matched(all_nodes: Column) -> Column:
        unmatched = flatten(
            transform(
                _let(sort_array(all_nodes), group_by_hash), get_unmatched_in_group
            )
        )
        return when(
            size(array_distinct(all_nodes["hash"])) == size(all_nodes), all_nodes
        ).otherwise(unmatched)

    return _let(nodes, drop_matched)


def _split_into_runs(
    values: Column, is_last: Callable[..., Column], map_run: Callable[..., Column]
) -> Column:
    """Split an array into runs and return `map_run(start, run)` for each, where `start` is 1-based.

    A run ends where `is_last(value, index)` is true, or at the end of the array.
    """

    def split_at(ends: Column) -> Column:
        def build_run(end: Column, i: Column) -> Column:
            offset = zeroifnull(get(ends, i - 1))
            # `slice` would copy the whole array for every run.
            return map_run(
                offset + 1, transform(sequence(offset, end - 1), lambda j: values[j])
            )

        return transform(ends, build_run)

    ends = transform(
        values,
        lambda value, i: when((i + 1 == size(values)) | is_last(value, i), i + 1),
    )
    return _let(F.filter(ends, lambda end: end.isNotNull()), split_at)


def _digest(level: str, content: Column) -> Column:
    return sha2(concat(lit(f"{level}:"), content), 256)


def _leaf_length(leaf: Column) -> Column:
    return substr(leaf, lit(_HASH_DIGITS + 1)).cast("bigint")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. A direct reference inside a lambda is evaluated per element."""
    return transform(array(value), func)[0]
