"""Near-duplicate detection using MinHash LSH, with every match verified against the full shingle sets.

Sets that share an LSH bucket are candidates. A bucket can hold a third of the corpus, so its pairs are never
enumerated. Instead:

1. Deduplicate identical sets.
2. Compare each set with the centre of each of its buckets. This takes linear time and resolves most groups.
3. In buckets that still contain several groups, prune sets that share too few shingles with other groups to match.
   This exact bound removes distant variants and texts that only share boilerplate.
4. Compare the remaining sets outside a bucket's largest group with the rest of the bucket, in tiles of bounded size.
   Each tile returns only spanning edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    size,
    struct,
)

from tillwise.llm.components import connected_components
from tillwise.llm.corpus import select_id_and_text, unique_column_name
from tillwise.llm.kernels.minhash import SimilarityConfig, compute_set_digests
from tillwise.llm.kernels.text import split_batches
from tillwise.runtime.arrays import to_list_column, to_matrix, flatten_list_column
from tillwise.runtime.joins import (
    fits_broadcast,
    lookup_join,
    salted_join,
    with_group_aggregates,
)
from tillwise.runtime.scratch import Workspace, materialize, store

# Target number of shingles on each side of a tile. Each set counts as at least SET_WEIGHT shingles.
TILE_SHINGLES = 250_000
SET_WEIGHT = 1_000
# Small enough for a batch's shingles to stay in the CPU cache while all hash functions are applied.
_BATCH_BYTES = 1 << 19


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents and return `(doc_id, n_shingles, component_id, kept)` for every row.

    The smallest id in each group is its `component_id` and is marked as `kept`.

    Words are split on ASCII whitespace, with A-Z lowercased. Null or blank texts have no shingles and never match.
    Rows that share an id are treated as one document, which can match through any of its texts. Rows with a null id
    never match, have a null `component_id` and are kept. Other columns are dropped, and empty input returns no rows.
    `docs` is read twice.
    """
    texts = select_id_and_text(docs)
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.store(
            _compute_sketches(texts, similarity, with_sets=False)
        )
        valid_sketches = sketches.filter("doc_id is not null and n_shingles > 0")
        distinct_sets = workspace.store(
            valid_sketches.groupBy("set_id", "check").agg(
                F.min("doc_id").alias("first_id"),
                count("*").alias("n_copies"),
                first("buckets").alias("buckets"),
            )
        )
        duplicate_sets = distinct_sets.filter("n_copies > 1").select(
            "set_id", "check", "first_id"
        )
        duplicates = lookup_join(
            valid_sketches.drop("buckets"),
            duplicate_sets,
            ["set_id", "check"],
            "inner",
            rereadable=True,
        )

        centre_pairs = workspace.store(_assign_bucket_centres(distinct_sets, workspace))
        candidates = _filter_by_ids(
            distinct_sets,
            centre_pairs.selectExpr("explode(array(set_id, centre)) as set_id"),
            "semi",
        )
        sets = _compute_sketches(
            _filter_by_ids(texts, candidates.selectExpr("first_id as doc_id"), "semi"),
            similarity,
            with_sets=True,
        )
        sets = workspace.store(sets.dropDuplicates(["set_id", "check"]))

        centre_links = workspace.store(
            _verify_centre_links(centre_pairs, sets, similarity, workspace)
        )
        remaining = _find_remaining_candidates(
            centre_pairs, centre_links, sets, similarity, workspace
        )
        links = centre_links.select("doc_id", "centre_id").union(
            _links_in_tiles(remaining, sets, similarity)
        )
        groups = connected_components(
            links.union(duplicates.select("doc_id", "first_id"))
        ).toDF("doc_id", "component")
        grouped = lookup_join(
            sketches.select("doc_id", "n_shingles"), groups, "doc_id", rereadable=True
        )
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) as component_id",
            "component is null as kept",
        ]
        return store(grouped.selectExpr(*columns), "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups` with all their columns, deduplicated on id and text."""
    groups = near_duplicate_groups(docs, similarity)
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter("not kept or count > 1"))
    deduplicated = _filter_by_ids(
        docs, duplicate_ids.filter("kept").select("doc_id"), "semi"
    ).dropDuplicates(["doc_id", "text"])
    return _filter_by_ids(docs, duplicate_ids.select("doc_id"), "anti").unionByName(
        deduplicated
    )


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter `df` with a null-safe semi or anti join on the single column of `ids`, broadcasting `ids` if it fits."""
    (key,), id_col = ids.columns, unique_column_name(df, "listed")
    ids = materialize(ids.distinct().toDF(id_col))
    return df.join(
        broadcast(ids) if fits_broadcast(ids) else ids,
        col(key).eqNullSafe(col(id_col)),
        how,
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, with_sets: bool
) -> DataFrame:
    """Compute the size and digest of each text's shingle set.

    With `with_sets`, also return the set and its signature (one byte per MinHash value); otherwise, its LSH buckets.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            shingles, sizes = similarity.shingle_sets(batch["text"])
            minhashes, (set_ids, checksums) = similarity.minima(
                shingles, sizes
            ), compute_set_digests(shingles, sizes)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "set_id": set_ids,
                "check": checksums,
            }
            if with_sets:
                columns["signature"] = to_list_column(minhashes.astype(np.int8))
                columns["shingles"] = to_list_column(shingles.view(np.int64), sizes)
            else:
                columns["buckets"] = to_list_column(similarity.buckets(minhashes))
            yield pa.record_batch(columns)

    extra_fields = (
        "signature array<tinyint>, shingles array<bigint>"
        if with_sets
        else "buckets array<bigint>"
    )
    return texts.mapInArrow(
        sketch_batches,
        f"doc_id bigint, n_shingles bigint, set_id bigint, check bigint, {extra_fields}",
    )


def _assign_bucket_centres(distinct_sets: DataFrame, workspace: Workspace) -> DataFrame:
    """Return `(bucket, set_id, centre, centrality)` for every set in a bucket other than its centre.

    The centre is the set with the highest centrality: the total size of the buckets it shares with other sets.
    """
    members = distinct_sets.selectExpr("set_id", "explode(buckets) as bucket")
    collisions = with_group_aggregates(members, "bucket", n_sets=count("*")).filter(
        "n_sets > 1"
    )
    centrality = F.sum("n_sets").over(Window.partitionBy("set_id"))
    members = workspace.store(
        collisions.select("bucket", "set_id", centrality.alias("centrality"))
    )
    with_centres = with_group_aggregates(
        members, "bucket", best=F.max(struct("centrality", "set_id"))
    )
    centre_pairs = with_centres.filter("set_id != best.set_id")
    return centre_pairs.selectExpr(
        "bucket", "set_id", "best.set_id as centre", "best.centrality"
    )


def _verify_centre_links(
    centre_pairs: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the verified links between sets and their bucket centres.

    Pairs are prefiltered on their signatures before the full shingle sets are shuffled.
    """

    def join_both_sides(
        pairs: DataFrame, column: str, member_sets: DataFrame, centre_sets: DataFrame
    ) -> DataFrame:
        centres = centre_sets.selectExpr(
            "set_id as centre", "doc_id as centre_id", f"{column} as theirs"
        )
        return salted_join(pairs, centres, "centre", "inner").join(
            member_sets.select("set_id", "doc_id", column), "set_id"
        )

    pairs = workspace.store(centre_pairs.drop("bucket").distinct())
    n_matching = expr(
        "size(filter(zip_with(signature, theirs, (a, b) -> a = b), same -> same))"
    )
    candidates = join_both_sides(pairs, "signature", sets, sets).filter(
        n_matching >= similarity.least_agreement
    )
    candidates = workspace.store(candidates.select(*pairs.columns))
    candidate_sets = [
        _filter_by_ids(sets, candidates.selectExpr(f"{id_col} as set_id"), "semi")
        for id_col in ("set_id", "centre")
    ]
    sizes = [
        size(column).cast("bigint")
        for column in (array_intersect("shingles", "theirs"), "shingles", "theirs")
    ]
    return (
        join_both_sides(candidates, "shingles", *candidate_sets)
        .filter(similarity.reaches(*sizes))
        .drop("shingles", "theirs")
    )


def _find_remaining_candidates(
    centre_pairs: DataFrame,
    centre_links: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return `(bucket, set_id, group, n_shingles)` for sets that could still match another group in their bucket.

    A set's group is the most central set it has a verified link to, or the set itself if there is none.
    """
    best_centres = centre_links.groupBy("set_id").agg(
        F.max(struct("centrality", col("centre").alias("set_id"))).alias("best")
    )
    group = coalesce("best.set_id", "set_id").alias("group")
    grouped = workspace.store(
        lookup_join(centre_pairs, best_centres, "set_id", rereadable=True).select(
            "bucket", "set_id", group
        )
    )
    unresolved = workspace.store(_filter_multi_group_keys(grouped, "bucket"))

    # A set's overlap with any set in another group is at most the number of its shingles found in multiple groups.
    unresolved_sets = lookup_join(
        sets,
        unresolved.select("set_id", "group").distinct(),
        "set_id",
        "inner",
        rereadable=True,
    )
    unresolved_sets = workspace.store(
        unresolved_sets.select("set_id", "group", "n_shingles", "shingles")
    )
    shingles = unresolved_sets.selectExpr(
        "set_id", "group", "n_shingles", "explode(shingles) as shingle"
    )
    overlap_bounds = (
        _filter_multi_group_keys(shingles, "shingle")
        .groupBy("set_id", "n_shingles")
        .agg(count("*").alias("reach"))
    )
    eligible = overlap_bounds.filter(
        similarity.reaches(col("reach"), col("n_shingles"), col("reach"))
    )
    eligible = workspace.store(
        lookup_join(unresolved, eligible, "set_id", "inner", rereadable=True)
    )

    can_match = similarity.reaches(col("reach"), col("n_shingles"), col("smallest"))
    candidates = with_group_aggregates(
        eligible, "bucket", smallest=F.min("n_shingles")
    ).filter(can_match)
    candidates = workspace.store(
        candidates.select("bucket", "set_id", "group", "n_shingles")
    )
    return workspace.store(_filter_multi_group_keys(candidates, "bucket"))


def _filter_multi_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in more than one group."""
    with_bounds = with_group_aggregates(
        df, key, first_group=F.min("group"), last_group=F.max("group")
    )
    return with_bounds.filter("first_group != last_group").select(*df.columns)


def _links_in_tiles(
    contenders: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the links that connect different groups within each bucket.

    Each bucket is split into slices: first the sets outside its largest group, then those inside it. Each pair of
    slices is compared in one tile, except for pairs within the largest group, whose sets are already connected.
    """

    def count_slices(weight: Column) -> Column:
        return ceil(weight / TILE_SHINGLES)

    def find_tile_links(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        probes = np.flatnonzero(tile["slice"].to_numpy() == key[1].as_py())
        signatures = to_matrix(tile["signature"], np.int8)
        groups = tile["group"].to_numpy()
        links = similarity.spanning_links(
            *flatten_list_column(tile["shingles"]), signatures, groups, probes
        )
        return pa.table(
            {
                "doc_id": tile["doc_id"].take(links[:, 0]),
                "other_id": tile["doc_id"].take(links[:, 1]),
            }
        )

    weights = contenders.groupBy("bucket", "group").agg(
        F.sum(greatest("n_shingles", lit(SET_WEIGHT))).alias("n")
    )
    layouts = weights.groupBy("bucket").agg(
        F.max(struct("n", "group"))["group"].alias("largest"),
        count_slices(F.sum("n") - F.max("n")).alias("n_stray"),
        count_slices(F.max("n")).alias("n_settled"),
    )
    sliced = lookup_join(contenders, layouts, "bucket", rereadable=True).selectExpr(
        "bucket",
        "set_id",
        "group",
        "if(group = largest, n_stray + pmod(set_id, n_settled), pmod(set_id, n_stray)) as slice",
        "if(group = largest, n_stray, n_stray + n_settled) as n_partners",
    )
    candidate_sets = _filter_by_ids(sets, contenders.select("set_id"), "semi")
    with_shingles = sliced.join(
        candidate_sets.select("set_id", "doc_id", "signature", "shingles"), "set_id"
    )
    replicated = with_shingles.selectExpr(
        "*", "explode(sequence(0, n_partners - 1)) as partner"
    )
    tiles = replicated.withColumns(
        {"low": least("slice", "partner"), "high": greatest("slice", "partner")}
    )
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        find_tile_links, "doc_id bigint, other_id bigint"
    )
