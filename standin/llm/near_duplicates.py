"""Near-duplicate detection using an exact Jaccard self-join on word shingles and connected components.

1. Deduplicate documents with identical shingle sets.
2. Count segment signatures (see ``segments``) and prune sets that share too few segments with
   the rest of the corpus to have a match. This eliminates most sets.
3. Index the remaining sets by their segments and one-deletion variants. A second count gives the length
   of each posting list, and each set selects the cheapest probes that still find all its matches.
4. Join probes to postings in blocks of sets. A *tile* is a pair of blocks. Each set has one row in it, with
   a bitmask of the lists it shares with the other block, so candidate pairs are never materialized as rows.
5. Verify each tile's candidates against their text, and emit only a spanning forest and link counts.

A family of ``n`` near duplicates has about ``n * n`` links, but only ``n`` are needed to connect it. When
there is a large family, all sets are therefore verified against its most typical members first. Step 4 then
skips only those candidates that are already known to be in the same component.

Hashes are used only for candidate generation, except for the 128-bit key that identifies identical sets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.functions.sql import quoted
from standin.llm.arrays import (
    to_list_array,
    first_occurrence_indices,
    flatten_lists,
    counts_to_offsets,
    counts_to_run_ids,
    factorize_pairs,
)
from standin.llm.components import connected_components
from standin.llm.execution import (
    Columns,
    unique_column_name,
    map_blocks,
    map_groups,
    text_digest,
    select_id_and_text,
)
from standin.llm.parcels import find_repeated_keys
from standin.llm.segments import SegmentedSets, ShingleSets, Similarity
from standin.operators.joins import lookup_join
from standin.session import checkpoint_with_metrics, union_all

SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 2**17
REPRESENTATIVE_DIVISOR = 16
"""A multi-block family has about (sets per block / this value) representatives."""

_SET_KEY_COLUMNS = ["set_key", "set_check"]


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = False
) -> DataFrame:
    """Link documents by full-text similarity and group them into connected components.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    size has a single shingle containing all its words. A null or blank text has an empty set
    and matches nothing. The similarity threshold is inclusive. Each input row is treated as a
    document and produces one output row, so duplicate rows are linked to each other, while rows
    that only share an id are not. Other columns are ignored.

    Args:
        count_links: Also return ``n_links``, the number of other rows each row is directly linked to.
            This verifies every link, which is quadratic in the size of a family of near duplicates.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id``, the group's minimum id (null only if all its ids are null).
    """
    doc_keys, groups, num_linked_sets = _cluster_documents(
        docs, similarity, count_links
    )
    link_count_exprs = ["coalesce(n_links, 0L) AS n_links"] if count_links else []
    return lookup_join(
        doc_keys, groups.drop("first_digest"), _SET_KEY_COLUMNS, num_linked_sets
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first_id, doc_id) AS component_id",
        *link_count_exprs,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum id from each of the ``near_duplicate_groups``, with all its columns.

    Null ids sort last. Ties are broken by the text digest and then by a digest of the whole row.
    """
    doc_keys, groups, num_linked_sets = _cluster_documents(docs, similarity)
    members = lookup_join(doc_keys, groups, _SET_KEY_COLUMNS, num_linked_sets).filter(
        "n_links IS NOT NULL"
    )
    members = members.selectExpr(
        "digest", "digest = first_digest", "first_id"
    ).distinct()
    members, metrics = checkpoint_with_metrics(members, rows=F.count("*"))

    digest_col, is_first_col, first_id_col = (
        unique_column_name(docs, name) for name in ("digest", "is_first", "first_id")
    )
    annotated = docs.withColumn(digest_col, text_digest())
    annotated = lookup_join(
        annotated,
        members.toDF(digest_col, is_first_col, first_id_col),
        [digest_col],
        metrics["rows"],
    )
    columns = list(map(quoted, docs.columns))
    canonical = annotated.filter(
        F.col(is_first_col) & F.col("doc_id").eqNullSafe(F.col(first_id_col))
    ).groupBy(digest_col)
    canonical = canonical.agg(
        F.min_by(F.struct(*columns), F.md5(F.to_json(F.struct(*columns)))).alias("row")
    )
    return (
        annotated.filter(F.col(is_first_col).isNull())
        .select(*columns)
        .union(canonical.select("row.*"))
    )


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, all_links: bool = False
) -> tuple[DataFrame, DataFrame, int]:
    """Return each document's set key, the linked sets with their group's canonical row, and the linked set count."""
    texts = select_id_and_text(docs).withColumn("digest", text_digest())

    def compute_set_keys(batch: pa.RecordBatch) -> Columns:
        sets = ShingleSets.of(similarity.shingles(batch["text"]))
        return {
            "n_shingles": sets.sizes,
            "set_key": sets.keys,
            "set_check": sets.checks,
        }

    doc_keys = map_blocks(
        texts,
        compute_set_keys,
        "doc_id long, digest binary, n_shingles long, set_key long, set_check long",
    )
    doc_keys, totals = checkpoint_with_metrics(doc_keys, shingles=F.sum("n_shingles"))
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_last"), "doc_id", "digest")
    sets, set_metrics = checkpoint_with_metrics(
        doc_keys.filter("n_shingles > 0")
        .groupBy(*_SET_KEY_COLUMNS, "n_shingles")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .join(
            _find_candidate_sets(
                texts.select("text"), similarity, totals["shingles"] or 0
            ),
            "set_key",
            "left",
        )
        .filter("is_suspect OR copies > 1")
        .withColumn("id", F.monotonically_increasing_id()),
        rows=F.count("*"),
        suspects=F.count("is_suspect"),
    )

    candidate_keys = sets.filter("is_suspect").select(
        "first.digest", "id", "set_key", "n_shingles", "copies"
    )
    candidates = (
        lookup_join(texts, candidate_keys, ["digest"], set_metrics["suspects"])
        .filter("id IS NOT NULL")
        .drop("doc_id", "digest")
    )
    candidates, totals = checkpoint_with_metrics(
        candidates.distinct(), shingles=F.sum("n_shingles")
    )
    indexed_sets = _index_candidate_sets(
        candidates, similarity, totals["shingles"] or 0
    )
    links = _links(
        indexed_sets,
        set_metrics["suspects"],
        partial(_verify_candidates, candidates, similarity),
        all_links,
    )

    linked_sets, _ = checkpoint_with_metrics(
        sets.join(
            links.groupBy("id").agg(F.sum("linked_rows").alias("linked_rows")),
            "id",
            "left",
        )
        .join(connected_components(links.select("id", "root")), "id", "left")
        .withColumn("n_links", F.expr("copies - 1 + coalesce(linked_rows, 0)"))
        .filter("n_links > 0")
        .selectExpr(
            *_SET_KEY_COLUMNS,
            "first",
            "coalesce(component, id) AS component",
            "n_links",
        )
    )
    canonical = linked_sets.groupBy("component").agg(F.min("first").alias("first"))
    canonical = canonical.selectExpr(
        "component", "first.doc_id AS first_id", "first.digest AS first_digest"
    )
    groups = lookup_join(
        linked_sets.drop("first"), canonical, ["component"], set_metrics["rows"]
    ).drop("component")
    groups, group_metrics = checkpoint_with_metrics(groups, rows=F.count("*"))
    return doc_keys, groups, group_metrics["rows"]


def _find_candidate_sets(
    texts: DataFrame, similarity: Similarity, shingle_count: int
) -> DataFrame:
    """Return the ``set_key`` of each set that shares enough segments with other sets to possibly match."""

    def compute_signatures(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        sets = ShingleSets.of(similarity.shingles(batch["text"]))
        segments = SegmentedSets(sets, similarity)
        # A tag encodes the required number of shared segments; its low bit distinguishes the set's two segmentations.
        tags = 2 * segments.least_shared() + segments.is_own
        set_keys = sets.keys[segments.cut_sets]
        return (
            segments.signatures,
            set_keys[segments.cuts],
            tags[segments.cuts],
            np.ones(len(segments.cuts), bool),
        )

    shared_segments = find_repeated_keys(texts, compute_signatures, shingle_count // 2)
    has_min_overlap = "exists(array_distinct(tags), tag -> size(tags) - size(array_remove(tags, tag)) >= tag div 2)"
    return shared_segments.filter(has_min_overlap).selectExpr(
        "owner AS set_key", "true AS is_suspect"
    )


def _index_candidate_sets(
    suspects: DataFrame, similarity: Similarity, shingle_count: int
) -> DataFrame:
    """Return each candidate set's ``id``, ``family``, ``typicality``, and its ``postings`` and ``probes`` keys."""

    def compute_neighborhood_signatures(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, ...]:
        segments = SegmentedSets(
            ShingleSets.of(similarity.shingles(batch["text"])), similarity
        )
        signatures, set_indices, positions = segments.neighbourhood
        return (
            signatures,
            batch["owner"].to_numpy()[set_indices],
            positions,
            np.arange(len(set_indices)) < len(segments.signatures),
        )

    def select_index_keys(batch: pa.RecordBatch) -> Columns:
        segments = SegmentedSets(
            ShingleSets.of(similarity.shingles(batch["text"])), similarity
        )
        _, set_indices, positions = segments.neighbourhood
        starts, (tags, offsets) = counts_to_offsets(
            np.bincount(set_indices)
        ), flatten_lists(batch["tags"])
        costs = np.zeros((2, len(set_indices)), np.int64)
        for row, name in zip(costs, ("primaries", "secondaries")):
            np.maximum.at(
                row,
                starts[counts_to_run_ids(np.diff(offsets))] + tags,
                flatten_lists(batch[name])[0].astype(np.int64),
            )
        segment_counts, variant_counts = costs[:, starts[set_indices] + positions]

        columns = {"family": segments.families(segment_counts, len(batch))}
        columns["typicality"] = segments.typicality(segment_counts, len(batch))
        for name, (keys, row_indices) in segments.lists(
            segment_counts, variant_counts
        ).items():
            keys_by_set = keys[np.argsort(row_indices, kind="stable")].view(np.int64)
            columns[name] = to_list_array(
                keys_by_set,
                counts_to_offsets(np.bincount(row_indices, minlength=len(batch))),
            )
        return columns

    # xxhash64 is a bijection on longs, so distinct ids cannot collide in `owner`.
    keyed_sets = suspects.select(
        "id", "n_shingles", "text", F.xxhash64("id").alias("owner")
    )
    sets_with_costs = keyed_sets.join(
        find_repeated_keys(
            keyed_sets, compute_neighborhood_signatures, 2 * shingle_count
        ),
        "owner",
    )
    schema = "id long, n_shingles long, family long, typicality double, postings array<long>, probes array<long>"
    return checkpoint_with_metrics(
        map_blocks(sets_with_costs, select_index_keys, schema)
    )[0]


def _links(
    indexed_sets: DataFrame,
    num_sets: int,
    verify: Callable[[DataFrame], DataFrame],
    all_links: bool,
) -> DataFrame:
    """Return ``_verify_candidates`` rows for all links, or for enough of them to form the same components."""
    blocked_sets, has_large_family = _assign_blocks(
        indexed_sets.withColumn("component", F.lit(None).cast("long"))
    )
    if all_links or not has_large_family:
        return verify(_build_tiles(*_build_posting_lists(blocked_sets)))

    initial_links = verify(_build_representative_tiles(blocked_sets))
    components = connected_components(initial_links.select("id", "root"))
    components = components.union(
        components.select("component", "component").distinct()
    )
    labeled_sets = lookup_join(indexed_sets, components, ["id"], num_sets)
    labeled_sets, _ = checkpoint_with_metrics(
        labeled_sets.withColumn("family", F.coalesce("component", "family"))
    )
    return initial_links.union(
        verify(
            _build_tiles(
                *_split_lists_by_component(
                    *_build_posting_lists(_assign_blocks(labeled_sets)[0])
                )
            )
        )
    )


def _block_load_fraction() -> Column:
    """Return the fraction of a block's capacity that a set uses."""
    return F.greatest(
        F.lit(1 / SETS_PER_BLOCK), F.col("n_shingles") / SHINGLES_PER_BLOCK
    )


def _assign_blocks(indexed_sets: DataFrame) -> tuple[DataFrame, bool]:
    """Assign each set a ``block``, salting large families into ``parts`` blocks. Also return whether any is large."""
    large_families = (
        indexed_sets.groupBy("family")
        .agg(F.ceil(F.sum(_block_load_fraction())).alias("parts"))
        .filter("parts > 1")
    )
    large_families, metrics = checkpoint_with_metrics(large_families, rows=F.count("*"))
    block = F.xxhash64(
        "family", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    )
    return (
        lookup_join(
            indexed_sets, large_families, ["family"], metrics["rows"]
        ).withColumn("block", block),
        metrics["rows"] > 0,
    )


def _build_representative_tiles(blocked_sets: DataFrame) -> DataFrame:
    """Build tiles that compare the sets probing a large family's lists with the most typical of those sets.

    Near duplicates can be spread over several families. Each large family's posting lists are therefore taken
    from a sample of its members, and a list shared by several families is assigned to just one (its ``host``).
    """
    sampled_sets = blocked_sets.filter(
        f"pmod(xxhash64(id, family), parts * {REPRESENTATIVE_DIVISOR}) = 0"
    )
    family_by_key = (
        sampled_sets.selectExpr("explode(postings) AS key", "family")
        .groupBy("key")
        .agg(F.min("family").alias("host"))
    )
    family_by_key, metrics = checkpoint_with_metrics(family_by_key, rows=F.count("*"))
    slot = F.pmod(
        F.xxhash64("id", "n_shingles"),
        F.ceil(1 / (REPRESENTATIVE_DIVISOR * _block_load_fraction())),
    ).alias("seat")
    probes = blocked_sets.select(
        F.explode("probes").alias("key"), "block", "id", "typicality", slot
    )
    probe_side, _ = checkpoint_with_metrics(
        lookup_join(probes, family_by_key, ["key"], metrics["rows"])
        .dropna()
        .drop("key")
        .distinct()
    )

    representatives = probe_side.groupBy("host", "seat").agg(
        F.max(F.struct("typicality", "id"))["id"].alias("id")
    )
    posting_side = (
        probe_side.select("host", "block").distinct().join(representatives, "host")
    )
    sides = [
        (probe_side, "1L AS probed", "0L AS held"),
        (posting_side, "0L AS probed", "1L AS held"),
    ]
    member_exprs = ("array(host, block) AS tile", "id", "0L AS own", "0L AS other")
    return _deduplicate_tile_members(
        union_all(
            df.selectExpr(*member_exprs, *mask_exprs) for df, *mask_exprs in sides
        )
    )


def _build_posting_lists(blocked_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the probe and posting lists, with set ids collected into ``members`` per key, block and component."""

    def build_inverted_index(column: str) -> DataFrame:
        entries = blocked_sets.select(
            F.explode(column).alias("key"), "block", "component", "id"
        )
        return entries.groupBy("key", "block", "component").agg(
            F.sort_array(F.collect_list("id")).alias("members")
        )

    return build_inverted_index("probes"), build_inverted_index("postings")


def _split_lists_by_component(
    probes: DataFrame, postings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Move each posting list's dominant component to a separate key that only sets outside the component probe.

    This avoids joining the component's blocks with each other.
    """
    component_counts = (
        postings.filter("component IS NOT NULL").groupBy("key", "component").count()
    )
    dominant_components = component_counts.groupBy("key").agg(
        F.max(F.struct("count", "component"))["component"].alias("main")
    )
    dominant_components, metrics = checkpoint_with_metrics(
        dominant_components, rows=F.count("*")
    )
    probes, postings = (
        lookup_join(side, dominant_components, ["key"], metrics["rows"])
        for side in (probes, postings)
    )
    probe_key = F.expr(
        "explode(IF(main IS NULL OR component <=> main, array(key), array(key, xxhash64(key))))"
    )
    posting_key = F.expr("IF(component = main, xxhash64(key), key)")
    return probes.withColumn("key", probe_key).drop("main"), postings.withColumn(
        "key", posting_key
    ).drop("main")


def _build_tiles(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the tile members for each pair of blocks that share a list key and are not known to be connected."""
    key_bit = "shiftleft(1L, int(key & 63))"
    unpivot_expr = f"stack(2, probers, one, two, {key_bit}, 0L, holders, two, one, 0L, {key_bit}) AS (ids, own, other, probed, held)"
    return _deduplicate_tile_members(
        probes.toDF("key", "one", "component", "probers")
        .join(postings.toDF("key", "two", "other_component", "holders"), "key")
        .filter(
            "(size(probers) > 1 OR probers != holders) AND (component = other_component) IS NOT TRUE"
        )
        .selectExpr("array(least(one, two), greatest(one, two)) AS tile", unpivot_expr)
        .selectExpr("tile", "explode(ids) AS id", "own", "other", "probed", "held")
    )


def _deduplicate_tile_members(members: DataFrame) -> DataFrame:
    """OR the ``probed`` and ``held`` bitmasks into one row per ``tile``, ``id``, ``own`` block and ``other`` block."""
    merged_masks = (F.bit_or(name).alias(name) for name in ("probed", "held"))
    return members.groupBy("tile", "id", "own", "other").agg(*merged_masks)


def _verify_candidates(
    suspects: DataFrame, similarity: Similarity, members: DataFrame
) -> DataFrame:
    """Verify each tile's candidate pairs, returning each linked ``id``, its tile-local ``root`` and ``linked_rows``."""
    members_with_text = members.join(suspects.select("id", "copies", "text"), "id")
    links = map_groups(
        members_with_text,
        "tile",
        partial(_verify_tile, similarity),
        "id long, root long, linked_rows long",
    )
    return checkpoint_with_metrics(links)[0]


def _verify_tile(similarity: Similarity, members: pa.Table) -> Columns:
    members = members.sort_by("id")
    ids, own_block, other_block, probe_mask, posting_mask = (
        members[name].to_numpy() for name in ("id", "own", "other", "probed", "held")
    )
    is_candidate = (probe_mask[:, None] & posting_mask != 0) & (
        other_block[:, None] == own_block
    )

    sizes, bitsets = _build_shared_shingle_bitsets(
        similarity, members["text"].combine_chunks()
    )
    is_link = np.zeros_like(is_candidate)
    for i, candidate_mask in enumerate(np.tril(is_candidate | is_candidate.T, -1)):
        overlap = np.bitwise_count(bitsets[candidate_mask] & bitsets[i]).sum(
            axis=1, dtype=np.int64
        )
        is_link[i, candidate_mask] = 100 * overlap >= similarity.percent * (
            sizes[i] + sizes[candidate_mask] - overlap
        )
    is_link |= is_link.T

    roots, prev_roots = np.arange(len(ids)), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        roots = np.where(is_link, roots, roots[:, None]).min(axis=1)
        roots = roots[roots]
    linked_rows = is_link @ members["copies"].to_numpy()
    has_links = linked_rows > 0
    return {
        "id": ids[has_links],
        "root": ids[roots[has_links]],
        "linked_rows": linked_rows[has_links],
    }


def _build_shared_shingle_bitsets(
    similarity: Similarity, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set size and its bitset over the shingles that occur in at least two texts."""
    shingles = similarity.shingles(texts)
    shingle_ids = shingles.ids()
    unique_indices = first_occurrence_indices(
        factorize_pairs(shingles.owners, shingle_ids)
    )
    text_indices = shingles.owners[unique_indices]
    shingle_ids = shingle_ids[unique_indices]
    is_shared = np.bincount(shingle_ids) > 1
    bit_positions = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (text_indices[is_shared[shingle_ids]], bit_positions // 64),
        np.uint64(1) << (bit_positions % 64).astype(np.uint64),
    )
    return np.bincount(text_indices, minlength=len(texts)), bitsets
