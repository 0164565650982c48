"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Spark first assigns documents to blocks so that every similar pair shares at least one block:

1. Filter out documents with too many unshared shingles to reach the threshold. This removes most.
2. Deduplicate identical shingle sets, keeping one representative of each.
3. Apply the prefix filter: with shingles ordered from rare to common, two similar sets must share
   one of their first few. A shingle's block key is the minimum doc_id that contains it, so the
   many shingles of a near-duplicate cluster map to very few blocks.

Within a block, a signature tree finds the edges (similar pairs). A block too large for one task is
split into parts. Each part is first self-joined together with the block's pivot, its most typical
document, which connects a large cluster of near duplicates at linear cost. Parts are then joined
pairwise, skipping only pairs already within one component and pairs ruled out by their set sizes.
A tile is one such unit of work: a single part or a pair of parts.

Edge counting uses the same blocks and trees, but compares all pairs of parts. Each edge is counted
in the first block its documents share, and a tile returns one sum per document, never the pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.llm import arrays
from reviewmart.llm.corpus import Corpus
from reviewmart.llm.exchange import (
    PAYLOAD_SCHEMA,
    Exchange,
    Records,
    choose_shard_count,
    summed_by_address,
)
from reviewmart.llm.signature_tree import (
    OverlapCounter,
    merge_similar_groups,
    find_similar_pairs,
)
from reviewmart.llm.tasks import (
    Columns,
    IntermediateTables,
    BlockFunction,
    map_blocks,
    map_groups,
)
from reviewmart.llm.words import Texts, Words
from reviewmart.operators.graph import connected_components, to_undirected
from reviewmart.operators.joins import lookup

# Added to each document's shingle count to get its weight, which bounds the documents per part.
_DOCUMENT_BASE_WEIGHT = 256

_SETS_SCHEMA = "doc_id bigint, size bigint, n_private bigint, digest binary, shingles array<bigint>"
_EDGES_SCHEMA = "src bigint, dst bigint"
_EDGE_COUNTS_SCHEMA = "first_id bigint, n_links bigint"


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    percent: int = 75,
    part_weight: int = 2**18,
    count_links: bool = False,
) -> DataFrame:
    """Link documents with Jaccard similarity of at least ``percent`` and label the components.

    Each document is represented by the 64-bit hashes of its distinct ``shingle_size``-word
    shingles, with ASCII letters lowercased. A shorter text yields one shingle, and long texts are
    not truncated. The threshold is inclusive.

    Null texts and texts without words have no shingles and match nothing. Rows with a null doc_id
    are dropped and the rest are deduplicated by doc_id. Other columns are ignored. Empty input
    gives empty output.

    Args:
        part_weight: Approximate maximum shingles per part of a block. Does not affect the result.
        count_links: Add ``n_links``, the exact number of other documents similar to each one.
            Identical sets add no cost, but near duplicates must then be compared pairwise,
            which finding the components alone does not require.

    Returns:
        One row per document: doc_id, n_shingles and ``component_id``, the minimum doc_id in its
        connected component.
    """
    if shingle_size < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    spark = docs.sparkSession
    with IntermediateTables(spark, "jaccard") as tables:
        sets = _build_shingle_sets(Corpus.by_id(docs), shingle_size, percent, tables)
        candidates = sets.filter(F.col("digest").isNotNull())
        first_ids = candidates.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        duplicate_groups = tables.save(
            lookup(candidates.select("doc_id", "digest"), first_ids, "digest")
        ).rows
        representatives = duplicate_groups.filter("doc_id = first_id")
        distinct_sets = tables.save(
            candidates.drop("digest").join(representatives, "doc_id", "semi")
        ).rows

        similarity_join = _SignatureTreeJoin(
            tables, distinct_sets, percent, part_weight
        )
        members, max_parts = similarity_join.blocks()
        components = similarity_join.components(members, max_parts).toDF(
            "first_id", "component_id"
        )
        labelled = lookup(duplicate_groups, components, "first_id", "left")
        columns = [
            "size AS n_shingles",
            "coalesce(component_id, first_id, doc_id) AS component_id",
        ]
        if count_links:
            labelled = lookup(
                labelled,
                similarity_join.link_counts(members, duplicate_groups),
                "first_id",
            )
            columns.append("coalesce(n_links, 0) AS n_links")
        result = sets.join(labelled, "doc_id", "left").selectExpr("doc_id", *columns)
        return IntermediateTables(spark, "near-duplicates").save(result).rows


def _build_shingle_sets(
    corpus: Corpus, width: int, percent: int, tables: IntermediateTables
) -> DataFrame:
    """Return each document's shingle count, plus the shingles and digest of join candidates."""
    exchange = Exchange.for_text(corpus.rows.sparkSession, corpus.n_bytes)
    frequencies = map_blocks(
        corpus.rows, partial(_emit_shingle_frequencies, exchange, width), PAYLOAD_SCHEMA
    )
    partial_counts = exchange.deliver(
        frequencies,
        partial(_emit_unshared_counts, exchange),
        PAYLOAD_SCHEMA,
        summed_by_address,
    )
    counts = tables.save(
        exchange.deliver(
            partial_counts, _sum_unshared_counts, "doc_id bigint, n_private bigint"
        )
    )
    docs_with_counts = corpus.rows.join(counts.rows, "doc_id", "left").fillna(
        {"n_private": 0}
    )
    return tables.save(
        map_blocks(
            docs_with_counts, partial(_describe_sets, width, percent), _SETS_SCHEMA
        )
    ).rows


def _compute_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' sorted shingle sets as one flat array, and the size of each set."""
    words = Words.of(texts, lower=True)
    # Pad short texts with a sentinel that is not a real word, so each yields exactly one shingle.
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    word_offsets = arrays.sizes_to_offsets(lengths)
    hashes = np.ones(word_offsets[-1], np.uint64)
    hashes[arrays.concat_ranges(word_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(lengths - width + 1, 0)
    shingles = arrays.window_hashes(hashes, width)[
        arrays.concat_ranges(word_offsets[:-1], counts)
    ]
    shingle_offsets = arrays.sizes_to_offsets(counts).tolist()
    for start, end in zip(shingle_offsets, shingle_offsets[1:]):
        shingles[start:end].sort()
    row_indices = np.arange(len(counts)).repeat(counts)
    distinct = arrays.run_starts(row_indices, shingles)
    return shingles[distinct], np.bincount(row_indices[distinct], minlength=len(counts))


def _emit_shingle_frequencies(
    exchange: Exchange, width: int, block: pa.RecordBatch
) -> Iterator[Columns]:
    """Emit each shingle's document frequency and doc_id sum (the doc_id itself if unshared)."""
    shingles, sizes = _compute_shingles(block["text"], width)
    ids = block["doc_id"].to_numpy().repeat(sizes)
    sums = summed_by_address(
        {"address": shingles, "holders": np.ones_like(ids), "doc_id": ids}
    )
    # Sums of multiple ids are never read, so replace them with a typical id to compress better.
    sums["doc_id"][sums["holders"] > 1] = block["doc_id"][0].as_py()
    yield exchange.post(sums)


def _emit_unshared_counts(exchange: Exchange, records: Records) -> Iterator[Columns]:
    sums = summed_by_address(records)
    ids, counts = np.unique(sums["doc_id"][sums["holders"] == 1], return_counts=True)
    # Keep only the shard bits of the address, so each payload's ids stay sorted and compress well.
    address = exchange.shard_start(arrays.mix64(ids))
    order = address.argsort(kind="stable")
    yield exchange.post(
        {"address": address[order], "doc_id": ids[order], "n": counts[order]}
    )


def _sum_unshared_counts(records: Records) -> Iterator[Columns]:
    sums = summed_by_address({"address": records["doc_id"], "n": records["n"]})
    yield {"doc_id": sums["address"], "n_private": sums["n"]}


def _describe_sets(
    width: int, percent: int, block: pa.RecordBatch
) -> Iterator[Columns]:
    shingles, sizes = _compute_shingles(block["text"], width)
    n_shared = sizes - block["n_private"].to_numpy()
    is_candidate = (sizes > 0) & (100 * n_shared >= percent * sizes)
    shingles, offsets = shingles[is_candidate.repeat(sizes)], arrays.sizes_to_offsets(
        sizes * is_candidate
    )
    sets = (shingles[start:end] for start, end in zip(offsets, offsets[1:]))
    yield {
        "doc_id": block["doc_id"],
        "size": sizes,
        "n_private": block["n_private"],
        "digest": [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
        ],
        "shingles": arrays.to_list_array(offsets, shingles.view(np.int64)),
    }


@dataclass(frozen=True)
class _SignatureTreeJoin:
    steps: IntermediateTables
    sets: DataFrame
    percent: int
    part_weight: int

    def blocks(self) -> tuple[DataFrame, int]:
        """Return the members of blocks that may contain an edge, and the maximum part count."""
        members = self.steps.save(self._block_members()).rows
        min_sizes = members.groupBy("block").agg(F.min("size").alias("smallest"))
        members = lookup(members, min_sizes, "block").filter(
            "largest_partner >= smallest"
        )
        block_stats = members.groupBy("block").agg(
            F.count("*").alias("n_members"),
            self._parts(),
            F.max(F.struct("typicality", "doc_id"))["doc_id"].alias("pivot"),
        )
        blocks = self.steps.save(
            block_stats.filter("n_members > 1"), most_parts=F.max("parts")
        )
        return lookup(members, blocks.rows, "block"), blocks.metrics["most_parts"] or 0

    def components(self, members: DataFrame, max_parts: int) -> DataFrame:
        """Return (doc_id, component_id) for every set with at least one edge."""
        assigned_part = F.array(F.pmod(F.xxhash64("doc_id"), "parts"))
        all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
        parts = F.when(F.col("doc_id") == F.col("pivot"), all_parts).otherwise(
            assigned_part
        )
        self_join_tiles = members.withColumn("tile", F.explode(parts))
        edges = self._links(self_join_tiles.withColumn("component_id", F.col("doc_id")))
        components = self._connected(edges)
        if max_parts > 1:
            cross_part_edges = self._links(
                self._paired_parts(members.filter("parts > 1"), components)
            )
            if not cross_part_edges.isEmpty():
                components = self._connected(cross_part_edges.union(components))
        return components

    def link_counts(self, members: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
        """Return ``first_id`` and the per-document ``n_links`` for each group of identical sets."""
        group_sizes = duplicate_groups.groupBy(F.col("first_id").alias("doc_id")).agg(
            F.expr("count(*) copies")
        )
        memberships = members.groupBy("doc_id").agg(
            F.collect_list("block").alias("blocks")
        )
        partitioned = lookup(
            members, memberships.join(group_sizes, "doc_id"), "doc_id"
        ).withColumns(
            {
                "part": F.pmod(F.xxhash64("doc_id"), "parts"),
                "earlier_blocks": F.expr("filter(blocks, other -> other < block)"),
            }
        )
        tiles = F.expr(
            "transform(sequence(0L, parts - 1), it -> sort_array(array(part, it)))"
        )
        cross_group_counts = self._map_tiles(
            partitioned.withColumn("tile", F.explode(tiles)),
            ["part", "copies", "earlier_blocks"],
            _count_tile_edges,
            _EDGE_COUNTS_SCHEMA,
        )
        edge_counts = cross_group_counts.union(
            group_sizes.selectExpr("doc_id", "copies - 1")
        )
        return edge_counts.groupBy("first_id").agg(F.sum("n_links").alias("n_links"))

    def _block_members(self) -> DataFrame:
        """Assign each set to the blocks of its prefix shingles, with one row per set and block.

        ``largest_partner`` is the maximum size of a matching set, given that the pair's rarest
        shared shingle belongs to that block.
        """
        postings = self.sets.select(
            "doc_id", "size", F.explode("shingles").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("block")
        )
        shared_postings = lookup(
            postings, shingle_stats.filter("holders > 1"), "shingle"
        )
        shingle_counts = shared_postings.groupBy(
            "doc_id", "size", "holders", "block"
        ).count()
        # A shingle is in the prefix if it and the more frequent ones reach the required overlap.
        doc_window = Window.partitionBy("doc_id")
        suffix_size = F.sum("count").over(
            doc_window.orderBy(F.desc("holders"), F.desc("block"))
        )
        typicality = F.sum(F.col("count") * F.col("holders") / F.col("size")).over(
            doc_window
        )
        ranked = shingle_counts.withColumns(
            {"from_here": suffix_size, "typicality": typicality}
        )
        prefixes = ranked.filter(
            100 * F.col("from_here") >= self.percent * F.col("size")
        )
        max_combined_size = F.expr(
            f"max(from_here) * {100 + self.percent} DIV {self.percent}"
        )
        return prefixes.groupBy("block", "doc_id", "size").agg(
            (F.col("size") + _DOCUMENT_BASE_WEIGHT).alias("weight"),
            (max_combined_size - F.col("size")).alias("largest_partner"),
            F.max("typicality").alias("typicality"),
        )

    def _parts(self) -> Column:
        return F.ceil(F.sum("weight") / self.part_weight).alias("parts")

    def _paired_parts(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Build two-part tiles that cover every pair of members that could still add an edge.

        Members ``inside`` the block's largest component need not be compared with each other.
        The same holds for ``weak`` members, which can only match a smaller set.
        """
        labelled = lookup(members, components, "doc_id", "left").withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
        weights = labelled.groupBy("block", "component_id").agg(
            F.sum("weight").alias("weight")
        )
        largest_component = F.max(F.struct("weight", "component_id"))[
            "component_id"
        ].alias("heaviest")
        kind = F.expr("""CASE WHEN component_id = heaviest THEN 'inside'
                    WHEN largest_partner < size THEN 'weak' ELSE 'strong' END""")
        labelled = lookup(
            labelled, weights.groupBy("block").agg(largest_component), "block"
        )
        labelled = self.steps.save(labelled.withColumn("kind", kind).drop("parts")).rows

        part_counts = labelled.groupBy("block", "kind").agg(self._parts())
        partitioned = lookup(labelled, part_counts, ["block", "kind"]).withColumn(
            "part", F.expr("struct(kind, pmod(xxhash64(doc_id), parts) AS number)")
        )
        pairings = lookup(
            partitioned, part_counts.toDF("block", "other_kind", "other_parts"), "block"
        )
        return (
            pairings.filter("kind != other_kind OR kind = 'strong'")
            .withColumn("number", F.expr("explode(sequence(0L, other_parts - 1))"))
            .withColumn(
                "tile",
                F.expr("sort_array(array(part, struct(other_kind kind, number)))"),
            )
        )

    def _links(self, members: DataFrame) -> DataFrame:
        """Self-join the members of each (block, tile) and return the edges."""
        return self._map_tiles(members, ["component_id"], _join_tile, _EDGES_SCHEMA)

    def _map_tiles(
        self,
        members: DataFrame,
        columns: list[str],
        tile_func: BlockFunction,
        schema: str,
    ) -> DataFrame:
        """Call ``tile_func`` with the threshold and each tile's shingles and ``columns``."""
        projected = members.select("block", "tile", "doc_id", *columns, "weight")
        tiles = self.steps.save(projected, weight=F.sum("weight"))
        n_tasks = choose_shard_count(
            members.sparkSession, 8 * (tiles.metrics["weight"] or 0)
        )
        with_shingles = lookup(
            tiles.rows, self.sets.select("doc_id", "shingles"), "doc_id"
        )
        process_tile = partial(tile_func, self.percent)
        return self.steps.save(
            map_groups(with_shingles, ["block", "tile"], process_tile, schema, n_tasks)
        ).rows

    def _connected(self, edges: DataFrame) -> DataFrame:
        nodes = self.steps.save(
            connected_components(self.steps.save(to_undirected(edges)).rows)
        ).rows
        component_ids = nodes.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        labelled = lookup(nodes, component_ids, "component").selectExpr(
            "node AS doc_id", "component_id"
        )
        return self.steps.save(labelled).rows


def _join_tile(percent: int, tile: pa.Table) -> Iterator[Columns]:
    """Emit an edge from each component merged in this tile to the minimum id it merges with."""
    old_ids = tile["component_id"].to_numpy()
    new_ids = merge_similar_groups(
        *_flatten_list_column(tile["shingles"]), old_ids, percent
    )
    merged_ids, first_indices = np.unique(
        old_ids[old_ids != new_ids], return_index=True
    )
    yield {"src": merged_ids, "dst": new_ids[old_ids != new_ids][first_indices]}


def _count_tile_edges(percent: int, tile: pa.Table) -> Iterator[Columns]:
    """Count the edges between the tile's two parts, or within a part paired with itself."""
    ids = tile["doc_id"].to_numpy()
    group_sizes = tile["copies"].to_numpy()
    left_part, right_part = tile["tile"][0].as_py()
    join_sides = ids if left_part == right_part else tile["part"].to_numpy()
    earlier_block_overlap = OverlapCounter(
        *_flatten_list_column(tile["earlier_blocks"])
    )
    n_links = np.zeros_like(ids)
    for pairs in find_similar_pairs(
        *_flatten_list_column(tile["shingles"]), join_sides, percent
    ):
        new_pairs = pairs[:, earlier_block_overlap.of(pairs) == 0]
        np.add.at(n_links, new_pairs.ravel(), group_sizes[new_pairs[::-1]].ravel())
    yield {"first_id": ids[n_links > 0], "n_links": n_links[n_links > 0]}


def _flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column, and the length of each list."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy().astype(
        np.int64
    )
