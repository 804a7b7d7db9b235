"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

1. A first pass computes shingle set sizes and counts repeated segment subsets to estimate costs.
2. A second pass indexes each set's cheapest subsets and one-deletion neighbours (``segments``).
3. Once the actual posting list lengths are known, each set prunes as many of its longest lists as
   its ``spare`` budget allows. Every similar pair still shares at least one remaining list.
4. Each document is compared with the leader (smallest id) of its best posting list, which merges
   most components.
5. If a posting list still spans several components, all its members are compared with those that
   probe it, or with those outside its largest component if they are fewer. Neither option misses a
   link. A document can be in many such lists, so only its sketch is sent to all of them
   (``sketches``). Its text is shuffled only for the few candidates that pass the sketch filter.

No step materializes a row per pair. Texts are compared in tiles of bounded size, so a very large
group is spread over many tasks, and each tile emits only the components it merges. Aggregates are
stored before they are joined back, because Spark splits a skewed key only in a join that does not
follow an aggregation. Tiles are shuffled in waves of roughly the corpus size, so disk usage does
not grow with the number of tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components
from holdfast.llm.frames import ScratchTables, store
from holdfast.llm.id_filter import IdFilter
from holdfast.llm.segments import SegmentedSets
from holdfast.llm.shingles import (
    JaccardSimilarity,
    hash_shingle_sets,
    merge_similar,
    mix64,
)
from holdfast.llm.sketches import Sketches, sketch_sets, find_candidate_clusters
from holdfast.llm.tasks import BroadcastModel, slice_batches
from holdfast.runtime import materialize

# Cost estimates are held in a fixed-size hash table of the most frequent signatures.
COST_TABLE_SIZE = 1 << 22
MAX_COMMON_SIGNATURES = COST_TABLE_SIZE // 32
SIGNATURE_BUFFER_SIZE = 1 << 21
MIN_REPEATS = 3
# Posting lists expected to hold 2^6 entries or more use partial aggregation, not a single task.
HOT_KEY_COST = 6

# The index is hash-partitioned by signature into buckets of at most about this many shingles.
BUCKET_SHINGLES = 1 << 20
MIN_BUCKETS = 1 << 10

TILE_BYTES = 1 << 21
MIN_DOCUMENT_BYTES = 1 << 11
# Most tiles hold two texts, so tiles are verified in bundles of this many rows on average.
BUNDLE_ROWS = 16

# The small fields of an index entry are bit-packed into one integer: (name, bit offset, bit width).
ENTRY_FIELDS = (
    ("crowded", 0, 1),
    ("whole", 1, 1),
    ("stake", 2, 2),
    ("band", 4, 6),
    ("spare", 10, 30),
)
ENTRY_COLUMNS = ("doc_id", "fields", "signature")
STATS_COLUMNS = ("doc_id", "n_shingles", "n_bytes", "signature", "repeats")
TILE_COLUMNS = ("doc_id", "component_id", "n_bytes", "tile")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. A null or blank text has
    no shingles and forms its own component. The similarity threshold is inclusive, and texts are
    never truncated. Rows with a duplicate id each produce an output row and share a component; a
    null id gets a null component. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(docs[id_column].cast("long"), docs[text_column]).toDF(
        "doc_id", "text"
    )
    with ScratchTables(docs.sparkSession) as scratch:
        groups = store(_cluster_texts(texts, similarity, tile_bytes, scratch))
    return groups.withColumnRenamed("doc_id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns unchanged.

    Rows with no words or a null id never match and are retained. Rows with the same id and text
    are deduplicated to one row.
    """
    groups = find_near_duplicate_groups(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    duplicate_ids = materialize(
        groups.groupBy(id_column)
        .agg(
            F.count("*").alias("rows"),
            (F.min("component_id") == F.col(id_column)).alias("stays"),
        )
        .filter(F.col(id_column).isNotNull() & F.expr("rows > 1 OR NOT stays"))
    )

    def join_candidates(ids: DataFrame, how: str) -> DataFrame:
        candidates = IdFilter(ids, id_column).maybe_listed(docs)
        ids = ids.select(F.col(id_column).alias("id"))
        return candidates.join(ids, candidates[id_column] == ids["id"], how)

    row = F.struct("*")
    duplicate_rows = join_candidates(duplicate_ids.filter("stays"), "semi").groupBy(
        id_column, text_column
    )
    deduplicated = duplicate_rows.agg(
        F.min_by(row, F.to_json(row)).alias("row")
    ).select("row.*")
    unaffected = IdFilter(duplicate_ids, id_column).surely_unlisted(docs)
    return unaffected.union(join_candidates(duplicate_ids, "anti")).union(deduplicated)


def _cluster_texts(
    texts: DataFrame,
    similarity: JaccardSimilarity,
    tile_bytes: int,
    scratch: ScratchTables,
) -> DataFrame:
    corpus_stats = scratch.store(_compute_corpus_stats(texts, similarity))
    doc_stats = corpus_stats.filter(F.col("n_shingles").isNotNull())
    sizes = doc_stats.select(
        "doc_id", "n_bytes", F.length("sketch").alias("sketch_bytes")
    )
    sketches = doc_stats.select("doc_id", "n_shingles", "sketch")
    costs = _build_cost_table(
        corpus_stats.filter(F.col("repeats").isNotNull()), scratch
    )
    texts = texts.filter(F.col("doc_id").isNotNull())
    total_shingles, corpus_bytes = doc_stats.agg(
        F.sum("n_shingles"), F.sum("n_bytes")
    ).first()
    n_buckets = max((total_shingles or 0) // BUCKET_SHINGLES, MIN_BUCKETS)
    postings = _select_posting_lists(
        _find_candidate_entries(
            _build_inverted_index(texts, similarity, costs, n_buckets)
        ),
        scratch,
    )

    def process_in_waves(
        tiles: DataFrame, size_column: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        tiles = scratch.store(tiles)
        n_rows, total_bytes = tiles.agg(F.count("*"), F.sum(size_column)).first()
        bundled = tiles.withColumn(
            "bundle", F.pmod("tile", F.lit(n_rows // BUNDLE_ROWS + 1))
        )
        return scratch.store_in_waves(
            lambda wave_filter: transform(bundled.filter(wave_filter)),
            F.col("bundle"),
            total_bytes or 0,
            corpus_bytes or 0,
        )

    def prune_by_sketch(tiles: DataFrame) -> DataFrame:
        candidates = process_in_waves(
            tiles, "sketch_bytes", partial(_prune_tiles, sketches, similarity)
        )
        return candidates.distinct()

    def verify_and_merge(tiles: DataFrame) -> DataFrame:
        return connected_components(
            process_in_waves(
                tiles, "n_bytes", partial(_find_verified_links, texts, similarity)
            )
        )

    first_pass_roots = verify_and_merge(
        _assign_tiles(_group_by_leader(postings), sizes, tile_bytes, scratch)
    )
    relabelled = scratch.store(
        _relabel_components(
            postings.withColumn("component_id", F.col("doc_id")), first_pass_roots
        )
    )
    scratch.release(postings)
    candidate_groups = _group_by_largest_component(relabelled, scratch)
    second_pass_roots = verify_and_merge(
        prune_by_sketch(_assign_tiles(candidate_groups, sizes, tile_bytes, scratch))
    )
    singletons = doc_stats.select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return _relabel_components(
        _relabel_components(singletons, first_pass_roots), second_pass_roots
    )


def _compute_corpus_stats(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return two kinds of rows: per-document sizes and sketches, and per-task signature counts."""

    def build_stats_batch(sketches: pa.Array, **columns) -> pa.RecordBatch:
        nulls = pa.nulls(len(sketches), pa.int64())
        stats = {name: columns.get(name, nulls) for name in STATS_COLUMNS}
        return pa.record_batch(stats | {"sketch": sketches})

    def count_signatures(signatures: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(
            np.concatenate(signatures).view(np.int64), return_counts=True
        )
        is_frequent = counts >= MIN_REPEATS
        null_sketches = pa.nulls(is_frequent.sum(), pa.binary())
        return build_stats_batch(
            null_sketches, signature=values[is_frequent], repeats=counts[is_frequent]
        )

    def compute_partition_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        signature_buffer = []
        for batch in slice_batches(batches, "text"):
            shingles, sizes = hash_shingle_sets(batch["text"], similarity.words)
            sketches = sketch_sets(shingles, sizes, similarity.percent)
            yield build_stats_batch(
                sketches,
                doc_id=batch["doc_id"],
                n_shingles=sizes,
                n_bytes=batch["bytes"],
            )
            signature_buffer.append(
                SegmentedSets(shingles, sizes, similarity.percent).signatures
            )
            if sum(map(len, signature_buffer)) >= SIGNATURE_BUFFER_SIZE:
                yield count_signatures(signature_buffer)
                signature_buffer = []
        if signature_buffer:
            yield count_signatures(signature_buffer)

    texts_with_size = texts.withColumn("bytes", F.octet_length("text").cast("long"))
    stats_schema = ", ".join(f"{name} long" for name in STATS_COLUMNS)
    return texts_with_size.mapInArrow(
        compute_partition_stats, f"{stats_schema}, sketch binary"
    )


def _build_cost_table(repeats: DataFrame, scratch: ScratchTables) -> np.ndarray:
    """Return the log2 frequencies of the most common subsets, indexed by low signature bits."""
    signature_costs = scratch.store(
        repeats.groupBy("signature").agg(
            F.log2(F.sum("repeats")).cast("byte").alias("cost")
        )
    )
    remaining_capacity = MAX_COMMON_SIGNATURES
    min_cost = 0
    for cost, n_signatures in sorted(
        signature_costs.groupBy("cost").count().collect(), reverse=True
    ):
        remaining_capacity -= n_signatures
        if remaining_capacity < 0:
            min_cost = cost + 1
            break
    top_signatures = signature_costs.filter(F.col("cost") >= min_cost).toArrow()
    costs = np.zeros(COST_TABLE_SIZE, np.int8)
    np.maximum.at(
        costs,
        top_signatures["signature"].to_numpy() % COST_TABLE_SIZE,
        top_signatures["cost"].to_numpy(),
    )
    return costs


def _build_inverted_index(
    texts: DataFrame, similarity: JaccardSimilarity, costs: np.ndarray, n_buckets: int
) -> DataFrame:
    """Build the inverted index as per-bucket arrays, which shuffle faster than individual rows.

    Each posting list goes to a single bucket, except that hot keys are salted across all buckets.
    """
    broadcast_costs = BroadcastModel(texts.sparkSession, costs)

    def build_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            segmented_sets = SegmentedSets(
                *hash_shingle_sets(batch["text"], similarity.words), similarity.percent
            )
            postings = segmented_sets.allocate(broadcast_costs.value)
            fields = postings._asdict() | {"crowded": postings.cost >= HOT_KEY_COST}
            packed = sum(
                fields[name].astype(np.int64) << offset
                for name, offset, _ in ENTRY_FIELDS
            )
            ids = batch["doc_id"].to_numpy()[postings.row]
            salted = (postings.signature + ids * fields["crowded"]).view(np.uint64)
            bucket_ids = (mix64(salted) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            yield _group_by_bucket(bucket_ids, ids, packed, postings.signature)

    entry_schema = ", ".join(f"{name} array<long>" for name in ENTRY_COLUMNS)
    return texts.mapInArrow(build_entries, f"bucket long, {entry_schema}")


def _group_by_bucket(bucket_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    offsets = np.append(starts, len(order)).astype(np.int32)
    arrays = [pa.ListArray.from_arrays(offsets, column[order]) for column in columns]
    return pa.record_batch(
        [unique_buckets.astype(np.int64), *arrays], ("bucket", *ENTRY_COLUMNS)
    )


def _unpack_entry_fields() -> dict[str, Column]:
    return {
        name: F.shiftright("fields", offset) % (1 << bits)
        for name, offset, bits in ENTRY_FIELDS
    }


def _find_candidate_entries(index: DataFrame) -> DataFrame:
    """Return one row per index entry that may have a match.

    Most entries are dropped because their posting list has one entry or only deletion neighbours.
    """

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        ids, packed, signatures = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ENTRY_COLUMNS
        )
        flags = {
            name: (packed >> offset & 1) == 1
            for name, offset, bits in ENTRY_FIELDS
            if bits == 1
        }
        _, list_indices, lengths = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        can_match = (lengths > 1) & (np.bincount(list_indices, flags["whole"]) > 0)
        is_candidate = flags["crowded"] | can_match[list_indices]
        return pa.table(
            [ids[is_candidate], packed[is_candidate], signatures[is_candidate]],
            ENTRY_COLUMNS,
        )

    schema = ", ".join(f"{name} long" for name in ENTRY_COLUMNS)
    return index.groupBy("bucket").applyInArrow(filter_bucket, schema)


def _select_posting_lists(entries: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the postings of lists that some set must probe, merging lists with equal members."""
    packed = scratch.store(entries)
    entries = packed.withColumns(_unpack_entry_fields())
    list_stats = scratch.store(
        entries.groupBy("signature")
        .agg(
            F.min("doc_id").alias("leader"),
            F.count("*").alias("length"),
            F.sum(F.hash("doc_id")).alias("checksum"),
            F.max("whole").alias("has_whole"),
        )
        .filter("length > 1 AND has_whole = 1")
    )
    longest_first = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("length"), "list_id"
    )
    is_pruned = F.sum("stake").over(longest_first) <= F.col("spare")
    postings = scratch.store(
        entries.join(list_stats, "signature")
        .groupBy("doc_id", "band", "leader", "length", "checksum")
        .agg(F.sum("stake").alias("stake"), F.min("spare").alias("spare"))
        .withColumn("list_id", F.xxhash64("leader", "checksum"))
        .withColumn("probes", (F.col("stake") > 0) & ~is_pruned)
        .select("list_id", "doc_id", "leader", "stake", "probes")
    )
    scratch.release(packed, list_stats)
    probed_list_ids = scratch.store(
        postings.filter("probes").select("list_id").distinct()
    )
    selected_postings = scratch.store(postings.join(probed_list_ids, "list_id"))
    scratch.release(postings, probed_list_ids)
    return selected_postings


def _group_by_leader(postings: DataFrame) -> DataFrame:
    """Group each document with the leader of the highest-``stake`` list that it does not lead."""
    anchor_by_doc = (
        postings.filter("doc_id != leader")
        .groupBy("doc_id")
        .agg(F.min_by("leader", F.struct(-F.col("stake"), "leader")).alias("anchor"))
    )
    pairs = anchor_by_doc.select(
        "anchor", F.explode(F.array("doc_id", "anchor")).alias("doc_id")
    )
    return pairs.distinct().withColumns(
        {
            "component_id": F.col("doc_id"),
            "meets_all": F.col("doc_id") == F.col("anchor"),
        }
    )


def _group_by_largest_component(
    postings: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Group the members of each multi-component posting list under its largest component."""
    multi_component_lists = scratch.store(
        postings.groupBy("list_id", "component_id")
        .agg(F.count("*").alias("size"), F.count_if("probes").alias("probing"))
        .groupBy("list_id")
        .agg(
            F.min_by("component_id", F.struct(-F.col("size"), "component_id")).alias(
                "anchor"
            ),
            (F.sum("size") - F.max("size")).alias("outside"),
            F.sum("probing").alias("probing"),
        )
        .filter("outside > 0")
    )
    compare_with_all = F.expr("if(probing < outside, probes, component_id != anchor)")
    return (
        postings.join(multi_component_lists, "list_id")
        .groupBy("anchor", "doc_id", "component_id")
        .agg(F.bool_or(compare_with_all).alias("meets_all"))
    )


def _assign_tiles(
    candidate_groups: DataFrame,
    sizes: DataFrame,
    tile_bytes: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Tile each candidate group so every ``meets_all`` member shares a tile with every member.

    Each member is replicated across one grid row, and ``meets_all`` members also down one column.
    """
    members = scratch.store(candidate_groups.join(sizes, "doc_id"))
    doc_bytes = F.greatest("n_bytes", F.lit(MIN_DOCUMENT_BYTES))

    def count_blocks(byte_sizes: Column) -> Column:
        return F.least(F.count(byte_sizes), F.ceil(F.sum(byte_sizes) / tile_bytes))

    grids = members.groupBy("anchor").agg(
        count_blocks(doc_bytes).alias("height"),
        count_blocks(F.when(F.col("meets_all"), doc_bytes)).alias("width"),
    )
    height, width = F.col("height"), F.col("width")
    row, column = (
        F.pmod(F.xxhash64("doc_id"), dimension) for dimension in (height, width)
    )
    row_tiles = F.sequence(row * width, row * width + width - 1)
    column_tiles = F.sequence(column, height * width - 1, width)
    tiles = F.when(
        F.col("meets_all"), F.array_union(row_tiles, column_tiles)
    ).otherwise(row_tiles)
    return (
        members.join(scratch.store(grids), "anchor")
        .withColumn("tile", F.explode(tiles))
        .withColumn("tile", F.xxhash64("anchor", "tile"))
        .select(*TILE_COLUMNS, "sketch_bytes")
    )


def _prune_tiles(
    sketches: DataFrame, similarity: JaccardSimilarity, tiles: DataFrame
) -> DataFrame:
    """Split each tile into smaller tiles of the members whose sketches allow a new link.

    New tile ids are derived from member ids, so a cluster found in several tiles yields identical
    rows that can be deduplicated.
    """

    def prune_bundle(bundle: pa.Table) -> pa.Table:
        rows = bundle.sort_by("tile")
        ids, labels, n_bytes, tile_ids = (
            rows[name].to_numpy() for name in TILE_COLUMNS
        )
        bundle_sketches = Sketches(
            rows["sketch"].to_pylist(), rows["n_shingles"].to_numpy()
        )
        clusters = find_candidate_clusters(
            bundle_sketches, labels, tile_ids, similarity.percent
        )
        cluster_hashes = np.zeros(len(ids), np.int64)
        np.add.at(cluster_hashes, clusters, rows["id_hash"].to_numpy())
        candidates = pa.table(
            [ids, labels, n_bytes, cluster_hashes[clusters]], TILE_COLUMNS
        )
        return candidates.filter(np.bincount(clusters)[clusters] > 1)

    return (
        tiles.filter("n_bytes > 0")
        .join(sketches, "doc_id")
        .select("bundle", *TILE_COLUMNS, "n_shingles", "sketch")
        .withColumn("id_hash", F.xxhash64("doc_id"))
        .groupBy("bundle")
        .applyInArrow(prune_bundle, ", ".join(f"{name} long" for name in TILE_COLUMNS))
    )


def _find_verified_links(
    texts: DataFrame, similarity: JaccardSimilarity, tiles: DataFrame
) -> DataFrame:
    """Compare the texts in each tile and return edges for components merged into a smaller id."""

    def verify_bundle(bundle: pa.Table) -> pa.Table:
        rows = bundle.sort_by("tile")
        old_labels = rows["component_id"].to_numpy()
        tile_ids = rows["tile"].to_numpy()
        new_labels = merge_similar(
            rows["text"].to_pylist(), old_labels, tile_ids, similarity
        )
        changed = old_labels != new_labels
        return pa.table({"before": old_labels[changed], "after": new_labels[changed]})

    return (
        IdFilter(tiles, "doc_id")
        .maybe_listed(texts)
        .join(tiles, "doc_id")
        .select("bundle", "tile", "component_id", F.col("text").cast("binary"))
        .groupBy("bundle")
        .applyInArrow(verify_bundle, "before long, after long")
    )


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("component_id", "root"), "component_id", "left")
    label = F.coalesce("root", "component_id")
    return joined.withColumn("component_id", label).select(df.columns)
