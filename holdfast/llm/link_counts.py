"""Count each document's matches in the Jaccard join without materializing a row per pair.

Links occur only within the groups from ``find_near_duplicate_groups``, and identical texts are
collapsed into one weighted *variant*. A group's *core* is the set of variants within half the
maximum distance of its centre. Jaccard distance is a metric, so core variants are all linked by the
triangle inequality and need no pairwise comparison. Only non-core variants are compared with the
whole group, in tiles of bounded size that emit one count per member. Tiling replicates the texts of
a large group many times, so tiles are shuffled in waves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from holdfast.llm.frames import ScratchTables, store
from holdfast.llm.id_filter import IdFilter
from holdfast.llm.jaccard_join import (
    MIN_DOCUMENT_BYTES,
    TILE_BYTES,
    find_near_duplicate_groups,
)
from holdfast.llm.shingles import ExactShingleSets, JaccardSimilarity
from holdfast.llm.tasks import slice_batches

VARIANT_KEY = ["component_id", "digest"]
VARIANT_SCHEMA = (
    "component_id long, digest binary, copies long, text binary, core boolean"
)


def count_links(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the result of ``find_near_duplicate_groups`` with an added ``n_links`` column.

    ``n_links`` is the exact number of other rows that a row matches. Rows with no words or a null
    id never match. Duplicate rows match each other, and different texts with the same id all get
    the maximum of their counts. Other columns are ignored, and empty input gives an empty result.
    Runtime per group scales with the number of variants times the number of non-core variants.
    """
    texts = docs.select(docs[id_column].cast("long"), docs[text_column]).toDF(
        "doc_id", "text"
    )
    groups = find_near_duplicate_groups(texts, similarity, tile_bytes=tile_bytes)
    with ScratchTables(docs.sparkSession) as scratch:
        near_duplicates = scratch.store(
            _get_near_duplicate_texts(texts, groups, scratch)
        )
        variants = scratch.store(
            _get_distinct_variants(near_duplicates, similarity, scratch)
        )
        variant_link_counts = scratch.store(
            _count_variant_links(variants, similarity, tile_bytes, scratch)
        )
        by_document = near_duplicates.join(variant_link_counts, VARIANT_KEY).groupBy(
            "doc_id"
        )
        doc_link_counts = store(by_document.agg(F.max("reached").alias("reached")))
    links_excluding_self = F.when(F.col("n_shingles") > 0, F.col("reached") - 1)
    return groups.join(doc_link_counts, "doc_id", "left").select(
        F.col("doc_id").alias(id_column),
        "n_shingles",
        "component_id",
        F.coalesce(links_excluding_self, F.lit(0)).alias("n_links"),
    )


def _get_near_duplicate_texts(
    texts: DataFrame, groups: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return the non-blank texts in groups with more than one row."""
    multi_row_groups = scratch.store(
        groups.groupBy("component_id").count().filter("count > 1")
    )
    members = scratch.store(
        groups.join(multi_row_groups, "component_id", "semi")
        .drop("n_shingles")
        .distinct()
    )
    return (
        IdFilter(members, "doc_id")
        .maybe_listed(texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")))
        .join(members, "doc_id")
        .withColumns(
            {
                "digest": F.unhex(F.sha2("text", 256)),
                "text": F.col("text").cast("binary"),
            }
        )
    )


def _get_distinct_variants(
    near_duplicates: DataFrame, similarity: JaccardSimilarity, scratch: ScratchTables
) -> DataFrame:
    """Return each group's distinct texts, flagging those in the core around its centre.

    The centre is the most frequent text, with ties broken by the smallest document id.
    """
    variants = scratch.store(
        near_duplicates.groupBy(*VARIANT_KEY, "text").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
        )
    )
    centre = F.min_by("text", F.struct(-F.col("copies"), "first_id", "digest")).alias(
        "centre"
    )
    centres = scratch.store(variants.groupBy("component_id").agg(centre))
    variants_with_centre = variants.join(centres, "component_id")

    def is_core(pair: dict) -> bool:
        shingle_sets = ExactShingleSets(
            [pair["text"], pair["centre"]], similarity.words
        )
        return (
            len(shingle_sets.similar(0, np.array([1]), (100 + similarity.percent) / 2))
            > 0
        )

    def add_core_flag(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "centre"):
            core_flags = [
                is_core(pair) for pair in batch.select(["text", "centre"]).to_pylist()
            ]
            yield batch.drop_columns("centre").append_column(
                "core", pa.array(core_flags)
            )

    return variants_with_centre.select(
        *VARIANT_KEY, "copies", "text", "centre"
    ).mapInArrow(add_core_flag, VARIANT_SCHEMA)


def _count_variant_links(
    variants: DataFrame,
    similarity: JaccardSimilarity,
    tile_bytes: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Count the rows that each variant matches, including its own copies, as ``reached``."""
    is_core = F.col("core")
    variant_bytes = F.greatest(F.length("text"), F.lit(MIN_DOCUMENT_BYTES))

    def count_blocks(byte_sizes: Column) -> Column:
        return F.least(F.count(byte_sizes), F.ceil(F.sum(byte_sizes) / tile_bytes))

    grids = scratch.store(
        variants.groupBy("component_id").agg(
            F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
            count_blocks(variant_bytes).alias("height"),
            count_blocks(F.when(~is_core, variant_bytes)).alias("width"),
            F.sum(variant_bytes).alias("all_bytes"),
            F.sum(F.when(~is_core, variant_bytes)).alias("outside_bytes"),
        )
    )
    variants_with_grid = variants.join(grids, "component_id")
    text_bytes, replicated_bytes = grids.selectExpr(
        "sum(all_bytes)", "sum(all_bytes * width + outside_bytes * height)"
    ).first()
    tile_key = "component_id", "row", "column"
    all_variant_exprs = (
        "width > 0",
        "pmod(hash(digest), height)",
        "explode(sequence(0, width - 1))",
    )
    non_core_exprs = (
        "NOT core",
        "explode(sequence(0, height - 1))",
        "pmod(hash(digest), width)",
    )

    def group_by_tile(
        wave_filter: Column, member_filter: str, row_expr: str, column_expr: str
    ) -> GroupedData:
        tiled = variants_with_grid.filter(member_filter).selectExpr(
            *variants.columns, row_expr, column_expr
        )
        renamed = tiled.toDF(*variants.columns, "row", "column")
        return renamed.filter(wave_filter).groupBy(*tile_key)

    def count_tile_links(row_variants: pa.Table, column_variants: pa.Table) -> pa.Table:
        return _count_in_tile(row_variants, column_variants, similarity)

    def count_wave_links(wave_filter: Column) -> DataFrame:
        tiles = group_by_tile(wave_filter, *all_variant_exprs).cogroup(
            group_by_tile(wave_filter, *non_core_exprs)
        )
        return tiles.applyInArrow(
            count_tile_links, "component_id long, digest binary, reached long"
        )

    tile_link_counts = scratch.store_in_waves(
        count_wave_links, F.struct(*tile_key), replicated_bytes or 0, text_bytes or 0
    )
    core_link_counts = variants_with_grid.filter(is_core).select(
        *VARIANT_KEY, "core_copies"
    )
    return (
        tile_link_counts.union(core_link_counts)
        .groupBy(VARIANT_KEY)
        .agg(F.sum("reached").alias("reached"))
    )


def _count_in_tile(
    row_variants: pa.Table, column_variants: pa.Table, similarity: JaccardSimilarity
) -> pa.Table:
    """Count the links between a tile's row variants and its non-core column variants.

    Row variants count every match, while column variants count only core matches. Every variant
    is on the row side of some tile, so two non-core variants count each other exactly once.
    """
    variants = pa.concat_tables([row_variants, column_variants])
    link_counts = np.zeros(variants.num_rows, np.int64)
    shingle_sets = ExactShingleSets(variants["text"].to_pylist(), similarity.words)
    copies = variants["copies"].to_numpy()
    is_core = variants["core"].to_numpy()
    for column_index in range(row_variants.num_rows, variants.num_rows):
        matches = shingle_sets.similar(
            column_index, np.arange(row_variants.num_rows), similarity.percent
        )
        link_counts[matches] += copies[column_index]
        link_counts[column_index] = copies[matches[is_core[matches]]].sum()
    return variants.select(VARIANT_KEY).append_column("reached", pa.array(link_counts))
