"""Test that disk usage of the near-duplicate join and the pipeline is linear in corpus size."""

import random
import time
import uuid
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdfast.llm import frames, jaccard_join, link_counts
from holdfast.llm.shingles import hash_shingle_sets
from holdfast.llm.sketches import Sketches, sketch_sets
from tests.llm.support import collect_by_key, prose, shingle_set
from tests.llm.test_jaccard_join import (
    find_similar_pairs,
    connected_component_roots,
    make_near_duplicates,
)
from tests.support import list_shuffle_files


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.mark.parametrize("percent", [10, 50, 80, 95, 100])
def test_sketches_have_no_false_negatives(percent):
    rng = random.Random(percent)
    texts = [
        text
        for length in (2, 12, 68, 132, 260, 516)
        for text in make_near_duplicates(rng, length, 25)
    ]
    shingles, sizes = hash_shingle_sets(pa.array(texts), 5)
    sketches = Sketches(sketch_sets(shingles, sizes, percent).to_pylist(), sizes)
    pairs = find_similar_pairs([shingle_set(text) for text in texts], percent)
    indices = np.arange(len(texts))
    candidates = [
        set(sketches.maybe_similar(probe, indices, percent)) for probe in indices
    ]
    assert pairs and all(b in candidates[a] and a in candidates[b] for a, b in pairs)


def test_shared_passages_do_not_replicate_texts_to_every_posting_list(
    frame, monkeypatch
):
    rng = random.Random(4)
    passages = [prose(rng, 60) for _ in range(8)]
    texts = [
        f"{' '.join(rng.sample(passages, 2))} {prose(rng, 40)}" for _ in range(200)
    ]
    texts += make_near_duplicates(rng, 150, 40)
    roots = connected_component_roots(
        len(texts), find_similar_pairs([shingle_set(text) for text in texts])
    )
    fetch_counts = []
    original_id_filter = jaccard_join.IdFilter

    def id_filter_spy(tiles, column):
        fetch_counts.append(tiles.count())
        return original_id_filter(tiles, column)

    # Simulate a large corpus, which has more common signatures than the cost estimate can track.
    monkeypatch.setattr(jaccard_join, "MAX_COMMON_SIGNATURES", 0)
    monkeypatch.setattr(jaccard_join, "IdFilter", id_filter_spy)
    actual = collect_by_key(
        jaccard_join.find_near_duplicate_groups(frame(enumerate(texts)))
    )
    assert [actual[doc_id]["component_id"] for doc_id in range(len(texts))] == roots
    assert sum(fetch_counts) < 2 * len(texts)


def test_store_cleans_up_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    stored_df = frames.store(spark.range(1000).groupBy(F.col("id") % 7).count())
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - files_before
    assert spark.conf.get(frames.SHUFFLE_CLEANUP_SETTING) == "false"
    assert len(stored_df.collect()) == 7


def test_store_in_waves_writes_each_row_once_and_cleans_up_on_exit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MIN_WAVE_BYTES", 1)
    with frames.ScratchTables(spark) as scratch:
        df = scratch.store_in_waves(
            spark.range(99).where, F.col("id"), load=25, allowance=10
        )
        batch_dirs = {file.parent for file in list_input_files(df)}
        assert len(batch_dirs) == 3
        assert sorted(row.id for row in df.collect()) == list(range(99))
    assert not any(batch_dir.exists() for batch_dir in batch_dirs)


def test_count_links_batches_large_group_and_leaves_no_text_on_disk(
    spark, frame, tmp_path, monkeypatch
):
    words = prose(random.Random(5), 200).split()
    texts = [" ".join(words[start : start + 100]) for start in range(0, 100, 5)]
    degrees = Counter(
        sum(find_similar_pairs([shingle_set(text) for text in texts]), ())
    )
    batches = []
    original_store = frames.ScratchTables.store

    def store_spy(scratch, df):
        if "FlatMapCoGroups" in df._jdf.queryExecution().logical().toString():
            batches.append(df)
        return original_store(scratch, df)

    monkeypatch.setattr(frames, "MIN_WAVE_BYTES", 1 << 16)
    monkeypatch.setattr(frames.ScratchTables, "store", store_spy)
    monkeypatch.setattr(frames, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(
        frames, "new_folder", lambda _: str(tmp_path / uuid.uuid4().hex)
    )
    actual = collect_by_key(
        link_counts.count_links(frame(enumerate(texts)), tile_bytes=1 << 14)
    )
    assert {doc_id: actual[doc_id]["n_links"] for doc_id in actual} == degrees
    assert len(batches) > 1
    remaining = list(tmp_path.iterdir())
    assert remaining and not any(
        "text" in spark.read.parquet(str(path)).columns for path in remaining
    )


def test_pipeline_deletes_intermediate_outputs(spark, frame, tmp_path, monkeypatch):
    frame([(1, "a")]).write.parquet(str(tmp_path / "documents.parquet"))
    input_files, exists_by_stage = [], []

    def recording_stage(spark, docs, source):
        input_files.append(list_input_files(docs)[0])
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", recording_stage)] * 3)
    assert list(map(tuple, corpus_pipeline.run(spark, str(tmp_path)).collect())) == [
        (1, "a")
    ]
    assert exists_by_stage[-1] == [True, False, True]
    assert [file.exists() for file in input_files] == [True, False, False]
