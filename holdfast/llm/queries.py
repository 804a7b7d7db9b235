"""Queries that apply each operator to a full table with production parameters.

``source`` is a directory containing ``<table>.parquet`` for ``documents``, ``labels``, ``pages``,
``embeddings`` and ``conversations``. Tokenizer files are read from ``tokenizer_dir``, which
defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import mixing, pii, quality, spans
from holdfast.llm.cover_tree import top_inner_products
from holdfast.llm.html_extraction import extract_main_text, fit_block_labeller
from holdfast.llm.link_counts import count_links
from holdfast.llm.pieces import PieceModel, encode_and_verify
from holdfast.llm.prefix_forest import nearest_neighbours
from holdfast.llm.token_counts import count_tokens

PIECE_MODEL_FILE = "piece_bpe_32k.model"
COUNTING_TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)

# Brute-force reference queries for near_copy_groups and exact_top_products, in DuckDB SQL.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS length, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(length - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), partners AS (
    SELECT doc_id, count(other) FILTER (other != doc_id) AS n_links
    FROM sizes LEFT JOIN links ON one = doc_id GROUP BY doc_id
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, n_links
FROM reach JOIN sizes USING (doc_id) JOIN partners USING (doc_id) GROUP BY ALL
"""
EXACT_TOP_PRODUCTS_SQL = """
WITH grid AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM grid q JOIN grid c ON c.vec_id != q.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR, to the folder that has {filename}"
        )
    return Path(tokenizer_dir, filename)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train the quality classifier, holding out one fifth of the labels."""
    return quality.fit_quality_model(docs, labels.filter(~_is_held_out()))


def build_mixture_plan(docs: DataFrame) -> DataFrame:
    """Plan a mixture with cyclic source weights 5, 2, 1, a 150% word budget and at most 2 epochs."""
    return mixing.plan_mixture(docs, SOURCE_WEIGHTS, share=1.5, max_repeats=2)


def encode_with_round_trip_check(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode documents and return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. Null text is treated as empty.
    """
    model = PieceModel(_resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = encode_and_verify(
        docs.select("doc_id", "text").fillna({"text": ""}), model
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "round_trip")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_table(spark, source, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_labeller(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (5-word shingle Jaccard >= 0.8)."""
    return count_links(read_table(spark, source, "documents"))


def piece_encodings(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the SentencePiece token ids of each document, with a round-trip check."""
    return encode_with_round_trip_check(
        read_table(spark, source, "documents"), tokenizer_dir
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 2,048-token context limit."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return count_tokens(
        docs, _resolve_tokenizer_path(COUNTING_TOKENIZER_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the quality score, predicted label and holdout flag of each document."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, source, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def approximate_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate top 20 inner products for each embedding with an id divisible by 20."""
    vectors = read_table(spark, source, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word count in the mixture, with its source's size and target."""
    return build_mixture_plan(read_table(spark, source, "documents")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def exact_top_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 5 integer inner products for each embedding with an id divisible by 50."""
    vectors = read_table(spark, source, "embeddings")
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's entity counts by kind, entity span digest and all spans to mask."""
    with_spans = pii.find_personal_data(
        read_table(spark, source, "documents").select("doc_id", "text")
    )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    entity_spans = F.filter("spans", lambda span: span["kind"] != pii.TERM_KIND)
    return with_spans.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.DETECTORS),
        F.sha2(spans.format_spans(entity_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )
