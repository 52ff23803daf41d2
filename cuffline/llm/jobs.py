"""Jobs that run the corpus operators on a data directory with production settings."""

import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2

from cuffline.llm import language_id, mixing
from cuffline.llm.arrays import from_lists
from cuffline.llm.batches import Columns, map_slices
from cuffline.llm.corpus import read_documents, select_texts
from cuffline.llm.exact_dedup import find_exact_duplicates
from cuffline.llm.line_templates import remove_template_lines
from cuffline.llm.lm_scoring import cross_entropy_difference
from cuffline.llm.minhash import find_near_duplicates
from cuffline.llm.pieces import encode_pieces
from cuffline.llm.substrings import remove_repeated_passages
from cuffline.llm.token_store import read_tokens, write_tokens
from cuffline.operators.joins import broadcast_if_small, null_safe_join
from cuffline.sources.scratch import materialize, create_scratch_folder

NEAR_DUPLICATE_THRESHOLD = 0.85
REPEAT_WINDOW_WORDS = 35
SOURCE_WEIGHTS = (5, 2, 1)
FOLDS, HELD_OUT_FOLD = 4, 2
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return find_near_duplicates(
        read_documents(spark, data_dir), NEAR_DUPLICATE_THRESHOLD
    ).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents against those labelled high-quality and non-toxic; lower is better."""
    high_quality_ids = materialize(
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .groupBy("doc_id")
        .agg(((F.min("quality") == 1) & ~F.max("toxic").eqNullSafe(1)).alias("is_good"))
        .filter("is_good")
    )
    docs = select_texts(read_documents(spark, data_dir)).join(
        broadcast_if_small(high_quality_ids), "doc_id", "left"
    )
    return cross_entropy_difference(docs, col("is_good"))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose templates recur across documents."""
    return remove_template_lines(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents."""
    docs = read_documents(spark, data_dir)
    dictionaries = language_id.fit_dictionaries(docs.filter(~_is_held_out()))
    return language_id.identify_language(docs, dictionaries).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with the target source weights."""
    mixture = mixing.mix(read_documents(spark, data_dir), {"source": source_weights})
    sources = mixture.targets.select(
        col("level").alias("source"), col("size").alias("source_size"), "target"
    )
    copies = mixture.copies.withColumn("source", col("cell")[0])
    return null_safe_join(copies, broadcast_if_small(sources), ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token ids, read it back and return counts and checksums."""
    folder = create_scratch_folder(spark, "token-store")
    write_tokens(read_documents(spark, data_dir), folder, WORD_TOKENIZER, END_ID)
    summary_schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_slices(
        read_tokens(spark, folder), _compute_checksums, summary_schema, sized_by="ids"
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to its text."""
    return encode_pieces(read_documents(spark, data_dir), PIECE_MODEL)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also occur elsewhere and report on each document's remaining text."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), REPEAT_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("kept_text", 256).alias("kept_sha256"),
        "repeats",
    )


def source_weights(sources: Sequence[str | None]) -> list[int]:
    """Assign a weight to each source in order, cycling through SOURCE_WEIGHTS."""
    return [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sources))]


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def _compute_checksums(documents: pa.RecordBatch) -> Columns:
    offsets, ids = from_lists(documents["ids"])
    ids_u32 = ids.astype("<u4")
    return {
        "n_tokens": offsets[1:] - offsets[:-1],
        "ids_crc32": [
            zlib.crc32(ids_u32[start:end]) for start, end in zip(offsets, offsets[1:])
        ],
    }
