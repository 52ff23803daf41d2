"""Corpus preprocessing pipeline: language filtering, deduplication, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. All but the last return rows of
`docs` with their columns unchanged. See each operator in `cuffline.llm` for edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession

from cuffline.llm import language_id, mixing
from cuffline.llm.corpus import read_documents
from cuffline.llm.exact_dedup import drop_exact_duplicates
from cuffline.llm.jobs import PIECE_MODEL, source_weights
from cuffline.llm.minhash import drop_near_duplicates
from cuffline.llm.pieces import encode_pieces
from cuffline.sources.scratch import IterationCheckpointer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, such as null text or text with no letters.

    Dictionaries are fitted on rows with a non-null `lang`. If there are none, the result is empty.
    """
    return language_id.drop_rejected(docs, language_id.fit_dictionaries(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingles, 0.8 similarity), keeping the lowest ID per cluster."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights, using a document up to 3 times."""
    return mixing.mix(docs, {"source": source_weights}).documents


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including repeated documents, as SentencePiece token IDs."""
    return encode_pieces(docs, PIECE_MODEL)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run STAGES on the documents in `sf_dir`, checkpointing each to Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
