"""Near-duplicate detection with MinHash LSH and sequential Bayesian verification.

Documents whose signatures match on any band are candidates. Their signatures are compared one batch
at a time, and a pair is pruned as soon as its posterior probability of meeting the threshold is
negligible. The remaining pairs are verified on their full shingle sets (Satuluri and Parthasarathy,
"Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
"""

import math
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, substring, xxhash64

from cuffline.llm.arrays import (
    from_binary,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    sorted_unique,
)
from cuffline.llm.batches import Columns, map_slices, split_words
from cuffline.llm.corpus import select_keyed_texts, deduplicate_by_decisions
from cuffline.llm.linking import (
    SimilarityStrategy,
    threshold_to_fraction,
    cluster_by_similarity,
)

SKETCH_SCHEMA = "doc_id long, text_hash long, size long, digest binary, sketch binary"
HASHES_PER_BATCH = 32
HASH_BYTES = 2
SHINGLES_PER_BATCH = 512
PAIRS_PER_BATCH = 65_536


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_hashes: int = 192,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster.

    Returns `doc_id`, `n_shingles`, `component_id`, `kept` and `text_hash` per row.

    Documents are linked if their sets of word shingles (ASCII-lowercased, stored as 64-bit hashes)
    have a Jaccard similarity of at least `threshold`. `component_id` is the smallest id in the
    connected component, and that document is `kept`. `miss_probability`, the false negative rate
    for a pair exactly at the threshold, is split evenly between banding and pruning.

    A text shorter than a shingle counts as one shingle; a null or blank text has none, is never
    linked and is kept. Texts are never truncated. Null ids sort last, different texts with the same
    id are ordered by hash, and duplicate rows get the same result.
    """
    band_width = max_band_width(threshold, n_hashes, miss_probability / 2)
    strategy = SimilarityStrategy(
        threshold_to_fraction(threshold),
        partial(_assign_lsh_buckets, width=band_width, count=n_hashes // band_width),
        partial(
            survive, needed=min_match_counts(threshold, n_hashes, miss_probability / 2)
        ),
        partial(shingle_sets, width=shingle_words),
    )
    sketch_fn = partial(_compute_sketches, width=shingle_words, n_hashes=n_hashes)
    clusters = cluster_by_similarity(
        docs, map_slices(select_keyed_texts(docs), sketch_fn, SKETCH_SCHEMA), strategy
    )
    return clusters.select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "kept", "text_hash"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows `find_near_duplicates` keeps, with all columns and no duplicate rows."""
    return deduplicate_by_decisions(docs, find_near_duplicates(docs, **options))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    lengths = words.lengths
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], lengths)] = words.hashes()
    shingles = hash_ngrams(padded_hashes, width)
    return [
        sorted_unique(shingles[start : start + count])
        for start, count in zip(offsets, counts)
    ]


def max_band_width(threshold: float, n_hashes: int, miss_probability: float) -> int:
    """Return the largest band width whose miss rate at the threshold is within `miss_probability`."""
    for width in range(n_hashes, 0, -1):
        if (1 - threshold**width) ** (n_hashes // width) <= miss_probability:
            return width
    raise ValueError(
        f"{n_hashes} hashes are too few for this threshold and miss probability"
    )


def min_match_counts(
    threshold: float, n_hashes: int, miss_probability: float
) -> list[int]:
    """Return the minimum number of matching hashes a candidate pair needs after each batch.

    Under a uniform prior, m matches among n hashes give the similarity a Beta(m + 1, n - m + 1)
    posterior, whose mass above t equals P(Binomial(n + 1, t) <= m). A pair with similarity exactly
    t falls below a posterior bound with probability at most bound / (1 - t).
    """
    hashes_compared = [
        min(start + HASHES_PER_BATCH, n_hashes)
        for start in range(0, n_hashes, HASHES_PER_BATCH)
    ]
    bound = miss_probability * (1 - threshold) / len(hashes_compared)

    def get_min_matches(n: int) -> int:
        posteriors = accumulate(
            math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            for m in range(n)
        )
        return sum(posterior <= bound for posterior in posteriors)

    return [get_min_matches(n) for n in hashes_compared]


def survive(
    sketches: pa.Array, left: np.ndarray, right: np.ndarray, needed: list[int]
) -> np.ndarray:
    """Return a mask of the pairs that reach the `needed` match count after every batch.

    Pruned pairs are skipped in later batches.
    """
    signatures = from_binary(sketches)[1].view("<u2").reshape(len(sketches), -1)
    is_candidate = np.zeros(len(left), bool)
    for start in range(0, len(left), PAIRS_PER_BATCH):
        pairs = np.arange(start, min(start + PAIRS_PER_BATCH, len(left)))
        matches = np.zeros(len(pairs), np.int64)
        for batch_no, min_matches in enumerate(needed):
            batch = signatures[
                :, batch_no * HASHES_PER_BATCH : (batch_no + 1) * HASHES_PER_BATCH
            ]
            matches += (batch[left[pairs]] == batch[right[pairs]]).sum(axis=1)
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        is_candidate[pairs] = True
    return is_candidate


def _compute_sketches(batch: pa.RecordBatch, width: int, n_hashes: int) -> Columns:
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    doc_shingles = shingle_sets(batch["text"], width)
    return {
        "size": [len(shingles) for shingles in doc_shingles],
        "digest": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in doc_shingles
        ],
        "sketch": [
            _compute_signature(shingles, multipliers) for shingles in doc_shingles
        ],
    }


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute the MinHash signature: the minimum under each permutation, XOR-folded to 16 bits."""
    hashes = shingles.astype(np.uint32)[:, None]
    min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        permuted = hashes[start : start + SHINGLES_PER_BATCH] * multipliers
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return (min_hashes ^ (min_hashes >> 16)).astype("<u2").tobytes()


def _assign_lsh_buckets(nodes: DataFrame, width: int, count: int) -> DataFrame:
    bytes_per_band = width * HASH_BYTES
    bands = nodes.withColumn("band", explode(sequence(lit(0), lit(count - 1))))
    band_hashes = substring("sketch", col("band") * bytes_per_band + 1, bytes_per_band)
    return bands.select("node", xxhash64("band", band_hashes).alias("bucket"))
