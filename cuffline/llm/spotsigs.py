"""SpotSigs fingerprints: chains of content words that follow common anchor words.

Articles and auxiliary verbs are frequent in prose and rare in menus and advertisements, so these
chains capture a page's main content rather than its boilerplate (Theobald, Siddharth and Paepcke,
"SpotSigs", 2008). A fingerprint lists a text's distinct chain hashes in ascending order, as eight
hexadecimal digits each, and depends only on the text and the `SpotSigsConfig`.
"""

import math
import string
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    log,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from cuffline.llm import arrays
from cuffline.llm.batches import slice_batches, split_words
from cuffline.llm.corpus import DOC_KEY_COLUMNS, select_keyed_texts, salted_join_groups
from cuffline.llm.linking import (
    SimilarityStrategy,
    threshold_to_fraction,
    cluster_by_similarity,
)

DIGITS_PER_SIGNATURE = 8

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = (
    *"a an the is are was were be been has have had can will do does did".split(),
    *"der die das den dem ein eine ist sind war hat haben wird".split(),
    *"le la les un une est sont était ont".split(),
    *"el los las una es son era ha han".split(),
)
# Other function words of the same languages, which are skipped when building chains.
STOP_WORDS = (
    *"and or but not of to in on at by for from with as it this that".split(),
    *"und oder nicht von zu mit auf für im des sich".split(),
    *"et ou pas de du en dans pour par avec que qui".split(),
    *"y o no del al con por para se su".split(),
)
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class SpotSigsConfig(NamedTuple):
    """Settings for signature extraction.

    A chain takes every `distance`-th content word after an anchor, up to `chain_words` words.
    If a text has fewer than `min_anchors` anchors, its lowest-hash words serve as fallback anchors.
    """

    anchors: tuple[str, ...] = ANCHORS
    stop_words: tuple[str, ...] = STOP_WORDS
    chain_words: int = 2
    distance: int = 1
    min_anchors: int = 8


def fingerprint(text: Column, spots: SpotSigsConfig = SpotSigsConfig()) -> Column:
    """Compute the fingerprint of the full text, ignoring case and ASCII punctuation.

    Chains are truncated at the end of the text. A null text or one without words gets an empty
    fingerprint.
    """

    @arrow_udf("string")
    def spot_signatures(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch([texts], ["text"])])
        return pa.concat_arrays(
            [
                _encode_fingerprints(*_compute_signatures(batch["text"], spots))
                for batch in batches
            ]
        )

    return spot_signatures(make_valid_utf8(text))


def signature_count(fingerprints: Column) -> Column:
    return (octet_length(fingerprints) / DIGITS_PER_SIGNATURE).cast("long")


def length_partition(count: Column, threshold: float) -> Column:
    """Map a set size to a length partition, so similar sets fall in the same or adjacent ones."""
    log_width = -math.log(threshold) + 1e-6
    return floor(log(greatest(count, lit(1))) / log_width)


def fingerprint_similarity(
    left: Column, right: Column, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below `threshold`.

    Pairs whose lengths rule out the threshold are skipped. Two empty fingerprints have similarity 1.
    """

    @arrow_udf("double")
    def pruned_jaccard(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(
            left_values.fill_null("").to_pylist(),
            right_values.fill_null("").to_pylist(),
        )
        return pa.array([_jaccard(*pair, threshold) for pair in pairs], pa.float64())

    return pruned_jaccard(left, right)


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, spots: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_signatures`, `component_id` and `kept` per row.

    Documents are linked if their fingerprints have a Jaccard similarity of at least `threshold`.
    Only those in the same or adjacent length partitions that share one of their rarest signatures
    are compared; this filtering has no false negatives. `component_id` is the smallest id in the
    connected component, and that document is marked `kept`. Empty fingerprints are never linked.
    Null ids sort last, and duplicate rows get the same result.
    """
    exact_threshold = threshold_to_fraction(threshold)
    sketch = col("sketch")
    sketches = (
        select_keyed_texts(docs)
        .select(*DOC_KEY_COLUMNS, fingerprint(col("text"), spots).alias("sketch"))
        .withColumns(
            {"size": signature_count(sketch), "digest": unhex(sha2(sketch, 256))}
        )
    )
    strategy = SimilarityStrategy(
        exact_threshold,
        partial(_build_pruned_index, threshold=exact_threshold),
        lambda sketches, left, right: np.ones(len(left), bool),
        partial(_compute_signature_sets, spots=spots),
    )
    clusters = cluster_by_similarity(docs, sketches, strategy)
    return clusters.select(
        "doc_id", col("size").alias("n_signatures"), "component_id", "kept"
    )


def _build_pruned_index(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a prefix-filtered inverted index per length partition.

    Each node is indexed by just enough of its rarest signatures that any match must share one.
    """
    signatures = regexp_extract_all("sketch", lit(f".{{{DIGITS_PER_SIGNATURE}}}"), 0)
    postings = nodes.select("node", "size", explode(signatures).alias("signature"))
    frequencies = postings.groupBy("signature").agg(F.count("*").alias("members"))
    rarity_rank = row_number().over(
        Window.partitionBy("node").orderBy("members", "signature")
    )
    size = col("size")
    min_match_size = ceil(size * threshold.numerator / threshold.denominator)
    partitions = sequence(
        *[length_partition(n, threshold) for n in (min_match_size, size)]
    )
    return (
        salted_join_groups(postings, frequencies, ["signature"], "node")
        .withColumn("rarity", rarity_rank)
        .filter((col("rarity") <= size - min_match_size + 1) & (col("members") > 1))
        .select("node", "signature", explode(partitions).alias("partition"))
        .select("node", xxhash64("partition", "signature").alias("bucket"))
    )


def _compute_signatures(
    texts: pa.Array, spots: SpotSigsConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of each text's sorted, distinct signatures."""
    offsets, data = arrays.from_binary(pc.utf8_lower(texts))
    normalized = arrays.to_binary(
        offsets, data.tobytes().translate(PUNCTUATION_TO_SPACE)
    )
    words = split_words(normalized.view(pa.large_string()))
    hashes = words.hashes()
    rows = arrays.offsets_to_row_indices(words.offsets)

    def is_in(word_list: tuple[str, ...]) -> np.ndarray:
        vocab_mask = pc.is_in(
            words.vocabulary, pa.array(word_list, words.vocabulary.type)
        )
        return vocab_mask.to_numpy(zero_copy_only=False)[words.codes]

    is_anchor = is_in(spots.anchors)
    content_positions = np.append(
        np.flatnonzero(~is_anchor & ~is_in(spots.stop_words)), len(hashes)
    )
    n_missing_anchors = spots.min_anchors - np.bincount(
        rows[is_anchor], minlength=len(texts)
    )
    fallbacks = np.flatnonzero(~is_anchor & (n_missing_anchors > 0)[rows])
    fallbacks = fallbacks[np.lexsort((hashes[fallbacks], rows[fallbacks]))]
    ranks = np.arange(len(fallbacks)) - np.searchsorted(
        rows[fallbacks], rows[fallbacks]
    )
    is_anchor[fallbacks[ranks < n_missing_anchors[rows[fallbacks]]]] = True

    anchors = np.flatnonzero(is_anchor)
    chain_hashes = hashes[anchors]
    ends = words.offsets[rows[anchors] + 1]
    prev_content_indices = np.searchsorted(content_positions, anchors, side="right") - 1
    for step in range(1, spots.chain_words + 1):
        positions = content_positions.take(
            prev_content_indices + step * spots.distance, mode="clip"
        )
        chain_hashes = chain_hashes * arrays.GOLDEN_GAMMA + hashes.take(
            positions, mode="clip"
        ) * (positions < ends)

    keys = arrays.sorted_unique(
        rows[anchors].astype(np.uint64) << 32 | arrays.mix64(chain_hashes) >> 32
    )
    counts = np.bincount((keys >> 32).astype(np.int64), minlength=len(texts))
    return arrays.lengths_to_offsets(counts), keys.astype(np.uint32)


def _compute_signature_sets(texts: pa.Array, spots: SpotSigsConfig) -> list[np.ndarray]:
    offsets, signatures = _compute_signatures(texts, spots)
    return np.split(signatures, offsets[1:-1])


def _encode_fingerprints(offsets: np.ndarray, signatures: np.ndarray) -> pa.Array:
    hex_digits = signatures.astype(">u4").tobytes().hex().encode()
    return arrays.to_binary(offsets * DIGITS_PER_SIGNATURE, hex_digits).cast(
        pa.string()
    )


def _jaccard(left: str, right: str, threshold: float) -> float:
    if left == right:
        return 1.0
    if min(len(left), len(right)) / max(len(left), len(right)) < threshold:
        return 0.0
    signatures = np.frombuffer(bytes.fromhex(left + right), np.uint32)
    union_size = len(arrays.sorted_unique(signatures))
    similarity = (len(signatures) - union_size) / union_size
    return similarity if similarity >= threshold else 0.0
