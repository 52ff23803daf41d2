"""Document scoring by the cross-entropy difference of two matched n-gram models.

One model is trained on the target documents and one on all documents (Moore and Lewis, "Intelligent
Selection of Language Model Training Data", 2010). They have the same order, vocabulary and
smoothing, and the background counts are scaled to the target's size. Each order is smoothed towards
the next lower one with a Dirichlet prior, and the lowest towards the uniform distribution.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from cuffline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_row_indices,
    mix64,
)
from cuffline.llm.batches import Columns, split_words
from cuffline.llm.blocks import (
    COUNT_REQUEST_SCHEMA,
    Blocks,
    aggregate_count_requests,
    build_count_requests,
    read_totals,
)
from cuffline.llm.corpus import select_texts
from cuffline.sources.scratch import materialize

SCORE_SCHEMA = (
    "doc_id long, n_words long, in_target boolean, "
    "target_entropy double, background_entropy double, score double"
)
START, END, UNKNOWN, KNOWN, ANY = mix64(np.arange(1, 6, dtype=np.uint64))
BACKGROUND, TARGET = 0, 1
PRIOR_PER_WORD = 0.5
DISTINCT_WORD_SHARE = 0.3


class _ScoringConfig(NamedTuple):
    order: int
    min_count: int
    prior: float
    vocabulary_size: int


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    order: int = 2,
    min_count: int = 2,
    prior: float = 1000.0,
) -> DataFrame:
    """Score each row by its target minus background cross-entropy, in bits per token.

    The result follows SCORE_SCHEMA. The lower the `score`, the more a document resembles the rows
    where `is_target` is true; to use an external target corpus, union it into `docs`. Tokens are a
    text's words plus an end marker. Words seen fewer than `min_count` times in the corpus map to a
    single unknown token in both models. `prior` is the pseudocount given to the lower order. A
    document's own counts are excluded when it is scored (leave-one-out), so being part of the
    target gives it no advantage.

    A null or blank text has null entropies and score, and a null `is_target` is treated as false.
    Without target rows all scores are 0. Texts are never truncated. Ids are only passed through,
    and duplicate rows are counted and scored like any other copies.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    blocks = Blocks.store(select_texts(docs, in_target=coalesce(is_target, lit(False))))
    request_words = partial(
        _request_word_counts, shards=blocks.shards(DISTINCT_WORD_SHARE)
    )
    word_totals = materialize(
        aggregate_count_requests(
            blocks.map(request_words, COUNT_REQUEST_SCHEMA), min_count
        )
    )
    n_known_words = word_totals.agg(F.sum("frequent_keys")).first()[0] or 0
    settings = _ScoringConfig(
        order, min_count, prior, vocabulary_size=n_known_words + 1
    )

    request_ngrams = partial(
        _request_ngram_counts, settings=settings, shards=blocks.shards(order - 1)
    )
    ngram_totals = aggregate_count_requests(
        blocks.map_with(word_totals, request_ngrams, COUNT_REQUEST_SCHEMA)
    )
    totals = word_totals.withColumn("of_words", lit(True)).unionByName(
        ngram_totals.withColumn("of_words", lit(False))
    )
    return blocks.map_with(
        totals, partial(_score_batch, settings=settings), SCORE_SCHEMA
    )


class _BlockTokens:
    """The tokens of one block, encoded as indices into its sorted, distinct word hashes."""

    def __init__(self, batch: pa.RecordBatch):
        words = split_words(batch["text"])
        self.offsets = lengths_to_offsets(words.lengths + 1)
        self.rows = offsets_to_row_indices(self.offsets)
        self.in_target = batch["in_target"].to_numpy(zero_copy_only=False)[self.rows]
        self.keys, self.index = _factorize_hashes(
            np.insert(words.hashes(), words.offsets[1:], END)
        )

    def counts(self, index: np.ndarray) -> np.ndarray:
        """Return the background and target counts per key, given one row of indices per order."""
        background = np.bincount(index.ravel())
        target = np.bincount(
            index[..., self.in_target].ravel(), minlength=len(background)
        )
        return np.stack([background, target])

    def grams(self, in_vocab: np.ndarray, order: int) -> np.ndarray:
        """Return the key of every token's n-gram, with one row for each n from 0 to `order`.

        In-vocabulary words are already counted, so row 1 only marks tokens as KNOWN or UNKNOWN.
        """
        word_hashes = np.where(in_vocab, self.keys, UNKNOWN)[self.index]
        keys = [
            np.full_like(word_hashes, ANY),
            np.where(word_hashes == UNKNOWN, UNKNOWN, KNOWN),
        ]
        ngram_hashes = word_hashes
        for n in range(2, order + 1):
            history = np.roll(ngram_hashes, 1)
            history[self.offsets[:-1]] = START ^ np.uint64(n)
            ngram_hashes = mix64(history * GOLDEN_GAMMA + word_hashes)
            keys.append(ngram_hashes)
        return np.stack(keys)

    def own_counts(self, index: np.ndarray) -> np.ndarray:
        """Count the occurrences of each token's key within the token's own document."""
        group_ids, _ = pd.factorize(self.rows * (index.max() + 2) + index)
        return np.bincount(group_ids)[group_ids]


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    index, keys = pd.factorize(hashes.ravel(), sort=True)
    return keys, index.reshape(hashes.shape)


def _request_word_counts(batch: pa.RecordBatch, shards: int) -> Columns:
    tokens = _BlockTokens(batch)
    return build_count_requests(tokens.keys, tokens.counts(tokens.index), shards)


def _request_ngram_counts(
    batch: pa.RecordBatch, word_totals: pa.Table, settings: _ScoringConfig, shards: int
) -> Columns:
    tokens = _BlockTokens(batch)
    in_vocab = read_totals(word_totals, 2)[BACKGROUND] >= settings.min_count
    keys, index = _factorize_hashes(tokens.grams(in_vocab, settings.order))
    return build_count_requests(keys, tokens.counts(index), shards)


def _score_batch(
    batch: pa.RecordBatch, totals: pa.Table, settings: _ScoringConfig
) -> Columns:
    tokens = _BlockTokens(batch)
    word_totals = read_totals(totals.filter(totals["of_words"]), 2)
    ngram_totals = read_totals(totals.filter(pc.invert(totals["of_words"])), 2)
    in_vocab = word_totals[BACKGROUND] >= settings.min_count
    _, index = _factorize_hashes(tokens.grams(in_vocab, settings.order))
    token_in_vocab = in_vocab[tokens.index]

    def get_leave_one_out_counts(n: int) -> np.ndarray:
        """Return both models' counts of each token's n-gram, excluding its own document."""
        counts, keys = ngram_totals[:, index[n]], index[n]
        if n == 1:
            counts = np.where(token_in_vocab, word_totals[:, tokens.index], counts)
            keys = np.where(token_in_vocab, tokens.index, -1)
        in_doc_counts = tokens.own_counts(keys)
        return counts - np.stack([in_doc_counts, in_doc_counts * tokens.in_target])

    corpus_sizes = get_leave_one_out_counts(0)
    unigram_counts = get_leave_one_out_counts(1)
    scale = corpus_sizes[TARGET] / np.maximum(corpus_sizes, 1)
    probs = (scale * unigram_counts + PRIOR_PER_WORD) / (
        scale * corpus_sizes + PRIOR_PER_WORD * settings.vocabulary_size
    )
    first_indices = tokens.offsets[:-1]
    last_indices = tokens.offsets[1:] - 1
    counts = unigram_counts
    for n in range(2, settings.order + 1):
        history_counts = np.roll(counts, 1, axis=1)
        # Each document has one start and one end, so reuse the END count for the start history.
        history_counts[:, first_indices] = unigram_counts[:, last_indices]
        counts = get_leave_one_out_counts(n)
        probs = (scale * counts + settings.prior * probs) / (
            scale * history_counts + settings.prior
        )

    n_words = last_indices - first_indices
    entropy = np.add.reduceat(-np.log2(probs), first_indices, axis=1) / (n_words + 1)
    return {
        "doc_id": batch["doc_id"],
        "n_words": n_words,
        "in_target": batch["in_target"],
        "target_entropy": pa.array(entropy[TARGET], mask=n_words == 0),
        "background_entropy": pa.array(entropy[BACKGROUND], mask=n_words == 0),
        "score": pa.array(entropy[TARGET] - entropy[BACKGROUND], mask=n_words == 0),
    }
