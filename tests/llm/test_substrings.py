import random
from collections import Counter
from itertools import groupby

import pytest

from cuffline.llm import blocks, jobs, substrings
from cuffline.llm.substrings import remove_repeated_passages
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpora import (
    run_reference_sql,
    documents,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    words,
)


def reference_cleaned_rows(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(tokens: list[str]) -> list[str]:
        return [
            " ".join(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(words(text))
    )
    cleaned = []
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(tokens))
            if ngram_counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__contains__)
            if is_removed
        ]
        repeats = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        cleaned_text = " ".join(
            word for index, word in enumerate(tokens) if index not in removed
        )
        cleaned.append((doc_id, len(tokens), len(removed), repeats, cleaned_text))
    return cleaned


def test_job_matches_reference_sql(spark, small_dir):
    actual = jobs.repeat_removal(spark, small_dir).drop("repeats").toArrow()
    assert_same_table(actual, run_reference_sql(small_dir, "repeat_removal"))


@pytest.mark.parametrize(
    ("window", "anchor", "crowded_from"),
    [(35, 12, 4096), (35, 12, 5), (13, 3, 40), (4, 12, 3)],
)
def test_repeat_removal_matches_brute_force(
    spark, settings, monkeypatch, window, anchor, crowded_from
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(substrings, "CROWDED_SEEDS", crowded_from)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(window)
    passage = words(random_text(rng, 120))
    original = random_text(rng, 300)

    def embed_excerpt(start: int, length: int) -> str:
        return f"{random_text(rng, 9)}\n{'  '.join(passage[start : start + length])}\t{random_text(rng, 9)}"

    texts = [
        *(embed_excerpt(rng.randrange(80), rng.randint(30, 45)) for _ in range(60)),
        *(replace_random_words(rng, original, 8) for _ in range(5)),
        *(" ".join(rng.choices("ab", k=200)) for _ in range(10)),
        *(
            f"{part} {random_text(rng, 3)} {part}"
            for part in (random_text(rng, 34), random_text(rng, 35))
        ),
        *("same " * 35, "again " * 36, "la di da " * 3000),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual_df = remove_repeated_passages(documents(spark, rows), window, anchor)
    assert_same_rows(actual_df, reference_cleaned_rows(rows, window))


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_handles_empty_null_and_short_inputs(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)),
        reference_cleaned_rows(rows, 50),
    )
