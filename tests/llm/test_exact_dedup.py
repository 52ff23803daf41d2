import hashlib
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cuffline.llm import jobs
from cuffline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from cuffline.llm.hash_index import IndexLayout
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpora import (
    run_reference_sql,
    documents,
    make_edge_case_rows,
    random_text,
    words,
)


def make_rows_with_duplicates() -> list[tuple]:
    """Build rows with whitespace-variant duplicates and one text filling half of the table."""
    rng = random.Random(1)
    texts = [random_text(rng, 10) for _ in range(200)]
    texts += [text.replace(" ", rng.choice(["", "\n", " \t"])) for text in texts[:60]]
    texts += [texts[0]] * 260
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def reference_duplicate_groups(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[hashlib.sha256("".join(words(row[1])).encode()).hexdigest()].append(row)
    return groups


def test_job_matches_reference_sql(spark, sample_dir):
    actual = jobs.exact_duplicate_groups(spark, sample_dir).toArrow()
    assert_same_table(actual, run_reference_sql(sample_dir, "exact_duplicate_groups"))


@pytest.mark.parametrize("hash_bits", [63, 4])
def test_groups_by_content_despite_hash_collisions(spark, hash_bits):
    rows = make_rows_with_duplicates()
    actual = find_exact_duplicates(
        documents(spark, rows), layout=IndexLayout(hash_bits=hash_bits)
    )
    expected = [
        (row[0], group[0][0], len(group), rank == 0, digest)
        for digest, group in reference_duplicate_groups(rows).items()
        for rank, row in enumerate(group)
    ]
    assert_same_rows(actual.drop("text_hash"), expected)


def test_hash_directory_doubles_until_no_bucket_overflows(spark, tmp_path):
    rows = [(n, f"{n:010}") for n in range(1000)]
    find_exact_duplicates(
        documents(spark, rows), str(tmp_path), IndexLayout(bucket_bytes=160)
    )
    directory = pq.read_table(tmp_path / "directory").sort_by("slot").to_pylist()
    chains = pq.read_table(tmp_path / "chains").to_pylist()
    global_depth = max(entry["local_depth"] for entry in directory)

    assert [entry["slot"] for entry in directory] == list(range(2**global_depth))
    assert min(entry["local_depth"] for entry in directory) == 6 < global_depth
    pointer_counts = Counter(entry["bucket"] for entry in directory)
    assert all(
        pointer_counts[e["bucket"]] == 2 ** (global_depth - e["local_depth"])
        for e in directory
    )
    assert all(
        key["bucket"] == directory[key["hash"] >> 63 - global_depth]["bucket"]
        for key in chains
    )
    assert (
        len(chains) == 1000
        and max(Counter(key["bucket"] for key in chains).values()) <= 16
    )
    assert [key["hash"] for key in chains] == sorted(key["hash"] for key in chains)


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = documents(spark, make_rows_with_duplicates())
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [
        group[0]
        for group in reference_duplicate_groups(make_rows_with_duplicates()).values()
    ]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
