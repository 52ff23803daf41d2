"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cuffline.definitions import build_standalone_sql
from cuffline.sources.datasets import create_literal_df

# Column names used by the operators, added to test inputs to catch name collisions.
CLASHING_NAMES = (
    "text_hash row key hash size kept node component salt members leaf line lines tokens removed "
    "cell ticket copies rate score rejected part ids block content in_target sketch docs found"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new random words."""
    tokens = words(text)
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def make_edge_case_rows(
    first_id: int = 1_000_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows with null, blank and very long texts, null and duplicate IDs, and exact copies."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 60)
    shared_text = random_text(rng, 50)
    edge_case_texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "two parts here",
        "Émile émile 東京 🙂 \x00 \x1c\x85",
        "x" * 30_000,
        random_text(rng, 40_000),
    ]
    return [
        *enumerate(edge_case_texts, first_id),
        (first_id - 1, duplicate_text),
        (first_id - 1, duplicate_text),
        (first_id - 2, random_text(rng, 40)),
        (first_id - 2, random_text(rng, 40)),
        (-(2**63), random_text(rng, 45)),
        (2**63 - 1, shared_text),
        (None, shared_text),
        (None, random_text(rng, 70)),
        (None, None),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test for name collisions."""
    extra_columns = {name: lit("extra") for name in (*CLASHING_NAMES, "dotted.name")}
    return (
        create_literal_df(spark, schema, rows)
        .repartition(5, "doc_id")
        .withColumns(extra_columns)
    )


def read_documents(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL definitions against the documents table in DuckDB."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(build_standalone_sql(name)).to_arrow_table()


def brute_force_clusters(
    rows: Sequence[tuple],
    feature_sets: Mapping[str | None, set[Hashable]],
    threshold: str,
) -> list[tuple]:
    """Cluster rows by all-pairs Jaccard similarity.

    Return (ID, feature count, minimum ID in the cluster, is representative) for each row.
    """
    clusters = {row: {row} for row in rows}
    for a, b in combinations(clusters, 2):
        left = feature_sets[a[1]]
        right = feature_sets[b[1]]
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            threshold
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    representatives = {
        row: min(clusters[row], key=lambda r: (r[0] is None, r[0] or 0))
        for row in clusters
    }
    return [
        (
            row[0],
            len(feature_sets[row[1]]),
            representatives[row][0],
            representatives[row] == row,
        )
        for row in rows
    ]
