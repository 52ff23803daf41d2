import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

from cuffline.llm import jobs, line_templates
from cuffline.llm.line_templates import remove_template_lines
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    read_documents,
    words,
)


def reference_cleaned_rows(rows: list[tuple]) -> list[tuple]:
    def tokenize_and_mask(line: str) -> tuple:
        return tuple(
            "<*>" if re.search("[0-9]", token) else token for token in words(line)
        )

    def get_token_keys(tokens: tuple) -> list[tuple]:
        return [
            (len(tokens), tokens[:3], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    masked_lines = [
        (row, tokenize_and_mask(line))
        for row in rows
        for line in (row[1] or "").split("\n")
    ]
    token_counts = Counter(
        key for _, tokens in masked_lines for key in get_token_keys(tokens)
    )

    def build_template(tokens: tuple) -> str:
        counts = [token_counts[key] for key in get_token_keys(tokens)]
        ranked = sorted(counts[3:], reverse=True)
        support = ranked[math.ceil(len(ranked) * Fraction("0.6")) - 1] if ranked else 0
        return " ".join(
            token if 2 * n > support else "<*>" for token, n in zip(tokens, counts)
        )

    docs_by_template = defaultdict(set)
    for row, tokens in masked_lines:
        docs_by_template[build_template(tokens)].add(row)
    boilerplate = {
        t
        for t, docs in docs_by_template.items()
        if len(docs) >= 5 and any(map(str.isalpha, t))
    }

    cleaned = []
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line
            for line in lines
            if build_template(tokenize_and_mask(line)) not in boilerplate
        ]
        cleaned.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(content_lines),
                text and "\n".join(content_lines),
            )
        )
    return cleaned


def test_job_matches_reference_implementation(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_documents(sample_dir)]
    actual = collect_rows(jobs.boilerplate_removal(spark, sample_dir).drop("removed"))
    assert_same_rows(actual, reference_cleaned_rows(rows))
    assert 0 < sum(row[2] for row in actual) < 0.2 * sum(row[1] for row in actual)


def test_masks_variable_fields_and_preserves_body_text(spark):
    rng = random.Random(1)
    bodies = [
        f"{random_text(rng, 12)}\n\n12 345\n  {random_text(rng, 9)} \r"
        for _ in range(30)
    ]
    footers = [
        f"This page was edited by {random_text(rng, 1)}\ton day {n} in the town of  {random_text(rng, 1)} today"
        for n in range(30)
    ]
    rare_lines = ["\nOnly four documents end like this"] * 4 + [""] * 26
    rows = list(
        enumerate(f"{a}\n{b}{c}" for a, b, c in zip(footers, bodies, rare_lines))
    )
    template = "This page was edited by <*> on day <*> in the town of <*> today"
    assert_same_rows(
        remove_template_lines(documents(spark, rows)).select(
            "doc_id", "removed", "kept_text"
        ),
        [
            (n, [{"line_no": 0, "template": template}], bodies[n] + rare_lines[n])
            for n in range(30)
        ],
    )


def test_handles_edge_cases_and_skewed_lines_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(line_templates, "fits_broadcast", lambda rows: False)
    rng = random.Random(2)
    rows = [
        (n, f"Skip to main content\n{random_text(rng, 8)}\nMenu") for n in range(400)
    ]
    rows += [
        (None, "Menu"),
        (None, "Menu\nMenu\n"),
        *[(500, "Said by one row")] * 6,
        *make_edge_case_rows(),
    ]
    rows += [(501, "Said by one text\n" * 9)]
    actual = remove_template_lines(documents(spark, rows)).drop("removed")
    assert_same_rows(actual, reference_cleaned_rows(rows))


def test_empty_table(spark):
    assert remove_template_lines(documents(spark, [])).count() == 0
