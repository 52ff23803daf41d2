"""Boilerplate line removal with a fixed-depth parse tree of line templates, in pure Spark SQL.

Each line is assigned to a leaf by its token count and its leading tokens, after masking tokens that
contain a digit (He, Zhu, Zheng and Lyu, "Drain", 2017). Drain merges lines into templates in
arrival order. This module uses per-position token frequencies within each leaf instead, so
templates do not depend on row order or partitioning, and leaves of any size only need aggregations.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    first,
    get,
    lit,
    map_from_entries,
    md5,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cuffline.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    join_on_doc_key,
    salted_join_groups,
    select_texts,
)
from cuffline.operators.joins import fits_broadcast
from cuffline.sources.scratch import materialize

WILDCARD = "<*>"
INLINE_WHITESPACE = " \t\x0b\x0c\r"
TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*"


class TemplateConfig(NamedTuple):
    """Settings for grouping lines into templates and classifying templates as boilerplate.

    `leading_tokens` is the length of the prefix that determines a line's leaf. `similarity` is the
    minimum fraction of the remaining tokens that must be constants in the template. A template is
    boilerplate if it appears in at least `min_docs` documents.
    """

    leading_tokens: int = 3
    similarity: float = 0.6
    min_docs: int = 5


def remove_template_lines(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Remove lines that match a recurring template from every document.

    Returns `doc_id`, `n_lines`, `n_removed`, `removed` (line_no, template) and `kept_text` per row.

    Lines are split on line feeds and numbered from 0. Retained lines are unchanged. Blank lines and
    lines whose template has no letters are never removed. Copies of a document count as separate
    documents, so deduplicate first.

    A null text stays null and has no lines. Texts and lines are never truncated. Duplicate rows
    count as one document and get the same result; different texts with the same id, or with a null
    id, are separate documents.
    """
    removals = (
        find_template_lines(docs, config)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("line_no", "template"))).alias("removed"))
    )
    lines = col("lines")
    kept_line_nos = array_except(sequence(lit(0), size(lines) - 1), "removed.line_no")
    return (
        join_on_doc_key(select_texts(docs), materialize(removals), "left")
        .withColumns(
            {"lines": split("text", "\n"), "removed": coalesce("removed", array())}
        )
        .select(
            "doc_id",
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            array_size("removed").cast("long").alias("n_removed"),
            "removed",
            when(array_size("removed") == 0, col("text"))
            .otherwise(
                array_join(
                    transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
                )
            )
            .alias("kept_text"),
        )
    )


def find_template_lines(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return the document key, `line_no`, `template` and its `n_docs` for each boilerplate line."""
    if not 0 < config.similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    lines = materialize(_get_candidate_lines(docs, config))
    variants = materialize(
        lines.groupBy("variant").agg(
            first("leaf").alias("leaf"),
            first("masked").alias("masked"),
            count("*").alias("members"),
        )
    )
    templates = variants.select("variant", "members").join(
        _infer_templates(variants, config), "variant"
    )
    templated_lines = materialize(
        salted_join_groups(lines.drop("masked"), templates, ["variant"], "document")
        .select(*DOC_KEY_COLUMNS, "document", "line_no", "template")
        .distinct()
    )
    frequent_templates = _find_frequent_groups(
        templated_lines, "template", config
    ).filter(col("template").rlike(r"\p{L}"))
    return salted_join_groups(
        templated_lines, frequent_templates, ["template"], "document"
    ).select(*DOC_KEY_COLUMNS, "line_no", "template", "n_docs")


def _get_candidate_lines(docs: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return the masked lines whose leaf appears in at least `min_docs` documents."""
    tokens = col("tokens")
    masked_prefix = _mask_digit_tokens(
        array_join(F.slice(tokens, 1, config.leading_tokens), " ")
    )
    lines = (
        select_keyed_texts(docs)
        .select(
            *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("line", btrim("line", lit(INLINE_WHITESPACE)))
        .filter(col("line") != "")
        .withColumns(
            {"tokens": split("line", r"\s+"), "document": xxhash64(*DOC_KEY_COLUMNS)}
        )
        .withColumn("leaf", xxhash64(size(tokens), masked_prefix))
        .drop("tokens")
    )
    frequent_leaves = materialize(
        _find_frequent_groups(lines, "leaf", config).drop("n_docs")
    )
    if fits_broadcast(frequent_leaves):
        lines = lines.join(broadcast(frequent_leaves), "leaf", "left_semi")
    else:
        lines = salted_join_groups(
            lines, frequent_leaves, ["leaf"], "document", "left_semi"
        )
    return (
        lines.withColumn(
            "masked", _mask_digit_tokens(regexp_replace("line", r"\s+", " "))
        )
        .withColumn("variant", unhex(md5("masked")))
        .drop("line")
    )


def _mask_digit_tokens(tokens: Column) -> Column:
    return regexp_replace(tokens, TOKEN_WITH_DIGIT, WILDCARD)


def _find_frequent_groups(
    lines: DataFrame, key: str, config: TemplateConfig
) -> DataFrame:
    return (
        lines.groupBy(key)
        .agg(count("*").alias("members"), count_distinct("document").alias("n_docs"))
        .filter(col("n_docs") >= config.min_docs)
    )


def _infer_templates(variants: DataFrame, config: TemplateConfig) -> DataFrame:
    """Infer the `template` of each distinct masked line.

    A token's frequency (`votes`) is the number of lines in its leaf with that token at the same
    position. A line's support (`backing`) is the highest frequency reached by at least a
    `similarity` fraction of its tokens after the prefix. Tokens with a frequency above half the
    support are constants; the rest become wildcards.
    """
    token_positions = variants.select(
        "variant",
        "leaf",
        col("members").alias("lines"),
        posexplode(split("masked", " ")).alias("position", "token"),
    ).select(
        "variant",
        "lines",
        "position",
        xxhash64("leaf", "position", "token").alias("cell"),
    )
    # A token unique to one variant needs no lookup: its frequency is that variant's line count.
    shared_token_counts = (
        token_positions.groupBy("cell")
        .agg(count("*").alias("members"), F.sum("lines").alias("votes"))
        .filter(col("members") > 1)
    )
    counts_by_variant = (
        salted_join_groups(token_positions, shared_token_counts, ["cell"], "variant")
        .groupBy("variant")
        .agg(
            map_from_entries(collect_list(struct("position", "votes"))).alias("ballot")
        )
    )

    tokens, counts = col("tokens"), col("votes")
    counts_expr = transform(
        tokens,
        lambda _, position: coalesce(try_element_at("ballot", position), "members"),
    )
    suffix_length = size(tokens) - config.leading_tokens
    sorted_counts = sort_array(
        F.slice(counts, config.leading_tokens + 1, size(tokens)), asc=False
    )
    min_constants = ceil(
        suffix_length * lit(config.similarity).cast("decimal(7, 6)")
    ).cast("int")
    template_tokens = zip_with(
        tokens,
        counts,
        lambda token, n: when(2 * n <= col("backing"), WILDCARD).otherwise(token),
    )
    return (
        variants.join(counts_by_variant, "variant", "left")
        .transform(_with_non_inlined_column, "tokens", split("masked", " "))
        .transform(_with_non_inlined_column, "votes", counts_expr)
        .transform(
            _with_non_inlined_column, "backing", get(sorted_counts, min_constants - 1)
        )
        .select("variant", array_join(template_tokens, " ").alias("template"))
    )


def _with_non_inlined_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that the optimizer cannot inline into a lambda and recompute per element."""
    return rows.withColumn(name, explode(array(value)))
