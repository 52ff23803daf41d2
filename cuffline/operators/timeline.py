"""Exact window functions over skewed timelines that are too large for one task.

All unidentified patients share one patient code, so a window partitioned by patient would sort a
large share of the data in a single task. Instead, long timelines are range-partitioned into slices
at sampled boundary rows, and the window runs per slice. Each boundary is the last row of its slice,
so the next slice knows its preceding row without another pass. Results do not depend on the sample.

The input is scanned more than once; pass a file-backed or materialized DataFrame.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from cuffline.functions.parsing import or_default
from cuffline.operators.joins import broadcast_if_small, null_safe_join
from cuffline.session import get_shuffle_partitions
from cuffline.sources.scratch import materialize

# Inputs with up to this many rows fit easily in one task and are not sliced.
UNCUT_ROWS = 100_000
BOUNDARIES_PER_TASK = 32
MAX_BOUNDARIES = 50_000
COPIES_PER_CHUNK = 10_000

TIMELINE = "_timeline"
KEY = "_key"
BOUNDARIES = "_cuts"
IS_BOUNDARY = "_is_cut"
SLICE = "_slice"
BEFORE_SLICE = "_before_slice"
COPIES = "_copies"
COPY_NO = "_copy_no"


def with_lag(
    df: DataFrame, entity: str, order_by: Sequence[str], previous: Mapping[str, str]
) -> DataFrame:
    """Add lag columns from each entity's preceding row, null for its first row.

    `previous` maps each new column to its source column. Rows are sorted ascending by `order_by`,
    then by the remaining columns, nulls first. Null entities form one timeline.
    """
    sliced = _SlicedTimelines(df, entity, order_by)
    current = struct(*[col(source).alias(name) for name, source in previous.items()])
    boundary = struct(
        *[col(BEFORE_SLICE)[source].alias(name) for name, source in previous.items()]
    )
    window = Window.partitionBy(*sliced.partition).orderBy(*sliced.order)
    lagged = sliced.rows.withColumn(
        BEFORE_SLICE, when(col(SLICE) > 0, boundary)
    ).withColumn("_previous", coalesce(lag(current).over(window), BEFORE_SLICE))
    lag_values = when(col(COPY_NO) > 1, current).otherwise(col("_previous"))
    return sliced.unfold(lagged).select(
        *df.columns, *[lag_values[name].alias(name) for name in previous]
    )


def with_row_number(
    df: DataFrame,
    entity: str | None,
    order_by: Sequence[str],
    name: str,
    descending: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per entity, or globally if `entity` is None.

    Rows are sorted as in `with_lag`; `descending` is the exact reverse. With `weight`, each row
    counts as that many rows and gets the position of the last one (the cumulative weight).
    """
    sliced = _SlicedTimelines(df, entity, order_by)
    direction = desc if descending else asc
    row_weight = col(weight) if weight else lit(1)
    window = (
        Window.partitionBy(*sliced.partition)
        .orderBy(*map(direction, sliced.order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = sliced.rows.withColumn(
        name, F.sum(row_weight * col(COPIES)).over(window)
    )
    if sliced.has_cuts:
        offset_window = (
            Window.partitionBy(sliced.entity)
            .orderBy(direction(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            sliced.rows.filter(IS_BOUNDARY)
            .groupBy(*sliced.partition)
            .agg(F.sum(row_weight * col(COPIES)).alias("_size"))
            .select(
                *sliced.partition, F.sum("_size").over(offset_window).alias("_offset")
            )
        )
        numbered = null_safe_join(
            numbered, broadcast_if_small(materialize(offsets)), sliced.partition, "left"
        ).withColumn(name, col(name) + or_default("_offset", 0))
    row_number = col(name) - (col(COPIES) - col(COPY_NO)) * row_weight
    return sliced.unfold(numbered).select(*df.columns, row_number.alias(name))


def total_order(
    df: DataFrame, entity: str | None, order_by: Sequence[str]
) -> list[str]:
    """Append the other non-entity columns to `order_by` as tiebreakers, so only duplicates tie."""
    return [
        *order_by,
        *(name for name in df.columns if name != entity and name not in order_by),
    ]


class _SlicedTimelines:
    """Rows annotated with their slice index and the boundary row preceding that slice.

    Boundaries cannot separate duplicate rows. If the sample contains duplicates, identical rows are
    therefore collapsed into one row with a count, and `unfold` restores them afterwards.
    """

    def __init__(self, df: DataFrame, entity: str | None, order_by: Sequence[str]):
        self.order = total_order(df, entity, order_by)
        self.entity = entity or TIMELINE
        self.partition = [self.entity, SLICE]
        if entity is None:
            # A literal key would be constant-folded, making the boundary join a nested loop join.
            df = df.withColumn(TIMELINE, F.hash(order_by[0]).bitwiseAND(0))

        boundaries, max_boundary_count, max_copies = self._draw_cuts(df)
        self.has_cuts = max_boundary_count > 0
        self._folded = max_copies > 1
        if self._folded:
            df = df.groupBy(*df.columns).agg(count("*").alias(COPIES))
        else:
            df = df.withColumn(COPIES, lit(1))

        df = df.withColumns({KEY: struct(*self.order), SLICE: lit(0)})
        if self.has_cuts:
            df = null_safe_join(
                df, broadcast_if_small(boundaries), [self.entity], "left"
            )
        else:
            df = df.withColumn(BOUNDARIES, when(lit(False), array(KEY)))
        # Binary search for the number of boundaries that sort before the row.
        for bit in reversed(range(max_boundary_count.bit_length())):
            past_boundary = _get_boundary(col(SLICE) + 2**bit) < col(KEY)
            df = df.withColumn(
                SLICE, col(SLICE) + when(past_boundary, 2**bit).otherwise(0)
            )
        self.rows = df.withColumns(
            {
                IS_BOUNDARY: col(BOUNDARIES).isNotNull(),
                BEFORE_SLICE: _get_boundary(col(SLICE)),
            }
        ).drop(KEY, BOUNDARIES)

    def unfold(self, df: DataFrame) -> DataFrame:
        """Restore collapsed duplicates, numbered from 1, spreading large groups across tasks."""
        if not self._folded:
            return df.withColumn(COPY_NO, lit(1))
        chunk_starts = sequence(lit(1), col(COPIES), lit(COPIES_PER_CHUNK))
        chunk = sequence("_start", least(col("_start") + COPIES_PER_CHUNK - 1, COPIES))
        return (
            df.withColumn("_start", explode(chunk_starts))
            .repartition(
                get_shuffle_partitions(df.sparkSession), *self.partition, "_start"
            )
            .withColumn(COPY_NO, explode(chunk))
        )

    def _draw_cuts(self, df: DataFrame) -> tuple[DataFrame | None, int, int]:
        """Sample sorted slice boundaries for each long timeline.

        Returns the boundaries, the maximum boundary count of any timeline, and the maximum number
        of copies of any row in the sample.
        """
        row_count = df.count()
        if row_count <= UNCUT_ROWS:
            return None, 0, 0
        sample_size = min(
            BOUNDARIES_PER_TASK * get_shuffle_partitions(df.sparkSession),
            MAX_BOUNDARIES // 2,
        )
        boundaries = materialize(
            df.sample(min(1.0, sample_size / row_count), seed=0)
            .limit(MAX_BOUNDARIES)
            .groupBy(self.entity, struct(*self.order).alias(KEY))
            .agg(count("*").alias(COPIES))
            .groupBy(self.entity)
            .agg(
                sort_array(collect_list(KEY)).alias(BOUNDARIES),
                F.max(COPIES).alias(COPIES),
            )
            .filter((size(BOUNDARIES) > 1) | (col(COPIES) > 1))
        )
        max_boundary_count, max_copies = boundaries.agg(
            F.max(size(BOUNDARIES)), F.max(COPIES)
        ).first()
        return boundaries.drop(COPIES), max_boundary_count or 0, max_copies or 0


def _get_boundary(position: Column) -> Column:
    """Return the timeline's boundary at a 1-based position, or null if there is none."""
    return get(BOUNDARIES, position - 1)
