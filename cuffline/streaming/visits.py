"""Tables updated incrementally from streams of raw visit forms and medication lines.

Extracts arrive months late and corrections even later, so none of these jobs uses a watermark.
Their results do not depend on arrival order or on micro-batch boundaries.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    weekday,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cuffline.functions.parsing import or_default, read_date
from cuffline.functions.pressure import (
    HIGH_THRESHOLD,
    null_if_invalid_reading,
    is_valid_reading,
    meets_threshold,
)
from cuffline.operators.joins import broadcast_if_small, many_to_many_join, union_all
from cuffline.operators.merge import KeyedStore
from cuffline.operators.selection import RANK, top_row_per_key, top_n_per_key
from cuffline.plans.cohort import STUDY_COHORT, Cohort
from cuffline.plans.silver import get_cohort_visits, cast_items
from cuffline.plans.versions import IN_COHORT, flag_cohort_forms, get_latest_forms
from cuffline.schema import (
    COST,
    CUTOFF,
    DIASTOLIC,
    DRUG,
    MEDICATIONS,
    PATIENT,
    QUANTITY,
    SERVICE_CODE,
    STAY_DAYS,
    SYSTOLIC,
    VISIT_DATE,
    VISIT_ID,
)
from cuffline.session import get_parallelism
from cuffline.sources.warehouse import PathDataset, Warehouse
from cuffline.streaming.running import create_checkpointed_writer

DISTINCT_VISITS = "live_visits"
CURRENT_VERSIONS = "live_visit_versions"
WATCHLIST = "live_watchlist"
WEEKLY_ACTIVITY = "live_weekly_activity"
DISPENSINGS = "live_dispensings"

MERGE_KEYS = {
    CURRENT_VERSIONS: [VISIT_ID],
    WATCHLIST: [PATIENT],
    WEEKLY_ACTIVITY: ["week_start", SERVICE_CODE],
}
READING_FIELDS = {"date": VISIT_DATE, "systolic": SYSTOLIC, "diastolic": DIASTOLIC}
WATCHLIST_DAY_RANKS = {"last": 1, "previous": 2}

DISPENSING_KEYS = (VISIT_ID, CUTOFF)
IS_FORM = "is_form"
BATCH = "batch"


def read_live_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a streaming output table, refreshing the session's cached file listing first."""
    table = warehouse.table(name)
    if table.exists():
        warehouse.spark.catalog.refreshTable(table.name)
    if name in MERGE_KEYS:
        return _get_upsert_store(warehouse, name).read()
    return table.read().drop(BATCH) if name == DISPENSINGS else table.read()


def distinct_visits(
    warehouse: Warehouse, forms: DataFrame, cohort: Cohort = STUDY_COHORT
) -> DataStreamWriter:
    """Append typed cohort visits to `live_visits`, dropping exact duplicates across batches."""
    visits_df = get_cohort_visits(forms, cohort)

    # Streaming deduplication has no map-side combine, so all copies of a row would go to one task.
    def deduplicate_batches(batches):
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    deduplicated_df = visits_df.mapInArrow(
        deduplicate_batches, visits_df.schema
    ).dropDuplicates()
    return _create_append_writer(warehouse, DISTINCT_VISITS, deduplicated_df)


def dispensings(
    warehouse: Warehouse,
    forms: DataFrame,
    lines: DataFrame,
    cohort: Cohort = STUDY_COHORT,
    salts: int = 8,
) -> DataStreamWriter:
    """Join medication lines to visits from the same extract and append to `live_dispensings`.

    Either side can arrive arbitrarily late, so both are retained indefinitely. They are stored as
    Parquet, one directory per micro-batch, which allows bulk writes and joins whereas a state store
    works row by row. Each micro-batch overwrites its own output partition, so replays are
    idempotent.

    A visit's lines are salted across up to `salts` files to spread the join over multiple tasks.
    """
    spark = warehouse.spark
    cutoff = read_date(CUTOFF).alias(CUTOFF)
    visits_df = (
        get_cohort_visits(forms, cohort, keep=[cutoff])
        .select(*DISPENSING_KEYS, PATIENT, VISIT_DATE)
        .withColumn(IS_FORM, lit(True))
    )
    salt = pmod(F.hash(DRUG, QUANTITY, COST, spark_partition_id()), lit(salts))
    medications_df = (
        cast_items(lines, MEDICATIONS, keep=[cutoff])
        .withColumns({IS_FORM: lit(False), "salt": salt})
        .repartition(get_parallelism(spark), VISIT_ID, "salt")
        .drop("salt")
    )
    history = PathDataset(spark, warehouse.path("arrivals", DISPENSINGS))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = PathDataset(spark, f"{history.path}/{BATCH}={batch_id}").replace(
            batch_df
        )
        joined_df = _join_incremental(
            new_df, history.read().filter(col(BATCH) < batch_id).drop(BATCH)
        )
        output_df = joined_df.withColumn(BATCH, lit(batch_id))
        warehouse.table(DISPENSINGS).replace_partitions(output_df, BATCH)

    return create_checkpointed_writer(
        union_all([visits_df, medications_df]), warehouse, DISPENSINGS
    ).foreachBatch(append_batch)


def current_versions(
    warehouse: Warehouse, forms: DataFrame, cohort: Cohort = STUDY_COHORT
) -> DataStreamWriter:
    """Upsert the latest form for each visit into `live_visit_versions`.

    Visits outside the cohort are retained and flagged, so a late-arriving older form cannot
    restore a visit that a correction removed from the cohort.
    """
    versions_df = flag_cohort_forms(forms, cohort)
    target = _get_upsert_store(warehouse, CURRENT_VERSIONS)

    def merge_versions(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return get_latest_forms(existing_df.unionByName(updates_df))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.merge(get_latest_forms(batch_df), batch_id, merge_versions)

    return create_checkpointed_writer(
        versions_df, warehouse, CURRENT_VERSIONS
    ).foreachBatch(upsert_batch)


def read_current_cohort(warehouse: Warehouse) -> DataFrame:
    """Return the visits in `live_visit_versions` whose latest form is in the cohort."""
    return (
        read_live_table(warehouse, CURRENT_VERSIONS).filter(IN_COHORT).drop(IN_COHORT)
    )


def watchlist(
    warehouse: Warehouse, forms: DataFrame, cohort: Cohort = STUDY_COHORT
) -> DataStreamWriter:
    """Upsert each patient's latest two daily readings into `live_watchlist`.

    A patient is flagged when both readings are high.
    """
    visits_df = get_cohort_visits(forms, cohort).filter(is_valid_reading())
    readings_df = visits_df.select(PATIENT, *READING_FIELDS.values()).dropna()
    target = _get_upsert_store(warehouse, WATCHLIST)

    def merge_readings(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _get_latest_two_daily_readings(
            _unpivot_watchlist_readings(existing_df.unionByName(updates_df))
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.merge(_get_latest_two_daily_readings(batch_df), batch_id, merge_readings)

    return create_checkpointed_writer(readings_df, warehouse, WATCHLIST).foreachBatch(
        upsert_batch
    )


def weekly_activity(
    warehouse: Warehouse, forms: DataFrame, cohort: Cohort = STUDY_COHORT
) -> DataStreamWriter:
    """Aggregate visits, admissions and mean systolic pressure by week and service.

    Results are upserted into `live_weekly_activity`.
    """
    monday = date_sub(VISIT_DATE, weekday(VISIT_DATE))
    weekly_df = (
        get_cohort_visits(forms, cohort)
        .dropna(subset=VISIT_DATE)
        .groupBy(monday.alias("week_start"), SERVICE_CODE)
        .agg(
            count("*").alias("visits"),
            count_if(col(STAY_DAYS) > 0).alias("admissions"),
            count_if(is_valid_reading()).alias("readings"),
            avg(null_if_invalid_reading(SYSTOLIC)).alias("mean_systolic"),
        )
    )
    upsert_batch = _get_upsert_store(warehouse, WEEKLY_ACTIVITY).upsert
    return (
        create_checkpointed_writer(weekly_df, warehouse, WEEKLY_ACTIVITY)
        .foreachBatch(upsert_batch)
        .outputMode("update")
    )


def _create_append_writer(
    warehouse: Warehouse, name: str, df: DataFrame
) -> DataStreamWriter:
    """Create a writer for Spark's file sink, which commits each micro-batch exactly once."""
    writer = create_checkpointed_writer(df, warehouse, name).format(
        warehouse.file_format
    )
    return writer.option("path", warehouse.table(name).path)


def _join_incremental(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join forms to medication lines, returning only pairs in which at least one side is new.

    Only rows with the same cutoff date can match, so filtering the history to the new rows' cutoff
    range lets Parquet predicate pushdown skip files from other extracts.
    """
    cutoff_range = new_df.agg(
        F.min(CUTOFF).cast("string"), F.max(CUTOFF).cast("string")
    ).first()
    history_df = history_df.filter(
        col(CUTOFF).between(*[lit(bound).cast("date") for bound in cutoff_range])
    )

    def join_forms_to_lines(
        form_source_df: DataFrame, line_source_df: DataFrame
    ) -> DataFrame:
        forms = form_source_df.filter(IS_FORM).select(
            *DISPENSING_KEYS, PATIENT, VISIT_DATE
        )
        lines = line_source_df.filter(~col(IS_FORM)).select(
            *DISPENSING_KEYS, DRUG, QUANTITY, COST
        )
        joined_df = many_to_many_join(lines, broadcast_if_small(forms), DISPENSING_KEYS)
        return joined_df.select(*forms.columns, DRUG, QUANTITY, COST)

    return union_all(
        [
            join_forms_to_lines(union_all([history_df, new_df]), new_df),
            join_forms_to_lines(new_df, history_df),
        ]
    )


def _get_upsert_store(warehouse: Warehouse, name: str) -> KeyedStore:
    """Return the table's upsert store. Batch IDs are the load numbers, so replays are idempotent."""
    return KeyedStore(warehouse.table(name), MERGE_KEYS[name])


def _get_latest_two_daily_readings(readings_df: DataFrame) -> DataFrame:
    """Return each patient's latest two daily readings, flagged if both are high.

    Only the highest reading per day is used, so duplicate readings do not affect the result.
    """
    daily_df = top_row_per_key(
        readings_df, [PATIENT, VISIT_DATE], [SYSTOLIC, DIASTOLIC]
    )
    agg_exprs = [
        F.max(when(col(RANK) == rank, col(source_col))).alias(f"{prefix}_{field}")
        for prefix, rank in WATCHLIST_DAY_RANKS.items()
        for field, source_col in READING_FIELDS.items()
    ]
    is_last_high, is_previous_high = (
        meets_threshold(HIGH_THRESHOLD, f"{prefix}_systolic", f"{prefix}_diastolic")
        for prefix in WATCHLIST_DAY_RANKS
    )
    return (
        top_n_per_key(daily_df, [PATIENT], [VISIT_DATE], len(WATCHLIST_DAY_RANKS))
        .groupBy(PATIENT)
        .agg(*agg_exprs)
        .withColumn(
            "sustained_high", or_default(is_last_high & is_previous_high, False)
        )
    )


def _unpivot_watchlist_readings(watchlist_df: DataFrame) -> DataFrame:
    reading_structs = [
        struct(
            *[
                col(f"{prefix}_{field}").alias(name)
                for field, name in READING_FIELDS.items()
            ]
        )
        for prefix in WATCHLIST_DAY_RANKS
    ]
    return watchlist_df.select(PATIENT, inline(array(*reading_structs))).dropna(
        subset=VISIT_DATE
    )
