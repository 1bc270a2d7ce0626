"""Running totals and row numbers over groups of any size.

A window function processes each group, or the whole table if there are no keys, in a single task. These operators
range-partition the rows instead. Each partition sums its own rows, offset by the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    first,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from orderlake.functions import ColumnOrName, as_column
from orderlake.operators.joins import union_by_name
from orderlake.session import materialize

RANGE_COLUMN = "_range"
OPENING_COLUMN = "_opening"


def running_totals(
    frame: DataFrame,
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, ColumnOrName],
    keys: Sequence[str] = (),
    lowest: Sequence[str] = (),
) -> DataFrame:
    """Add two columns per measure: ``name``, its inclusive running sum, and ``name_total``, its group total.

    Both are computed per group of ``keys``, with null treated as a regular key. Rows that tie on ``order_by`` are
    summed in arbitrary order within a single task, so end it with a unique column. The columns listed in
    ``lowest`` are replaced by their group minimum.
    """
    measure_cols = {name: as_column(measure) for name, measure in measures.items()}
    # Range boundaries are sampled, so materialize the partition assignment before reading it twice. Sorting first
    # keeps similar rows adjacent, which improves compression in the shuffle before the window.
    sorted_df = frame.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    ranged_df = materialize(
        sorted_df.withColumns({RANGE_COLUMN: spark_partition_id(), **measure_cols})
    )
    with_offsets_df = union_by_name(
        [ranged_df, _build_range_offset_rows(ranged_df, keys, list(measures), lowest)]
    )

    running_window = (
        Window.partitionBy(*keys, RANGE_COLUMN)
        .orderBy(asc_nulls_last(OPENING_COLUMN), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals_df = with_offsets_df.repartitionById(
        max(ranged_df.rdd.getNumPartitions(), 1), RANGE_COLUMN
    ).withColumns(
        {
            **{name: F.sum(name).over(running_window) for name in measures},
            **{
                f"{name}_total": first(f"{name}_total").over(running_window)
                for name in measures
            },
            **{name: first(name).over(running_window) for name in lowest},
        }
    )
    return totals_df.filter(isnull(OPENING_COLUMN)).drop(RANGE_COLUMN, OPENING_COLUMN)


def _build_range_offset_rows(
    ranged_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    lowest: Sequence[str],
) -> DataFrame:
    """Build a leading row per group and range with the sums of preceding ranges and the group's totals and minimums."""
    range_window = Window.partitionBy(*keys).orderBy(RANGE_COLUMN)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_totals_df = ranged_df.groupBy(*keys, RANGE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in measures),
        *(F.min(name).alias(name) for name in lowest),
    )
    return range_totals_df.withColumns(
        {
            **{name: F.sum(name).over(preceding_window) for name in measures},
            **{f"{name}_total": F.sum(name).over(full_window) for name in measures},
            **{name: F.min(name).over(full_window) for name in lowest},
            OPENING_COLUMN: lit(True),
        }
    )


def with_position(
    frame: DataFrame, order_by: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``position_total``, the group's row count."""
    return running_totals(frame, order_by, {"position": lit(1)}, keys)


def with_approx_position(
    frame: DataFrame,
    value: str,
    tie_breaker: str,
    boundaries: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Approximate :func:`with_position` by ``value`` and ``tie_breaker``, keeping each ``position <= boundary`` exact.

    ``boundaries`` are SQL expressions over ``position_total``. Only rows that tie on ``value`` with a boundary row
    are sorted. All others are not shuffled, and get the last position before the next set of tied rows. The
    DataFrame is scanned several times and should have few groups.
    """
    counts_df = running_totals(
        frame.groupBy(*keys, value).count(), [value], {"position": "count"}, keys
    )
    boundary_struct = f"named_struct('value', {value}, 'before', position - count)"
    boundary_aggs = {
        f"_cut_{index}": f"max(if(({boundary}) BETWEEN position - count + 1 AND position, {boundary_struct}, NULL))"
        for index, boundary in enumerate(boundaries or ["0"])
    }
    boundaries_df = counts_df.groupBy(struct(*keys).alias("_group")).agg(
        F.max("position_total").alias("_total"),
        *(F.expr(f"{expr} AS {name}") for name, expr in boundary_aggs.items()),
    )
    offsets = ", ".join(
        f"if({value} IS NULL OR {value} <= {name}.value, {name}.before, NULL)"
        for name in boundary_aggs
    )
    is_tied = F.expr(
        " OR ".join(
            f"{name} IS NOT NULL AND {value} <=> {name}.value" for name in boundary_aggs
        )
    )
    joined_df = frame.withColumn("_group", struct(*keys)).join(
        broadcast(materialize(boundaries_df)), "_group"
    )
    joined_df = joined_df.withColumn("_before", F.expr(f"least({offsets}, _total)"))

    def select_with_position(df: DataFrame, position_expr: str) -> DataFrame:
        return df.select(
            *frame.columns,
            F.expr(f"{position_expr} AS position"),
            F.expr("_total AS position_total"),
        )

    tied_df = joined_df.filter(is_tied).select(*frame.columns, "_before", "_total")
    ranked_df = select_with_position(
        with_position(tied_df, [tie_breaker], [*keys, "_before"]), "_before + position"
    )
    return union_by_name(
        [
            select_with_position(joined_df.filter(~is_tied), "_before"),
            materialize(ranked_df),
        ]
    )


def compute_asof_totals(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    measures: Sequence[str],
    lowest: Sequence[str] = (),
) -> DataFrame:
    """For each probe row, sum each measure over the events with the same key and a strictly earlier timestamp.

    Both DataFrames need the ``keys``, ``time_col`` and ``id_col`` columns; ``id_col`` is only a salt that spreads
    a hot timestamp across tasks. Events with a null key or timestamp are not summed, and a probe with no earlier
    events gets zeros. Each probe also gets the minimum of the ``lowest`` columns over all events for its key,
    regardless of timestamp.

    Probes and events are unioned into one timeline, so the cost is a sort rather than a range join. Only skewed keys
    that are too large for one task use the slower :func:`running_totals`. Both DataFrames are scanned several times.
    """
    sort_cols = [*keys, time_col, xxhash64(id_col).alias("_spread")]
    measure_cols = [
        when(isnull(time_col), 0).otherwise(col(name)).alias(name) for name in measures
    ]
    # Pack the remaining probe columns into one struct to keep the far more numerous event rows narrow.
    payload = struct(
        *(name for name in probes.columns if name not in (*keys, time_col))
    ).alias("_probe")
    timeline_df = union_by_name(
        [
            probes.select(
                *sort_cols,
                lit(False).alias("_is_event"),
                payload,
                *(lit(0).alias(name) for name in measures),
            ),
            events.dropna(subset=list(keys)).select(
                *sort_cols, lit(True).alias("_is_event"), *measure_cols, *lowest
            ),
        ]
    )

    def select_probes(totals_df: DataFrame) -> DataFrame:
        probe_totals_df = totals_df.filter("NOT _is_event").select(
            *keys, time_col, "_probe.*", *measures, *lowest
        )
        return probe_totals_df.select(*probes.columns, *measures, *lowest)

    key_window = Window.partitionBy(*keys).orderBy(time_col, "_is_event")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        **{name: F.sum(name).over(running_window) for name in measures},
        **{name: F.min(name).over(full_window) for name in lowest},
    }
    if not (skewed_hashes := _find_skewed_key_hashes(timeline_df, keys)):
        return select_probes(timeline_df.withColumns(totals))
    is_skewed = xxhash64(*keys).isin(skewed_hashes)
    measure_map = {name: name for name in measures}
    skewed_df = running_totals(
        timeline_df.filter(is_skewed),
        [time_col, "_is_event", "_spread"],
        measure_map,
        keys,
        lowest,
    )
    return union_by_name(
        [
            select_probes(timeline_df.filter(~is_skewed).withColumns(totals)),
            materialize(select_probes(skewed_df)),
        ]
    )


def _find_skewed_key_hashes(frame: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys with more rows than the average shuffle partition.

    There are always fewer such keys than shuffle partitions, so the result is safe to collect.
    """
    n_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = materialize(frame.groupBy(xxhash64(*keys).alias("hash")).count())
    return [
        row.hash
        for row in counts_df.filter(
            col("count") * n_partitions > counts_df.agg(F.sum("count")).scalar()
        ).collect()
    ]
