"""Clean the wide sales table and add delivery, review and volume features."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, isnotnull
from pyspark.sql.types import StringType, StructField

from shopstrata.errors import DataError
from shopstrata.functions.missing import blank_as_null, quoted
from shopstrata.functions.times import month_label, parse_time, time_literal
from shopstrata.operators.milestones import Gap, fill_milestones, median_gaps
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import (
    APPROVED,
    DELIVERED,
    ESTIMATED,
    HANDED_OFF,
    MILESTONES,
    PURCHASED,
    REVIEW_ANSWERED,
    REVIEW_SENT,
    TIME_COLUMNS,
)
from shopstrata.sources.scratch import ObservedMetrics, materialize

log = logging.getLogger(__name__)

ORDER_DURATIONS = (
    Gap("order_process_time", PURCHASED, DELIVERED),
    Gap("order_delivery_time", HANDED_OFF, DELIVERED),
    Gap("order_accuracy_time", DELIVERED, ESTIMATED),
    Gap("order_approved_time", PURCHASED, APPROVED),
)
ANSWER_TIME = Gap("review_answer_time", REVIEW_SENT, REVIEW_ANSWERED)
REVIEW_DURATIONS = (Gap("review_send_time", DELIVERED, REVIEW_SENT), ANSWER_TIME)
INTEGER_COLUMNS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)


@dataclass(frozen=True)
class CleaningReport:
    """Data quality metrics collected during cleaning.

    Attributes:
        invalid_times: Number of unparseable timestamps per column, omitting columns with none.
        window_rows: Row count after the purchase date filter.
        window_columns: Column count after the filter, including the purchase month.
        median_gaps: Median duration in seconds used to impute each milestone gap.
        dropped_for_missing: Number of rows dropped for each column with nulls after imputation.
            None until the cleaned rows have been computed.
    """

    invalid_times: Mapping[str, int]
    window_rows: int
    window_columns: int
    median_gaps: Mapping[str, float | None]
    dropped_for_missing: Mapping[str, int] | None = None

    def announce(self, settings: Settings) -> None:
        """Log the metrics. In strict mode, invalid timestamps raise ``DataError`` instead."""
        if self.invalid_times and settings.strict:
            raise DataError(
                f"invalid time text, in rows per column: {self.invalid_times}"
            )
        if self.invalid_times:
            log.warning(
                "invalid times taken as missing, rows per column: %s",
                self.invalid_times,
            )
        log.info(
            "in the window: %d rows, %d columns", self.window_rows, self.window_columns
        )


def clean_sales(
    wide_df: DataFrame,
    settings: Settings = DEFAULTS,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, CleaningReport]:
    """Parse timestamps, filter by date, impute milestones, drop incomplete rows and add features.

    Medians are computed over the purchase window before incomplete rows are dropped, so ``wide_df``
    is scanned twice, the first time only for its timestamps. It should be materialized; to start
    from the source tables, use ``cleaned_sales``. Returns the output of ``store`` and the report.

    Raises:
        DataError: In strict mode, if any timestamp string is invalid.
    """
    not_null_flags = {f"_had_{name}": isnotnull(name) for name in TIME_COLUMNS}
    timestamps_df = parse_times(
        wide_df.select(*TIME_COLUMNS).withColumns(not_null_flags)
    )
    metrics = ObservedMetrics(
        window_rows=count_if(in_window(settings)),
        **{
            name: expr(f"count_if(_had_{name} AND {name} IS NULL)")
            for name in TIME_COLUMNS
        },
    )
    timestamps_df = metrics.watch(timestamps_df).where(in_window(settings))
    timestamps_df = materialize(timestamps_df.select(PURCHASED, *MILESTONES))
    counts = metrics.values()
    windowed_df = filter_sales_to_window(wide_df, settings)
    invalid_counts = {name: counts[name] for name in TIME_COLUMNS if counts[name]}
    medians = median_gaps(timestamps_df) if settings.fill_milestones else {}
    report = CleaningReport(
        invalid_counts, counts["window_rows"], len(windowed_df.columns), medians
    )
    report.announce(settings)

    not_null_metrics = ObservedMetrics(
        values=array(*(count(quoted(name)) for name in wide_df.columns))
    )
    cleaned_df = store(
        filter_complete_sales(
            not_null_metrics.watch(impute_sales_milestones(windowed_df, medians))
        )
    )
    not_null_counts = zip(
        wide_df.columns, not_null_metrics.values()["values"], strict=True
    )
    null_counts = {
        name: report.window_rows - n
        for name, n in not_null_counts
        if n < report.window_rows
    }
    if null_counts:
        log.warning(
            "sales dropped for a missing value, in rows per column: %s", null_counts
        )
    return cleaned_df, replace(report, dropped_for_missing=null_counts)


def filter_sales_to_window(wide_df: DataFrame, settings: Settings) -> DataFrame:
    """Parse timestamps, filter to the purchase window and add the purchase month."""
    windowed_df = parse_times(wide_df).where(in_window(settings))
    return windowed_df.withColumn("month_order", month_label(PURCHASED))


def impute_sales_milestones(
    windowed_df: DataFrame, medians: Mapping[str, float | None]
) -> DataFrame:
    """Impute missing milestones, or return the input unchanged if ``medians`` is empty."""
    return fill_milestones(windowed_df, medians) if medians else windowed_df


def filter_complete_sales(
    imputed_df: DataFrame, non_null_columns: Collection[str] = ()
) -> DataFrame:
    """Drop rows with nulls, cast count columns to integers and add durations and volume.

    Args:
        non_null_columns: Columns that need no null check. Spark pushes each predicate down to its
            source table, which causes derived columns to be recomputed.
    """
    # Use one predicate per column so each can be pushed below a join. A single predicate over all
    # columns, as in na.drop, makes the optimizer infer a constraint for every subset of them.
    checked_columns = (
        name for name in imputed_df.columns if name not in non_null_columns
    )
    complete_df = imputed_df.where(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in checked_columns)
    )
    cast_df = complete_df.withColumns(
        {name: col(name).cast("bigint") for name in INTEGER_COLUMNS}
    )
    durations_df = with_durations(cast_df, ORDER_DURATIONS + REVIEW_DURATIONS)
    return durations_df.withColumn("product_volume", product_volume())


def parse_times(df: DataFrame) -> DataFrame:
    """Parse any ``TIME_COLUMNS`` that are still strings into timestamps without a time zone."""
    return df.withColumns(
        {f.name: parse_time(f.name) for f in df.schema if _is_unparsed_timestamp(f)}
    )


def in_window(settings: Settings) -> Column:
    """Return whether the parsed purchase timestamp is within the window, bounds inclusive."""
    start = time_literal(settings.window_start)
    end = time_literal(settings.window_end)
    return col(PURCHASED).between(start, end)


def is_present(field: StructField) -> Column:
    """Return whether a source value is usable: not null, NaN, blank or an invalid timestamp."""
    return isnotnull(
        parse_time(field.name)
        if _is_unparsed_timestamp(field)
        else blank_as_null(field)
    )


def is_complete(df: DataFrame, ignoring: Collection[str] = ()) -> Column:
    """Return whether a source row has a usable value in every column not in ``ignoring``."""
    return reduce(
        and_, (is_present(field) for field in df.schema if field.name not in ignoring)
    )


def with_durations(df: DataFrame, durations: Iterable[Gap]) -> DataFrame:
    """Add each duration as a column of signed seconds."""
    return df.withColumns({gap.name: gap.seconds for gap in durations})


def product_volume() -> Column:
    """Return the package volume in cubic centimetres, or null if a dimension is null or NaN."""
    return expr("nanvl(product_length_cm * product_height_cm * product_width_cm, NULL)")


def _is_unparsed_timestamp(field: StructField) -> bool:
    return field.name in TIME_COLUMNS and isinstance(field.dataType, StringType)
