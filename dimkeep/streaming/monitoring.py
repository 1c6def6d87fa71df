"""Streaming consumer that aggregates data quality metrics by event-time hour."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimkeep.functions.dates import MICROS_PER_HOUR, micros_between, utc_hour
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.validation import Validator
from dimkeep.plans.spec import TableSpec
from dimkeep.sources.inputs import CUSTOMER_FEED
from dimkeep.sources.warehouse import Warehouse
from dimkeep.streaming.consumer import Consumer, MicroBatch

LATE_AFTER_HOURS = 72

LATE_ROWS = CUSTOMER_FEED.renamed("late_rows").add_columns(broken="string")
ON_TIME_ROWS = TableSpec.of_types(
    "on_time_rows",
    feed_id="bigint",
    changed_at="timestamp",
    received_at="timestamp",
    broken="string",
)
HOURLY_QUALITY = TableSpec.of_types(
    "hourly_quality",
    window_start="timestamp",
    n_on_time="bigint",
    n_late="bigint",
    n_invalid="bigint",
)


class QualityMonitor(Consumer):
    """Counts on-time, late and invalid rows per UTC hour and routes late rows to a separate table.

    Lateness is based on each row's ``changed_at`` and ``received_at`` rather than a watermark, so
    the counts do not depend on micro-batch boundaries.
    """

    name = "violation_windows"

    def __init__(
        self,
        warehouse: Warehouse,
        validator: Validator,
        late_after_hours: int = LATE_AFTER_HOURS,
    ) -> None:
        super().__init__(warehouse)
        self.validator = validator
        delay_micros = micros_between("changed_at", "received_at")
        self.is_late = f"{delay_micros} > {late_after_hours * MICROS_PER_HOUR}"
        self.late = warehouse.ensure(LATE_ROWS)
        self.on_time = warehouse.ensure(ON_TIME_ROWS)
        self.hours = warehouse.ensure(HOURLY_QUALITY)

    def handle(self, batch: MicroBatch) -> None:
        label = batch.label
        hour_expr = utc_hour("changed_at")
        validated_df = self.validator.judge(
            batch.unseen("feed_id", [self.late, self.on_time])
        )
        self.warehouse.route(
            validated_df,
            {self.late: self.is_late, self.on_time: "true"},
            label,
            batch.spans,
        )
        on_time_df = self.on_time.read_load(label).selectExpr(
            hour_expr, "1", "0", "IF(broken = '', 0, 1)"
        )
        late_df = self.late.read_load(label).selectExpr(hour_expr, "0", "1", "0")
        totals_df = aggregate(
            self.hours.read().union(on_time_df).union(late_df),
            ["window_start"],
            n_on_time="sum(n_on_time)",
            n_late="sum(n_late)",
            n_invalid="sum(n_invalid)",
        )
        self.hours.replace(totals_df, label)

    def result(self) -> DataFrame:
        return self.hours.read().selectExpr(
            "*", "try_divide(n_invalid, n_on_time) AS invalid_rate"
        )
