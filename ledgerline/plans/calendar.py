"""Reporting calendar of the monthly reports.

M1 is the last complete month before ``as_of``, M2 the one before, and so on.
Each month has a first day, a last day and a snapshot date: the month's last
Monday-to-Friday day, the date the month-end snapshot tables carry. No holiday
calendar is applied.

The dates are pure functions of ``as_of``, so they are computed once here and
enter the plans as literals: Catalyst folds them and pushes the resulting
predicates into the Parquet scans (and prunes partitions of tables
partitioned by snapshot date).
"""

from __future__ import annotations

import calendar as _cal
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType


@dataclass(frozen=True)
class ReportMonth:
    n: int
    first_day: dt.date
    last_day: dt.date
    snapshot_date: dt.date

    @property
    def label(self) -> str:
        """'April Month 3': month name and the month's position before as_of."""
        return f"{self.first_day.strftime('%B')} Month {self.n}"


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def last_weekday(day: dt.date) -> dt.date:
    """Last Monday-to-Friday day on or before ``day``."""
    while day.weekday() >= 5:
        day -= dt.timedelta(days=1)
    return day


def report_month(as_of, n: int) -> ReportMonth:
    """Month ``n`` complete months before ``as_of`` (n = 1 is the last complete month)."""
    as_of = to_date(as_of)
    index = as_of.year * 12 + (as_of.month - 1) - n
    year, month = divmod(index, 12)
    month += 1
    first = dt.date(year, month, 1)
    last = dt.date(year, month, _cal.monthrange(year, month)[1])
    return ReportMonth(n=n, first_day=first, last_day=last, snapshot_date=last_weekday(last))


def reporting_calendar_rows(as_of, months: int = 5) -> list[ReportMonth]:
    return [report_month(as_of, n) for n in range(1, months + 1)]


CALENDAR_SCHEMA = StructType(
    [
        StructField("n", IntegerType(), False),
        StructField("month_label", StringType(), False),
        StructField("first_day", DateType(), False),
        StructField("last_day", DateType(), False),
        StructField("snapshot_date", DateType(), False),
    ]
)


def reporting_calendar(spark: SparkSession, as_of, months: int = 5) -> DataFrame:
    """The calendar as a small DataFrame, one row per report month."""
    rows = [(m.n, m.label, m.first_day, m.last_day, m.snapshot_date) for m in reporting_calendar_rows(as_of, months)]
    return spark.createDataFrame(rows, CALENDAR_SCHEMA)


@dataclass(frozen=True)
class CohortWindow:
    """Dates one cohort month of the new-relationship report needs."""

    cohort: ReportMonth  # c = Mn
    prior: ReportMonth  # the month before c
    prior2: ReportMonth  # two months before c
    m1: ReportMonth  # last complete month; its last day is the horizon

    @property
    def horizon(self) -> dt.date:
        return self.m1.last_day


def cohort_window(as_of, n: int = 3) -> CohortWindow:
    return CohortWindow(
        cohort=report_month(as_of, n),
        prior=report_month(as_of, n + 1),
        prior2=report_month(as_of, n + 2),
        m1=report_month(as_of, 1),
    )
