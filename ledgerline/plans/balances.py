"""Account activity summaries: month-end balances, monthly transaction
activity and the referral deposit test.

Transactions are the largest table and one business account carries a tenth
of them, so every summary aggregates with Spark's partial (map-side)
aggregation before the shuffle, and deduplication of repeated loads happens on
``txn_id``, a key with no skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

DEFAULT_BALANCE_START = "2019-07-01"
DEFAULT_BALANCE_END = "2020-06-30"
# Deposit test of the referral programme: one inbound transfer of at least
# 500, posted after the campaign start and within 90 days of opening.
DEPOSIT_SINCE = "2019-10-06"
DEPOSIT_MIN_AMOUNT = 500
DEPOSIT_DAYS = 90
DEPOSIT_TXN_CODE = "ACH_IN"
# A transaction loaded more than this many days after posting counts as late.
LATE_LOAD_DAYS = 2


def average_balances(account_months: DataFrame, start, end) -> DataFrame:
    """Mean, min and max month-end balance per account over [start, end];
    repeated monthly rows count once, accounts with no balance give no row."""
    rows = (
        account_months.where(
            F.col("month_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
            & F.col("avg_balance").isNotNull()
        )
        .select("account_id", "month_date", "avg_balance")
        .distinct()
    )
    return rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("avg_balance").cast("decimal(22,6)").alias("avg_balance"),
        F.min("avg_balance").alias("min_balance"),
        F.max("avg_balance").alias("max_balance"),
    )


def monthly_transaction_summary(transactions: DataFrame) -> DataFrame:
    """Counts, sums and extremes per (account, month, transaction code), with
    repeated loads of a transaction counted once and late loads counted."""
    once = transactions.select("txn_id", "account_id", "posting_date", "txn_code", "amount", "loaded_at").dropDuplicates(
        ["txn_id"]
    )
    late = F.col("loaded_at") > (F.col("posting_date").cast("timestamp") + F.expr(f"INTERVAL {LATE_LOAD_DAYS} DAYS"))
    return once.groupBy("account_id", F.trunc("posting_date", "month").alias("month"), "txn_code").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").cast("decimal(28,2)").alias("total"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.count(F.when(late, 1)).alias("late"),
    )


def qualifying_deposits(
    accounts: DataFrame,
    transactions: DataFrame,
    since=DEPOSIT_SINCE,
    min_amount=DEPOSIT_MIN_AMOUNT,
    days: int = DEPOSIT_DAYS,
) -> DataFrame:
    """Accounts with an inbound transfer of at least ``min_amount`` posted after
    ``since`` and no later than ``days`` after opening (earlier postings count).

    The filters reach the Parquet scan. Repeated loads are removed on
    ``txn_id`` (an even key), then deposits are pre-aggregated per account
    and posting day before meeting the accounts, so a very busy account
    reaches the join as at most one row per day.
    """
    deposits = (
        transactions.where(
            (F.col("txn_code") == DEPOSIT_TXN_CODE)
            & (F.col("amount") >= F.lit(min_amount))
            & (F.col("posting_date") > F.lit(since).cast("date"))
        )
        .select("txn_id", "account_id", "posting_date", "amount")
        .dropDuplicates(["txn_id"])
    )
    per_day = deposits.groupBy("account_id", "posting_date").agg(
        F.count(F.lit(1)).alias("n"), F.max("amount").alias("max_amount")
    )
    opened = accounts.select("account_id", "open_date")
    return (
        per_day.join(opened, "account_id")
        .where(F.col("posting_date") <= F.date_add("open_date", days))
        .groupBy("account_id")
        .agg(
            F.min("posting_date").alias("first_posting_date"),
            F.max("max_amount").alias("max_amount"),
            F.sum("n").cast("long").alias("deposits"),
        )
    )


def monthly_average_balances_query(spark: SparkSession, data_dir: str, start=DEFAULT_BALANCE_START, end=DEFAULT_BALANCE_END):
    return average_balances(read_table(spark, data_dir, "account_months"), start, end)


def transaction_monthly_summary_query(spark: SparkSession, data_dir: str):
    return monthly_transaction_summary(read_table(spark, data_dir, "transactions"))


def qualifying_deposits_query(spark: SparkSession, data_dir: str, since=DEPOSIT_SINCE):
    return qualifying_deposits(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "transactions"), since)


def _d(x) -> str:
    return f"DATE '{dt.date.fromisoformat(str(x)).isoformat()}'"


# DuckDB SQL: mean month-end balances over the default range.
MONTHLY_AVERAGE_BALANCES_SQL = f"""
SELECT account_id, count(*) AS months,
       CAST(CAST(sum(avg_balance) AS DOUBLE) / count(*) AS DECIMAL(22,6)) AS avg_balance,
       min(avg_balance) AS min_balance, max(avg_balance) AS max_balance
FROM (SELECT DISTINCT account_id, month_date, avg_balance FROM account_months
      WHERE month_date BETWEEN {_d(DEFAULT_BALANCE_START)} AND {_d(DEFAULT_BALANCE_END)} AND avg_balance IS NOT NULL)
GROUP BY account_id"""

# DuckDB SQL: monthly activity per account and code.
TRANSACTION_MONTHLY_SUMMARY_SQL = f"""
SELECT account_id, CAST(date_trunc('month', posting_date) AS DATE) AS month, txn_code, count(*) AS txns,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total, min(amount) AS min_amount, max(amount) AS max_amount,
       count(*) FILTER (WHERE loaded_at > CAST(posting_date AS TIMESTAMP) + INTERVAL {LATE_LOAD_DAYS} DAY) AS late
FROM (SELECT DISTINCT ON (txn_id) * FROM transactions)
GROUP BY 1, 2, 3"""

# DuckDB SQL: accounts passing the referral deposit test.
QUALIFYING_DEPOSITS_SQL = f"""
SELECT t.account_id, min(t.posting_date) AS first_posting_date, max(t.amount) AS max_amount,
       count(DISTINCT t.txn_id) AS deposits
FROM transactions t JOIN accounts a ON a.account_id = t.account_id
WHERE t.txn_code = '{DEPOSIT_TXN_CODE}' AND t.amount >= {DEPOSIT_MIN_AMOUNT} AND t.posting_date > {_d(DEPOSIT_SINCE)}
  AND t.posting_date <= a.open_date + INTERVAL {DEPOSIT_DAYS} DAY
GROUP BY t.account_id"""
