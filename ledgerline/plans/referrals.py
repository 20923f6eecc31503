"""Refer-a-friend programme: qualified referrals, friend payouts, a capped
referrer ledger and the full status report.

A friend opens a campaign checking account with a referrer's code. The friend
is paid once when the account qualifies and was funded; the referrer is paid
per friend up to a cap over the whole campaign. Payout histories are
partitioned by run date: a run reads only earlier runs and overwrites its own
partition, so rerunning a month pays nobody twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from ..functions.columns import norm_code, round_half_even
from ..session import input_key, materialize, output_dir
from ..sources.history import read_history, replace_periods, write_report_tsv
from ..sources.tables import read_table
from .balances import DEPOSIT_SINCE, qualifying_deposits

DEFAULT_AS_OF = "2020-04-15"
# Campaign rules.
CAMPAIGN_PROMOTION_ID = 1
CAMPAIGN_START = "2019-10-07"
CAMPAIGN_END = "2019-12-31"
CAMPAIGN_RUNS = ("2020-01-15", "2020-02-15", "2020-03-15", "2020-04-15", "2020-05-15")
CAMPAIGN_PRODUCTS = (178, 230, 250, 283)
QUALIFYING_DAYS = 90
ADULT_DAYS = 6570
# Product categories a referrer must hold and that make a friend pre-existing:
# checking, savings, money market, CD, consumer loan, mortgage.
RELATIONSHIP_CATEGORIES = (5, 6, 7, 11, 12, 14)
PREEXISTING_DAYS = 182
FRIEND_AMOUNT = 100
REFERRER_RATE = 50
REFERRER_CAP = 20


def _date(x) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


def _lit(x):
    return F.lit(_date(x)).cast("date")


def referral_owners(customers: DataFrame) -> DataFrame:
    """Normalised referral code -> the customer who hands it out (one per code)."""
    return (
        customers.where(F.col("referral_code").isNotNull())
        .groupBy(norm_code("referral_code").alias("code"))
        .agg(F.min("customer_id").alias("referrer_customer_id"))
    )


def relationship_accounts(accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Accounts in the relationship categories (the category table is 36 fixed rows)."""
    cats = products.where(F.col("category_id").isin(*RELATIONSHIP_CATEGORIES)).select("product_id")
    return accounts.join(F.broadcast(cats), "product_id", "left_semi")


def _adult(birth, open_date):
    return birth.isNotNull() & (F.datediff(F.date_add(open_date, QUALIFYING_DAYS), birth) >= ADULT_DAYS)


def campaign_balances(account_months: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Mean of distinct non-null month rows from each account's open month to as_of."""
    months = (
        account_months.where(F.col("avg_balance").isNotNull() & (F.col("month_date") <= _lit(as_of)))
        .select("account_id", "month_date", "avg_balance")
        .join(accounts.select("account_id", "open_date"), "account_id")
        .where(F.col("month_date") >= F.trunc("open_date", "month"))
        .select("account_id", "month_date", "avg_balance")
        .distinct()
    )
    return months.groupBy("account_id").agg(F.avg("avg_balance").alias("avg_balance"))


def campaign_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Campaign accounts opened in the window, with the referrer of their code."""
    return (
        accounts.where(
            (F.col("promotion_id") == CAMPAIGN_PROMOTION_ID)
            & F.col("open_date").between(_lit(CAMPAIGN_START), _lit(CAMPAIGN_END))
        )
        .withColumn("code", norm_code("promo_code"))
        .join(referral_owners(customers), "code")
    )


def qualified_referrals(
    accounts: DataFrame, customers: DataFrame, products: DataFrame, account_months: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Campaign checking accounts whose friend and referrer meet the rules at as_of."""
    day90 = F.date_add("open_date", QUALIFYING_DAYS)
    candidates = campaign_accounts(accounts, customers).where(
        F.col("product_id").isin(*CAMPAIGN_PRODUCTS)
        & (day90 <= _lit(as_of))
        & (F.col("closed_date").isNull() | (F.col("closed_date") > day90))
    )
    births = customers.select("customer_id", "birth_date")
    friends = candidates.join(
        births.withColumnRenamed("customer_id", "primary_customer_id").withColumnRenamed("birth_date", "friend_birth"),
        "primary_customer_id",
    ).join(
        births.withColumnRenamed("customer_id", "referrer_customer_id").withColumnRenamed("birth_date", "referrer_birth"),
        "referrer_customer_id",
    )
    adults = friends.where(_adult(F.col("friend_birth"), F.col("open_date")) & _adult(F.col("referrer_birth"), F.col("open_date")))
    holding = (
        relationship_accounts(accounts, products)
        .where((F.col("open_date") <= _lit(as_of)) & (F.col("closed_date").isNull() | (F.col("closed_date") >= _lit(as_of))))
        .select(F.col("primary_customer_id").alias("referrer_customer_id"))
        .distinct()
    )
    qualified = adults.join(holding, "referrer_customer_id", "left_semi")
    balances = campaign_balances(account_months, qualified, as_of)
    return qualified.join(balances, "account_id", "left").select(
        "account_id",
        F.col("primary_customer_id").alias("customer_id"),
        "referrer_customer_id",
        "code",
        "product_id",
        "cost_center_id",
        "open_date",
        F.col("avg_balance").cast("decimal(22,6)").alias("avg_balance"),
    )


def preexisting_relationships(accounts: DataFrame, products: DataFrame, referrals: DataFrame, as_of, days=PREEXISTING_DAYS) -> DataFrame:
    """Referred friends who opened another relationship account in the
    ``days`` before as_of on a day other than their qualifying account's."""
    others = (
        relationship_accounts(accounts, products)
        .where(F.col("open_date").between(F.date_sub(_lit(as_of), days), _lit(as_of)))
        .select(
            F.col("primary_customer_id").alias("customer_id"),
            F.col("account_id").alias("other_account_id"),
            F.col("open_date").alias("other_open_date"),
        )
    )
    return (
        referrals.select("customer_id", "account_id", "open_date")
        .join(others, "customer_id")
        .where((F.col("other_account_id") != F.col("account_id")) & (F.col("other_open_date") != F.col("open_date")))
        .groupBy("customer_id")
        .agg(F.min("other_open_date").alias("other_open_date"))
    )


FRIEND_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("account_id", LongType()),
        StructField("as_of", DateType()),
    ]
)


def friend_payouts(referrals: DataFrame, deposits: DataFrame, preexisting: DataFrame, paid: DataFrame | None, as_of, amount=FRIEND_AMOUNT) -> DataFrame:
    """Friends to pay this run: qualified and funded, not pre-existing, not paid
    in an earlier run; one account each (earliest open, then smallest id)."""
    eligible = referrals.join(deposits.select("account_id"), "account_id", "left_semi").join(
        preexisting.select("customer_id"), "customer_id", "left_anti"
    )
    if paid is not None:
        earlier = paid.where(F.col("as_of") < _lit(as_of)).select("customer_id").distinct()
        eligible = eligible.join(earlier, "customer_id", "left_anti")
    first = Window.partitionBy("customer_id").orderBy("open_date", "account_id")
    return (
        eligible.withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") == 1)
        .select(
            "customer_id",
            "account_id",
            "referrer_customer_id",
            "code",
            "product_id",
            "cost_center_id",
            F.col("avg_balance").cast("decimal(18,2)").alias("avg_balance"),
            "open_date",
            F.lit(amount).cast("decimal(18,2)").alias("amount_due"),
            _lit(as_of).alias("as_of"),
        )
    )


def capped_ledger(friends: DataFrame, customers: DataFrame, history: DataFrame | None, as_of, rate=REFERRER_RATE, cap=REFERRER_CAP) -> DataFrame:
    """Referrer payouts of one run: ``rate`` per friend paid this run, never more
    than ``cap`` friends over the campaign; the tally carries the running count."""
    counts = friends.groupBy("referrer_customer_id").agg(F.count(F.lit(1)).cast("int").alias("friends_this_month"))
    if history is not None:
        prior = (
            history.where(F.col("as_of") < _lit(as_of))
            .groupBy("referrer_customer_id")
            .agg(F.max("tally").alias("prior"))
        )
        counts = counts.join(prior, "referrer_customer_id", "left")
    else:
        counts = counts.withColumn("prior", F.lit(None).cast("int"))
    prior = F.coalesce(F.col("prior"), F.lit(0))
    paid = F.least(F.col("friends_this_month"), F.greatest(F.lit(cap) - prior, F.lit(0)))
    codes = customers.select(F.col("customer_id").alias("referrer_customer_id"), norm_code("referral_code").alias("code"))
    return (
        counts.withColumn("paid_friends", paid.cast("int"))
        .where(F.col("paid_friends") > 0)
        .withColumn("tally", (prior + F.col("paid_friends")).cast("int"))
        .join(codes, "referrer_customer_id", "left")
        .select(
            "referrer_customer_id",
            "code",
            "friends_this_month",
            "paid_friends",
            "tally",
            (F.col("paid_friends") * F.lit(rate)).cast("decimal(18,2)").alias("amount_due"),
            _lit(as_of).alias("as_of"),
        )
    )


def flag(cond):
    return F.when(cond, 1).otherwise(0)


def eligibility_report(
    accounts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    account_months: DataFrame,
    transactions: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Every referred campaign account whose referrer holds a relationship
    account, with eligibility, deposit, age, pre-existing and 90-day flags."""
    holders = relationship_accounts(accounts, products).select(F.col("primary_customer_id").alias("referrer_customer_id")).distinct()
    referred = campaign_accounts(accounts, customers).join(holders, "referrer_customer_id", "left_semi")
    referrals = qualified_referrals(accounts, customers, products, account_months, as_of)
    deposits = qualifying_deposits(accounts, transactions, DEPOSIT_SINCE)
    pre = preexisting_relationships(accounts, products, referrals, as_of)
    births = customers.select(F.col("customer_id").alias("primary_customer_id"), F.col("birth_date").alias("friend_birth"))
    day90 = F.date_add("open_date", QUALIFYING_DAYS)
    balances = campaign_balances(account_months, referred, as_of)
    flagged = (
        referred.join(births, "primary_customer_id", "left")
        .join(referrals.select("account_id").withColumn("_qualified", F.lit(1)), "account_id", "left")
        .join(deposits.select("account_id").withColumn("_deposit", F.lit(1)), "account_id", "left")
        .join(pre.select(F.col("customer_id").alias("primary_customer_id")).withColumn("_pre", F.lit(1)), "primary_customer_id", "left")
        .join(balances, "account_id", "left")
    )
    return flagged.select(
        "account_id",
        F.col("primary_customer_id").alias("customer_id"),
        "referrer_customer_id",
        round_half_even(F.col("avg_balance"), 2).cast("double").alias("avg_balance"),
        flag(F.col("_qualified").isNotNull() & F.col("_deposit").isNotNull()).alias("eligible"),
        flag(F.col("_deposit").isNotNull()).alias("deposit_made"),
        flag(_adult(F.col("friend_birth"), F.col("open_date"))).alias("adult"),
        flag(F.col("_pre").isNotNull()).alias("preexisting"),
        flag((F.col("closed_date").isNull() | (F.col("closed_date") > day90)) & (day90 <= _lit(as_of))).alias("open_90"),
    )


# ---------------------------------------------------------------------------
# Queries over a data folder.


def _tables(spark: SparkSession, data_dir: str):
    return {
        name: read_table(spark, data_dir, name)
        for name in ("accounts", "customers", "products", "account_months", "transactions")
    }


def _history_root(spark: SparkSession, data_dir: str, out_root: str | None) -> str:
    return out_root or output_dir(spark, "referrals", input_key(data_dir))


def qualified_referrals_query(spark, data_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, data_dir)
    return qualified_referrals(t["accounts"], t["customers"], t["products"], t["account_months"], as_of)


def preexisting_relationships_query(spark, data_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, data_dir)
    refs = qualified_referrals(t["accounts"], t["customers"], t["products"], t["account_months"], as_of)
    return preexisting_relationships(t["accounts"], t["products"], refs, as_of)


def _friend_rows(spark, t, as_of, root):
    refs = qualified_referrals(t["accounts"], t["customers"], t["products"], t["account_months"], as_of)
    deposits = qualifying_deposits(t["accounts"], t["transactions"], DEPOSIT_SINCE)
    pre = preexisting_relationships(t["accounts"], t["products"], refs, as_of)
    paid = read_history(spark, f"{root}/friend_payouts")
    return friend_payouts(refs, deposits, pre, paid, as_of)


def friend_referral_payouts_query(spark, data_dir, as_of=DEFAULT_AS_OF, out_root=None):
    """Friend payouts of one run, written to the payout history (this run's
    partition replaced) and to a tab-separated payout file; returns the
    stored rows of this run."""
    t = _tables(spark, data_dir)
    root = _history_root(spark, data_dir, out_root)
    rows = _friend_rows(spark, t, as_of, root)
    replace_periods(rows, f"{root}/friend_payouts", "as_of", [_date(as_of)])
    stored = spark.read.schema(rows.schema).parquet(f"{root}/friend_payouts").where(F.col("as_of") == _lit(as_of))
    result = stored.select(
        "customer_id", "account_id", "referrer_customer_id", "code", "product_id", "cost_center_id",
        "avg_balance", "open_date", "amount_due", "as_of",
    )
    write_report_tsv(result, f"{root}/files", _date(as_of), "friend_payouts")
    return result


def referrer_capped_ledger_query(spark, data_dir, as_of=DEFAULT_AS_OF, out_root=None):
    """Referrer ledger of one run, written to the ledger history (this run's
    partition replaced); returns the stored rows of this run."""
    t = _tables(spark, data_dir)
    root = _history_root(spark, data_dir, out_root)
    friends = friend_referral_payouts_query(spark, data_dir, as_of, root)
    history = read_history(spark, f"{root}/referrer_ledger")
    ledger = capped_ledger(friends, t["customers"], history, as_of)
    replace_periods(ledger, f"{root}/referrer_ledger", "as_of", [_date(as_of)])
    stored = spark.read.schema(ledger.schema).parquet(f"{root}/referrer_ledger").where(F.col("as_of") == _lit(as_of))
    return stored.select(
        "referrer_customer_id", "code", "friends_this_month", "paid_friends", "tally", "amount_due", "as_of"
    )


def referral_campaign_payments(spark, data_dir, run_dates=CAMPAIGN_RUNS, out_root=None):
    """Every payment of a whole campaign: its runs one after the other, earliest first.

    The campaign keeps friend payouts and referrer ledger by run date in a
    folder of its own, apart from those of single runs and of campaigns with
    other dates. A run sees only what this campaign's earlier dates left, all
    of which were written anew before it, so a rerun gives the same payments.
    """
    dates = sorted({_date(d) for d in run_dates})
    t = _tables(spark, data_dir)
    root = f"{out_root or output_dir(spark, 'referral_campaigns')}/{input_key(data_dir, *dates)}"
    deposits = materialize(qualifying_deposits(t["accounts"], t["transactions"], DEPOSIT_SINCE).select("account_id"))
    paths = f"{root}/friend_payouts", f"{root}/referrer_ledger"
    payments = []
    for as_of in dates:
        referrals = materialize(qualified_referrals(t["accounts"], t["customers"], t["products"], t["account_months"], as_of))
        known = preexisting_relationships(t["accounts"], t["products"], referrals, as_of)
        friends = friend_payouts(referrals, deposits, known, read_history(spark, paths[0]), as_of)
        replace_periods(friends, paths[0], "as_of", [as_of])
        paid = spark.read.schema(friends.schema).parquet(paths[0]).where(F.col("as_of") == _lit(as_of))
        ledger = capped_ledger(paid, t["customers"], read_history(spark, paths[1]), as_of)
        replace_periods(ledger, paths[1], "as_of", [as_of])
        owed = spark.read.schema(ledger.schema).parquet(paths[1]).where(F.col("as_of") == _lit(as_of))
        payments += [
            paid.select("as_of", F.lit("friend").alias("payee_role"), "customer_id", F.lit(1).alias("friends"), "amount_due"),
            owed.select("as_of", F.lit("referrer"), "referrer_customer_id", "paid_friends", "amount_due"),
        ]
    return reduce(DataFrame.unionAll, payments)


def referral_eligibility_report_query(spark, data_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, data_dir)
    return eligibility_report(t["accounts"], t["customers"], t["products"], t["account_months"], t["transactions"], as_of)


# ---------------------------------------------------------------------------
# DuckDB SQL of the same queries, for as_of 2020-04-15 and an empty payout history.


def referral_sql(as_of=DEFAULT_AS_OF) -> str:
    a = f"DATE '{_date(as_of).isoformat()}'"
    cats = ", ".join(str(c) for c in RELATIONSHIP_CATEGORIES)
    prods = ", ".join(str(p) for p in CAMPAIGN_PRODUCTS)
    return f"""WITH
owners AS (
  SELECT upper(trim(referral_code)) AS code, min(customer_id) AS referrer_customer_id
  FROM customers WHERE referral_code IS NOT NULL GROUP BY 1
),
rel_accounts AS (
  SELECT * FROM accounts WHERE product_id IN (SELECT product_id FROM products WHERE category_id IN ({cats}))
),
campaign AS (
  SELECT a.*, o.code, o.referrer_customer_id FROM accounts a JOIN owners o ON o.code = upper(trim(a.promo_code))
  WHERE a.promotion_id = {CAMPAIGN_PROMOTION_ID} AND a.open_date BETWEEN DATE '{CAMPAIGN_START}' AND DATE '{CAMPAIGN_END}'
),
holding AS (
  SELECT DISTINCT primary_customer_id AS referrer_customer_id FROM rel_accounts
  WHERE open_date <= {a} AND (closed_date IS NULL OR closed_date >= {a})
),
qual AS (
  SELECT c.* FROM campaign c
  JOIN customers f ON f.customer_id = c.primary_customer_id
  JOIN customers r ON r.customer_id = c.referrer_customer_id
  WHERE c.product_id IN ({prods}) AND c.open_date + INTERVAL {QUALIFYING_DAYS} DAY <= {a}
    AND (c.closed_date IS NULL OR c.closed_date > c.open_date + INTERVAL {QUALIFYING_DAYS} DAY)
    AND f.birth_date IS NOT NULL AND date_diff('day', f.birth_date, CAST(c.open_date + INTERVAL {QUALIFYING_DAYS} DAY AS DATE)) >= {ADULT_DAYS}
    AND r.birth_date IS NOT NULL AND date_diff('day', r.birth_date, CAST(c.open_date + INTERVAL {QUALIFYING_DAYS} DAY AS DATE)) >= {ADULT_DAYS}
    AND c.referrer_customer_id IN (SELECT referrer_customer_id FROM holding)
),
bal AS (
  SELECT account_id, CAST(sum(avg_balance) AS DOUBLE) / count(*) AS avg_balance FROM (
    SELECT DISTINCT m.account_id, m.month_date, m.avg_balance FROM account_months m JOIN campaign c ON c.account_id = m.account_id
    WHERE m.avg_balance IS NOT NULL AND m.month_date <= {a} AND m.month_date >= date_trunc('month', c.open_date))
  GROUP BY account_id
),
referrals AS (
  SELECT q.account_id, q.primary_customer_id AS customer_id, q.referrer_customer_id, q.code, q.product_id,
         q.cost_center_id, q.open_date, CAST(b.avg_balance AS DECIMAL(22,6)) AS avg_balance
  FROM qual q LEFT JOIN bal b ON b.account_id = q.account_id
),
deposits AS (
  SELECT t.account_id FROM transactions t JOIN accounts a ON a.account_id = t.account_id
  WHERE t.txn_code = 'ACH_IN' AND t.amount >= 500 AND t.posting_date > DATE '{DEPOSIT_SINCE}'
    AND t.posting_date <= a.open_date + INTERVAL 90 DAY
  GROUP BY t.account_id
),
preexisting AS (
  SELECT r.customer_id, min(o.open_date) AS other_open_date
  FROM referrals r JOIN rel_accounts o ON o.primary_customer_id = r.customer_id
  WHERE o.open_date BETWEEN {a} - INTERVAL {PREEXISTING_DAYS} DAY AND {a}
    AND o.account_id <> r.account_id AND o.open_date <> r.open_date
  GROUP BY r.customer_id
),
friends AS (
  SELECT customer_id, account_id, referrer_customer_id, code, product_id, cost_center_id,
         CAST(avg_balance AS DECIMAL(18,2)) AS avg_balance, open_date,
         CAST({FRIEND_AMOUNT} AS DECIMAL(18,2)) AS amount_due, {a} AS as_of
  FROM (SELECT r.*, row_number() OVER (PARTITION BY r.customer_id ORDER BY r.open_date, r.account_id) AS rn
        FROM referrals r
        WHERE r.account_id IN (SELECT account_id FROM deposits)
          AND r.customer_id NOT IN (SELECT customer_id FROM preexisting))
  WHERE rn = 1
),
ledger AS (
  SELECT f.referrer_customer_id, upper(trim(c.referral_code)) AS code, CAST(count(*) AS INTEGER) AS friends_this_month,
         CAST(least(count(*), {REFERRER_CAP}) AS INTEGER) AS paid_friends,
         CAST(least(count(*), {REFERRER_CAP}) AS INTEGER) AS tally,
         CAST(least(count(*), {REFERRER_CAP}) * {REFERRER_RATE} AS DECIMAL(18,2)) AS amount_due, {a} AS as_of
  FROM friends f LEFT JOIN customers c ON c.customer_id = f.referrer_customer_id
  GROUP BY f.referrer_customer_id, c.referral_code
),
referred AS (
  SELECT * FROM campaign WHERE referrer_customer_id IN (SELECT primary_customer_id FROM rel_accounts)
),
rbal AS (
  SELECT account_id, CAST(sum(avg_balance) AS DOUBLE) / count(*) AS avg_balance FROM (
    SELECT DISTINCT m.account_id, m.month_date, m.avg_balance FROM account_months m JOIN referred c ON c.account_id = m.account_id
    WHERE m.avg_balance IS NOT NULL AND m.month_date <= {a} AND m.month_date >= date_trunc('month', c.open_date))
  GROUP BY account_id
),
report AS (
  SELECT r.account_id, r.primary_customer_id AS customer_id, r.referrer_customer_id,
         CAST(round_even(CAST(b.avg_balance AS DECIMAL(22,6)), 2) AS DOUBLE) AS avg_balance,
         CASE WHEN r.account_id IN (SELECT account_id FROM referrals) AND r.account_id IN (SELECT account_id FROM deposits) THEN 1 ELSE 0 END AS eligible,
         CASE WHEN r.account_id IN (SELECT account_id FROM deposits) THEN 1 ELSE 0 END AS deposit_made,
         CASE WHEN f.birth_date IS NOT NULL AND date_diff('day', f.birth_date, CAST(r.open_date + INTERVAL {QUALIFYING_DAYS} DAY AS DATE)) >= {ADULT_DAYS} THEN 1 ELSE 0 END AS adult,
         CASE WHEN r.primary_customer_id IN (SELECT customer_id FROM preexisting) THEN 1 ELSE 0 END AS preexisting,
         CASE WHEN (r.closed_date IS NULL OR r.closed_date > r.open_date + INTERVAL {QUALIFYING_DAYS} DAY)
                   AND r.open_date + INTERVAL {QUALIFYING_DAYS} DAY <= {a} THEN 1 ELSE 0 END AS open_90
  FROM referred r LEFT JOIN customers f ON f.customer_id = r.primary_customer_id
  LEFT JOIN rbal b ON b.account_id = r.account_id
)
"""


# DuckDB SQL: qualified referrals at the default as_of.
QUALIFIED_REFERRALS_SQL = referral_sql() + " SELECT * FROM referrals"
# DuckDB SQL: pre-existing friends at the default as_of.
PREEXISTING_RELATIONSHIPS_SQL = referral_sql() + " SELECT * FROM preexisting"
# DuckDB SQL: friend payouts of a first run at the default as_of.
FRIEND_REFERRAL_PAYOUTS_SQL = referral_sql() + " SELECT * FROM friends"
# DuckDB SQL: referrer ledger of a first run at the default as_of.
REFERRER_CAPPED_LEDGER_SQL = referral_sql() + " SELECT * FROM ledger"
# DuckDB SQL: full eligibility report at the default as_of.
REFERRAL_ELIGIBILITY_REPORT_SQL = referral_sql() + " SELECT * FROM report"
