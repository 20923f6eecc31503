"""Monthly new-relationship report.

For a cohort month c (M3, M2 or M1 before ``as_of``) the report finds the
households that opened their first consumer checking account in c, then
flags what else they bought up to the horizon (the last day of M1), and sums
that per associate and store.

Every step is a DataFrame plan over the warehouse tables: date literals from
the reporting calendar reach the Parquet scans, existence tests are semi- and
anti-joins (never key lists pulled to the driver), and the sixteen holding
flags come from one conditional aggregate over a union of holding rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..functions.columns import created_date, norm_code, round_half_even
from ..session import input_key, materialize, output_dir
from ..sources.history import replace_periods, write_report_tsv
from ..sources.tables import read_table
from .calendar import CohortWindow, cohort_window
from .xref import TYPED_XREF_CTE, load_typed_xref

DEFAULT_AS_OF = "2020-07-15"

# Consumer checking products that open a new relationship.
CHECKING_PRODUCTS = (178, 208, 250, 283)
# Product types of consumer checking (for prior relationships).
CONSUMER_CHECKING_TYPES = (2, 6)
# Holder roles that make a customer an owner of the account.
HOLDER_ROLES = ("INDIVIDUAL", "JOINT (OR)")
# Roles that conflict when two or more sit on one qualifying account.
CONFLICT_ROLES = ("INDIVIDUAL", "TRUST", "TRUSTEE")
# Product families by product id; 243 is both a CD and a savings product.
PRODUCT_FAMILIES = {
    "cd": (188, 190, 193, 226, 238, 243, 255),
    "savings": (189, 200, 243, 248, 258),
    "money_market": (175, 202, 222, 240, 244, 246, 284),
    "loan": (11, 25, 26, 280),
    "mortgage": (12,),
}
# Reporting groups of consumer loans in the monthly loan rows.
CONSUMER_LOAN_GROUPS = (12, 16)
# Service ids of customer enrolments.
SERVICE_IDS = {
    7: "bill_pay",
    21: "debit_card",
    22: "direct_deposit",
    38: "safe_box",
    51: "mobile",
    56: "online_statements",
}
# Workbook-only products that count as services.
XREF_SERVICES = {"QDCX": "online_banking", "GOTO": "goto_service"}
# Workbook product codes of credit cards, and warehouse products of cash cards.
CREDIT_CARD_CODES = ("01", "17")
CASH_CARD_PRODUCTS = (275, 276, 277)

CORE_FLAGS = ["checking_open", "cd", "savings", "money_market", "loan", "mortgage"]
HOLDING_FLAGS = CORE_FLAGS + [
    "bill_pay",
    "debit_card",
    "direct_deposit",
    "safe_box",
    "mobile",
    "online_statements",
    "online_banking",
    "goto_service",
    "credit_card",
    "cash_card",
]

COHORT_COLUMNS = [
    "cohort_month",
    "report_label",
    "household_id",
    "customer_id",
    "account_id",
    "cost_center_id",
    "associate_id",
    "open_date",
    "status",
    "avg_balance",
]

FLAG_COLUMNS = [
    "cohort_month",
    "report_label",
    "household_id",
    "customer_id",
    "account_id",
    "cost_center_id",
    "associate_id",
    *HOLDING_FLAGS,
    "total_services",
]


@dataclass
class BankTables:
    """Lazy handles on the warehouse tables a report reads."""

    products: DataFrame
    customers: DataFrame
    accounts: DataFrame
    xref: DataFrame
    household_months: DataFrame
    account_months: DataFrame
    customer_services: DataFrame


def bank_tables(spark: SparkSession, data_dir: str) -> BankTables:
    customers = read_table(spark, data_dir, "customers")
    return BankTables(
        products=read_table(spark, data_dir, "products"),
        customers=customers,
        accounts=read_table(spark, data_dir, "accounts"),
        xref=load_typed_xref(spark, data_dir),
        household_months=read_table(spark, data_dir, "household_months"),
        account_months=read_table(spark, data_dir, "account_months"),
        customer_services=read_table(spark, data_dir, "customer_services"),
    )


def _lit_date(d):
    return F.lit(d).cast("date")


@dataclass(frozen=True)
class Cohorts:
    """The cohort months a run reports on, as literal bounds (for scan
    pruning) and as a calendar DataFrame with one row per cohort month."""

    windows: tuple[CohortWindow, ...]

    @property
    def first(self):
        return min(w.cohort.first_day for w in self.windows)

    @property
    def last(self):
        return max(w.cohort.last_day for w in self.windows)

    @property
    def horizon(self):
        return self.windows[0].horizon

    @property
    def m1_snapshot(self):
        return self.windows[0].m1.snapshot_date

    def snapshots(self, *which: str) -> list:
        out = set()
        for w in self.windows:
            for name in which:
                out.add({"c": w.cohort, "p": w.prior, "p2": w.prior2}[name].snapshot_date)
        return sorted(out)

    def calendar(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                w.cohort.first_day,
                w.cohort.last_day,
                w.cohort.snapshot_date,
                w.cohort.label,
                w.prior.first_day,
                w.prior.snapshot_date,
                w.prior2.snapshot_date,
                w.horizon,
            )
            for w in self.windows
        ]
        schema = (
            "cohort_month date, c_last date, c_snap date, report_label string, "
            "p_first date, p_snap date, p2_snap date, horizon date"
        )
        # One row per cohort month (at most three): a bounded broadcast side.
        return F.broadcast(spark.createDataFrame(rows, schema))


def cohorts_for(as_of, months=(3,)) -> Cohorts:
    windows = tuple(cohort_window(as_of, n) for n in months)
    if len({w.horizon for w in windows}) != 1:
        raise ValueError("cohorts of one run share the horizon")
    return Cohorts(windows)


def with_xref_slice(t: BankTables, cohorts: Cohorts) -> BankTables:
    """The tables with the typed cross-reference cut to what the cohorts read:
    snapshots from the earliest prior month to the horizon, and credit cards
    of any snapshot. Each later step asks for its own snapshots, which are
    partitions of the store."""
    start = min(w.prior.first_day for w in cohorts.windows)
    sliced = t.xref.where(
        F.col("snapshot_date").between(_lit_date(start), _lit_date(cohorts.horizon)) | F.col("product_code").isin(*CREDIT_CARD_CODES)
    )
    return BankTables(
        products=t.products,
        customers=t.customers,
        accounts=t.accounts,
        xref=sliced,
        household_months=t.household_months,
        account_months=t.account_months,
        customer_services=t.customer_services,
    )


def _xref_at(xref: DataFrame, snapshots: list) -> DataFrame:
    """Typed cross-reference rows of some snapshots, with the account key as a long."""
    return xref.where(F.col("snapshot_date").isin(*[_lit_date(s) for s in snapshots])).withColumn(
        "xref_account_id", F.col("account_key").try_cast("long")
    )


def qualifying_accounts(t: BankTables, cc: Cohorts) -> DataFrame:
    """Consumer checking opened in a cohort month, open at its end, with its
    primary individual or joint holders at that month's snapshot, status at
    the horizon and mean balance from the cohort month to the horizon."""
    spark = t.accounts.sparkSession
    cal = cc.calendar(spark)
    accounts = (
        t.accounts.where(
            F.col("product_id").isin(*CHECKING_PRODUCTS)
            & (F.col("datasource_id") == 1)
            & F.col("open_date").between(_lit_date(cc.first), _lit_date(cc.last))
        )
        .select("account_id", "cost_center_id", "associate_id", "open_date", "closed_date")
        .withColumn("cohort_month", F.trunc("open_date", "month"))
        .join(cal.select("cohort_month", "c_last", "c_snap", "horizon"), "cohort_month")
        .where(F.col("closed_date").isNull() | (F.col("closed_date") > F.col("c_last")))
    )
    holders = (
        _xref_at(t.xref, cc.snapshots("c"))
        .where((F.col("primary_code") == "P") & F.col("role").isin(*HOLDER_ROLES))
        .select(F.col("xref_account_id").alias("account_id"), F.col("snapshot_date").alias("c_snap"), "customer_id", "household_id")
        .distinct()
    )
    months = (
        t.account_months.where(
            F.col("month_date").between(_lit_date(cc.first), _lit_date(cc.horizon)) & F.col("avg_balance").isNotNull()
        )
        .select("account_id", "month_date", "avg_balance")
        .join(accounts.select("account_id", "cohort_month"), "account_id")
        .where(F.col("month_date") >= F.col("cohort_month"))
        .distinct()
    )
    balances = months.groupBy("account_id", "cohort_month").agg(F.avg("avg_balance").alias("avg_balance"))
    closed = F.col("closed_date").isNotNull() & (F.col("closed_date") <= F.col("horizon"))
    return (
        accounts.join(holders, ["account_id", "c_snap"])
        .join(balances, ["account_id", "cohort_month"], "left")
        .select(
            "cohort_month",
            "account_id",
            "customer_id",
            "household_id",
            "cost_center_id",
            "associate_id",
            "open_date",
            F.when(closed, "Closed").otherwise("Open").alias("status"),
            F.when(closed, F.datediff("closed_date", "open_date")).otherwise(F.lit(90)).alias("days_open"),
            F.col("avg_balance").cast("decimal(22,6)").alias("avg_balance"),
        )
    )


def prior_relationships(t: BankTables, cc: Cohorts) -> DataFrame:
    """Customers and households that already held consumer checking before
    each cohort month: in the prior month's snapshot and unclosed (or closed
    from the prior month's start to the cohort month's end), or in the cohort
    month's snapshot as open and opened before it."""
    cal = cc.calendar(t.accounts.sparkSession)
    checking = (
        t.accounts.where(F.col("datasource_id") == 1)
        .join(
            F.broadcast(t.products.where(F.col("type_id").isin(*CONSUMER_CHECKING_TYPES)).select("product_id")),
            "product_id",
            "left_semi",
        )
        .select("account_id", F.col("open_date").alias("account_open_date"), "closed_date")
    )
    roles = cal.select(
        "cohort_month",
        "c_last",
        "p_first",
        F.explode(
            F.array(
                F.struct(F.col("p_snap").alias("snap"), F.lit("prior").alias("kind")),
                F.struct(F.col("c_snap").alias("snap"), F.lit("cohort").alias("kind")),
            )
        ).alias("r"),
    ).select("cohort_month", "c_last", "p_first", F.col("r.snap").alias("snapshot_date"), F.col("r.kind").alias("kind"))
    rows = (
        _xref_at(t.xref, cc.snapshots("p", "c"))
        .withColumnRenamed("xref_account_id", "account_id")
        .join(checking, "account_id")
        .join(F.broadcast(roles), "snapshot_date")
    )
    held_in_prior = (F.col("kind") == "prior") & (
        F.col("closed_date").isNull() | F.col("closed_date").between(F.col("p_first"), F.col("c_last"))
    )
    opened_before = (
        (F.col("kind") == "cohort") & (F.col("open_closed_code") == "O") & (F.col("account_open_date") < F.col("cohort_month"))
    )
    return (
        rows.where((held_in_prior | opened_before) & F.col("customer_id").isNotNull() & F.col("household_id").isNotNull())
        .select("cohort_month", "customer_id", "household_id")
        .distinct()
    )


def base_households(t: BankTables, cc: Cohorts) -> DataFrame:
    """Retail consumer or mixed households holding checking at each cohort snapshot."""
    cal = cc.calendar(t.household_months.sparkSession)
    return (
        t.household_months.where(
            F.col("snapshot_date").isin(*[_lit_date(s) for s in cc.snapshots("c")])
            & (F.lower(F.trim("line_of_business")) == "retail banking")
            & (F.col("has_checking") == 1)
            & F.lower(F.trim("household_type")).isin("consumer", "mixed")
        )
        .join(cal.select("cohort_month", F.col("c_snap").alias("snapshot_date")), "snapshot_date")
        .select("cohort_month", "household_id")
        .distinct()
    )


def role_conflicts(t: BankTables, cc: Cohorts, qualifying: DataFrame | None = None) -> DataFrame:
    """Households whose qualifying account carries two or more of the
    individual, trust and trustee roles at the cohort snapshot."""
    cal = cc.calendar(t.xref.sparkSession)
    qualifying = qualifying if qualifying is not None else qualifying_accounts(t, cc)
    keys = qualifying.select("cohort_month", "account_id", "household_id").distinct()
    roles = (
        _xref_at(t.xref, cc.snapshots("c"))
        .where(F.col("role").isin(*CONFLICT_ROLES))
        .select(F.col("xref_account_id").alias("account_id"), "role", "snapshot_date")
        .join(cal.select("cohort_month", F.col("c_snap").alias("snapshot_date")), "snapshot_date")
        .join(keys.select("cohort_month", "account_id").distinct(), ["cohort_month", "account_id"], "left_semi")
        .groupBy("cohort_month", "account_id")
        .agg(F.sort_array(F.collect_set("role")).alias("roles"))
        .where(F.size("roles") >= 2)
    )
    return keys.join(roles, ["cohort_month", "account_id"]).select(
        "cohort_month", "household_id", "account_id", F.array_join("roles", ", ").alias("roles")
    )


def lapsed_or_active(t: BankTables, cc: Cohorts) -> DataFrame:
    """Retail households holding checking in the month before the cohort month
    (active), or holding it two months before and not one month before
    (lapsed). A missing row or null flag is not 'not holding'."""
    cal = cc.calendar(t.household_months.sparkSession)
    snaps = cal.select(
        "cohort_month",
        F.explode(
            F.array(
                F.struct(F.col("p_snap").alias("snap"), F.lit(1).alias("back")),
                F.struct(F.col("p2_snap").alias("snap"), F.lit(2).alias("back")),
            )
        ).alias("s"),
    ).select("cohort_month", F.col("s.snap").alias("snapshot_date"), F.col("s.back").alias("back"))
    retail = t.household_months.where(
        F.col("snapshot_date").isin(*[_lit_date(s) for s in cc.snapshots("p", "p2")])
        & (F.lower(F.trim("line_of_business")) == "retail banking")
    ).join(F.broadcast(snaps), "snapshot_date")
    at1, at2 = F.col("back") == 1, F.col("back") == 2
    flags = retail.groupBy("cohort_month", "household_id").agg(
        F.max(at1 & (F.col("has_checking") == 1)).alias("active"),
        F.max(at1 & (F.col("has_checking") == 0)).alias("dropped"),
        F.max(at2 & (F.col("has_checking") == 1)).alias("held_before"),
    )
    return flags.where(F.col("active") | (F.col("held_before") & F.col("dropped"))).select(
        "cohort_month", "household_id", F.when(F.col("active"), "active").otherwise("lapsed").alias("status")
    )


def new_relationship_cohort(t: BankTables, cc: Cohorts) -> DataFrame:
    """New checking households of each cohort month, one account each."""
    cal = cc.calendar(t.accounts.sparkSession)
    qualifying = qualifying_accounts(t, cc)
    prior = prior_relationships(t, cc)
    remaining = qualifying.join(
        prior.select("cohort_month", "household_id").distinct(), ["cohort_month", "household_id"], "left_anti"
    ).join(prior.select("cohort_month", "customer_id").distinct(), ["cohort_month", "customer_id"], "left_anti")
    first = Window.partitionBy("cohort_month", "household_id").orderBy("open_date", "account_id", "customer_id")
    one = remaining.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")
    keys = ["cohort_month", "household_id"]
    return (
        one.join(base_households(t, cc), keys, "left_semi")
        .join(role_conflicts(t, cc, qualifying).select(*keys), keys, "left_anti")
        .join(lapsed_or_active(t, cc).select(*keys), keys, "left_anti")
        .join(cal.select("cohort_month", "report_label"), "cohort_month")
        .select(*COHORT_COLUMNS)
    )


def _families(spark: SparkSession) -> DataFrame:
    rows = [(pid, fam) for fam, ids in PRODUCT_FAMILIES.items() for pid in ids]
    schema = StructType([StructField("product_id", IntegerType(), False), StructField("family", StringType(), False)])
    return spark.createDataFrame(rows, schema)


def product_holdings(t: BankTables, cc: Cohorts, cohort: DataFrame) -> DataFrame:
    """Deposit and loan accounts cohort customers opened from the cohort month
    to the horizon and still hold at the horizon, by product family."""
    start, end = _lit_date(cc.first), _lit_date(cc.horizon)
    spark = cohort.sparkSession
    owners = (
        _xref_at(t.xref, [cc.m1_snapshot])
        .where(F.col("role").isin(*HOLDER_ROLES) & F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
    )
    people = cohort.select("cohort_month", "household_id", "customer_id").join(owners, "customer_id", "left_semi")
    opened = (
        t.accounts.where(
            F.col("open_date").between(start, end) & (F.col("closed_date").isNull() | (F.col("closed_date") > end))
        )
        # The family table has 27 fixed rows.
        .join(F.broadcast(_families(spark)), "product_id")
        .select(F.col("primary_customer_id").alias("customer_id"), "account_id", "family", "open_date")
    )
    held = people.join(opened, "customer_id").where(F.col("open_date") >= F.col("cohort_month"))
    loan_months = t.account_months.where(
        F.col("month_date").between(start, end) & F.col("reporting_group_id").between(*CONSUMER_LOAN_GROUPS)
    ).select("account_id", "month_date")
    loans = (
        held.where(F.col("family") == "loan")
        .join(loan_months, "account_id")
        .where(F.col("month_date") >= F.col("cohort_month"))
        .drop("month_date")
    )
    cols = ["cohort_month", "household_id", "account_id", "family", "open_date"]
    return held.where(F.col("family") != "loan").select(*cols).unionByName(loans.select(*cols)).distinct()


def _service_name(c):
    expr = None
    for sid, name in SERVICE_IDS.items():
        expr = F.when(c == sid, name) if expr is None else expr.when(c == sid, name)
    return expr


def service_enrolments(t: BankTables, cc: Cohorts, cohort: DataFrame) -> DataFrame:
    """Services cohort customers enrolled in from the cohort month to the
    horizon, plus online banking and bill service from the workbooks, by household."""
    start, end = _lit_date(cc.first), _lit_date(cc.horizon)
    enrolled = (
        t.customer_services.where(F.col("service_id").isin(*SERVICE_IDS))
        .withColumn("created_on", created_date("created"))
        .where(F.col("created_on").between(start, end))
        .select("customer_id", "created_on", _service_name(F.col("service_id")).alias("service"))
    )
    by_customer = (
        cohort.select("cohort_month", "household_id", "customer_id")
        .join(enrolled, "customer_id")
        .where(F.col("created_on") >= F.col("cohort_month"))
    )
    xref_services = t.xref.where(
        F.col("snapshot_date").between(start, end)
        & F.col("product_code").isin(*XREF_SERVICES)
        & (F.col("open_closed_code") == "O")
        & F.col("open_date").between(start, end)
    ).select(
        "household_id",
        "snapshot_date",
        "open_date",
        F.when(F.col("product_code") == "QDCX", XREF_SERVICES["QDCX"]).otherwise(XREF_SERVICES["GOTO"]).alias("service"),
    )
    by_household = (
        cohort.select("cohort_month", "household_id")
        .distinct()
        .join(xref_services, "household_id")
        .where((F.col("snapshot_date") >= F.col("cohort_month")) & (F.col("open_date") >= F.col("cohort_month")))
    )
    return (
        by_customer.select("cohort_month", "household_id", "service")
        .unionByName(by_household.select("cohort_month", "household_id", "service"))
        .distinct()
    )


def card_holdings(t: BankTables, cc: Cohorts, cohort: DataFrame) -> DataFrame:
    """Credit cards opened by cohort households (workbooks, any snapshot) and
    cash cards last received by cohort customers, from the cohort month to the horizon."""
    start, end = _lit_date(cc.first), _lit_date(cc.horizon)
    credit = t.xref.where(F.col("product_code").isin(*CREDIT_CARD_CODES) & F.col("open_date").between(start, end)).select(
        "household_id", F.col("open_date").alias("card_date")
    )
    credit_rows = (
        cohort.select("cohort_month", "household_id")
        .distinct()
        .join(credit, "household_id")
        .where(F.col("card_date") >= F.col("cohort_month"))
        .groupBy("cohort_month", "household_id")
        .agg(F.min("card_date").alias("card_open_date"))
        .withColumn("card_type", F.lit("credit_card"))
    )
    cash = t.accounts.where(
        F.col("product_id").isin(*CASH_CARD_PRODUCTS) & F.col("last_received_date").between(start, end)
    ).select(F.col("primary_customer_id").alias("customer_id"), F.col("last_received_date").alias("card_date"))
    cash_rows = (
        cohort.select("cohort_month", "household_id", "customer_id")
        .join(cash, "customer_id")
        .where(F.col("card_date") >= F.col("cohort_month"))
        .groupBy("cohort_month", "household_id")
        .agg(F.min("card_date").alias("card_open_date"))
        .withColumn("card_type", F.lit("cash_card"))
    )
    cols = ["cohort_month", "household_id", "card_type", "card_open_date"]
    return credit_rows.select(*cols).unionByName(cash_rows.select(*cols))


def holding_flags(t: BankTables, cc: Cohorts, cohort: DataFrame | None = None) -> DataFrame:
    """Sixteen 0/1 holding flags and total services per cohort household.

    Holdings, services and cards become (household, flag) rows; one grouped
    conditional aggregate turns them into flag columns. Households with closed
    checking and no core product are dropped.
    """
    cohort = cohort if cohort is not None else new_relationship_cohort(t, cc)
    # One row per new household: small, and read by four branches below.
    cohort = materialize(cohort)
    opened = cohort.select("cohort_month", "household_id", F.col("open_date").alias("_checking_open_date"))
    products = (
        product_holdings(t, cc, cohort)
        .join(opened, ["cohort_month", "household_id"])
        .where(F.col("open_date") >= F.col("_checking_open_date"))
        .select("cohort_month", "household_id", F.col("family").alias("flag"))
    )
    services = service_enrolments(t, cc, cohort).select("cohort_month", "household_id", F.col("service").alias("flag"))
    cards = (
        card_holdings(t, cc, cohort)
        .join(opened, ["cohort_month", "household_id"])
        .where((F.col("card_type") == "cash_card") | (F.col("card_open_date") >= F.col("_checking_open_date")))
        .select("cohort_month", "household_id", F.col("card_type").alias("flag"))
    )
    held = products.unionByName(services).unionByName(cards)
    other_flags = HOLDING_FLAGS[1:]
    per_household = held.groupBy("cohort_month", "household_id").agg(
        *[F.max(F.when(F.col("flag") == f, 1).otherwise(0)).alias(f) for f in other_flags]
    )
    flagged = cohort.join(per_household, ["cohort_month", "household_id"], "left").select(
        *[c for c in COHORT_COLUMNS if c not in ("open_date", "status", "avg_balance")],
        F.when(F.col("status") == "Open", 1).otherwise(0).alias("checking_open"),
        *[F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f) for f in other_flags],
    )
    total = sum((F.col(f) for f in HOLDING_FLAGS[1:]), F.col(HOLDING_FLAGS[0]))
    core_any = sum((F.col(f) for f in CORE_FLAGS[1:]), F.col(CORE_FLAGS[0]))
    return flagged.withColumn("total_services", total.cast("int")).where(core_any > 0).select(*FLAG_COLUMNS)


def cross_sell_ratio(flags: DataFrame, snapshot_date) -> DataFrame:
    """Services per new household for each associate (trimmed, upper-cased;
    null is its own group), rounded half-even to 2 places."""
    return (
        flags.groupBy(norm_code("associate_id").alias("associate"))
        .agg(F.count(F.lit(1)).alias("households"), F.sum("total_services").cast("long").alias("services"))
        .select(
            "associate",
            "households",
            "services",
            round_half_even(F.col("services") / F.col("households"), 2).alias("ratio"),
            _lit_date(snapshot_date).alias("snapshot_date"),
        )
    )


def product_penetration(flags: DataFrame) -> DataFrame:
    """Households holding each of the sixteen flags, per associate."""
    per = flags.groupBy(norm_code("associate_id").alias("associate")).agg(
        F.count(F.lit(1)).alias("households"), *[F.sum(f).cast("long").alias(f) for f in HOLDING_FLAGS]
    )
    stacked = ", ".join(f"'{f}', `{f}`" for f in HOLDING_FLAGS)
    return per.select(
        "associate", "households", F.expr(f"stack({len(HOLDING_FLAGS)}, {stacked}) as (flag, holders)")
    ).select("associate", "flag", F.col("holders").cast("long").alias("holders"), "households")


def unit_report(flags: DataFrame, report_date, store_allow: DataFrame | None = None) -> DataFrame:
    """New households and services per store (cost centre) and per associate."""
    stores = flags.where(F.col("cost_center_id").isNotNull()).withColumn("unit", F.col("cost_center_id").cast("string"))
    if store_allow is not None:
        # The allow-list is a fixed list of stores.
        stores = stores.join(F.broadcast(store_allow.select(F.col("unit").cast("string")).distinct()), "unit", "left_semi")
    associates = flags.withColumn("unit", norm_code("associate_id")).where(F.col("unit").isNotNull())

    def summarise(df: DataFrame, level: str) -> DataFrame:
        return df.groupBy("unit").agg(
            F.count(F.lit(1)).alias("households"), F.sum("total_services").cast("long").alias("services")
        ).select(F.lit(level).alias("level"), "unit", _lit_date(report_date).alias("report_date"), "households", "services")

    return summarise(stores, "store").unionByName(summarise(associates, "associate"))


def reconcile(actual: DataFrame, expected: DataFrame, key: str = "household_id") -> DataFrame:
    """Each key in either set, with its membership and match kind."""
    a = actual.select(key).distinct().withColumn("in_actual", F.lit(True))
    e = expected.select(key).distinct().withColumn("in_expected", F.lit(True))
    both = a.join(e, key, "full_outer").select(
        key, F.coalesce("in_actual", F.lit(False)).alias("in_actual"), F.coalesce("in_expected", F.lit(False)).alias("in_expected")
    )
    return both.withColumn(
        "kind",
        F.when(F.col("in_actual") & F.col("in_expected"), "match")
        .when(F.col("in_actual"), "false_positive")
        .otherwise("false_negative"),
    )


def reconciliation_summary(recon: DataFrame) -> DataFrame:
    """Counts of each kind and the error rate (false positives + false
    negatives over the expected population)."""
    agg = recon.agg(
        F.sum(F.when(F.col("kind") == "match", 1).otherwise(0)).cast("long").alias("matches"),
        F.sum(F.when(F.col("kind") == "false_positive", 1).otherwise(0)).cast("long").alias("false_positives"),
        F.sum(F.when(F.col("kind") == "false_negative", 1).otherwise(0)).cast("long").alias("false_negatives"),
        F.sum(F.col("in_expected").cast("int")).cast("long").alias("expected"),
    )
    return agg.withColumn(
        "error_rate", F.try_divide(F.col("false_positives") + F.col("false_negatives"), F.col("expected").cast("double"))
    )


# ---------------------------------------------------------------------------
# Queries over a data folder: functions of (spark, data_dir).


def _setup(spark: SparkSession, data_dir: str, as_of, n: int):
    cc = cohorts_for(as_of, (n,))
    return with_xref_slice(bank_tables(spark, data_dir), cc), cc


def base_households_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3):
    return base_households(bank_tables(spark, data_dir), cohorts_for(as_of, (n,)))


def qualifying_checking_accounts_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3):
    t, cc = _setup(spark, data_dir, as_of, n)
    return qualifying_accounts(t, cc)


def prior_checking_relationships_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3):
    t, cc = _setup(spark, data_dir, as_of, n)
    return prior_relationships(t, cc)


def household_role_conflicts_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3):
    t, cc = _setup(spark, data_dir, as_of, n)
    return role_conflicts(t, cc)


def lapsed_or_active_households_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3):
    return lapsed_or_active(bank_tables(spark, data_dir), cohorts_for(as_of, (n,)))


def new_relationship_cohort_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3):
    t, cc = _setup(spark, data_dir, as_of, n)
    return new_relationship_cohort(t, cc)


def household_product_holdings_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3):
    t, cc = _setup(spark, data_dir, as_of, n)
    return product_holdings(t, cc, new_relationship_cohort(t, cc))


def household_service_enrolments_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3):
    t, cc = _setup(spark, data_dir, as_of, n)
    return service_enrolments(t, cc, new_relationship_cohort(t, cc))


def household_card_holdings_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3):
    t, cc = _setup(spark, data_dir, as_of, n)
    return card_holdings(t, cc, new_relationship_cohort(t, cc))


def household_holding_flags_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3):
    t, cc = _setup(spark, data_dir, as_of, n)
    return holding_flags(t, cc)


def associate_cross_sell_ratio_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3):
    t, cc = _setup(spark, data_dir, as_of, n)
    return cross_sell_ratio(holding_flags(t, cc), cc.windows[0].cohort.snapshot_date)


def associate_product_penetration_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3):
    t, cc = _setup(spark, data_dir, as_of, n)
    return product_penetration(holding_flags(t, cc))


def store_unit_report_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3, store_allow=None, out_root=None):
    """Unit report rows; also writes one tab-separated file per level under
    ``<out_root>/<yyyy>/<MM Mon>/``."""
    t, cc = _setup(spark, data_dir, as_of, n)
    snapshot = cc.windows[0].cohort.snapshot_date
    report = materialize(unit_report(holding_flags(t, cc), snapshot, store_allow))
    root = out_root or output_dir(spark, "unit_reports", input_key(data_dir))
    for level in ("store", "associate"):
        write_report_tsv(report.where(F.col("level") == level), root, snapshot, f"{level}_report")
    return report


def cohort_reconciliation_query(spark, data_dir, as_of=DEFAULT_AS_OF, n=3, out_root=None):
    """Households of the cohort against the legacy new-this-month flag; the
    summary row (counts, error rate) is written beside the report files."""
    t, cc = _setup(spark, data_dir, as_of, n)
    w = cc.windows[0]
    actual = new_relationship_cohort(t, cc)
    expected = t.household_months.where(
        (F.col("snapshot_date") == _lit_date(w.cohort.snapshot_date)) & (norm_code("new_this_month") == "Y")
    )
    recon = reconcile(actual, expected)
    root = out_root or output_dir(spark, "reconciliation", input_key(data_dir))
    reconciliation_summary(recon).withColumn("cohort_month", _lit_date(w.cohort.first_day)).write.mode(
        "overwrite"
    ).parquet(f"{root}/{w.cohort.first_day.isoformat()}")
    return recon


def new_relationship_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_root=None) -> DataFrame:
    """Flagged cohort households of M3, M2 and M1, all against the M1 horizon,
    computed in one plan with the cohort month as a column.

    Writes the household history partitioned by cohort month (a rerun
    overwrites those partitions), the M3 account history, the M3 associate
    cross-sell and penetration tables, and the store and associate files.
    Returns the stored history rows of the three cohort months.
    """
    root = out_root or output_dir(spark, "new_relationships", input_key(data_dir))
    cc = cohorts_for(as_of, (3, 2, 1))
    t = with_xref_slice(bank_tables(spark, data_dir), cc)
    report = holding_flags(t, cc)
    first_days = [w.cohort.first_day for w in cc.windows]
    replace_periods(report, f"{root}/households", "cohort_month", first_days)
    stored = spark.read.schema(report.schema).parquet(f"{root}/households")
    months = [_lit_date(day) for day in first_days]
    result = stored.where(F.col("cohort_month").isin(*months)).select(*FLAG_COLUMNS)

    m3 = cc.windows[0]
    m3_flags = result.where(F.col("cohort_month") == months[0])
    accounts = m3_flags.select("cohort_month", "household_id", "customer_id", "account_id", "cost_center_id", "associate_id")
    replace_periods(accounts, f"{root}/accounts", "cohort_month", first_days[:1])
    for name, table in (
        ("cross_sell_ratio", cross_sell_ratio(m3_flags, m3.cohort.snapshot_date)),
        ("product_penetration", product_penetration(m3_flags)),
    ):
        replace_periods(table.withColumn("cohort_month", months[0]), f"{root}/{name}", "cohort_month", first_days[:1])
    units = unit_report(m3_flags, m3.cohort.snapshot_date)
    for level in ("store", "associate"):
        write_report_tsv(units.where(F.col("level") == level), f"{root}/files", m3.cohort.snapshot_date, f"{level}_report")
    return result


# ---------------------------------------------------------------------------
# DuckDB SQL of the same queries (the tables registered as views), for as_of 2020-07-15
# and cohort M3, mirroring the plans above step by step.


def _d(x) -> str:
    return f"DATE '{x.isoformat()}'"


def _ids(xs) -> str:
    return ", ".join(str(x) for x in xs)


def _strs(xs) -> str:
    return ", ".join(f"'{x}'" for x in xs)


def cohort_sql(as_of=DEFAULT_AS_OF, n: int = 3) -> str:
    """CTE chain of one cohort month in DuckDB SQL, ending in ``flags``."""
    w = cohort_window(as_of, n)
    c, p, p2 = w.cohort, w.prior, w.prior2
    fam_rows = ", ".join(f"({pid}, '{fam}')" for fam, ids in PRODUCT_FAMILIES.items() for pid in ids)
    svc_case = " ".join(f"WHEN {sid} THEN '{name}'" for sid, name in SERVICE_IDS.items())
    return f"""WITH {TYPED_XREF_CTE},
qacc AS (
  SELECT account_id, cost_center_id, associate_id, open_date, closed_date FROM accounts
  WHERE product_id IN ({_ids(CHECKING_PRODUCTS)}) AND datasource_id = 1
    AND open_date BETWEEN {_d(c.first_day)} AND {_d(c.last_day)}
    AND (closed_date IS NULL OR closed_date > {_d(c.last_day)})
),
qholders AS (
  SELECT DISTINCT TRY_CAST(account_key AS BIGINT) AS account_id, customer_id, household_id FROM xref
  WHERE snapshot_date = {_d(c.snapshot_date)} AND primary_code = 'P' AND role IN ({_strs(HOLDER_ROLES)})
),
qbal AS (
  SELECT account_id, CAST(SUM(avg_balance) AS DOUBLE) / COUNT(*) AS avg_balance FROM (
    SELECT DISTINCT account_id, month_date, avg_balance FROM account_months
    WHERE month_date BETWEEN {_d(c.first_day)} AND {_d(w.horizon)} AND avg_balance IS NOT NULL
      AND account_id IN (SELECT account_id FROM qacc)) GROUP BY account_id
),
qualifying AS (
  SELECT {_d(c.first_day)} AS cohort_month, a.account_id, h.customer_id, h.household_id, a.cost_center_id,
         a.associate_id, a.open_date,
         CASE WHEN a.closed_date IS NOT NULL AND a.closed_date <= {_d(w.horizon)} THEN 'Closed' ELSE 'Open' END AS status,
         CASE WHEN a.closed_date IS NOT NULL AND a.closed_date <= {_d(w.horizon)}
              THEN CAST(a.closed_date - a.open_date AS INTEGER) ELSE 90 END AS days_open,
         CAST(b.avg_balance AS DECIMAL(22,6)) AS avg_balance
  FROM qacc a JOIN qholders h ON h.account_id = a.account_id LEFT JOIN qbal b ON b.account_id = a.account_id
),
checking AS (
  SELECT account_id, open_date AS account_open_date, closed_date FROM accounts
  WHERE datasource_id = 1 AND product_id IN (SELECT product_id FROM products WHERE type_id IN ({_ids(CONSUMER_CHECKING_TYPES)}))
),
prior AS (
  SELECT DISTINCT {_d(c.first_day)} AS cohort_month, x.customer_id, x.household_id
  FROM xref x JOIN checking k ON k.account_id = TRY_CAST(x.account_key AS BIGINT)
  WHERE x.customer_id IS NOT NULL AND x.household_id IS NOT NULL AND (
    (x.snapshot_date = {_d(p.snapshot_date)} AND (k.closed_date IS NULL OR k.closed_date BETWEEN {_d(p.first_day)} AND {_d(c.last_day)}))
    OR (x.snapshot_date = {_d(c.snapshot_date)} AND x.open_closed_code = 'O' AND k.account_open_date < {_d(c.first_day)}))
),
base AS (
  SELECT DISTINCT {_d(c.first_day)} AS cohort_month, household_id FROM household_months
  WHERE snapshot_date = {_d(c.snapshot_date)} AND lower(trim(line_of_business)) = 'retail banking'
    AND has_checking = 1 AND lower(trim(household_type)) IN ('consumer', 'mixed')
),
conflict_roles AS (
  SELECT TRY_CAST(account_key AS BIGINT) AS account_id,
         array_to_string(list_sort(list_distinct(list(role))), ', ') AS roles,
         count(DISTINCT role) AS n_roles
  FROM xref WHERE snapshot_date = {_d(c.snapshot_date)} AND role IN ({_strs(CONFLICT_ROLES)})
  GROUP BY 1
),
conflicts AS (
  SELECT DISTINCT {_d(c.first_day)} AS cohort_month, q.household_id, q.account_id, r.roles
  FROM (SELECT DISTINCT account_id, household_id FROM qualifying) q JOIN conflict_roles r ON r.account_id = q.account_id
  WHERE r.n_roles >= 2
),
hm_retail AS (
  SELECT * FROM household_months WHERE lower(trim(line_of_business)) = 'retail banking'
    AND snapshot_date IN ({_d(p.snapshot_date)}, {_d(p2.snapshot_date)})
),
lapsed AS (
  SELECT {_d(c.first_day)} AS cohort_month, household_id,
         CASE WHEN active THEN 'active' ELSE 'lapsed' END AS status FROM (
    SELECT household_id,
      coalesce(bool_or(snapshot_date = {_d(p.snapshot_date)} AND has_checking = 1), false) AS active,
      coalesce(bool_or(snapshot_date = {_d(p.snapshot_date)} AND has_checking = 0), false) AS dropped,
      coalesce(bool_or(snapshot_date = {_d(p2.snapshot_date)} AND has_checking = 1), false) AS held_before
    FROM hm_retail GROUP BY household_id)
  WHERE active OR (held_before AND dropped)
),
remaining AS (
  SELECT * FROM qualifying q
  WHERE NOT EXISTS (SELECT 1 FROM prior p WHERE p.household_id = q.household_id)
    AND NOT EXISTS (SELECT 1 FROM prior p WHERE p.customer_id = q.customer_id)
),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY open_date, account_id, customer_id) AS rn
                 FROM remaining) WHERE rn = 1
),
cohort AS (
  SELECT cohort_month, '{c.label}' AS report_label, household_id, customer_id, account_id, cost_center_id,
         associate_id, open_date, status, avg_balance
  FROM one o
  WHERE household_id IN (SELECT household_id FROM base)
    AND NOT EXISTS (SELECT 1 FROM conflicts x WHERE x.household_id = o.household_id)
    AND NOT EXISTS (SELECT 1 FROM lapsed l WHERE l.household_id = o.household_id)
),
families(product_id, family) AS (VALUES {fam_rows}),
owners AS (
  SELECT DISTINCT customer_id FROM xref
  WHERE snapshot_date = {_d(w.m1.snapshot_date)} AND role IN ({_strs(HOLDER_ROLES)}) AND customer_id IS NOT NULL
),
loan_ok AS (
  SELECT DISTINCT account_id FROM account_months
  WHERE month_date BETWEEN {_d(c.first_day)} AND {_d(w.horizon)}
    AND reporting_group_id BETWEEN {CONSUMER_LOAN_GROUPS[0]} AND {CONSUMER_LOAN_GROUPS[1]}
),
holdings AS (
  SELECT DISTINCT co.cohort_month, co.household_id, a.account_id, f.family, a.open_date
  FROM cohort co JOIN accounts a ON a.primary_customer_id = co.customer_id
  JOIN families f ON f.product_id = a.product_id
  WHERE co.customer_id IN (SELECT customer_id FROM owners)
    AND a.open_date BETWEEN {_d(c.first_day)} AND {_d(w.horizon)}
    AND (a.closed_date IS NULL OR a.closed_date > {_d(w.horizon)})
    AND (f.family <> 'loan' OR a.account_id IN (SELECT account_id FROM loan_ok))
),
svc_parsed AS (
  SELECT customer_id, service_id,
    CASE WHEN regexp_full_match(created, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?')
           THEN CAST(try_strptime(substr(created, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE)
         WHEN regexp_full_match(created, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
           THEN CAST(try_strptime(created, '%m/%d/%Y %H:%M') AS DATE) END AS created_on
  FROM customer_services WHERE service_id IN ({_ids(SERVICE_IDS)})
),
services AS (
  SELECT DISTINCT co.cohort_month, co.household_id, CASE s.service_id {svc_case} END AS service
  FROM cohort co JOIN svc_parsed s ON s.customer_id = co.customer_id
  WHERE s.created_on BETWEEN {_d(c.first_day)} AND {_d(w.horizon)}
  UNION
  SELECT DISTINCT co.cohort_month, co.household_id,
         CASE WHEN x.product_code = 'QDCX' THEN 'online_banking' ELSE 'goto_service' END
  FROM cohort co JOIN xref x ON x.household_id = co.household_id
  WHERE x.snapshot_date BETWEEN {_d(c.first_day)} AND {_d(w.horizon)} AND x.product_code IN ('QDCX', 'GOTO')
    AND x.open_closed_code = 'O' AND x.open_date BETWEEN {_d(c.first_day)} AND {_d(w.horizon)}
),
cards AS (
  SELECT co.cohort_month, co.household_id, 'credit_card' AS card_type, min(x.open_date) AS card_open_date
  FROM cohort co JOIN xref x ON x.household_id = co.household_id
  WHERE x.product_code IN ({_strs(CREDIT_CARD_CODES)}) AND x.open_date BETWEEN {_d(c.first_day)} AND {_d(w.horizon)}
  GROUP BY 1, 2
  UNION ALL
  SELECT co.cohort_month, co.household_id, 'cash_card', min(a.last_received_date)
  FROM cohort co JOIN accounts a ON a.primary_customer_id = co.customer_id
  WHERE a.product_id IN ({_ids(CASH_CARD_PRODUCTS)}) AND a.last_received_date BETWEEN {_d(c.first_day)} AND {_d(w.horizon)}
  GROUP BY 1, 2
),
held AS (
  SELECT h.cohort_month, h.household_id, h.family AS flag FROM holdings h JOIN cohort co USING (cohort_month, household_id)
  WHERE h.open_date >= co.open_date
  UNION ALL SELECT cohort_month, household_id, service FROM services
  UNION ALL
  SELECT k.cohort_month, k.household_id, k.card_type FROM cards k JOIN cohort co USING (cohort_month, household_id)
  WHERE k.card_type = 'cash_card' OR k.card_open_date >= co.open_date
),
flag_rows AS (
  SELECT co.cohort_month, co.report_label, co.household_id, co.customer_id, co.account_id, co.cost_center_id,
         co.associate_id, CASE WHEN co.status = 'Open' THEN 1 ELSE 0 END AS checking_open,
         {", ".join(f"CAST(coalesce(max(CASE WHEN h.flag = '{f}' THEN 1 ELSE 0 END), 0) AS INTEGER) AS {f}" for f in HOLDING_FLAGS[1:])}
  FROM cohort co LEFT JOIN held h ON h.cohort_month = co.cohort_month AND h.household_id = co.household_id
  GROUP BY ALL
),
flags AS (
  SELECT *, CAST({" + ".join(HOLDING_FLAGS)} AS INTEGER) AS total_services FROM flag_rows
  WHERE {" + ".join(CORE_FLAGS)} > 0
)"""


_M3 = cohort_window(DEFAULT_AS_OF, 3)

# DuckDB SQL: base households of M3.
BASE_HOUSEHOLDS_SQL = cohort_sql() + " SELECT * FROM base"
# DuckDB SQL: qualifying checking accounts of M3.
QUALIFYING_CHECKING_ACCOUNTS_SQL = cohort_sql() + " SELECT * FROM qualifying"
# DuckDB SQL: prior checking holders of M3.
PRIOR_CHECKING_RELATIONSHIPS_SQL = cohort_sql() + " SELECT * FROM prior"
# DuckDB SQL: role conflicts of M3.
HOUSEHOLD_ROLE_CONFLICTS_SQL = cohort_sql() + " SELECT * FROM conflicts"
# DuckDB SQL: lapsed or active households of M3.
LAPSED_OR_ACTIVE_HOUSEHOLDS_SQL = cohort_sql() + " SELECT * FROM lapsed"
# DuckDB SQL: new-relationship households of M3.
NEW_RELATIONSHIP_COHORT_SQL = cohort_sql() + " SELECT * FROM cohort"
# DuckDB SQL: product holdings of the M3 cohort.
HOUSEHOLD_PRODUCT_HOLDINGS_SQL = cohort_sql() + " SELECT * FROM holdings"
# DuckDB SQL: service enrolments of the M3 cohort.
HOUSEHOLD_SERVICE_ENROLMENTS_SQL = cohort_sql() + " SELECT * FROM services"
# DuckDB SQL: card holdings of the M3 cohort.
HOUSEHOLD_CARD_HOLDINGS_SQL = cohort_sql() + " SELECT cohort_month, household_id, card_type, card_open_date FROM cards"
# DuckDB SQL: holding flags of the M3 cohort.
HOUSEHOLD_HOLDING_FLAGS_SQL = cohort_sql() + " SELECT * FROM flags"
# DuckDB SQL: associate cross-sell ratios of the M3 cohort.
ASSOCIATE_CROSS_SELL_RATIO_SQL = cohort_sql() + f"""
SELECT upper(trim(associate_id)) AS associate, count(*) AS households, CAST(sum(total_services) AS BIGINT) AS services,
       round_even(sum(total_services) / count(*), 2) AS ratio, DATE '{_M3.cohort.snapshot_date.isoformat()}' AS snapshot_date
FROM flags GROUP BY 1"""
# DuckDB SQL: associate product penetration of the M3 cohort.
ASSOCIATE_PRODUCT_PENETRATION_SQL = cohort_sql() + " " + " UNION ALL ".join(
    f"SELECT upper(trim(associate_id)) AS associate, '{f}' AS flag, CAST(sum({f}) AS BIGINT) AS holders, "
    f"count(*) AS households FROM flags GROUP BY 1"
    for f in HOLDING_FLAGS
)
# DuckDB SQL: store and associate unit report of the M3 cohort.
STORE_UNIT_REPORT_SQL = cohort_sql() + f"""
SELECT 'store' AS level, CAST(cost_center_id AS VARCHAR) AS unit, DATE '{_M3.cohort.snapshot_date.isoformat()}' AS report_date,
       count(*) AS households, CAST(sum(total_services) AS BIGINT) AS services
FROM flags WHERE cost_center_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'associate', upper(trim(associate_id)), DATE '{_M3.cohort.snapshot_date.isoformat()}', count(*),
       CAST(sum(total_services) AS BIGINT)
FROM flags WHERE associate_id IS NOT NULL GROUP BY 2"""
# DuckDB SQL: reconciliation of the M3 cohort against the legacy flag.
COHORT_RECONCILIATION_SQL = cohort_sql() + f""",
expected AS (
  SELECT DISTINCT household_id FROM household_months
  WHERE snapshot_date = DATE '{_M3.cohort.snapshot_date.isoformat()}' AND upper(trim(new_this_month)) = 'Y'
),
actual AS (SELECT DISTINCT household_id FROM cohort)
SELECT coalesce(a.household_id, e.household_id) AS household_id, a.household_id IS NOT NULL AS in_actual,
       e.household_id IS NOT NULL AS in_expected,
       CASE WHEN a.household_id IS NOT NULL AND e.household_id IS NOT NULL THEN 'match'
            WHEN a.household_id IS NOT NULL THEN 'false_positive' ELSE 'false_negative' END AS kind
FROM actual a FULL OUTER JOIN expected e ON a.household_id = e.household_id"""


def new_relationship_report_sql(as_of=DEFAULT_AS_OF) -> str:
    parts = []
    for n in (3, 2, 1):
        parts.append(f"({cohort_sql(as_of, n)} SELECT * FROM flags)")
    return " UNION ALL ".join(parts)


# DuckDB SQL: the three cohorts of the monthly report.
NEW_RELATIONSHIP_REPORT_SQL = new_relationship_report_sql()
