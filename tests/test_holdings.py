"""What cohort households hold, on small tables made up for the tests."""

from datetime import date

import pytest

from ledgerline.plans import cohorts

COHORT = cohorts.cohorts_for("2020-07-15", (3,))
MONTH = COHORT.first
SNAPSHOT = COHORT.snapshots("c")[0]
BEFORE, WITHIN = date(2020, 3, 31), date(2020, 5, 4)
XREF = (
    "account_key string, customer_id long, household_id long, role string, product_code string, "
    "open_closed_code string, open_date date, snapshot_date date"
)
ACCOUNTS = (
    "account_id long, primary_customer_id long, product_id int, open_date date, closed_date date, last_received_date date"
)


@pytest.fixture(scope="module")
def households(spark):
    return spark.createDataFrame(
        [(MONTH, 1, 10), (MONTH, 2, 20)], "cohort_month date, household_id long, customer_id long"
    )


def bank(**tables):
    names = ("products", "customers", "accounts", "xref", "household_months", "account_months", "customer_services")
    return cohorts.BankTables(**{name: tables.get(name) for name in names})


def test_conflicts_need_two_roles_on_one_account(spark):
    def row(account, role, day=SNAPSHOT):
        return (account, None, None, role, None, None, None, day)

    xref = spark.createDataFrame(
        [row("7", "TRUSTEE"), row("7", "INDIVIDUAL"), row("7", "INDIVIDUAL"), row("8", "TRUST"), row("8", "TRUSTEE", BEFORE), row("x", "TRUST")],
        XREF,
    )
    qualifying = spark.createDataFrame([(MONTH, 7, 1), (MONTH, 8, 2)], "cohort_month date, account_id long, household_id long")
    found = cohorts.role_conflicts(bank(xref=xref, accounts=qualifying), COHORT, qualifying).collect()
    assert [tuple(r) for r in found] == [(MONTH, 1, 7, "INDIVIDUAL, TRUSTEE")]


def test_products_opened_since_the_cohort_month_and_still_held(spark, households):
    savings = cohorts.PRODUCT_FAMILIES["savings"][0]
    loan = cohorts.PRODUCT_FAMILIES["loan"][0]
    owner = (None, 10, 1, "INDIVIDUAL", None, None, None, COHORT.m1_snapshot)
    accounts = [
        (1, 10, savings, WITHIN, None, None),
        (2, 10, savings, BEFORE, None, None),
        (3, 10, savings, WITHIN, date(2020, 6, 1), None),
        (4, 10, loan, WITHIN, None, None),
        (5, 10, loan, WITHIN, None, None),
        (6, 20, savings, WITHIN, None, None),
    ]
    months = [(4, date(2020, 5, 31), 12), (4, date(2020, 6, 30), 12), (5, date(2020, 5, 31), 99)]
    tables = bank(
        xref=spark.createDataFrame([owner], XREF),
        accounts=spark.createDataFrame(accounts, ACCOUNTS),
        account_months=spark.createDataFrame(months, "account_id long, month_date date, reporting_group_id int"),
    )
    held = cohorts.product_holdings(tables, COHORT, households)
    assert sorted((r.household_id, r.account_id, r.family) for r in held.collect()) == [(1, 1, "savings"), (1, 4, "loan")]


def test_services_of_customers_and_of_households(spark, households):
    service, name = next(iter(cohorts.SERVICE_IDS.items()))
    enrolled = [(10, service, "2020-05-04 10:00:00"), (10, service, "05/05/2020 09:30"), (20, service, "2020-03-31 10:00:00"), (20, service, "N/A")]
    online = [
        (None, None, 2, None, "QDCX", "O", WITHIN, COHORT.m1_snapshot),
        (None, None, 1, None, "QDCX", "C", WITHIN, COHORT.m1_snapshot),
        (None, None, 1, None, "GOTO", "O", BEFORE, COHORT.m1_snapshot),
    ]
    tables = bank(
        xref=spark.createDataFrame(online, XREF),
        customer_services=spark.createDataFrame(enrolled, "customer_id long, service_id int, created string"),
    )
    found = cohorts.service_enrolments(tables, COHORT, households)
    assert sorted((r.household_id, r.service) for r in found.collect()) == [(1, name), (2, "online_banking")]


def test_first_card_of_each_kind(spark, households):
    cards = [(None, None, 1, None, "01", None, day, BEFORE) for day in (date(2020, 6, 2), WITHIN, BEFORE)]
    cash = [(1, 20, cohorts.CASH_CARD_PRODUCTS[0], BEFORE, None, WITHIN), (2, 10, cohorts.CASH_CARD_PRODUCTS[0], BEFORE, None, BEFORE)]
    tables = bank(xref=spark.createDataFrame(cards, XREF), accounts=spark.createDataFrame(cash, ACCOUNTS))
    found = cohorts.card_holdings(tables, COHORT, households)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(1, "credit_card", WITHIN), (2, "cash_card", WITHIN)]
