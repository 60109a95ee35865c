"""Cardholder spending reports at monthly and transaction grain.

Monthly reports aggregate before applying window functions, so even a fleet account has only one row per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.dates import minutes_between, month_index, year_and_month
from tillstream.functions.money import positive_usd, total
from tillstream.functions.numbers import safe_divide
from tillstream.functions.text import all_non_empty
from tillstream.operators.ordered import ordered
from tillstream.operators.payments import accepted, filter_parseable
from tillstream.schema import CARD_KEY


def monthly_statements(txns: DataFrame) -> DataFrame:
    """Aggregate purchases, refunds and running net spend per card and month, across all channels."""
    amount = F.col("amount_usd")
    valid_txns = filter_parseable(
        txns.filter(
            all_non_empty(*CARD_KEY) & rules.is_error_free() & rules.is_not_fraud()
        ),
        "txn_date",
        "amount_usd",
    )
    monthly_totals = (
        valid_txns.filter(amount != 0)
        .groupBy(*CARD_KEY, *year_and_month("txn_date"))
        .agg(
            F.count_if(amount > 0).alias("purchase_count"),
            total(positive_usd()).alias("purchase_usd"),
            F.count_if(amount < 0).alias("refund_count"),
            total(F.when(amount < 0, -amount)).alias("refund_usd"),
            total(amount).alias("net_usd"),
        )
    )
    running_window = Window.partitionBy(CARD_KEY).orderBy("year", "month")
    return monthly_totals.withColumn(
        "running_net_usd", F.sum("net_usd").over(running_window)
    )


def cohort_retention(txns: DataFrame) -> DataFrame:
    """Compute monthly active users, spend and retention for cohorts defined by first payment month."""
    payments = filter_parseable(
        accepted(txns.filter(all_non_empty("user_id"))), "txn_date"
    )
    user_months = (
        payments.groupBy("user_id", F.trunc("txn_date", "month").alias("month"))
        .agg(F.sum("amount_usd").alias("spent"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    offset = (month_index("month") - month_index("cohort_month")).alias("month_offset")
    return (
        user_months.groupBy("cohort_month", offset)
        .agg(F.count("*").alias("active_users"), total("spent").alias("total_usd"))
        .withColumn(
            "cohort_users",
            F.min_by("active_users", "month_offset").over(
                Window.partitionBy("cohort_month")
            ),
        )
        .withColumn(
            "retention", safe_divide(F.col("active_users"), F.col("cohort_users"))
        )
    )


def recurring_charges(txns: DataFrame, min_months: int = 4) -> DataFrame:
    """Find runs of at least `min_months` consecutive months in which a merchant charged a card the same amount."""
    charge_key = [*CARD_KEY, "merchant_name", "amount_usd"]
    charges = filter_parseable(
        txns.filter(all_non_empty(*CARD_KEY, "merchant_name") & rules.is_error_free()),
        "txn_date",
        "amount_usd",
    )
    monthly_charges = (
        charges.filter(rules.has_positive_amount())
        .groupBy(*charge_key, month_index("txn_date").alias("month"))
        .agg(
            F.min("txn_date").alias("first"),
            F.max("txn_date").alias("last"),
            F.count("*").alias("charges"),
        )
    )
    # Gaps and islands: the month index minus the row number is constant across consecutive months.
    run_id = F.col("month") - F.row_number().over(
        Window.partitionBy(charge_key).orderBy("month")
    )
    runs = (
        monthly_charges.withColumns(
            {"run": run_id, "months": F.count("*").over(Window.partitionBy(charge_key))}
        )
        .filter(F.col("months") >= min_months)
        .groupBy(*charge_key, "run")
        .agg(
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
            F.count("*").alias("month_count"),
            F.sum("charges").alias("charge_count"),
        )
    )
    return runs.filter(F.col("month_count") >= min_months).drop("run")


def match_refunds(txns: DataFrame) -> DataFrame:
    """Match each refund to the latest unmatched purchase with the same card, merchant and absolute amount.

    Matching is LIFO. A running sum gives each row its stack depth, and purchases and refunds alternate at any
    given depth, so a refund's purchase is the previous row at that depth. This avoids a self-join.
    """
    amount = F.col("amount_usd")
    valid_txns = filter_parseable(
        txns.filter(all_non_empty(*CARD_KEY, "merchant_name") & rules.is_error_free()),
        "txn_ts",
        "amount_usd",
    )
    entries = valid_txns.filter(amount != 0).select(
        *CARD_KEY,
        "merchant_name",
        F.abs(amount).alias("size"),
        "txn_ts",
        (amount < 0).alias("is_refund"),
        "record_id"
    )
    is_refund = F.col("is_refund")
    matched = (
        ordered(
            entries,
            [*CARD_KEY, "merchant_name", "size"],
            ["txn_ts", "is_refund", "record_id"],
            txns.select(CARD_KEY),
        )
        .running_sum("balance", F.when(is_refund, -1).otherwise(1))
        .with_column("depth", F.col("balance") + is_refund.cast("int"))
        .previous("purchase", F.struct("record_id", "txn_ts"), within=("depth",))
        .rows()
    )
    return matched.filter(is_refund).select(
        F.col("record_id").alias("refund_id"),
        F.col("size").alias("refund_usd"),
        F.col("purchase.record_id").alias("purchase_id"),
        minutes_between("purchase.txn_ts", "txn_ts").alias("minutes_between"),
    )
