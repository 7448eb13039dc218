"""Incrementally maintained sales aggregates: new rows are added and replaced rows are retracted.

Retraction must be exact, but a floating-point sum cannot recover from a NaN or a very large amount.
In-range amounts are therefore summed as decimals, and out-of-range amounts are counted by value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwatch.operators.snapshots import TALLY_KEYS
from tillwatch.schemas import DOUBLE, LONG, TEXT, build_schema

_ORDINARY_AMOUNT = 1e12
_EXACT_SUM = DecimalType(38, 12)
LEDGER = build_schema(
    country_code=TEXT,
    status=TEXT,
    product=TEXT,
    odd_amount=DOUBLE,
    orders=LONG,
    priced=LONG,
    exact_sum=_EXACT_SUM,
)


def ledger_postings(orders: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Return ledger postings that add ``orders``, or retract them when ``sign`` is -1."""
    amount = F.col("amount")
    in_range = F.abs(amount) < _ORDINARY_AMOUNT
    return orders.select(
        *TALLY_KEYS,
        F.when(~in_range, amount).alias("odd_amount"),
        F.lit(sign).alias("orders"),
        (amount.isNotNull().cast("int") * sign).alias("priced"),
        F.when(in_range, amount * sign).cast(_EXACT_SUM).alias("exact_sum"),
    )


def replacement_postings(stored: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return ledger postings for upserting ``verdicts``, skipping any that are no newer than their ``stored`` row."""
    version = F.struct("message_id", *TALLY_KEYS, "amount")
    latest = verdicts.groupBy("order_id").agg(F.max(version).alias("new"))
    joined = latest.join(
        stored.select("order_id", version.alias("old")), "order_id", "left"
    )
    old, new = F.col("old"), F.col("new")
    upserts = joined.where(
        old["message_id"].isNull() | (old["message_id"] < new["message_id"])
    )
    signed_versions = F.array_compact(
        F.array(new.withField("sign", F.lit(1)), old.withField("sign", F.lit(-1)))
    )
    return ledger_postings(upserts.select(F.inline(signed_versions)), F.col("sign"))


def aggregate_ledger(postings: DataFrame) -> DataFrame:
    """Sum ledger postings and drop groups whose net order count is zero."""
    sums = (F.sum(name).alias(name) for name in ("orders", "priced", "exact_sum"))
    return (
        postings.groupBy(*TALLY_KEYS, "odd_amount")
        .agg(*sums)
        .where(F.col("orders") != 0)
    )


def ledger_tally(ledger: DataFrame) -> DataFrame:
    """Convert a ledger to the input schema of ``total_entries``."""
    amount = F.coalesce(
        F.col("odd_amount") * F.col("orders"), F.col("exact_sum").cast("double")
    )
    return ledger.select(
        *TALLY_KEYS, "orders", F.when(F.col("priced") > 0, amount).alias("amount")
    )
