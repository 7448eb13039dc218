"""The country risk list: defaults, change history and risk lookups for orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import total
from tillwatch.functions.times import MICROS, MINUTE, micros_between
from tillwatch.operators.validation import accepted, validate_risk_updates
from tillwatch.runtime.workspace import materialize
from tillwatch.skew.as_of import AsOfLookup, join_as_of
from tillwatch.skew.hot_keys import materialize_unless_small
from tillwatch.skew.ordered_groups import PrecedingAggregate, OrderedGroups
from tillwatch.skew.versions import latest_per_key

# Default risky and allowed countries, seeded into the risk list at startup.
SEEDED_RISKY = ("CL", "NI", "PA", "SV")
SEEDED_ALLOWED = ("AR", "BR", "CO", "CR", "GT", "HN", "MX", "PE", "US")


def with_defaults(flags: DataFrame, force_risky: bool = True) -> DataFrame:
    """Merge the startup defaults into the risk list, keeping the previous flag as ``was_risk``.

    Defaults fill in missing country codes. With ``force_risky``, risky defaults also override stored flags.
    """
    codes = F.explode(F.lit([*SEEDED_RISKY, *SEEDED_ALLOWED])).alias("country_code")
    defaults = flags.sparkSession.range(1, numPartitions=1).select(codes)
    is_seeded_risky = F.col("country_code").isin(*SEEDED_RISKY)
    flag = (is_seeded_risky & F.lit(force_risky)) | F.coalesce(
        "is_risk", is_seeded_risky
    )
    merged = flags.join(defaults, "country_code", "full")
    return merged.select(
        "country_code", flag.alias("is_risk"), F.col("is_risk").alias("was_risk")
    )


def list_history(flags: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the valid updates with the stored flags, which become initial entries with a null ``changed_at``."""
    return accepted(validate_risk_updates(updates)).unionByName(
        flags, allowMissingColumns=True
    )


def with_list_entry(orders: DataFrame, risk_list: DataFrame) -> DataFrame:
    """Add ``is_listed`` and ``is_risk``; a country that is not listed is not risky."""
    joined = orders.join(
        risk_list.select("country_code", "is_risk"), "country_code", "left"
    )
    return joined.withColumns(
        {
            "is_listed": F.col("is_risk").isNotNull(),
            "is_risk": F.coalesce("is_risk", F.lit(False)),
        }
    )


def with_risk_flag(orders: DataFrame, risk_list: DataFrame) -> DataFrame:
    """Add ``is_risk`` from the current risk list."""
    return with_list_entry(orders, risk_list).drop("is_listed")


def allowed_orders(orders: DataFrame, risk_list: DataFrame) -> DataFrame:
    """Return the orders whose country is not flagged as risky."""
    return orders.join(risk_list.where("is_risk"), "country_code", "left_anti")


def risk_lookup(history: DataFrame) -> AsOfLookup:
    """Build a point-in-time lookup from the risk list history."""
    return AsOfLookup(history, "country_code", "changed_at", ties=["update_id"])


def with_risk_flag_as_of(
    orders: DataFrame, lookup: AsOfLookup, timestamp_col: str
) -> DataFrame:
    """Add ``is_risk`` as of each order's timestamp, and the ``update_id`` that set it."""
    return lookup.join(orders, timestamp_col).fillna({"is_risk": False})


def orders_per_update(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Count ``governed_orders`` per ``update_id``: orders placed from its country while the update was in effect."""
    flagged = with_risk_flag_as_of(
        orders.select("country_code", "ordered_at"), risk_lookup(history), "ordered_at"
    )
    return flagged.groupBy("update_id").agg(F.count("*").alias("governed_orders"))


def filter_flag_changes(history: DataFrame) -> DataFrame:
    """Return the entries that change a country's risk flag, with the ``period_no`` they start or end."""

    def group_by_country(entries: DataFrame) -> OrderedGroups:
        return OrderedGroups.of(
            materialize_unless_small(entries), ["country_code"], ["changed_at"]
        )

    deduplicated = latest_per_key(
        history, ["country_code", "changed_at"], ["update_id"]
    )
    with_previous = group_by_country(deduplicated).before_each_row(
        previous=PrecedingAggregate.max(F.struct("changed_at", "is_risk"))
    )
    changes = with_previous.where(
        F.col("is_risk") != F.coalesce("previous.is_risk", F.lit(False))
    )
    starts_period = F.col("is_risk").cast("long")
    counted = group_by_country(changes).before_each_row(
        listings=PrecedingAggregate.sum(starts_period)
    )
    return counted.select(
        "country_code",
        "changed_at",
        "is_risk",
        (F.col("listings") + starts_period).alias("period_no"),
    )


def period_impact(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Return each continuous period in which a country was flagged as risky, with totals for the orders blocked."""
    changes = materialize(filter_flag_changes(history))
    period_keys = ["country_code", "period_no"]
    periods = changes.groupBy(*period_keys).agg(
        F.max(F.when(F.col("is_risk"), F.col("changed_at"))).alias("listed_from"),
        F.max(F.when(~F.col("is_risk"), F.col("changed_at"))).alias("listed_until"),
    )
    projected = orders.select("country_code", "user_id", "amount", "ordered_at")
    blocked = join_as_of(
        projected, changes, "country_code", at="ordered_at", since="changed_at"
    ).where("is_risk")
    impact = blocked.groupBy(*period_keys).agg(
        F.count("*").alias("blocked_orders"),
        F.count_distinct("user_id").alias("blocked_users"),
        total("amount").alias("blocked_amount"),
    )
    metrics = ("blocked_orders", "blocked_users", "blocked_amount")
    return periods.join(impact, period_keys, "left").withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in metrics}
    )


def find_evasions(
    flagged_orders: DataFrame, within_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Return orders from an allowed country placed shortly after the same account's attempt from a risky country."""
    orders = flagged_orders.select(
        "seq", "user_id", "country_code", "ordered_at", "is_risk"
    )
    risky_attempt = F.when(
        F.col("is_risk"), F.struct("ordered_at", "seq", "country_code")
    )
    with_last_attempt = OrderedGroups.of(
        orders, ["user_id"], ["ordered_at", "seq"]
    ).before_each_row(risky=PrecedingAggregate.max(risky_attempt))
    gap_micros = micros_between("risky.ordered_at", "ordered_at")
    return with_last_attempt.where(
        ~F.col("is_risk") & (gap_micros <= within_seconds * MICROS)
    ).select(
        "seq",
        "user_id",
        "country_code",
        F.col("risky.seq").alias("risky_seq"),
        F.col("risky.country_code").alias("risky_country"),
        gap_micros.alias("gap_micros"),
    )
