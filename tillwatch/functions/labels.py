"""Display names, sales zones and colour bands."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.schemas import APPROVED, BLOCKED

# Dashboard display names for country codes and statuses.
COUNTRY_NAMES = {
    "AR": "Argentina",
    "BR": "Brasil",
    "CO": "Colombia",
    "CR": "Costa Rica",
    "GT": "Guatemala",
    "HN": "Honduras",
    "MX": "México",
    "PE": "Perú",
    "US": "USA",
}
CHART_STATUS_NAMES = {APPROVED: "Aprobada", BLOCKED: "Fraude Bloqueado"}
TABLE_STATUS_NAMES = {APPROVED: "APROBADO", BLOCKED: "FRAUDE BLOQUEADO"}

# Sales zone by country code. Unlisted countries default to OTHER_ZONE.
ZONES = {"US": "us-ca", "CA": "us-ca", "ES": "es-fr", "FR": "es-fr"}
OTHER_ZONE = "rest"

# Thresholds as (inclusive lower bound, colour). Values below the first threshold get BASE_COLOUR.
BASE_COLOUR = "green"
AMOUNT_THRESHOLDS = ((100, "yellow"), (500, "red"))
REVENUE_THRESHOLDS = ((50_000, "yellow"), (80_000, "green"))
ORDER_COUNT_THRESHOLDS = ((500, "yellow"), (1_000, "green"))
TICKET_THRESHOLDS = ((50, "yellow"), (80, "green"))


def _look_up(key: Column, mapping: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair)), key
    )


def label(value: Column, display_names: Mapping[str, str]) -> Column:
    """Return the display name of ``value``, falling back to the value itself."""
    return F.coalesce(_look_up(value, display_names), value)


def zone(country_code: Column, zones: Mapping[str, str] = ZONES) -> Column:
    """Map a country code to its sales zone."""
    return F.coalesce(_look_up(country_code, zones), F.lit(OTHER_ZONE))


def threshold_colour(value: Column, thresholds: Sequence[tuple[float, str]]) -> Column:
    """Return the colour of the highest threshold that ``value`` meets. Null and NaN get ``BASE_COLOUR``."""
    result = F.lit(BASE_COLOUR)
    for lower_bound, colour in sorted(thresholds):
        result = F.when((value >= lower_bound) & ~F.isnan(value), colour).otherwise(
            result
        )
    return result


def amount_band(amount: Column) -> Column:
    """Return the colour band for an order amount, or null if the amount is null or NaN."""
    return F.when(
        amount.isNotNull() & ~F.isnan(amount),
        threshold_colour(amount, AMOUNT_THRESHOLDS),
    )
