"""Persistent list of risk countries that can be updated while screening runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.risk import risk_lookup, with_defaults
from tillwatch.operators.validation import accepted, validate_risk_updates, field_errors
from tillwatch.runtime.overlap import meanwhile
from tillwatch.schemas import FIELD_ERROR, RISK_FLAG, RISK_UPDATE, build_schema
from tillwatch.skew.as_of import AsOfLookup
from tillwatch.skew.hot_keys import coalesce_if_tiny
from tillwatch.skew.versions import latest_per_key
from tillwatch.sources.commits import COMMIT
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.logs import AppendLog


class RiskList:
    """Per-country risk flags, with full version history for point-in-time screening.

    Initial and seeded flags have no timestamp and apply from the start of history. Timestamped updates
    take precedence, so a country removed from the list is not added back on restart.
    """

    def __init__(self, spark: SparkSession, path: str):
        keys = ["country_code"]
        version_columns = ["changed_at", "update_id"]
        self._flags = KeyedTable(
            spark,
            f"{path}/flags",
            RISK_UPDATE,
            keys,
            version=version_columns,
            compact_after=None,
        )
        self.rejected = AppendLog(
            spark, f"{path}/rejected", build_schema(RISK_UPDATE, FIELD_ERROR)
        )
        self._resolved: tuple[int, AsOfLookup] | None = None

    def set_up(self, initial_flags: DataFrame | None = None) -> bool:
        """Create the list if it does not exist, optionally loading ``initial_flags``."""
        return self._flags.create(
            None if initial_flags is None else _as_undated_updates(initial_flags)
        )

    def seed(self, force_risky: bool = True) -> None:
        """Upsert the startup defaults, creating the list if it does not exist."""
        initial_flags = (
            self.history().where(F.col("changed_at").isNull()).select(*RISK_FLAG.names)
        )
        merged = with_defaults(initial_flags, force_risky)
        self._flags.upsert(
            _as_undated_updates(
                merged.where(~F.col("is_risk").eqNullSafe(F.col("was_risk")))
            )
        )

    def update(self, updates: DataFrame) -> DataFrame:
        """Upsert valid updates and return their acknowledgements. Invalid updates are logged with their errors."""
        validated = validate_risk_updates(updates)
        with meanwhile(
            updates.sparkSession, lambda: self.rejected.append(field_errors(validated))
        ):
            self._flags.upsert(accepted(validated))
        return accepted(validated).select(
            "update_id", F.lit("updated").alias("status"), *RISK_FLAG.names
        )

    def current(self) -> DataFrame:
        """Return each country's current flag and the ``update_id`` that set it, if any."""
        return self._flags.read().select(*RISK_FLAG.names, "update_id")

    def history(self) -> DataFrame:
        """Return each country's initial flag and all of its updates, deduplicated."""
        entries = latest_per_key(
            coalesce_if_tiny(self._flags.versions()),
            ["country_code", "update_id"],
            [COMMIT],
        )
        return entries.select(*RISK_UPDATE.names)

    def lookup(self) -> AsOfLookup:
        """Return the history as an as-of lookup for screening orders, cached until the next write."""
        write_count = self._flags.writes()
        if self._resolved is None or self._resolved[0] != write_count:
            self._resolved = write_count, risk_lookup(self.history())
        return self._resolved[1]


def _as_undated_updates(flags: DataFrame) -> DataFrame:
    return flags.withColumns({"update_id": F.lit(None), "changed_at": F.lit(None)})
