"""Per-user inputs shared across jobs. Each reads only the columns it needs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions import rules
from holdfast.functions.values import date_literal, named
from holdfast.model.store import read_model
from holdfast.model.trees import Ensemble
from holdfast.operators import activity, lookups, model_features, quality, segments
from holdfast.runtime import deduplicate_rows, run_concurrently
from holdfast.sources import MissingTableError, SourceLike, open_source
from holdfast.sources.loads import count_loads, is_in_dates
from holdfast.sources.schemas import LOG_TABLES
from holdfast.sources.tables import collect_distinct_dates


class Inputs:
    """Loads job inputs from a source using the given settings.

    If the source has cleaned logs or summary tables maintained by other jobs, they are read instead
    of the loads they cover. Loads that are new or have gained rows since are still read from the
    raw logs, so a stale summary affects performance but not correctness.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: SourceLike,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.source = open_source(spark, source)
        self.table = self.source.table
        self.settings = settings
        self._missing_loads: dict[str, Counter[str]] = {}

    def log(self, *shared_cols: str) -> DataFrame:
        """Return user IDs and activity timestamps from the event and transaction logs."""
        return activity.build_activity_log(
            self.table("app_events", "user_id", "event_timestamp", *shared_cols),
            self.table("card_transactions", "user_id", "tx_date", *shared_cols),
            *shared_cols,
        )

    def records(self, *shared_cols: str) -> DataFrame:
        """Return the records from both logs that feed the daily totals, including duplicates."""
        return activity.build_activity_records(
            *map(self.table, LOG_TABLES), *shared_cols
        )

    def _uncovered(
        self, derived_table: str, log_tables: Sequence[str] = LOG_TABLES
    ) -> Column | None:
        """Return a predicate for loads not fully covered by a derived table, or None if all are."""
        if derived_table not in self._missing_loads:
            available_logs = (
                self.table(name, "load_date")
                for name in log_tables
                if self.source.has(name)
            )
            load_counts = sum(map(count_loads, available_logs), Counter())
            self._missing_loads[derived_table] = (
                load_counts - self.source.covered_loads(derived_table)
            )
        missing_loads = self._missing_loads[derived_table]
        return is_in_dates("load_date", missing_loads) if missing_loads else None

    def _feature_log(
        self, raw_table: str, clean_table: str, time_col: str, date_col: str
    ) -> DataFrame:
        if not self.source.has(clean_table):
            return self.table(raw_table)
        df = self.table(clean_table)
        if (is_pending := self._uncovered(clean_table, [raw_table])) is not None:
            updates = (
                self.table(raw_table)
                .filter(is_pending & quality.is_valid_log_row(time_col))
                .distinct()
            )
            df = df.filter(~is_pending).union(
                updates.withColumn(date_col, F.to_date(time_col))
            )
        return df.drop(df.columns[0]).withColumnRenamed(date_col, "day")

    def feature_events(self) -> DataFrame:
        """Return events for feature computation. Cleaned rows have a ``day`` and no ID."""
        return self._feature_log(
            "app_events", "clean_events", "event_timestamp", "event_date"
        )

    def feature_transactions(self) -> DataFrame:
        """Return transactions for feature computation. Cleaned rows have a ``day`` and no ID."""
        return self._feature_log(
            "card_transactions", "clean_transactions", "tx_date", "tx_day"
        )

    def active_dates(self) -> DataFrame:
        """Return ``user_id`` and ``activity_date`` for each active day. May contain duplicates."""
        if not self.source.has("daily_activity"):
            return activity.get_active_dates(self.log())
        dates = self.table("daily_activity", "user_id", "activity_date")
        if (is_pending := self._uncovered("daily_activity")) is not None:
            dates = dates.union(
                activity.get_active_dates(self.log("load_date").filter(is_pending))
            )
        return dates

    def daily_totals(self) -> DataFrame:
        """Return each user's totals per active day."""
        if not self.source.has("daily_activity"):
            return activity.daily_totals(deduplicate_rows(self.records()))
        totals = self.table("daily_activity")
        if (is_pending := self._uncovered("daily_activity")) is not None:
            affected_dates = collect_distinct_dates(
                self.records("load_date").filter(is_pending), "activity_date"
            )
            is_affected = is_in_dates("activity_date", affected_dates)
            recomputed = activity.daily_totals(
                deduplicate_rows(self.records().filter(is_affected))
            )
            totals = totals.filter(~is_affected).unionByName(recomputed)
        return totals

    def labels(self, among: DataFrame | None = None) -> DataFrame:
        """Return ``last_active`` and ``churn_label`` for each user in the logs.

        If ``among`` is given, only the users it contains are included.
        """

        def filter_users(df: DataFrame) -> DataFrame:
            return df if among is None else df.join(among, "user_id", "left_semi")

        if self.source.has("last_activity"):
            users = filter_users(self.table("last_activity"))
            if (is_pending := self._uncovered("last_activity")) is not None:
                updates = activity.last_activity(
                    filter_users(self.log("load_date").filter(is_pending))
                )
                users = activity.merge_last_activity(users, updates)
        else:
            users = activity.last_activity(filter_users(self.log()))
        return activity.churn_labels(
            users, self.settings.reference_date, self.settings.churn_days
        )

    def values(self) -> DataFrame:
        """Return each user's predicted lifetime value."""
        return lookups.max_value_per_user(self.table("pltv_predictions"))

    def tiers(self) -> DataFrame:
        """Return each user's highest value tier."""
        return lookups.best_tier_per_user(self.table("user_segments"))

    def channels(self) -> DataFrame:
        """Return each user's acquisition channel."""
        return lookups.first_channel_per_user(self.table("acquisition"))

    def features(self) -> DataFrame:
        """Return all stored and derived features for each feature store user, before imputation."""
        return model_features.enrich_features(
            self.table("feature_store"), self.channels(), self.settings.paid_channels
        )

    def with_labels(self, users: DataFrame) -> DataFrame:
        """Add ``churn_label`` with an inner join, dropping users who appear in neither log."""
        return users.join(self.labels().select("user_id", "churn_label"), "user_id")

    def model(self) -> Ensemble:
        """Load the saved churn model."""
        return read_model(self.table("model_trees"))

    def scoring_runs(self) -> DataFrame:
        """Return the stored scores for all runs."""
        try:
            return self.table("risk_scores")
        except MissingTableError as error:
            raise MissingTableError(
                f"There are no stored scores to report on: {error}"
            ) from None

    def scores(self, run_date: date | None = None) -> DataFrame:
        """Return the stored scores for ``run_date``, which defaults to the reference date."""
        in_run = F.col("run_date") == date_literal(
            run_date or self.settings.reference_date
        )
        return self.scoring_runs().filter(in_run).drop("run_date")

    def scored_users(
        self, features: Sequence[str] = (), run_date: date | None = None
    ) -> DataFrame:
        """Return scored feature store users with lifetime value, friction rates and ``features``.

        A rate is omitted if any of its count columns is missing from the feature store.
        """
        count_cols = list(chain(*rules.FRICTION_RATES.values()))
        stored_features = self.table(
            "feature_store", "user_id", *features, optional=count_cols
        )
        rates = {
            name: rate
            for name, rate in rules.friction_rates().items()
            if set(rules.FRICTION_RATES[name]) <= set(stored_features.columns)
        }
        users = stored_features.select("user_id", *features, *named(rates))
        return lookups.join_lookups(
            users.join(self.scores(run_date), "user_id"), self.values()
        )

    def segmented_users(
        self,
        *user_lookups: DataFrame,
        features: Sequence[str] = (),
        run_date: date | None = None,
    ) -> DataFrame:
        """Join ``scored_users`` to any additional lookups and assign action segments."""
        scored = lookups.join_lookups(
            self.scored_users(features, run_date), *user_lookups
        )
        return segments.assign_segments(scored, self.settings)

    def last_two_runs(self) -> list[DataFrame]:
        """Segment the previous and current runs, each with its own value threshold."""
        run_dates = (self.settings.previous_run_date, self.settings.reference_date)
        tasks = [
            partial(self.segmented_users, run_date=run_date) for run_date in run_dates
        ]
        return run_concurrently(self.source.spark, tasks)
