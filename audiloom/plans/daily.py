"""The daily batch job. For run date D it publishes, in order:

1. the dictionary for D;
2. the memberships for D-1, from the profiles and events of D-2;
3. the profiles for D, from the signals and those memberships.

Each step reads the published output of earlier steps and overwrites one day partition, so a run that failed or
used incorrect inputs can be fixed by rerunning it. Devices on the opt-out list are never published.
"""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_distinct, count_if, lit, posexplode

from audiloom.functions.days import day_range, parse_day
from audiloom.operators.audiences import (
    build_memberships,
    evaluation_day,
    membership_day,
)
from audiloom.operators.categories import PINNED_EDITION
from audiloom.operators.dictionary import build_dictionary
from audiloom.operators.frames import union_all
from audiloom.operators.profiles import build_profiles
from audiloom.operators.signals import SignalPolicy, SourceDays, resolve_source_days
from audiloom.operators.stored_queries import RuleOutcome
from audiloom.operators.targets import TargetPolicy
from audiloom.plans.authoring import with_registered_rules
from audiloom.plans.erasure import without_opt_outs
from audiloom.plans.release import AuditFailedError, audit_and_publish_profiles
from audiloom.sources.inputs import Inputs
from audiloom.sources.schemas import DICTIONARY, MEMBERS, PROFILES
from audiloom.sources.scratch import scratch_scope
from audiloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyJob:
    """Runs the three daily steps for one set of inputs and one warehouse.

    If `audited` is set, a profile partition much smaller than the previous one is held and its run fails.
    """

    inputs: Inputs
    warehouse: Warehouse
    category_edition: str = PINNED_EDITION
    target_policy: TargetPolicy = TargetPolicy()
    signal_policy: SignalPolicy = SignalPolicy()
    audited: bool = False

    def run(
        self,
        run_date: str,
        dictionary_day: str | None = None,
        days_read: SourceDays | None = None,
    ) -> list[RuleOutcome]:
        """Run all steps for one date and return the rejected query rules."""
        parse_day(run_date)
        self.publish_dictionary(run_date, dictionary_day)
        rejected_rules = self.publish_memberships(run_date)
        self.publish_profiles(run_date, days_read=days_read)
        log.info("finished the run for %s", run_date)
        return rejected_rules

    def backfill(
        self, start_date: str, end_date: str, reset: bool = False
    ) -> dict[str, list[RuleOutcome]]:
        """Run a date range in order, since later runs depend on earlier ones. `reset` clears the tables first.

        The dictionary is date-independent, so the taxonomies are read and merged for the first date only.
        The effective snapshots are resolved once for the whole range.
        """
        run_dates = day_range(start_date, end_date)
        if reset:
            for table in (DICTIONARY, MEMBERS, PROFILES):
                self.warehouse.reset(table)
        days_read = (
            resolve_source_days(self.inputs, self.signal_policy.sources, run_dates)
            if run_dates
            else None
        )
        return {
            date: self.run(date, None if date == start_date else start_date, days_read)
            for date in run_dates
        }

    def publish_dictionary(
        self, run_date: str, dictionary_day: str | None = None
    ) -> None:
        """Step 1: merge the taxonomies, or copy the entries already published for `dictionary_day`."""
        entries = (
            self.warehouse.read_day(DICTIONARY, dictionary_day)
            if dictionary_day
            else self._entries
        )
        self.warehouse.replace_day(DICTIONARY, run_date, entries)

    def publish_memberships(self, run_date: str) -> list[RuleOutcome]:
        """Step 2: evaluate the active rules and return the rejected query rules.

        On the first two days there are no profiles to read yet, so code-list rules match no devices.
        """
        profiles = self._stored_profiles(evaluation_day(run_date))
        inputs = with_registered_rules(self.inputs, self.warehouse)
        with scratch_scope():
            members, rejected_rules = build_memberships(inputs, profiles, run_date)
            self.warehouse.replace_day(
                MEMBERS,
                membership_day(run_date),
                without_opt_outs(members, self.warehouse),
            )
        return rejected_rules

    def publish_profiles(
        self,
        run_date: str,
        with_audiences: bool = True,
        days_read: SourceDays | None = None,
    ) -> None:
        """Step 3: merge the signals. Raises unless the upstream partitions are fully published.

        `days_read` is an optional precomputed result of `resolve_source_days` that covers `run_date`.
        """
        dictionary = self.warehouse.read_day(DICTIONARY, run_date)
        members = (
            self.warehouse.read_day(MEMBERS, membership_day(run_date))
            if with_audiences
            else None
        )
        with scratch_scope():
            profiles = build_profiles(
                self.inputs,
                dictionary,
                run_date,
                members,
                self.signal_policy,
                days_read,
            )
            profiles = without_opt_outs(profiles, self.warehouse)
            if not self.audited:
                self.warehouse.replace_day(PROFILES, run_date, profiles)
            elif reason := audit_and_publish_profiles(
                self.warehouse, run_date, profiles
            ):
                raise AuditFailedError(f"the profiles of {run_date} are held: {reason}")

    def _stored_profiles(self, day: str) -> DataFrame | None:
        """Return a profile partition, or None if never written or rolled back. Raises if incomplete or expired."""
        profiles = self.warehouse.read_day(PROFILES, day, missing_ok=True)
        return profiles if day in self.warehouse.published_days(PROFILES) else None

    @cached_property
    def _entries(self) -> DataFrame:
        return build_dictionary(self.inputs, self.category_edition, self.target_policy)


def published_counts(warehouse: Warehouse) -> DataFrame:
    """Return (output, day, row_count, code_count) for each stored partition of the three daily tables."""
    outputs = {
        "dictionary": (DICTIONARY, array("new_code")),
        "members": (MEMBERS, array("custom_segment")),
        "profiles": (PROFILES, col("segment_list")),
    }
    exploded_df = union_all(
        warehouse.read(table).select(
            lit(output).alias("output"), "day", posexplode(codes).alias("place", "code")
        )
        for output, (table, codes) in outputs.items()
    )
    return exploded_df.groupBy("output", "day").agg(
        count_if(col("place") == 0).alias("row_count"),
        count_distinct("code").alias("code_count"),
    )
