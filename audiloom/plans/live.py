"""Factory for streaming jobs, configured from the published output of a daily run."""

from functools import partial

from audiloom.operators.audiences import membership_day
from audiloom.operators.profiles import build_profiles
from audiloom.operators.rules import active_rules
from audiloom.operators.signals import SNAPSHOTS_ONLY
from audiloom.plans.authoring import with_registered_rules
from audiloom.plans.erasure import without_opt_outs
from audiloom.sources.inputs import Inputs
from audiloom.sources.schemas import DICTIONARY, MEMBERS
from audiloom.sources.scratch import materialize
from audiloom.sources.warehouse import Warehouse
from audiloom.streaming.job import StreamJob
from audiloom.streaming.purchases import AudienceConversions
from audiloom.streaming.registry import JOB_TYPES, get_job_folder
from audiloom.streaming.signals import ActivityProfiles, RuleMembers

JOB_NAMES = tuple(JOB_TYPES)


def create_stream_job(
    name: str, inputs: Inputs, warehouse: Warehouse, run_date: str
) -> StreamJob:
    """Create the named streaming job, with its tables under the warehouse's `streams` directory.

    Restarting a job with a later run date applies that run's dictionary, rules and members to subsequent records.
    The opt-out list is reloaded for every micro-batch, so no new data for an opted-out device is written to the table.
    After the job's next restart, no new data for that device is written to the checkpoint either.
    """
    job = _instantiate_job(name, inputs, warehouse, run_date)
    job.screen = partial(without_opt_outs, warehouse=warehouse)
    return job


def _instantiate_job(
    name: str, inputs: Inputs, warehouse: Warehouse, run_date: str
) -> StreamJob:
    if name not in JOB_TYPES:
        raise ValueError(
            f"there is no streaming job {name!r}; choose one of {', '.join(JOB_NAMES)}"
        )
    spark = warehouse.spark
    job_path = get_job_folder(warehouse, name).path
    if name == "audience_conversions":
        day = membership_day(run_date)
        return AudienceConversions(
            spark, job_path, warehouse.read_day(MEMBERS, day), day
        )
    if name == "activity_profiles":
        return ActivityProfiles(
            spark, job_path, warehouse.read_day(DICTIONARY, run_date)
        )
    if name == "rule_members":
        dictionary = warehouse.read_day(DICTIONARY, run_date)
        profiles = materialize(
            build_profiles(inputs, dictionary, run_date, policy=SNAPSHOTS_ONLY),
            "snapshot-profiles",
        )
        rules = active_rules(
            with_registered_rules(inputs, warehouse)["segment_rules"], run_date
        )
        return RuleMembers(spark, job_path, dictionary, profiles, rules)
    return JOB_TYPES[name](spark, job_path)
