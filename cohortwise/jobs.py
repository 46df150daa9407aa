"""Registry of jobs and reports: public functions in the job modules whose first parameters are ``spark, data_dir``."""

import inspect

from cohortwise.plans import (
    cohorts,
    costs,
    deployment,
    drift,
    economics,
    evaluation,
    exploration,
    hypotheses,
    ingestion,
    interpretation,
    preprocessing,
    refitting,
    study,
    training,
)
from cohortwise.streaming import monitors, triage

_MODULES = (
    ingestion,
    exploration,
    cohorts,
    preprocessing,
    hypotheses,
    training,
    refitting,
    evaluation,
    interpretation,
    drift,
    economics,
    costs,
    deployment,
    triage,
    monitors,
    study,
)

JOBS = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}
