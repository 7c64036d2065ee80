"""Defaults shared by the jobs.

All of them can be overridden per call; they describe the form the
conversion was written for and the reporting instant used by the bundled
job entry points.
"""

from __future__ import annotations

import datetime as dt

#: Machine name of the form whose submissions each describe a process.
FORM_ID = "create_workflow"

#: Reporting instant of the job entry points (UTC) and the change lookback.
DEFAULT_AS_OF = dt.datetime(2025, 6, 16, 0, 3, 0, tzinfo=dt.timezone.utc)
DEFAULT_LOOKBACK = dt.timedelta(minutes=3)

#: Moment whose designs an audit asks for unless it names another (UTC).
DEFAULT_AUDIT_MOMENT = dt.datetime(2025, 6, 16, tzinfo=dt.timezone.utc)

#: Searches over step labels that the search job answers unless it is given others.
EXAMPLE_SEARCHES = ("approve invoice", "PRÜFE Rechnung", "stock level shipment")

#: Folder that diagram paths in the result table start with.
DEFAULT_BASE_DIR = "/data/flowcharts/"

#: Answer keys of the single-value fields, mapped to metadata column names.
METADATA_KEYS = {
    "workflow_name": "workflow_name_",
    "submit_as": "submit_as_",
    "your_role": "your_role__",
    "final_element": "final_element_",
    "implemented": "implemented_",
}

#: The predecessor field of the first step, forced to 0 before conversion.
FIRST_FOLLOWS_KEY = "1st_element_follows"

#: Role names of the role rules and the step column each one fills.
ROLE_COLUMNS = {
    "element_type": "step_type",
    "element_order": "follows_text",
    "element_description": "label",
}

#: Node kinds a type rule may produce, and the branch words of markers.
NODE_KINDS = ("operation", "condition", "subroutine", "inputoutput")
BRANCHES = ("yes", "no")

#: Result-table length limits in characters (varchar sizes of the target).
RESULT_LENGTH_LIMITS = {
    "workflow_name": 45,
    "submitted_by": 45,
    "submitted_by_role": 25,
    "saved_path": 255,
    "implemented": 5,
}

#: Upper bound on selected submission ids broadcast to cut the answers
#: before aggregation (about 8 bytes each); a larger selection is joined
#: by shuffle instead.
MAX_BROADCAST_SIDS = 2_000_000

#: Answer keys that become columns of the wide view.
MAX_COLUMNS = 10_000

#: Rule rows that are broadcast; a larger rule table is joined by shuffle.
MAX_BROADCAST_RULES = 1000


def as_epoch(value: dt.datetime) -> int:
    """Epoch seconds of an aware datetime (naive values are taken as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp())


def cutoff_epoch(as_of: dt.datetime = DEFAULT_AS_OF, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> int:
    """First change time (epoch seconds) still counted as recent."""
    return as_epoch(as_of) - int(lookback.total_seconds())


def path_stamp(as_of: dt.datetime) -> str:
    """UTC stamp used in diagram file names, as yy_MM_dd_HH_mm_ss."""
    return as_of.astimezone(dt.timezone.utc).strftime("%y_%m_%d_%H_%M_%S")
