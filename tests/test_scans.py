"""Reports that need the pings several times still read and place them once."""

import pytest
from helpers import data_root, scans_of

from zonepulse.plans import activity, core


@pytest.mark.parametrize(
    "report",
    [
        core.assign_sessions,
        activity.session_length_sweep,
        activity.session_gap_sessions,
        activity.next_zone_model,
        activity.zone_visits,
        activity.boundary_crossings,
    ],
    ids=lambda f: f.__name__,
)
def test_pings_are_read_once(spark, report):
    assert scans_of(report(spark, data_root("sf0.001")), "pings") == 1
