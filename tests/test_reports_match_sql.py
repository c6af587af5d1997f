"""Every report with expected SQL returns exactly what that SQL states."""

from __future__ import annotations

import pytest

from cadence.plans import queries
from cadence.plans.expected_sql import EXPECTED_SQL

from .conftest import as_multiset, data_dir, duckdb_for

# Jobs that stream or publish are slower; they run on the main sample only.
HEAVY = {
    "stream_session_counts_exact",
    "gold_readback",
    "stream_restart_resume",
    "publish_roundtrip",
    "sessions_monthly_layout",
    "recursive_scan",
}

# Heavy jobs also checked on the odd table set.
ODD_HEAVY = {"stream_session_counts_exact", "sessions_monthly_layout"}

REPORTS = sorted(name for name in EXPECTED_SQL if hasattr(queries, name))
CASES = [(name, "sf0.01") for name in REPORTS] + [
    (name, "odd") for name in REPORTS if name not in HEAVY or name in ODD_HEAVY
]


@pytest.fixture(scope="module")
def duck():
    cons = {}

    def get(folder):
        if folder not in cons:
            cons[folder] = duckdb_for(data_dir(folder))
        return cons[folder]

    return get


@pytest.mark.parametrize("name,folder", CASES)
def test_report_matches_expected_sql(spark, duck, name, folder):
    df = getattr(queries, name)(spark, data_dir(folder))
    got = df.collect()
    con = duck(folder)
    cur = con.execute(EXPECTED_SQL[name])
    want = cur.fetchall()
    want_cols = [d[0] for d in cur.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in want_cols]
    got_rows, want_rows = as_multiset(got), as_multiset(want)
    assert len(got_rows) == len(want_rows)
    mismatches = [(g, w) for g, w in zip(got_rows, want_rows) if g != w]
    assert not mismatches, mismatches[:5]
