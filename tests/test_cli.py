"""The command line resolves jobs by module and name."""

import pytest

from sluice.__main__ import resolve
from sluice.plans import audits


def test_resolves_a_job():
    assert resolve("audits.hot_key_report") is audits.hot_key_report


@pytest.mark.parametrize("name", ["hot_key_report", "nosuch.hot_key_report", "audits.no_such_job"])
def test_rejects_unknown_names(name):
    with pytest.raises(SystemExit):
        resolve(name)
