"""Check that every job in the README can be run from the CLI with options its function accepts."""

import importlib
import re
from pathlib import Path
from unittest import mock

import pytest

REQUIRED_OPTIONS = {
    "find_uid": "--uid 4",
    "search_key_by_schema": "--column UID --value 4",
    "purge_uid_range": "--first-uid 1 --last-uid 2",
    "directory_cleanup_run": "--first-uid 1 --last-uid 2 --owner-uid 3",
    "plan_app_pool_identity": "--account svc@example.com",
    "purge_inactive_accounts": "--inactive-since 2026-01-01",
    "change_cabinet_owner": "--owner-uid 1",
    "grant_cabinet_owner": "--owner-uid 1",
    "hand_over_cabinets": "--owner-uid 1",
    "expire_trash_bin": "--run-time 2026-01-01",
    "compact_audit_log": "--archive-before 2026-01-01",
    "merge_lifecycle_batch": "--batch events --batch-name 2026-01",
    "enforce_check_version": "--provider SqlClient --value False",
    "migrate_database_servers": "--old-ending .a --new-ending .b",
    "live_catalog_uid_search": "--uid 4",
    "retention_run": "--cutoff 2026-01-01 --run-time 2026-02-01",
    "recurring_retention_run": "--run 2026-01-01 2026-02-01",
}


def parse_readme_jobs():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    return [
        (path.replace("/", "."), job)
        for path, jobs in re.findall(
            r"^\| \[.*\]\((cabinetry/.*)\.py\) \| (.*)", readme, re.M
        )
        for job in re.findall(r"`(\w+)`", jobs)
    ]


@pytest.mark.parametrize("module_name, job_name", parse_readme_jobs())
@pytest.mark.usefixtures("spark")
def test_cli_calls_job_and_uses_output_dir(module_name, job_name):
    module = importlib.import_module(module_name)
    inputs = (
        ["first-log", "second-log"] if job_name == "summarize_run_logs" else ["exports"]
    )
    options = REQUIRED_OPTIONS.get(job_name, "").split()

    with mock.patch.object(module, "SparkSession"):
        with mock.patch.object(module, job_name, autospec=True) as mock_job:
            module.main([job_name, *inputs, "the-output", *options])

    mock_job.assert_called_once()
    assert "the-output" in str(mock_job.mock_calls)


@pytest.mark.parametrize("job_name", REQUIRED_OPTIONS)
def test_cli_exits_when_required_options_are_missing(job_name):
    (module_name,) = [module for module, job in parse_readme_jobs() if job == job_name]
    with pytest.raises(SystemExit):
        importlib.import_module(module_name).main([job_name, "exports", "the-output"])
