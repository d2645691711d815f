import csv
import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from cabinetry.operators import equivalent_sql, health
from tests.brute_force import get_attribute, truncate, elements, group_by, parse
from tests.support import assert_rows_equal, write_tables

SITE_TABLES = ("system_rows", "system_settings", "task_queue", "server_log")


def extract_web_connection_values(document):
    nodes = elements(document.settings, "WebConnection")
    return [
        truncate(
            next((get_attribute(e, name) for e in nodes if e.hasAttribute(name)), None),
            length,
        )
        for name, length in (("name", 200), ("httpRoot", 500), ("machine", 200))
    ]


def extract_database_connection_values(document):
    values = []
    for path in ("Server", "Name", "Database", "Port", "Login/UserName"):
        nodes = elements(document.settings, "DatabaseConnection")
        for tag in ["Connection", *path.split("/")]:
            nodes = [
                child
                for node in nodes
                for child in node.childNodes
                if child.nodeName == tag
            ]
        texts = [
            child.data
            for node in nodes
            for child in node.childNodes
            if child.nodeName in ("#text", "#cdata-section") and child.data.strip()
        ]
        values.append(texts[0][: 20 if path == "Port" else 200] if texts else None)
    summary = "Name={}; Database={}; Port={}; Login={}".format(
        *[v or "" for v in values[1:]]
    )
    return [*values, summary]


def find_documents_with_tags(data, *tags):
    return [
        d
        for d in data["system_settings"]
        if any(elements(d.settings, tag) for tag in tags)
    ]


def build_restore_statement(document):
    settings = document.settings.replace("'", "''")
    guid = document.guid[:255].replace("'", "''")
    return (
        "UPDATE [dwsystem].[dbo].[DWSystemSettings]\r\n"
        f"SET [settings] = N'{settings}'\r\nWHERE [guid] = N'{guid}';"
    )


def group_listening_logs_by_site(data):
    logs = [
        row
        for row in data["server_log"]
        if "listening on" in (row.log_text or "").lower()
    ]
    return group_by(logs, lambda row: row.site_id)


@pytest.mark.parametrize(
    "job",
    [
        health.listening_digest,
        health.task_backlog,
        health.server_setup_section,
        health.duplicate_guids,
        health.listening_port_changes,
    ],
)
def test_sections_match_equivalent_sql(spark, dataset, job):
    statement = getattr(equivalent_sql, job.__name__.upper())
    assert_rows_equal(job(spark, dataset.dir), dataset.sql(statement))


def test_web_connections(spark, dataset):
    expected = [
        (d.site_id, d.guid, d.setting_type, *extract_web_connection_values(d))
        for d in find_documents_with_tags(dataset, "WebConnection")
    ]
    assert_rows_equal(health.web_connections(spark, dataset.dir), expected)


def test_database_connections(spark, dataset):
    expected = [
        (
            d.site_id,
            d.guid,
            d.setting_type,
            *extract_web_connection_values(d)[:2],
            *extract_database_connection_values(d),
        )
        for d in find_documents_with_tags(dataset, "DatabaseConnection")
    ]
    assert_rows_equal(health.database_connections(spark, dataset.dir), expected)


def test_restore_statements(spark, dataset):
    documents = find_documents_with_tags(dataset, "WebConnection", "DatabaseConnection")
    expected = [(d.site_id, d.guid, build_restore_statement(d)) for d in documents]
    assert_rows_equal(health.settings_restore_statements(spark, dataset.dir), expected)


def test_connection_port_check(spark, dataset):
    logs_by_site = group_listening_logs_by_site(dataset)
    expected = []
    for document in find_documents_with_tags(dataset, "DatabaseConnection"):
        messages = [row.log_text.lower() for row in logs_by_site[document.site_id]]
        matches = [
            digits
            for text in messages
            for digits in re.findall(r"(?<= port )[0-9]+", text)
        ]
        listening_ports = sorted(
            {int(digits) for digits in matches if len(digits) <= 5}
        )
        port = extract_database_connection_values(document)[3]
        if port is None:
            status = "no_port"
        elif not re.fullmatch(r" *[0-9]{1,5} *", port):
            status = "bad_port"
        elif not listening_ports:
            status = "no_listener"
        else:
            status = "ok" if int(port) in listening_ports else "mismatch"
        expected.append(
            (document.site_id, document.guid, port, listening_ports, status)
        )
    assert_rows_equal(health.connection_port_check(spark, dataset.dir), expected)


def test_site_triage(spark, dataset):
    sites = {row.site_id for table in SITE_TABLES for row in dataset[table]}
    retried_tasks = [task for task in dataset["task_queue"] if (task.trycount or 0) > 0]
    retried_by_site = group_by(retried_tasks, lambda task: task.site_id)
    bad_xml_sites = [
        d.site_id
        for d in dataset["system_settings"]
        if d.settings and not parse(d.settings)
    ]
    versions = [
        (
            [int(part) for part in row.entry_value.split(".")],
            row.entry_value,
            row.site_id,
        )
        for row in dataset["system_rows"]
        if row.source_table == "DWOrgDBVersion"
        and re.fullmatch(r"([0-9]{1,9}\.){3}[0-9]{1,9}", row.entry_value or "")
    ]
    logs_by_site = group_listening_logs_by_site(dataset)
    expected = []
    for site in sites:
        site_versions = [version for version in versions if version[2] == site]
        latest = min(
            (
                text
                for parts, text, _ in site_versions
                if parts == max(site_versions)[0]
            ),
            default=None,
        )
        is_outdated = (
            max(site_versions)[0] < max(versions)[0] if site_versions else None
        )
        retried_count = len(retried_by_site[site])
        rank = 1 + sum(len(retried_by_site[other]) > retried_count for other in sites)
        has_listener = site in logs_by_site
        expected.append(
            (
                site,
                latest,
                is_outdated,
                retried_count,
                bad_xml_sites.count(site),
                has_listener,
                rank,
            )
        )
    assert_rows_equal(health.site_triage(spark, dataset.dir), expected)


def expected_report(data):
    digests = {
        row.site_id: row.digest for row in data.sql(equivalent_sql.LISTENING_DIGEST)
    }
    rows = []
    for site, source, name, value, uid in data["system_rows"]:
        name = truncate(name, 255)
        value = truncate(value, 255) or ""
        cells = {
            "DWOrgDBVersion": (
                f"DW Version: {value}",
                digests.get(site, health.NO_LISTENER_TEXT),
            ),
            "DWOrganizationDB": (f"Org Guid: {value}", f"Org Name: {name or ''}"),
            "DWSystemUser": (name, None if uid is None else str(uid)),
        }
        if source in cells:
            rows.append((site, source, *cells[source], *[None] * 5))
    tasks_by_site = group_by(data["task_queue"], lambda task: task.site_id)
    for site in {row.site_id for table in SITE_TABLES for row in data[table]}:
        retried_count = sum((task.trycount or 0) > 0 for task in tasks_by_site[site])
        counts = (
            f"Total task count: {len(tasks_by_site[site])}",
            f"Tasks where TRYCOUNT > 0: {retried_count}",
        )
        delete_sql = "DELETE FROM [dwsystem].[dbo].[DWTasks] WHERE [TRYCOUNT] > 0;"
        rows.append((site, "DWTasks", *counts, *[None] * 4, delete_sql))
    for d in data["system_settings"]:
        prefix = (
            d.site_id,
            "DWSystemSettings",
            f"Guid: {d.guid[:255]}",
            truncate(d.setting_type, 255),
        )
        if elements(d.settings, "WebConnection"):
            rows.append(
                (
                    *prefix,
                    *extract_web_connection_values(d),
                    None,
                    build_restore_statement(d),
                )
            )
        if elements(d.settings, "DatabaseConnection"):
            server, *_, summary = extract_database_connection_values(d)
            rows.append(
                (
                    *prefix,
                    *extract_web_connection_values(d)[:2],
                    server,
                    summary,
                    build_restore_statement(d),
                )
            )
    return rows


def test_health_report(spark, dataset):
    assert_rows_equal(
        health.health_report(spark, dataset.dir), expected_report(dataset)
    )


def test_csv_output_preserves_quotes_and_line_breaks(spark, awkward, tmp_path):
    health.main(["health_report", awkward.dir, str(tmp_path), "--with-server-setup"])

    actual = []
    for path in (tmp_path / "report.csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == ["site_id", "source_table", *health.REPORT_CELL_COLUMNS]
        actual += rows
    expected = expected_report(awkward) + awkward.sql(
        equivalent_sql.SERVER_SETUP_SECTION
    )
    assert_rows_equal(
        actual,
        [["" if cell is None else str(cell) for cell in row] for row in expected],
    )


@pytest.mark.parametrize("fault", ["missing", "not parquet", "damaged pages"])
def test_report_tolerates_unreadable_log(spark, tmp_path, fault):
    data = write_tables(
        tmp_path,
        system_rows=[(1, "DWOrgDBVersion", None, "7.1")],
        server_log=[
            (1, None, None, f"listening on port {port}") for port in range(100)
        ],
    )
    log_path = Path(data.dir, "server_log.parquet")
    content = log_path.read_bytes()
    # The corruption is synthetic and affects either the whole file or only its first pages.
    if fault == "missing":
        log_path.unlink()
    else:
        corrupt_content = b"PAR1" + b"\xff" * 96 + content[100:]
        log_path.write_bytes(b"junk" if fault == "not parquet" else corrupt_content)

    report = {
        row.source_table: row for row in health.health_report(spark, data.dir).collect()
    }

    assert set(report) == {"DWOrgDBVersion", "DWTasks"}
    assert report["DWOrgDBVersion"].info.startswith(health.UNREADABLE_LOG_TEXT)


def test_scratch_write_failure_is_not_reported_as_unreadable_log(
    spark, awkward, tmp_path
):
    (tmp_path / "a file").touch()
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "a file"))

    with pytest.raises(Exception, match="a file"):
        health.health_report(session, awkward.dir, str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()


def test_detects_server_startups_and_port_changes(spark, tmp_path):
    base_time = datetime(2026, 5, 1, 0, 0, 30)
    messages = [
        (0, "Service is listening on port 1433 and port 80"),
        (60, "Admin listening on port 1434"),
        (60, "Admin listening on port 1434"),
        (120.000001, "Admin listening on a pipe"),
        (500, "SERVICE IS LISTENING ON PORT 80, PORT 1433"),
        (900, "Service is listening on port 80"),
    ]
    log_rows = [
        (1, base_time + timedelta(seconds=seconds), None, text)
        for seconds, text in messages
    ]
    startups_df = health.listening_port_changes(
        spark, write_tables(tmp_path, server_log=log_rows).dir
    )
    assert [row[2:] for row in sorted(startups_df.collect())] == [
        (3, [80, 1433, 1434], [80, 1433], None, False),
        (1, [], [], [80, 1433], False),
        (1, [80, 1433], [80, 1433], [80, 1433], False),
        (1, [80], [80], [80, 1433], True),
    ]
