"""Generate small random tables with many ties, nulls, duplicates, cycles and malformed strings.

All names, logins, hosts and files are synthetic, and the data corruption is intentional.
"""

import random
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

from tests.support import make_link_row

EDGE_CASE_NAMES = [
    *(
        "ann",
        "bob",
        "René",
        "Rene",
        "Жюль",
        "o'neil",
        'say "hi"',
        "a&b",
        "😀",
        "\uffee",
        " lead",
    ),
    *("", "tab\t", "x" * 256, "x" * 257, "y" * 255 + " z", "é" * 300),
    *(f"user{number}" for number in range(70)),
]

# Midnight boundaries, daylight saving time gaps, and the jobs' default cutoffs.
BOUNDARY_TIMESTAMPS = [
    datetime(2026, 3, 6),
    datetime(2026, 3, 8, 2),
    datetime(2026, 3, 8, 7),
    datetime(2026, 4, 1),
    datetime(2026, 4, 2),
    datetime(2026, 5, 24, 4),
    datetime(2026, 6, 1),
    datetime(2026, 6, 17),
    datetime(2026, 6, 24),
]
STEP_SECONDS = [
    0,
    0,
    0,
    1,
    59,
    60,
    299,
    300,
    600,
    601,
    1800,
    3599,
    3600,
    3660,
    43200,
    86400,
]

CONFIG_ROOTS = [
    r"C:\Program Files\Dms\Web",
    r"C:\Program Files\Dms\Web\_old\Büro [1] 100%",
    r"C:\Program Files\Dms\Server Manager",
    r"C:\Program Files (x86)\Dms\Power Tools\a\b",
    r"C:\Program Files\Dms\WebOld",
    r"D:\Copy\C:\Program Files\Dms\Web",
]
DESIRED_SETTINGS = {
    "AutoTempTableListSize": "200",
    "LongCommandTimeout": "1800",
    "UsePerformanceCounters": "true",
    "UseAutoParameters": "true",
    "ConnectionTimeout": "600",
    "CommandTimeout": "600",
}


class RandomDataGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def maybe(self, value, null_rate=0.08):
        return None if self.random() < null_rate else value

    def spelled(self, text):
        return self.one_of(text, text, text.upper(), text.lower(), f"{text}  ")

    def name(self):
        return self.spelled(self.choice(EDGE_CASE_NAMES))

    def time(self):
        offset = timedelta(seconds=self.choice(STEP_SECONDS) * self.one_of(1, 1, -1))
        jitter = timedelta(microseconds=self.one_of(0, 0, 0, 1, -1, 999))
        return self.choice(BOUNDARY_TIMESTAMPS) + offset + jitter

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def xml_document(self, elements):
        body = "".join(elements)
        well_formed = [
            body,
            f"<Root>\r\n <Inner>{body}</Inner></Root>",
            f'<?xml version="1.0" encoding="utf-16"?>\n<Root>{body}</Root><Tail>é</Tail>',
            f"<Root><![CDATA[{body.replace(']]>', '')}]]>{body}</Root>",
        ]
        no_content = [f"<Root><!--{body.replace('--', '')}--></Root>", "", "  ", None]
        malformed = [
            f"<Root>{body}",
            f"<Root>{body} & </Root>",
            f"</_>{body}<_>",
            f"{body}<a b/>",
        ]
        return self.choice(well_formed * 6 + no_content + malformed)


def generate_audit_entry(rng):
    attributes = {
        "name": rng.one_of(
            *["UsernameAudit.Property"] * 3, "usernameaudit.property", "Quota", ""
        ),
        "oldValue": rng.name(),
        "newValue": rng.name(),
    }
    serialized = [
        f" {key}={quoteattr(value)}"
        for key, value in attributes.items()
        if rng.maybe(1)
    ]
    rng.shuffle(serialized)
    entry = f"<AuditEntryValue{''.join(serialized)}" + rng.one_of(
        "/>", "></AuditEntryValue>"
    )
    return entry.replace(
        "Audit.Property", rng.one_of("Audit.Property", "Audit&#46;Property")
    )


def generate_audit_event(rng, event_id):
    event_type = rng.maybe(rng.one_of(0, 0, 1, 2, 3, 3, 3, 4, 4, 4))
    payload = rng.xml_document(
        generate_audit_entry(rng) for _ in range(rng.randrange(4))
    )
    return (
        event_id,
        rng.maybe(rng.one_of(2, 2, 2, 2, 2, 1)),
        event_type,
        rng.maybe(rng.one_of(rng.spelled("ann"), rng.name())),
        rng.maybe(rng.one_of(rng.spelled("ann"), rng.spelled("ann"), rng.name())),
        rng.maybe(rng.time()),
        payload if event_type in (0, 1, None) else None,
    )


def generate_connection_element(rng):
    def generate_child(tag, *texts):
        blank_or_split = ["", " \r\n", "\u00a0", "<!--c-->late", "a<!--c-->b", "<i/>"]
        text = rng.one_of(*texts, *texts, *blank_or_split)
        return rng.maybe(f"<{tag}>{text}</{tag}{rng.one_of('', ' ')}>", 0.2) or ""

    servers = [
        "db.old.example",
        "DB😀.OLD.Example",
        "db.old.example ",
        "db.bold.example",
    ]
    servers += [
        "<![CDATA[db.old.example]]>",
        "a&amp;b.old.example",
        "s" * 250 + ".old.example",
    ]
    values = ["", " padded ", "a&b", "it's", "w" * 600]
    web_attributes = "".join(
        f" {key}={quoteattr(rng.choice(values))}"
        for key in ("name", "httpRoot", "machine", "Name")
        if rng.maybe(1, 0.4)
    )
    connection = (
        "<Connection>"
        + generate_child("Name", escape("R&D"), "100%s")
        + generate_child("Server", *servers)
        + generate_child("Database", "data")
        + generate_child(
            "Port",
            "1433",
            " 1433 ",
            "01433",
            "80",
            "123456",
            "auto",
            "1433\n",
            "١٤",
            "9" * 30,
        )
        + f"<Login>{generate_child('UserName', 'o&apos;svc')}</Login></Connection>"
    )
    return rng.one_of(
        f"<WebConnection{web_attributes}/>",
        f"<DatabaseConnection>{connection}</DatabaseConnection>",
        f"<DatabaseConnection>{connection}</DatabaseConnection>",
        f"<MailConnection>{connection}</MailConnection>",
        rng.one_of(
            "<DatabaseConnection/>", "<WebConnections/>", "<webconnection name='x'/>"
        ),
    )


def generate_config_bytes(rng):
    def format_attribute(name, value):
        quote = rng.one_of('"', '"', "'")
        equals = rng.one_of("=", "=", " = ", "\r\n=")
        space = rng.one_of(" ", " ", " ", "\r\n\t", "\u2003")
        return f"{space}{rng.one_of(name, name.lower())}{equals}{quote}{value}{quote}"

    def generate_settings_tag():
        if rng.random() < 0.25:
            values = {
                name: rng.one_of(value, value.title())
                for name, value in DESIRED_SETTINGS.items()
            }
        else:
            invalid_values = [
                "30",
                "0600",
                "600 ",
                "",
                "a\nb",
                "a\rb",
                "1>2",
                "$1\\",
                "True",
            ]
            names = rng.sample(list(DESIRED_SETTINGS), rng.randrange(7))
            values = {
                name: rng.one_of(DESIRED_SETTINGS[name], rng.choice(invalid_values))
                for name in names
            }
        attributes = "".join(
            format_attribute(name, value) for name, value in values.items()
        )
        extra = rng.one_of(
            "",
            "",
            "",
            format_attribute("CommandTimeout", "1"),
            " <!-- a>b --> ",
            " x='",
        )
        opening = rng.one_of(*["<dataSettings"] * 4, "< DATASETTINGS", "<dataSettingsé")
        return (
            opening + attributes + extra + rng.one_of(">", "/>", " />", "\r\n>", "/ >")
        )

    def generate_provider_tag():
        name = format_attribute(
            "name", rng.one_of("SqlClient", "sqlclient", "MySQLClient", "SqlClient2")
        )
        flag = format_attribute(
            "checkVersion", rng.one_of("true", "False", "false", "")
        )
        parts = rng.one_of([name, flag], [flag, name], [name], [f"<!--{name}-->", flag])
        return "<dataProvider" + "".join(parts) + "/>"

    def generate_fragment():
        return rng.one_of(
            *[generate_settings_tag(), generate_provider_tag()] * 3,
            *(
                "<dataProviders>",
                "< dataproviders name='SqlClient'>",
                "<dataProviders_>",
            ),
            f"<!-- 😀\n{generate_settings_tag()}<dataProviders> -->",
            rng.one_of("<!-- open", "<!-->", "😀 é\r\n", "\ufeff", "\ufffd"),
            generate_settings_tag()
            + "." * rng.one_of(19_985, 19_986, 19_987)
            + "<dataProviders>",
        )

    text = "".join(generate_fragment() for _ in range(rng.randrange(8)))
    codec = rng.one_of(
        None, None, "utf-8", "utf-16-le", "utf-16-be", "utf-32-le", "utf-32-be"
    )
    content = f"\ufeff{text}".encode(codec) if codec else text.encode()
    invalid_bytes = rng.one_of(
        b"\xff", b"\xe2\x82", b"\xed\xa0\x80", b"\xd8\xd8ab", b"\xdc\xdc\xdc"
    )
    return rng.maybe(content + (rng.maybe(invalid_bytes, 0.8) or b""))


def host_files(rng):
    files = {}
    for host in [f"host{number}" for number in range(40)] + ["HOST1", ' odd, "host"']:
        for root in CONFIG_ROOTS:
            dll_path = rf"{root}\Dms.DAL.dll"
            for path, probability in [
                (rng.one_of(dll_path, dll_path.lower()), 0.85),
                (f"{dll_path}.config", 0.85),
                (f"{dll_path}.CONFIG", 0.1),
                (f"{dll_path}.config.bak", 0.4),
                (f"{dll_path}.config.BAK", 0.15),
                (rf"{root}\XDms.DAL.dll.config", 0.05),
            ]:
                if rng.random() < probability:
                    existing_config = files.get((host, f"{dll_path}.config"))
                    files[host, path] = (
                        existing_config
                        if rng.random() < 0.1
                        else generate_config_bytes(rng)
                    )
    return rng.with_repeats([(*key, content) for key, content in files.items()])


def link_rows(rng):
    def random_uid():
        return rng.maybe(rng.one_of(1, 4, rng.randrange(70), rng.randrange(70)))

    def random_gid():
        return rng.maybe(rng.randrange(34))

    def random_rid():
        return rng.maybe(rng.randrange(14))

    rows = [
        make_link_row("DWUserToRole", uid=random_uid(), rid=random_rid())
        for _ in range(60)
    ]
    rows += [
        make_link_row("DWGroupToRole", gid=random_gid(), rid=random_rid())
        for _ in range(25)
    ]
    rows += [
        make_link_row("DWUserToGroup", uid=random_uid(), gid=random_gid())
        for _ in range(12)
    ]
    member_lists = [rng.sample(range(64), size) for size in (1, 4, 5, 9, 10, 30)]
    for gid in range(30):
        members = rng.choice(member_lists)
        rows += [
            make_link_row("DWUserToGroup", uid=uid, gid=gid)
            for uid in members
            if rng.maybe(1)
        ]
    for _ in range(70):
        cabinet_id = rng.maybe(rng.randrange(30))
        rows.append(
            make_link_row(
                "DWFCProfileToUser",
                uid=random_uid(),
                cabinet_id=cabinet_id,
                detail=rng.name(),
            )
        )
    for _ in range(150):
        table = rng.one_of(
            "DWUserSettings", "DWLicense", "dwlicense", "Notes", "DWUserToRole"
        )
        row = make_link_row(
            table, uid=random_uid(), rid=random_rid(), detail=rng.name()
        )
        row["database_name"] = rng.one_of("dwsystem", "dwsystem", "DWData", "reporting")
        row["schema_name"] = rng.one_of("dbo", "archive")
        rows.append(row)
    return rng.with_repeats(rows)


def db_catalog(rng):
    tables = [
        "DWUser",
        "DWSystemUser",
        "DWUserSettings",
        "DWLicense",
        "dwlicense",
        "Notes",
    ]
    tables += [
        "a]b_aud",
        "FRAUD",
        "DWTB_AUD",
        "x_dwtb\n1",
        "DWTasks",
        "dwexpiredtasks",
        "DWTasks ",
    ]
    rows = []
    for database in ("dwsystem", "DWData", "dwdata", "reporting"):
        for schema in ("dbo", "archive", "s]%s{table}"):
            for table in tables:
                columns = [
                    (
                        rng.one_of("UID", "uid", "UID ", None),
                        rng.one_of("int", "INT", "bigint", None),
                    )
                    for _ in range(rng.randrange(6))
                ]
                sizes = [0, 7, 4096, 65_535, 65_536, 131_071, 10**13]
                partitions = [
                    rng.maybe(
                        tuple(
                            map(rng.maybe, (rng.randrange(4), 100, rng.choice(sizes)))
                        )
                    )
                    for _ in range(rng.randrange(4))
                ]
                rows.append((database, schema, table, columns, rng.maybe(partitions)))
    return rows


def generate_system_row(rng):
    source = rng.one_of(
        "DWOrgDBVersion", "DWOrganizationDB", "DWSystemUser", "DWServerSetup", "x"
    )
    versions = [
        "7.10.0.1",
        "7.010.0.1",
        "7.9.0.5",
        "7.9.0",
        "9.9.9.9\n",
        "1234567890.1.1.1",
        "v8",
    ]
    is_version = source == "DWOrgDBVersion"
    value = (
        rng.choice(versions)
        if is_version
        else rng.spelled(rng.choice(EDGE_CASE_NAMES[:17]))
    )
    uid = rng.maybe(rng.one_of(4, rng.randrange(70)))
    return (rng.randrange(10), source, rng.maybe(rng.name()), rng.maybe(value), uid)


def generate_log_line(rng):
    text = rng.one_of(
        "Listening on port 1433.",
        "listening on PORT 80 port 123456 port  81 port 0082x",
        'listening on "pipe",\r\nand port 1434',
        "listening  on port 1433",
        "Started in 12 ms",
        "",
    )
    site_id = rng.randrange(3, 12)
    timestamp = rng.maybe(rng.time())
    return (site_id, timestamp, "Server", rng.maybe(rng.spelled(text)))


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = RandomDataGenerator(seed)
    maybe = rng.maybe
    random_name = rng.name
    random_time = rng.time

    def random_flag():
        return rng.one_of(1, 1, 1, 1, 0, 0, None, 2)

    role_names = [
        "Administrator",
        "administrator ",
        "Designer",
        "DESIGNER",
        "Désigner",
        None,
        None,
    ]
    role_names += ["Administrators", "a; b", "B", "", "b"]
    settings_by_key = {
        (rng.spelled(rng.choice(EDGE_CASE_NAMES[:30])), rng.randrange(1, 14)): (
            maybe(random_name()),
            rng.xml_document(
                generate_connection_element(rng) for _ in range(rng.randrange(4))
            ),
        )
        for _ in range(250)
    }
    return {
        "user_accounts": [
            (
                uid,
                maybe(random_name(), 0.6),
                maybe(random_name()),
                maybe(random_name(), 0.6),
                random_flag(),
                maybe(random_time()),
            )
            for uid in range(1, 64)
        ],
        "role_defs": [
            (rid, role_name, random_flag()) for rid, role_name in enumerate(role_names)
        ],
        "group_defs": [
            (gid, maybe(rng.spelled(rng.choice(EDGE_CASE_NAMES[:13]))), random_flag())
            for gid in range(32)
        ],
        "link_rows": link_rows(rng),
        "audit_log": rng.with_repeats(
            [generate_audit_event(rng, event_id) for event_id in range(1500)]
        ),
        "cabinet_docs": [
            (
                doc_id,
                rng.one_of(1, rng.randrange(60)),
                maybe(random_time()),
                maybe(doc_id**3),
                maybe(random_time(), 0.6),
            )
            for doc_id in range(700)
        ],
        "db_catalog": db_catalog(rng),
        "system_rows": rng.with_repeats([generate_system_row(rng) for _ in range(120)]),
        "system_settings": [(*key, *values) for key, values in settings_by_key.items()],
        "task_queue": [
            (
                task_id,
                rng.randrange(5, 16),
                maybe(rng.spelled(rng.one_of("Mail", "Index", ""))),
                maybe(rng.one_of(0, 0, 0, -1, 1, 300)),
                maybe(random_time()),
                maybe(rng.one_of(-5, 0, 100, 2**40)),
            )
            for task_id in range(80)
        ],
        "server_log": rng.with_repeats([generate_log_line(rng) for _ in range(40)]),
        "host_files": host_files(rng),
        "app_pools": rng.with_repeats(
            [
                (
                    host,
                    pool,
                    maybe(rng.one_of(3, 3, 3, 4)),
                    maybe(rng.spelled(r"CORP\svc_dms")),
                )
                for host in ("web", "WEB", "mail", "scan")
                for pool in (
                    "Dms Web",
                    "DMS WEB",
                    "Dmsight",
                    " Dms",
                    "Old Dms Portal",
                    "Dm",
                )
            ]
        ),
    }
