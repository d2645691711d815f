"""Naive pure-Python reference implementations of the steps that cannot be expressed in SQL."""

import hashlib
import re
from collections import defaultdict
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.awkward_tables import DESIRED_SETTINGS


def fold(text):
    return None if text is None else text.rstrip(" ").lower()


def truncate(text, length):
    return None if text is None else text[:length]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def least(values, key=None):
    return min((value for value in values if value is not None), key=key, default=None)


def greatest(values):
    return max((value for value in values if value is not None), default=None)


# XML


@cache
def parse(text):
    """Parse an XML fragment under a synthetic root element; return None if null or malformed."""
    if text is None:
        return None
    body = re.sub(r"\A<\?xml\s.*?\?>", "", text, flags=re.S)
    try:
        return minidom.parseString(f"<fragment>{body}</fragment>").documentElement
    except ExpatError:
        return None


def elements(text, tag):
    root = parse(text)
    return root.getElementsByTagName(tag) if root else []


def get_attribute(element, name):
    return element.getAttribute(name) if element.hasAttribute(name) else None


# Users


def renames(data):
    """Return (logged_at, old name, new name) for every rename entry that has a new name."""
    return [
        (
            event.logged_at,
            truncate(get_attribute(e, "oldValue"), 256),
            truncate(get_attribute(e, "newValue"), 256),
        )
        for event in data["audit_log"]
        if (event.object_type, event.event_type) == (2, 1)
        for e in elements(event.event_data, "AuditEntryValue")
        if get_attribute(e, "name") == "UsernameAudit.Property"
        and e.hasAttribute("newValue")
    ]


def former_names(data):
    renames_by_new_name = group_by(renames(data), lambda rename: fold(rename[2]))
    return {
        user.uid: [
            old_name for _, old_name, _ in renames_by_new_name[fold(user.user_name)]
        ]
        for user in data["user_accounts"]
    }


def aliases(data):
    former_by_uid = former_names(data)
    return {
        u.uid: [
            truncate(name, 256)
            for name in (u.user_name, u.email, u.shortname, *former_by_uid[u.uid])
        ]
        for u in data["user_accounts"]
    }


@cache
def lifecycles(data):
    """Map each uid to its last login, last logout, creation time, name at creation and creator."""
    user_events = [event for event in data["audit_log"] if event.object_type == 2]
    events_by_name = group_by(user_events, lambda event: fold(event.object_name))
    result = {}
    for uid, names in aliases(data).items():
        events = [
            e for name in names if name is not None for e in events_by_name[fold(name)]
        ]
        creation_events = [event for event in events if event.event_type == 0]
        if events:
            result[uid] = (
                greatest(event.logged_at for event in events if event.event_type == 3),
                greatest(event.logged_at for event in events if event.event_type == 4),
                least(event.logged_at for event in creation_events),
                least(
                    (event.object_name for event in creation_events),
                    lambda t: (fold(t), t),
                ),
                least(
                    (event.user_initiated for event in creation_events),
                    lambda t: (fold(t), t),
                ),
            )
    return result


# Config files

BYTE_ORDER_MARKS = [
    (b"\x00\x00\xfe\xff", "UTF32BE", "utf-32BE", "utf-32-be"),
    (b"\xff\xfe\x00\x00", "UTF32LE", "utf-32", "utf-32-le"),
    (b"\xef\xbb\xbf", "UTF8BOM", "utf-8", "utf-8"),
    (b"\xff\xfe", "UTF16LE", "utf-16", "utf-16-le"),
    (b"\xfe\xff", "UTF16BE", "utf-16BE", "utf-16-be"),
    (b"", None, None, "utf-8"),
]
MANAGED_PATH_PATTERN = re.compile(
    r"c:\\(program files\\dms\\(web|background process service|server manager)"
    r"|program files \(x86\)\\dms\\(authentication server|setup components|power tools))"
    r"\\(.*\\)?dms\.dal\.dll\.config"
)


def index_host_files(data):
    return {
        (file.host_name, file.file_path): file.file_bytes for file in data["host_files"]
    }


def find_managed_configs(files):
    """Map the (host, path) of each managed config to the (host, path) of its backup, or None."""
    case_variants = group_by(files, lambda key: (key[0], key[1].lower()))
    return {
        (host, path): least(case_variants[host, f"{path.lower()}.bak"])
        for host, path in files
        if MANAGED_PATH_PATTERN.fullmatch(path.lower())
        and case_variants[host, path.lower()[: -len(".config")]]
    }


def sha256(content):
    return None if content is None else hashlib.sha256(content).hexdigest()


def detect_bom(content):
    return next(bom for bom in BYTE_ORDER_MARKS if content.startswith(bom[0]))


def decode_content(content, errors="replace"):
    if content is None:
        return None
    prefix, _, _, codec = detect_bom(content)
    return content[len(prefix) :].decode(codec, errors)


def mask_xml_comments(text):
    return re.sub(
        r"<!--.*?-->", lambda comment: " " * len(comment[0]), text, flags=re.S
    )


def find_attribute(tag, name):
    return re.search(rf"""\s{name}\s*=\s*(["'])(?P<value>.*?)\1""", tag, re.I)


def find_settings_tag(text):
    """Return (start, end, whether dataProviders follows) for the dataSettings tag, or None."""
    masked_text = mask_xml_comments(text or "")
    tags = list(re.finditer(r"<\s*dataSettings(?!\w)[^>]*>", masked_text, re.I))
    for tag in tags:
        if re.search(
            r"<\s*dataProviders(?!\w)", masked_text[tag.end() :][:20_000], re.I
        ):
            return tag.start(), tag.end(), True
    return (tags[0].start(), tags[0].end(), False) if tags else None


def edit_timeouts(text):
    """Apply DESIRED_SETTINGS and return (status, tag start, old tag, new tag)."""
    if not find_settings_tag(text):
        return "MissingDataSettings", None, None, None
    start, end, _ = find_settings_tag(text)
    old_tag = tag = text[start:end]
    changed = False
    for name, value in DESIRED_SETTINGS.items():
        match = find_attribute(tag, name)
        changed |= not match or match["value"].lower() != value
        if match:
            tag = tag[: match.start("value")] + value + tag[match.end("value") :]
        else:
            head = tag[:-1].removesuffix("/").rstrip()
            tag = f'{head} {name}="{value}"{tag[len(head) :]}'
    return (
        ("Patched", start, old_tag, tag)
        if changed
        else ("AlreadyCompliant", start, old_tag, old_tag)
    )


def edit_check_version(text, provider="SqlClient"):
    """Disable the provider's checkVersion and return (status, tag start, old tag, new tag)."""
    for tag in re.finditer(
        r"<\s*dataProvider(?!\w)[^>]*>", mask_xml_comments(text), re.I
    ):
        if re.search(rf"""\sname\s*=\s*("{provider}"|'{provider}')""", tag[0], re.I):
            old_tag = text[tag.start() : tag.end()]
            match = find_attribute(old_tag, "checkVersion")
            if not match:
                return "MissingCheckVersion", tag.start(), old_tag, old_tag
            if match["value"].lower() == "false":
                return "AlreadyCompliant", tag.start(), old_tag, old_tag
            new_tag = (
                old_tag[: match.start("value")]
                + "false"
                + old_tag[match.end("value") :]
            )
            return "Patched", tag.start(), old_tag, new_tag
    return "MissingSelectedDataProvider", None, None, None


def apply_patch(content, edit_fn, convert=True):
    """Return (patch status, encoding status, logged BOM type, logged encoding, output bytes)."""
    text = decode_content(content)
    if not text:
        return "Error", "Error", None, None, content
    status, start, old_tag, new_tag = edit_fn(text)
    prefix, bom_type, encoding, codec = detect_bom(content)
    if status == "Patched":
        text = text[:start] + new_tag + text[start + len(old_tag) :]
        content = prefix + text.encode(codec)
    if convert and prefix:
        return status, "Converted_ToUtf8NoBOM", bom_type, encoding, text.encode()
    return status, "Skipped_NoBOM" if convert else "NotRequested", None, None, content
