import pytest
from pyspark.sql.functions import lit

from cabinetry.operators import configs, equivalent_sql
from tests import brute_force
from tests.awkward_tables import DESIRED_SETTINGS
from tests.brute_force import (
    index_host_files,
    group_by,
    find_managed_configs,
    find_settings_tag,
    decode_content,
)
from tests.support import assert_rows_equal


def decode_managed_configs(data):
    files = index_host_files(data)
    return {key: decode_content(files[key]) for key in find_managed_configs(files)}


def find_attribute_value(text, name):
    start, end, _ = find_settings_tag(text) or (0, 0, None)
    match = brute_force.find_attribute(text[start:end], name)
    return match and match["value"]


def test_discovery_matches_equivalent_sql(spark, dataset):
    expected = dataset.sql(equivalent_sql.DISCOVER_CONFIG_FILES)
    assert_rows_equal(configs.discover_config_files(spark, dataset.dir), expected)


def test_decode_config_files(spark, dataset):
    def get_decoded_fields(content):
        if content is None:
            return None, None, None, None
        try:
            return (
                *brute_force.detect_bom(content)[1:3],
                decode_content(content, "strict"),
                True,
            )
        except UnicodeDecodeError:
            return *brute_force.detect_bom(content)[1:3], decode_content(content), False

    expected = [
        (host, path, *get_decoded_fields(content))
        for (host, path), content in index_host_files(dataset).items()
        if path.lower().endswith(".config")
    ]
    assert_rows_equal(configs.decode_config_files(spark, dataset.dir), expected)


def test_comment_masking_preserves_offsets(spark, dataset):
    texts = decode_managed_configs(dataset)
    expected = [
        (*key, text and brute_force.mask_xml_comments(text))
        for key, text in texts.items()
    ]
    masked = configs.active_config_text(spark, dataset.dir)
    assert_rows_equal(masked.select("host_name", "file_path", "masked_text"), expected)


def test_locate_settings_tag(spark, dataset):
    expected = []
    for key, text in decode_managed_configs(dataset).items():
        if find_settings_tag(text):
            start, end, by_context = find_settings_tag(text)
            expected.append((*key, start, end - 1, text[start:end], by_context))
        else:
            expected.append((*key, None, None, None, None))
    assert_rows_equal(configs.locate_settings_tag(spark, dataset.dir), expected)


def test_plan_timeout_edits(spark, dataset):
    edits = {
        key: brute_force.edit_timeouts(text)
        for key, text in decode_managed_configs(dataset).items()
    }
    expected = [
        (*key, old, new, status == "Patched")
        for key, (status, _, old, new) in edits.items()
        if old
    ]
    assert_rows_equal(configs.plan_timeout_edits(spark, dataset.dir), expected)


def test_plan_check_version_edits(spark, dataset):
    expected = []
    for key, text in decode_managed_configs(dataset).items():
        for provider in ("SqlClient", "MySQLClient") if text else ():
            status, *tag_fields = brute_force.edit_check_version(text, provider)
            expected.append((*key, provider, *tag_fields, status))
    assert_rows_equal(configs.plan_check_version_edits(spark, dataset.dir), expected)


def test_drift_report(spark, dataset):
    observed_settings = [
        (name, value and value.lower(), host)
        for (host, _), text in decode_managed_configs(dataset).items()
        if find_settings_tag(text)
        for name in DESIRED_SETTINGS
        for value in [find_attribute_value(text, name)]
    ]
    expected = [
        (name, value, len(rows), len(set(rows)), value == DESIRED_SETTINGS[name])
        for (name, value), rows in group_by(
            observed_settings, lambda row: row[:2]
        ).items()
    ]
    assert_rows_equal(configs.config_drift_report(spark, dataset.dir), expected)


def test_backup_diff(spark, dataset):
    files, expected = index_host_files(dataset), []
    for config, backup in find_managed_configs(files).items():
        if backup and files[config] is not None and files[backup] is not None:
            for name in DESIRED_SETTINGS:
                old, new = (
                    find_attribute_value(decode_content(files[key]), name)
                    for key in (backup, config)
                )
                if (old and old.lower()) != (new and new.lower()):
                    expected.append((*config, name, old, new))
    assert_rows_equal(configs.config_backup_diff(spark, dataset.dir), expected)


@pytest.mark.parametrize(
    "text, lookahead, expected",
    [
        ("<dataSettings/><dataSettings><dataProviders>", 20_000, (0, 14, True)),
        ("<dataSettings/><dataSettings><dataProviders>", 14, (15, 28, True)),
        ("😀<dataSettings/>", 20_000, (1, 15, False)),
        ("<!--😀<dataSettings>--><!--<dataSettings>", 20_000, (26, 39, False)),
    ],
)
def test_tag_offsets_match_hand_computed_examples(spark, text, lookahead, expected):
    documents = spark.range(1).select(lit(text).alias("decoded_text"))
    located = configs.locate_tag_by_context(documents, lookahead=lookahead)
    assert_rows_equal(located.select("tag_start", "tag_end", "by_context"), [expected])


@pytest.mark.parametrize(
    "tag, value, expected",
    [
        ("<t timeout = '30' />", "600", "<t timeout = '600' />"),
        ('<t LongTimeout="5">', "600", '<t LongTimeout="5" Timeout="600">'),
        ('<t Timeout="1" Timeout="2">', "600", '<t Timeout="600" Timeout="2">'),
        ("<t\r\n/>", "$1\\x", '<t Timeout="$1\\x"\r\n/>'),
    ],
)
def test_set_attribute_updates_or_inserts_value(spark, tag, value, expected):
    edited = configs.set_attribute(lit(tag), "Timeout", value, insert=True)
    assert spark.range(1).select(edited).first()[0] == expected


@pytest.mark.parametrize("name, value", [("a b", "1"), ("a", 'say "x"'), ("a", "1>2")])
def test_set_attribute_rejects_invalid_names_and_values(spark, name, value):
    with pytest.raises(ValueError):
        configs.set_attribute(lit("<t>"), name, value, insert=True)


def test_app_pool_identity_plan_matches_equivalent_sql(spark, dataset):
    expected = dataset.sql(equivalent_sql.APP_POOL_CHANGES)
    assert_rows_equal(configs.plan_app_pool_identity(spark, dataset.dir), expected)


def test_account_and_pool_filter_are_configurable(spark, awkward):
    plan = configs.plan_app_pool_identity(
        spark, awkward.dir, "svc@example.com", "old d"
    )
    actual = plan.select("pool_name", "new_user_name", "changed", "host_pool_count")
    assert_rows_equal(actual, [("Old Dms Portal", "svc@example.com", True, 1)] * 4)
