from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lead, lit

from cabinetry.functions.timelines import with_running_max, with_next_value
from cabinetry.functions.xml_fragments import extract_xml_elements
from tests.support import assert_rows_equal

EVENTS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("ab"), st.integers(-20, 20), st.none() | st.integers(0, 99)
    ),
    min_size=20,
    max_size=80,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(EVENTS_STRATEGY)
def test_time_bucketed_windows_match_standard_windows(spark, events):
    keys, minutes, values = zip(*events)
    df = spark.createDataFrame(
        pa.table(
            {
                "key": keys,
                "at": [datetime(1970, 1, 1) + timedelta(minutes=m) for m in minutes],
                "id": range(len(events)),
                "value": pa.array(values, pa.int32()),
            }
        ),
        "key string, at timestamp_ntz, id bigint, value int",
    )
    window = Window.partitionBy("key").orderBy("at", "id")

    expected = df.withColumn("next", lead("value").over(window)).collect()
    assert_rows_equal(with_next_value(df, "key", ["at", "id"], col("value")), expected)
    expected = df.withColumn("value", F.max("value").over(window)).collect()
    assert_rows_equal(with_running_max(df, "key", ["at", "id"], ["value"]), expected)


# The malformed documents, including the one with an entity declaration, are synthetic test data.
@pytest.mark.parametrize(
    "document, expected",
    [
        ("", []),
        ("<a><b>1</b></a><b>2</b><x><a><b> </b></a></x>", ["1", None]),
        (
            "<?xml version='1.0' encoding='utf-16'?><a><b>é&lt;<![CDATA[&]]></b></a>",
            ["é<&"],
        ),
        ("<a><b> <c>inner</c>first<!-- -->second</b></a>", ["first"]),
        ("<!--<a><b>1</b></a>-->", []),
        ("text without any element", []),
        ("<a><b>1</b></a>text after it", ["1"]),
        ("text with a stray < sign", None),
        ("<!DOCTYPE a><a><b>1</b></a>", None),
        (None, None),
        ("<a><b>1</b>", None),
        ("<a><b>&unknown;</b></a>", None),
        ("</_><_>", None),
        (" <?xml version='1.0'?><a/>", None),
        ("<!DOCTYPE a [<!ENTITY e 'x'>]><a><b>&e;</b></a>", None),
    ],
)
def test_extracts_element_text(spark, document, expected):
    elements = extract_xml_elements(lit(document).cast("string"), "a/b")
    assert spark.range(1).select(elements["text"]).first()[0] == expected


def test_extracts_attributes_and_end_offset_per_element(spark):
    document = "<?xml version='1.0'?><e new='1'>é</e><e old='&quot;' new=''></e>"
    elements = (
        spark.range(1)
        .select(inline(extract_xml_elements(lit(document), "e")))
        .collect()
    )

    assert [element.attributes for element in elements] == [
        {"new": "1"},
        {"old": '"', "new": ""},
    ]
    assert all(
        document.encode()[element.end_offset :].startswith(b"</e>")
        for element in elements
    )
