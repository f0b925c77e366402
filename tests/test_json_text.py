"""Tests of the strict JSON parsers against Python's ``json`` module. Malformed inputs are synthetic."""

import json

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleettrail.functions import json_text
from tests.support import make_df

FIELDS = {"I": "bigint", "D": "double", "S": "string"}
NAN = object()
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "null",
        "NaN",
        "5",
        '"x"',
        "[]",
        "{}",
        " \n[ ]\t",
        "[[]]",
        "[{},]",
        "{},{}",
        "[{}],[{}]",
        "[{}]]",
    ),
    *(
        '{"I":1} x',
        "[{}] x",
        "[{},null]",
        '[{},"{}"]',
        "{'I':1}",
        '{"I":01}',
        "\ufeff{}",
    ),
    *(
        '{"D":Infinity}',
        '{"D":-NaN}',
        '{"a":1e999,"b":[-2.5E+400,NaN,1e-999,10],"S":"1e999"}',
    ),
    *(
        '{"D":NaN,"S":"NaN \\" NaN","I":NaN}',
        '{"D":"NaN","S":NaN}',
        '{"D":"Infinity"}',
        '{"S":"a\tb"}',
        '{"S":"\\q"}',
    ),
    *(
        '{"I":9223372036854775807}',
        '{"I":9223372036854775808,"D":1}',
        '{"I":1.0,"D":1e2,"S":5}',
        '{"i":1,"\\u0049":2}',
    ),
    *(
        '{"I":"1","D":[1],"S":{"S":"x"}}',
        '{"I":"","D":"","S":""}',
        '{},{"_seal":0}]',
        '"a","b"',
        '"a"]',
        ' "a" ',
    ),
]

words = st.text('NaN"\\{}[],:é\n', max_size=6)
scalars = (
    st.none() | st.booleans() | st.integers() | st.floats(allow_infinity=False) | words
)
keys = st.sampled_from(["I", "D", "S", "NaN", "other"])
values = st.recursive(
    scalars,
    lambda inner: st.lists(inner, max_size=2) | st.dictionaries(keys, inner),
    max_leaves=3,
)
objects = st.dictionaries(keys, values)
documents = (objects | st.lists(objects, max_size=3) | values).map(json.dumps)
corrupted_documents = st.builds(
    lambda text, end, suffix: text[:end] + suffix[:2],
    documents,
    st.integers(0, 60),
    words,
)


def parse(text):
    def parse_nan(name):
        if name != "NaN":
            raise ValueError(name)
        return NAN

    try:
        return json.loads(text, parse_constant=parse_nan)
    except (TypeError, ValueError):
        return None


def cast_fields(record):
    int_value, double_value, string_value = (record.get(name) for name in FIELDS)
    return {
        "I": (
            int_value
            if type(int_value) is int and -(2**63) <= int_value < 2**63
            else None
        ),
        "D": float(double_value) if type(double_value) in (int, float) else None,
        "S": string_value if isinstance(string_value, str) else None,
    }


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(batch=st.lists(documents | corrupted_documents, min_size=40, max_size=40))
@example(batch=EDGE_CASE_TEXTS)
def test_parsers_match_python_json(spark, batch):
    text = F.col("text")
    parsed_df = make_df(spark, {"text": "string"}, [(item,) for item in batch]).select(
        text,
        json_text.parse_object(text, FIELDS).alias("single"),
        json_text.parse_objects(text, FIELDS).alias("all"),
        json_text.extract_raw_objects(text).alias("texts"),
        json_text.parse_string(text).alias("content"),
        json_text.quoted(text).alias("quoted"),
    )
    for row in parsed_df.toArrow().to_pylist():
        value = parse(row["text"])
        items = [value] if isinstance(value, dict) else value
        is_object_list = isinstance(items, list) and all(
            isinstance(item, dict) for item in items
        )
        assert row["single"] == (
            cast_fields(value) if isinstance(value, dict) else None
        ), row
        assert row["all"] == (
            [cast_fields(item) for item in items] if is_object_list else None
        ), row
        assert (row["texts"] and [parse(item) for item in row["texts"]]) == (
            items if is_object_list else None
        ), row
        assert row["content"] == (value if isinstance(value, str) else None), row
        assert json.loads(row["quoted"]) == row["text"]


def test_parses_all_records_in_large_payload_with_nans(spark):
    body = json.dumps(
        [
            {"S": "x" * 20, "D": 1 if n % 9999 else float("nan"), "I": n}
            for n in range(60_000)
        ]
    )
    items = make_df(spark, {"text": "string"}, [(body,)]).select(
        F.inline(json_text.parse_objects(F.col("text"), FIELDS))
    )
    assert items.selectExpr("count(I)", "count(D)", "max(I)").first() == (
        60_000,
        59_993,
        59_999,
    )


def test_count_keys_ignores_duplicates(spark):
    assert (
        spark.range(1)
        .select(json_text.count_keys(F.lit('{"a":NaN,"a":1,"A":{"b":2},"c":null}')))
        .first()[0]
        == 3
    )
