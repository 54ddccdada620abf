"""Truth table tests for row rules. The malformed values are synthetic test data."""

import datetime as dt
import math
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from rowgate import RuleError, RuleSet, add_verdicts, expect
from rowgate.operators.row_rules import ROW_RULES

NAN, INF = math.nan, math.inf


def make_rule_case(
    rule_type, schema, *, passing=(), failing=(), undecided=(), **kwargs
):
    schema = schema if " " in schema else f"a {schema}"
    return pytest.param(
        expect(rule_type, "a", **kwargs),
        schema,
        passing,
        failing,
        undecided,
        id=rule_type,
    )


def values(rule_suffix, schema, **kwargs):
    return make_rule_case(f"column_values_to_{rule_suffix}", schema, **kwargs)


def make_column_pair_case(rule_suffix, schema, **kwargs):
    return make_rule_case(
        f"column_pair_values_{rule_suffix}", schema, column_B="b", **kwargs
    )


CASES = [
    values("not_be_null", "string", passing=["", "null"], failing=[None]),
    values("be_null", "double", passing=[None], failing=[NAN, 0.0]),
    values(
        "be_of_type",
        "string",
        type="IntegerType",
        passing=["41", " +041\t", "41.5", "41.", "-2147483648"],
        failing=["4e1", "2147483648", "1,000", "forty", "٤١", "", None],
    ),
    values(
        "be_of_type",
        "string",
        type="DoubleType",
        passing=["1", ".5", "-1.5E-3", "nan", "+INF", " Infinity "],
        failing=["-nan", "1,5", "5 kg", "e5", ".", "", None],
    ),
    values(
        "be_of_type", "bigint", type="IntegerType", passing=[5], failing=[2**40, None]
    ),
    values("be_of_type", "int", type="StringType", failing=[5]),
    values(
        "be_in_type_list",
        "string",
        type_list=["int", "date"],
        passing=["7", "2025-01-05"],
        failing=["4e1", None],
    ),
    values(
        "be_json_parseable",
        "string",
        passing=[
            "{}",
            "[]",
            " 7",
            '"text"',
            "true",
            "null",
            "{'a': 1}",
            '{"a": 1} junk',
            f'["{"x" * 200_000}"]',
        ],
        failing=["", " ", "{", '{"a": 1', "{a: 1}", "[1,]", '"open', "word", "NaN"],
        undecided=[None],
    ),
    values(
        "be_between",
        "int",
        min_value=0,
        max_value=120,
        passing=[0, 120],
        failing=[-1, 121],
        undecided=[None],
    ),
    values(
        "be_between",
        "int",
        min_value=0,
        max_value=2,
        strict_min=True,
        strict_max=True,
        passing=[1],
        failing=[0, 2],
    ),
    values(
        "be_between",
        "float",
        min_value=0.25,
        passing=[0.25, INF],
        failing=[0.2, NAN, -INF],
    ),
    values("be_between", "double", passing=[-INF], failing=[NAN], undecided=[None]),
    values("be_between", "smallint", max_value=10**30, passing=[2**15 - 1]),
    values(
        "be_between",
        "decimal(14,2)",
        max_value="0.30",
        passing=[Decimal("0.30")],
        failing=[Decimal("0.31")],
    ),
    values(
        "be_between",
        "string",
        min_value=9,
        passing=["10"],
        failing=["8", "ten"],
        undecided=[None],
    ),
    values("be_between", "string", min_value="9", passing=["ten"], failing=["10"]),
    values(
        "be_between",
        "date",
        min_value="2025-01-02",
        passing=[dt.date(2025, 1, 2)],
        failing=[dt.date(2025, 1, 1)],
    ),
    values(
        "be_between",
        "int",
        min_value=0,
        ignore_nulls=True,
        passing=[0, None],
        failing=[-1],
    ),
    values(
        "be_in_set",
        "string",
        value_set=["Dev"],
        passing=["Dev"],
        failing=["dev", "Dev ", ""],
        undecided=[None],
    ),
    values("be_in_set", "string", value_set=[], failing=["Dev"], undecided=[None]),
    values("be_in_set", "string", value_set=[1], passing=["1"], failing=["one"]),
    values("be_in_set", "float", value_set=[0.1], passing=[0.1], failing=[0.2]),
    values(
        "not_be_in_set",
        "int",
        value_set=[0, 999],
        passing=[1],
        failing=[999],
        undecided=[None],
    ),
    values(
        "not_be_in_set",
        "string",
        value_set=["Intern", None],
        failing=["Intern"],
        undecided=["Dev", None],
    ),
    values(
        "match_regex",
        "string",
        regex="[0-9]",
        passing=["a1b"],
        failing=["ab", ""],
        undecided=[None],
    ),
    values(
        "match_regex", "int", regex="^4", passing=[42], failing=[24], undecided=[None]
    ),
    values(
        "not_match_regex",
        "string",
        regex="^no-reply@",
        passing=["a"],
        failing=["no-reply@a"],
        undecided=[None],
    ),
    values(
        "match_regex_list",
        "string",
        regex_list=["a", "b"],
        passing=["a", "b"],
        failing=["c"],
        undecided=[None],
    ),
    values(
        "match_regex_list",
        "string",
        regex_list=["a", "b"],
        match_on="all",
        passing=["ba"],
        failing=["a"],
    ),
    values("match_regex_list", "string", regex_list=[], failing=["a", None]),
    values(
        "not_match_regex_list",
        "string",
        regex_list=["a", "b"],
        passing=["c"],
        failing=["b"],
        undecided=[None],
    ),
    values(
        "match_like_pattern",
        "string",
        like_pattern="a_%",
        passing=["ab", "a\U0001f600", "a\n\n"],
        failing=["a", "Ab"],
    ),
    values(
        "not_match_like_pattern",
        "string",
        like_pattern=r"%\%\x",
        passing=["5x"],
        failing=["5%x"],
        undecided=[None],
    ),
    values(
        "match_like_pattern_list",
        "string",
        like_pattern_list=["a%", "%z"],
        passing=["ab", "yz"],
        failing=["za"],
    ),
    values(
        "not_match_like_pattern_list",
        "string",
        like_pattern_list=[" %", "% "],
        passing=["a b"],
        failing=["a "],
    ),
    make_rule_case(
        "column_value_lengths_to_be_between",
        "string",
        min_value=2,
        passing=["é", "x" * 200_000],
        failing=["", "\U0001f600"],
        undecided=[None],
    ),
    make_rule_case(
        "column_value_lengths_to_equal",
        "string",
        value=0,
        passing=[""],
        failing=[" "],
        undecided=[None],
    ),
    values(
        "match_strftime_format",
        "string",
        strftime_format="%Y-%m-%d",
        passing=["2024-02-29", "1582-10-10"],
        failing=[
            "2025-02-29",
            "2025-2-3",
            "2025-02-03 ",
            "2025-02-03\n",
            "2024-13-45",
            "",
            None,
        ],
    ),
    values(
        "match_strftime_format",
        "string",
        strftime_format="%d %b '%y at %H:%M",
        passing=["03 Feb '25 at 23:59"],
        failing=["03 Feb '25 at 24:00", "03 Fab '25 at 10:00", "03 Feb 25 at 10:00"],
    ),
    values(
        "match_strftime_format",
        "string",
        strftime_format="%F %T.%f",
        passing=["2025-02-03 23:59:59.000001"],
        failing=["2025-02-03 23:59:60.000001", "2025-02-03 23:59:59.1"],
    ),
    values(
        "match_strftime_format",
        "string",
        strftime_format="%Y%m%d",
        passing=["20250203"],
        failing=["20250230"],
    ),
    values(
        "be_dateutil_parseable",
        "string",
        passing=[
            "2025",
            "2025-2",
            " 2025-2-3 ",
            "2025-02-03 4:05",
            "2025-02-03T04:05:06.7+01:00",
        ],
        failing=[
            "2025-02-30",
            "2025-02-03 25:00",
            "03/02/2025",
            "20250203",
            "Feb 2025",
            "today",
            "epoch",
            "",
            None,
        ],
    ),
    make_column_pair_case(
        "a_to_be_greater_than_b",
        "a int, b double",
        passing=[(2, 1.5)],
        failing=[(1, 1.0)],
        undecided=[(1, None)],
    ),
    make_column_pair_case(
        "a_to_be_greater_than_b",
        "a string, b int",
        or_equal=True,
        passing=[("10", 9), ("9", 9)],
        undecided=[("x", 9)],
    ),
    make_column_pair_case(
        "to_be_equal",
        "a string, b string",
        passing=[("", "")],
        failing=[("a", "A")],
        undecided=[(None, None)],
    ),
    make_column_pair_case(
        "to_be_equal",
        "a string, b string",
        null_safe=True,
        passing=[(None, None)],
        failing=[("a", None)],
    ),
    make_column_pair_case(
        "to_be_in_set",
        "a string, b int",
        value_set=[["x", 1], ["y", 2]],
        passing=[("x", 1)],
        failing=[("x", 2), ("z", None), (None, 3)],
        undecided=[("x", None), (None, 2), (None, None)],
    ),
    make_rule_case(
        "select_column_values_to_be_unique_within_record",
        "a string, b string, c int",
        column_list=["a", "b", "c"],
        passing=[("x", "X", 1), ("x", None, 1)],
        failing=[("1", "x", 1), ("x", None, None)],
    ),
    values(
        "be_unique",
        "string",
        passing=["a", "A"],
        failing=["", ""],
        undecided=[None, None],
    ),
    values("be_unique", "double", passing=[1.0], failing=[NAN, NAN, 0.0, -0.0]),
]


def collect_rule_results(df, rule):
    indexed_df = df.withColumn("place", monotonically_increasing_id())
    results = add_verdicts(indexed_df, RuleSet.of([rule])).collect()
    return [row.rule_0 for row in sorted(results, key=lambda row: row.place)]


@pytest.mark.parametrize("rule, schema, passing, failing, undecided", CASES)
def test_truth_table(frame, rule, schema, passing, failing, undecided):
    expected = [True] * len(passing) + [False] * len(failing) + [None] * len(undecided)
    assert (
        collect_rule_results(frame(schema, [*passing, *failing, *undecided]), rule)
        == expected
    )


def test_every_rule_type_has_a_truth_table():
    assert {case.values[0].type for case in CASES} == set(ROW_RULES)


def test_regex_literal_prefix_optimization_preserves_matches(frame):
    patterns = [
        "^ab",
        "^ab?",
        "^ab*c",
        "^ab+",
        "^ab{0,2}c",
        "^ab|c",
        "^a(b|c)",
        "^a?",
        "^a(?i:B)",
        "^a b",
        "^a[bc]",
    ]
    texts = ["", "a", "ab", "ac", "abbc", "c", "bab", "a b", "Ab", "x\nab"]
    rules = RuleSet.of(
        expect("column_values_to_match_regex", "a", regex=pattern)
        for pattern in patterns
    )
    for text, *matches in add_verdicts(frame("a string", texts), rules).collect():
        assert matches == [bool(re.search(pattern, text)) for pattern in patterns], text


def test_dotted_column_name_takes_precedence_over_struct_field(frame):
    df = frame("`a.b` int, a struct<b: int, c: int>", [(None, {"b": 1, "c": 2})])
    assert collect_rule_results(df, expect("column_values_to_be_null", "a.b")) == [True]
    assert collect_rule_results(df, expect("column_values_to_be_null", "a.c")) == [
        False
    ]


@pytest.mark.parametrize(
    "rule, complaint",
    [
        (expect("column_values_to_be_null"), "names no column"),
        (expect("column_values_to_be_null", "TEXT"), "no column 'TEXT'"),
        (expect("column_values_to_match_regex", "text"), "regex is missing"),
        (
            expect("column_values_to_match_regex", "text", regex="([a-z"),
            "invalid regular expression",
        ),
        (expect("column_values_to_match_regex", "tags", regex="a"), "array<string>"),
        (
            expect("column_values_to_match_like_pattern", "text", like_pattern="a\\"),
            "escape character",
        ),
        (
            expect(
                "column_values_to_match_strftime_format", "text", strftime_format="%Q"
            ),
            "unsupported",
        ),
        (
            expect("column_values_to_be_between", "number", min_value="low"),
            "cannot be compared",
        ),
        (
            expect("column_values_to_be_in_set", "text", value_set="abc"),
            "must be a list",
        ),
        (
            expect("column_values_to_be_of_type", "text", type="ColourType"),
            "unknown type",
        ),
        (
            expect("column_pair_values_to_be_equal", "number", column_B="tags"),
            "cannot be compared",
        ),
        (
            expect(
                "column_pair_values_to_be_in_set",
                "text",
                column_B="number",
                value_set=["a"],
            ),
            "list of pairs",
        ),
        (
            expect(
                "column_values_to_be_in_set",
                "text",
                value_set_from={"table": "t", "columns": ["c"]},
            ),
            "no table",
        ),
    ],
)
def test_invalid_rule_raises_before_reading_rows(frame, rule, complaint):
    with pytest.raises(RuleError, match=complaint):
        add_verdicts(
            frame("text string, number int, tags array<string>", []), RuleSet.of([rule])
        )
