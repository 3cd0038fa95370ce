import json

import pytest
from pyspark.sql import functions as F

from triagelake.functions import json as jf
from triagelake.functions.text import ecma_to_java_regex
from triagelake.operators.contracts import ContractError, ContractSet, contract_problem, registry_check, seed_registry
from triagelake import schemas

from tests.conftest import attrs
from tests.helpers import contracts_df, messages_df

CREDIT = json.dumps(
    {
        "type": "object",
        "properties": {
            "risk_score": {"type": "integer", "minimum": 0, "maximum": 1000},
            "last_four_digits": {"type": "string", "pattern": "^[0-9]{4}$"},
            "birthday": {"type": "string", "format": "date"},
            "at": {"type": "string", "format": "date-time"},
            "method": {"type": "string", "enum": ["PIX", "TED"]},
            "currency": {"type": "string", "default": "BRL"},
        },
        "required": ["risk_score"],
    }
)


def gate(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    return [r[0] for r in df.select(jf.strict_parse(F.col("body")).isNotNull()).collect()]


def test_gate_rejects_lenient_json(spark):
    bad = ["", " ", '{"a":1} x', "{'a':1}", '{"a":NaN}', '{"a":1,}', '{"a":01}', "1],[2", '{"a":1}{"b":2}',
           '/*c*/{"a":1}', '{a:1}', '{"a":"x\ty"}', '{"a":Infinity}']
    assert gate(spark, bad) == [False] * len(bad)


def test_gate_accepts_any_single_value(spark):
    good = ["null", "5", "[ ]", '"s"', '{"id":1,"id":"x"}', '\n{"a":1}\n', '{"a":1e2}']
    assert gate(spark, good) == [True] * len(good)


def validate(spark, body, schema=CREDIT, assert_format=True):
    cs = ContractSet([("T", schema)], assert_format=assert_format)
    df = spark.createDataFrame([(body, "T")], "body string, event_type string")
    row = cs.annotate(df).select("valid", "violations").first()
    return row["valid"], [(v["path"], v["keyword"]) for v in row["violations"]]


@pytest.mark.parametrize("score", ["0", "1000", "1.0", "1e2"])
def test_integer_bounds_pass(spark, score):
    assert validate(spark, '{"risk_score": %s}' % score) == (True, [])


@pytest.mark.parametrize(
    "score,keyword",
    [("-1", "minimum"), ("1001", "maximum"), ("1.5", "type"), ('"12"', "type"), ("true", "type"), ("null", "type")],
)
def test_integer_bounds_fail(spark, score, keyword):
    valid, violations = validate(spark, '{"risk_score": %s}' % score)
    assert not valid and ("/risk_score", keyword) in violations


def test_pattern_dollar_does_not_match_before_final_newline(spark):
    assert validate(spark, '{"risk_score": 1, "last_four_digits": "1234\\n"}') == (
        False,
        [("/last_four_digits", "pattern")],
    )
    assert ecma_to_java_regex("^[0-9]{4}$") == r"^[0-9]{4}\z"
    assert ecma_to_java_regex(r"^a[$]\$$") == r"^a[$]\$\z"


@pytest.mark.parametrize("day", ["2023-02-30", "2023-2-5", ""])
def test_format_date_only_when_asserted(spark, day):
    body = '{"risk_score": 1, "birthday": "%s"}' % day
    assert validate(spark, body)[1] == [("/birthday", "format")]
    assert validate(spark, body, assert_format=False) == (True, [])


@pytest.mark.parametrize(
    "value,ok",
    [("2026-03-01T10:00:00Z", True), ("2026-03-01t10:00:00.123+03:00", True), ("2026-03-01 10:00:00Z", False),
     ("2026-02-30T10:00:00Z", False), ("2026-03-01T24:00:00Z", False)],
)
def test_format_date_time(spark, value, ok):
    assert validate(spark, '{"risk_score": 1, "at": "%s"}' % value)[0] is ok


def test_enum_is_exact_and_undeclared_fields_pass(spark):
    assert validate(spark, '{"risk_score": 1, "method": "pix"}')[1] == [("/method", "enum")]
    assert validate(spark, '{"risk_score": 1, "method": " PIX"}')[1] == [("/method", "enum")]
    assert validate(spark, '{"risk_score": 1, "method": "PIX", "other": [1]}') == (True, [])


def test_required_present_even_as_null_and_non_object_root(spark):
    assert validate(spark, "{}")[1] == [("", "required")]
    assert validate(spark, "[1]") == (False, [("", "type")])
    assert validate(spark, "5") == (False, [("", "type")])


def test_repeated_key_last_value_counts(spark):
    assert validate(spark, '{"risk_score": "x", "risk_score": 3}') == (True, [])


def test_registry_problems():
    assert contract_problem("{") == "not_json"
    assert contract_problem("[]") == "not_json"
    assert contract_problem('{"type": "object", "$schema": "x"}') == "$schema"
    assert contract_problem('{"properties": {"a": {"pattern": 5}}}') == "pattern"
    assert contract_problem('{"properties": {"a": {"type": "int"}}}') == "type"
    assert contract_problem('{"properties": {"a": {"minimum": "1"}}}') == "minimum"
    assert contract_problem('{"properties": {"a": {"format": "email"}}}') == "format"
    assert contract_problem(CREDIT) is None


def test_patterns_are_checked_by_the_engine_that_matches_them(spark):
    patterns = {r"(?<y>[0-9]+)": True, r"\\p{L}": True, "^[[]": True, "(?P<y>a)": False, "a{2,1}": False}
    df = contracts_df(spark, [(p, '{"properties": {"a": {"pattern": "%s"}}}' % p) for p in patterns])
    assert {r["event_type"]: r["ok"] for r in registry_check(df).collect()} == patterns


def test_patterns_keep_their_meaning(spark):
    cases = [("^[[]$", "[", True), ("^[a&&b]+$", "&b", True), (r"^\s$", "\u00a0", True), ("^.$", "\u0085", True), ("^[^]$", "\n", True)]
    for pattern, text, found in cases:
        df = spark.createDataFrame([(text,)], "t string")
        assert df.select(F.col("t").rlike(ecma_to_java_regex(pattern))).first()[0] is found, pattern


def test_numbers_of_any_size_and_precision(spark):
    def passes(schema, value):
        contracts = ContractSet([("A", '{"properties": {"n": %s}}' % schema)])
        df = spark.createDataFrame([('{"n": %s}' % value, "A")], "body string, event_type string")
        return contracts.annotate(df).first()["valid"]

    assert passes('{"type": "integer"}', "1e20")
    assert not passes('{"type": "integer"}', "1.0000000000000000001")
    assert passes('{"maximum": 1000}', "1000.000") and passes('{"minimum": 0}', "12345678901234567890123")
    assert not passes('{"maximum": 1000}', "1000.0000000000000000001")
    assert not passes('{"minimum": 0}', "-0.0000000000000000000001")
    assert passes('{"maximum": 1e21}', "1000") and not passes('{"maximum": 1e21}', "1e22")
    assert passes('{"maximum": 1e60}', "1e59") and passes('{"enum": [0.1, 7]}', "7.0")
    assert not passes('{"enum": [0.1]}', "0.1000000000000000000001")


def test_registry_check_stops_naming_the_contract(spark):
    df = contracts_df(spark, [("GOOD", CREDIT), ("BAD", '{"properties": {"a": {"pattern": "("}}}')])
    rows = {r["event_type"]: (r["ok"], r["problem"]) for r in registry_check(df).collect()}
    assert rows == {"GOOD": (True, None), "BAD": (False, "pattern")}
    with pytest.raises(ContractError, match="BAD"):
        ContractSet.from_registry(df)


def test_seed_applies_uploads_in_order(spark):
    base = contracts_df(spark, [("A", '{"type": "object"}'), ("B", '{"type": "object"}')])
    uploads = spark.createDataFrame(
        [
            (2, None, '[{"event_type": "A", "schema": {"type": "string"}}]'),
            (1, None, '[{"event_type": "A", "schema": {"type": "number"}}, {"event_type": "C", "schema": {}}]'),
        ],
        schemas.CONTRACT_UPLOADS,
    )
    got = {r["event_type"]: json.loads(r["schema"]) for r in seed_registry(base, uploads).collect()}
    assert got == {"A": {"type": "string"}, "B": {"type": "object"}, "C": {}}
    bad = spark.createDataFrame([(3, None, '{"event_type": "A"}')], schemas.CONTRACT_UPLOADS)
    with pytest.raises(ContractError):
        seed_registry(base, bad)


def test_attributes_helper(spark):
    df = messages_df(spark, [("m1", "{}", attrs(client_id=None), 0, 1)])
    from triagelake.sources.messages import envelope_extract

    row = envelope_extract(df).first()
    assert (row["client_id"], row["event_id"], row["event_type"]) == ("", "e-1", "limit.changed")


def test_extra_checks_plug_in(spark):
    def max_length(event_type, body):
        return F.when(
            F.length(body) > 30, F.array(F.struct(F.lit("").alias("path"), F.lit("maxLength").alias("keyword")))
        )

    cs = ContractSet([("T", CREDIT)], extra_checks=max_length)
    df = spark.createDataFrame(
        [('{"risk_score": 1}', "T"), ('{"risk_score": 1, "pad": "xxxxxxxxxxxxxx"}', "T"), ('{"x": 1, "pad": "xxxxxxxxxxxxxxxxxxx"}', "T")],
        "body string, event_type string",
    )
    got = [[(v["path"], v["keyword"]) for v in r["violations"]] for r in cs.annotate(df).collect()]
    assert got == [[], [("", "maxLength")], [("", "maxLength"), ("", "required")]]


@pytest.mark.parametrize("number", ["100000000000000000000", "1e20", "5.0", "12e1"])
def test_large_whole_numbers_are_integers(spark, number):
    schema = '{"type": "object", "properties": {"n": {"type": "integer", "maximum": 1e21}}}'
    assert validate(spark, f'{{"n":{number}}}', schema) == (True, [])


@pytest.mark.parametrize("number", ["1.0000000000000000001", "15e-1", "0.5"])
def test_numbers_with_a_fraction_are_not_integers(spark, number):
    schema = '{"type": "object", "properties": {"n": {"type": "integer"}}}'
    assert validate(spark, f'{{"n":{number}}}', schema) == (False, [("/n", "type")])


def test_an_integer_too_large_for_its_column_is_null(spark):
    row = spark.createDataFrame([('{"n":10000000000000000000}',), ('{"n":7.0}',)], "body string")
    found = row.select(jf.integer_member(jf.strict_parse(F.col("body")), "n").alias("n")).collect()
    assert [r.n for r in found] == [None, 7]


@pytest.mark.parametrize("document", ['[{"event_type":"A"}]', '[{"schema":{}}]', '[{"event_type":"A","schema":{}}] junk', '["A"]'])
def test_seed_stops_at_an_incomplete_upload(spark, document):
    uploads = spark.createDataFrame([(1, None, document)], schemas.TABLES["contract_uploads"])
    with pytest.raises(ContractError, match="upload 1"):
        seed_registry(contracts_df(spark, []), uploads)
