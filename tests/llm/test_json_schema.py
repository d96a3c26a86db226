"""Test JSON Schema keywords beyond basic types and bounds with valid and invalid values."""

import json
import random

from pyspark.sql.functions import parse_json

from widesift.llm.json_schema import find_violations
from widesift.sources.tables import create_local_df

OPTIONAL_COUNT = {"anyOf": [{"type": "integer", "minimum": 1}, {"type": "null"}]}
NESTED = {"properties": {"a": {"anyOf": [{"type": "array", "items": OPTIONAL_COUNT}]}}}
TREE = {
    "$ref": "#/$defs/a node",
    "$defs": {
        "a node": {"type": "array", "maxItems": 2, "items": {"$ref": "#/$defs/a node"}}
    },
}
PET = {
    "oneOf": [{"$ref": "#/definitions/cat"}, {"$ref": "#/definitions/dog~1wolf"}],
    "definitions": {
        "cat": {"properties": {"kind": {"const": "cat"}, "lives": OPTIONAL_COUNT}},
        "dog/wolf": {"properties": {"kind": {"const": "dog"}}},
    },
}
PAIR = {"prefixItems": [{"type": "string"}], "items": {"type": "integer"}}

CASES = [
    ({"const": {"a": 1, "b": 2}}, {"b": 2.0, "a": 1}, []),
    ({"const": "1"}, 1, ["$:const"]),
    ({"const": None}, None, []),
    ({"const": None}, 0, ["$:const"]),
    ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 0.5, []),
    ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 0, ["$:exclusiveMinimum"]),
    ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 1, ["$:exclusiveMaximum"]),
    ({"exclusiveMinimum": 0}, "-1", []),
    ({"exclusiveMaximum": True}, 5, []),
    ({"multipleOf": 0.1}, 0.3, []),
    ({"multipleOf": 0.1}, 0.35, ["$:multipleOf"]),
    ({"multipleOf": 0}, 3, []),
    ({"uniqueItems": True}, [1, "1", None], []),
    ({"uniqueItems": True}, [{"a": 1, "b": 2}, {"b": 2, "a": 1}], ["$:uniqueItems"]),
    ({"uniqueItems": False}, [1, 1], []),
    ({"minProperties": 1}, {}, ["$:minProperties"]),
    ({"minProperties": 1}, [], []),
    ({"maxProperties": 1}, {"a": 1, "b": 2}, ["$:maxProperties"]),
    ({"allOf": [{"minimum": 1}, {"allOf": [{"type": "integer"}]}]}, 2, []),
    (
        {"allOf": [{"minimum": 1}, {"allOf": [{"type": "integer"}]}]},
        0.5,
        ["$:minimum", "$:type"],
    ),
    (OPTIONAL_COUNT, None, []),
    (OPTIONAL_COUNT, 3, []),
    (OPTIONAL_COUNT, 0, ["$:minimum"]),
    (OPTIONAL_COUNT, "3", ["$:anyOf"]),
    ({"anyOf": [{"maximum": 1}, {"minimum": 5}]}, 7, []),
    (NESTED, {"a": [1, None, 0, "x"]}, ["$.a[3]:anyOf", "$.a[2]:minimum"]),
    ({"anyOf": "text", "allOf": 3, "multipleOf": "x"}, 1, []),
    ({"anyOf": [{"maximum": 1}, {"minimum": 5}]}, 3, ["$:anyOf"]),
    ({"oneOf": [{"maximum": 5}, {"minimum": 1}]}, 0, []),
    ({"oneOf": [{"maximum": 5}, {"minimum": 1}]}, 3, ["$:oneOf"]),
    ({"oneOf": [True, False]}, 3, []),
    ({"not": {"type": "string"}}, 1, []),
    ({"not": {"type": "string"}}, "a", ["$:not"]),
    ({"not": {"not": {"minimum": 2}}}, 1, ["$:not"]),
    (PET, {"kind": "cat", "lives": 9}, []),
    (PET, {"kind": "dog", "lives": 0}, []),
    (PET, {"kind": "cat", "lives": 0}, ["$:oneOf"]),
    (PET, {}, ["$:oneOf"]),
    (TREE, [[], [[[[[]]]]]], []),
    (TREE, [[], [[[[[1]]]]]], ["$[1][0][0][0][0][0]:type"]),
    ({"allOf": [{"$ref": "#"}, {"$ref": "#"}]}, 1, []),
    (
        {"allOf": [{"$ref": "#/$defs/lost"}, {"$ref": '#/$defs/a"b'}, {"$ref": 3}]},
        1,
        [],
    ),
    (PAIR, ["a", 1], []),
    (PAIR, [1, "a"], ["$[0]:type", "$[1]:type"]),
]

LEAF_SCHEMAS = [
    {"type": "integer"},
    {"type": "array"},
    {"minimum": 1},
    {"maximum": 1},
    {"const": 2},
    {},
]


def random_schema(rng, depth):
    if not depth or rng.random() < 0.2:
        return rng.choice(LEAF_SCHEMAS)
    keyword = rng.choice(["allOf", "anyOf", "oneOf", "not", "items"])
    subschemas = [random_schema(rng, depth - 1) for _ in range(rng.randint(1, 3))]
    return {
        **rng.choice(LEAF_SCHEMAS),
        keyword: subschemas if keyword.endswith("Of") else subschemas[0],
    }


def random_value(rng, depth):
    if not depth or rng.random() < 0.5:
        return rng.randrange(3)
    return [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]


def matches_schema(value, schema):
    is_list = isinstance(value, list)
    validators = {
        "type": lambda type_name: is_list == (type_name == "array"),
        "minimum": lambda minimum: is_list or value >= minimum,
        "maximum": lambda maximum: is_list or value <= maximum,
        "const": lambda expected: value == expected,
        "items": lambda subschema: not is_list
        or all(matches_schema(item, subschema) for item in value),
        "not": lambda subschema: not matches_schema(value, subschema),
        "allOf": lambda branches: all(
            matches_schema(value, branch) for branch in branches
        ),
        "anyOf": lambda branches: any(
            matches_schema(value, branch) for branch in branches
        ),
        "oneOf": lambda branches: sum(
            matches_schema(value, branch) for branch in branches
        )
        == 1,
    }
    return all(
        validators[keyword](constraint) for keyword, constraint in schema.items()
    )


def test_each_keyword_reports_expected_violations(spark):
    rows = [(json.dumps(schema), json.dumps(value)) for schema, value, _ in CASES]
    df = create_local_df(spark, rows, "schema string, value string")
    actual = df.select(
        find_violations(parse_json("value"), parse_json("schema"))
    ).collect()
    assert [
        (*case[:2], row[0]) for case, row in zip(CASES, actual, strict=True)
    ] == CASES


def test_nested_combinators_match_recursive_validator(spark):
    rng = random.Random(1)
    cases = [(random_value(rng, 3), random_schema(rng, 4)) for _ in range(1_500)]
    rows = [tuple(map(json.dumps, case)) for case in cases]
    df = create_local_df(spark, rows, "value string, schema string")
    actual = df.select(
        find_violations(parse_json("value"), parse_json("schema"))
    ).collect()
    assert [not violations for (violations,) in actual] == [
        matches_schema(*case) for case in cases
    ]
