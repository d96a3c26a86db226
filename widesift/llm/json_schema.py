"""JSON Schema validation for values and schemas stored in variant columns.

The following keywords are validated at any depth, and all others are ignored:

* any value: ``type``, ``enum``, ``const``, ``allOf``, ``anyOf``, ``oneOf``, ``not`` and ``$ref``;
* numbers: ``minimum``, ``maximum``, ``exclusiveMinimum``, ``exclusiveMaximum`` and ``multipleOf``;
* strings: ``minLength`` and ``maxLength``;
* arrays: ``items``, ``prefixItems``, ``minItems``, ``maxItems`` and ``uniqueItems``;
* objects: ``properties``, ``additionalProperties``, ``required``, ``minProperties`` and
  ``maxProperties``.

A ``$ref`` may point to the root schema (``#``) or one of its ``$defs`` or ``definitions``, and may
be recursive. Any other reference is ignored, as is a keyword whose value has the wrong type.

Validation is a breadth-first traversal that pairs each *part* of the value with a subschema.
``anyOf``, ``oneOf`` and ``not`` are *combinators*: a violation inside one of their branches fails
only that branch, and the combinators are resolved after the traversal, innermost first.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_repeat,
    array_size,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    get,
    least,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_mod,
    try_variant_get,
    when,
    xxhash64,
)

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
# With doubles, 0.3 would not be a multiple of 0.1.
_DECIMAL_TYPE = "decimal(38, 18)"
# Maps Spark scalar types to JSON types; any other scalar is a number.
_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
# Spark's JSON parser rejects values nested deeper than this.
_MAX_VALUE_DEPTH = 1000

_COMBINATORS = ("anyOf", "oneOf", "not")
_BRANCH_TYPE = "struct<choice: long, number: int>"
# A finding with a null ``choice`` (combinator id) is a violation; others are pending combinators.
_FINDINGS_TYPE = f"array<struct<path: string, word: string, branch: {_BRANCH_TYPE}, choice: long, branches: int>>"


def find_violations(
    value: Column, schema: Column, max_depth: Column | None = None
) -> Column:
    """Return a value's schema violations as an array of ``path:keyword``; empty if it is valid.

    Outer parts come first, and multi-branch combinators last. If only one branch of ``anyOf`` or
    ``oneOf`` allows the value's type, that branch's own violations are reported.
    Callers that already have both inputs as JSON text can avoid serializing them again by passing
    the result of ``max_validation_depth`` as ``max_depth``.
    """

    def validate_level(state: Column, _: Column) -> Column:
        findings = concat(
            state.found, flatten(transform(state.parts, _collect_findings))
        )
        children = flatten(
            transform(state.parts, lambda part: _child_pairs(part, schema))
        )
        next_state = struct(
            findings.alias("found"), _unpack_pairs(children).alias("parts")
        )
        return when(size(state.parts) > 0, next_state).otherwise(state)

    root_parts = _unpack_pairs(
        array(_make_pair(lit("$"), value, schema, lit(None).cast(_BRANCH_TYPE)))
    )
    initial_state = struct(
        array().cast(_FINDINGS_TYPE).alias("found"), root_parts.alias("parts")
    )
    max_depth = (
        max_validation_depth(to_json(value), to_json(schema))
        if max_depth is None
        else max_depth
    )
    iterations = array_repeat(lit(0), max_depth)
    return aggregate(
        iterations,
        initial_state,
        validate_level,
        lambda state: _resolve_combinators(state.found),
    )


def max_validation_depth(value_json: Column, schema_json: Column) -> Column:
    """Return an upper bound on traversal depth, given the value's JSON and canonical schema JSON.

    The traversal visits each subschema at most twice before descending further into the value.
    """
    depth_bound = least(regexp_count(value_json, lit(r"[\[{]")), lit(_MAX_VALUE_DEPTH))
    n_applicators = regexp_count(schema_json, lit(r'"(allOf|anyOf|oneOf|not|\$ref)":'))
    return coalesce((depth_bound + 1) * (2 * n_applicators + 1), lit(0))


def _make_pair(
    path: Column,
    value: Column,
    schema: Column,
    branch: Column,
    followed: Column | None = None,
) -> Column:
    """Pair a value with a subschema; ``followed`` lists the references visited for this value."""
    followed = array().cast("array<string>") if followed is None else followed
    fields = dict(
        path=path, value=value, schema=schema, branch=branch, followed=followed
    )
    return struct(*(field.alias(name) for name, field in fields.items()))


def _unpack_pairs(pairs: Column) -> Column:
    """Unpack pairs into ``rules``, any ``fields`` or ``items``, and the JSON type (``kind``)."""
    json_types = create_map(*(lit(item) for pair in _TYPES.items() for item in pair))

    def unpack(pair: Column) -> Column:
        return struct(
            *(
                pair[name].alias(name)
                for name in ("path", "value", "branch", "followed")
            ),
            pair.schema.try_cast(_OBJECT).alias("rules"),
            pair.value.try_cast(_OBJECT).alias("fields"),
            pair.value.try_cast(_ARRAY).alias("items"),
        )

    def with_json_type(part: Column) -> Column:
        container_type = when(part.fields.isNotNull(), "object").when(
            part.items.isNotNull(), "array"
        )
        scalar_type = try_element_at(json_types, schema_of_variant(part.value))
        return part.withField(
            "kind", coalesce(container_type, scalar_type, lit("number"))
        )

    unpacked = transform(F.filter(pairs, lambda pair: pair.schema.isNotNull()), unpack)
    return transform(
        F.filter(unpacked, lambda part: part.rules.isNotNull()), with_json_type
    )


def _child_pairs(part: Column, root_schema: Column) -> Column:
    """Pair a part's fields or elements with their schemas, and the part with each subschema."""
    rules = part.rules
    make_subschema_pair = partial(_make_pair, part.path, part.value)

    def make_field_pair(properties: Column, entry: Column) -> Column:
        schema = coalesce(
            try_element_at(properties, entry.key), rules["additionalProperties"]
        )
        return _make_pair(
            concat(part.path, lit("."), entry.key), entry.value, schema, part.branch
        )

    def make_item_pair(prefix_items: Column, value: Column, index: Column) -> Column:
        path = concat(part.path, lit("["), index.cast("string"), lit("]"))
        return _make_pair(
            path, value, coalesce(get(prefix_items, index), rules["items"]), part.branch
        )

    def expand_combinator(keyword: Column, branches: Column) -> Column:
        def make_branch_pair(schema: Column, index: Column) -> Column:
            branch_id = struct(
                _combinator_id(part, keyword).alias("choice"), index.alias("number")
            )
            branch = when(
                _requires_single_branch(keyword, branches), part.branch
            ).otherwise(branch_id)
            return make_subschema_pair(schema, branch, part.followed)

        return transform(branches, make_branch_pair)

    field_pairs = _let(
        rules["properties"].try_cast(_OBJECT),
        lambda properties: transform(
            map_entries(part.fields), lambda entry: make_field_pair(properties, entry)
        ),
    )
    item_pairs = _let(
        rules["prefixItems"].try_cast(_ARRAY),
        lambda prefix_items: transform(
            part.items, lambda item, index: make_item_pair(prefix_items, item, index)
        ),
    )
    ref = rules["$ref"].cast("string")
    ref_pair = make_subschema_pair(
        _resolve_ref(ref, root_schema), part.branch, concat(part.followed, array(ref))
    )
    pair_arrays = [
        when(part.kind == "object", field_pairs).when(part.kind == "array", item_pairs),
        transform(
            rules["allOf"].try_cast(_ARRAY),
            lambda subschema: make_subschema_pair(
                subschema, part.branch, part.followed
            ),
        ),
        when(~array_contains(part.followed, ref), array(ref_pair)),
        _flat_map_combinators(part, expand_combinator),
    ]
    return concat(*(coalesce(pairs, array()) for pairs in pair_arrays))


def _resolve_ref(ref: Column, root_schema: Column) -> Column:
    """Resolve a ``$ref`` against the root schema; return null if the target is not found."""
    pointer_pattern = r'^#/(\$defs|definitions)/([^/"?]+)\z'
    path = regexp_replace(ref, pointer_pattern, r'\$["$1"]["$2"]')
    unescaped_path = replace(replace(path, lit("~1"), lit("/")), lit("~0"), lit("~"))
    definition = try_variant_get(root_schema, unescaped_path, "variant")
    return when(ref == "#", root_schema).when(ref.rlike(pointer_pattern), definition)


def _flat_map_combinators(
    part: Column, work: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``work`` to each combinator's keyword and candidate branches; flatten the results."""

    def map_combinator(keyword: Column) -> Column:
        rule = part.rules[keyword]
        all_branches = when(keyword == "not", array(rule)).otherwise(
            rule.try_cast(_ARRAY)
        )
        candidates = F.filter(
            all_branches, lambda branch: _is_candidate_branch(part, branch)
        )
        result = _let(
            candidates,
            lambda branches: when(branches.isNotNull(), work(keyword, branches)),
        )
        return coalesce(result, array())

    return flatten(transform(_present_keywords(part, _COMBINATORS), map_combinator))


def _is_candidate_branch(part: Column, branch: Column) -> Column:
    """Return whether a part could match a branch, based only on its type."""
    return ~_is_false(branch) & _has_type(
        part, try_variant_get(branch, "$.type", "variant")
    )


def _requires_single_branch(keyword: Column, branches: Column) -> Column:
    """Return whether a combinator reduces to matching a single branch."""
    return (keyword != "not") & (size(branches) == 1)


def _combinator_id(part: Column, keyword: Column) -> Column:
    """Identify a combinator by hashing all inputs that determine its result."""
    return xxhash64(keyword, to_json(part.rules[keyword]), to_json(part.value))


def _has_type(part: Column, expected_types: Column) -> Column:
    """Return whether a part has one of the expected types; true if none is specified."""
    type_names = expected_types.cast("string")
    is_integer = (part.kind == "number") & (_to_double(part.value) % 1 == 0)
    return (
        expected_types.isNull()
        | type_names.contains(part.kind)
        | (type_names.contains("integer") & is_integer)
    )


def _collect_findings(part: Column) -> Column:
    """Return a part's direct keyword violations and its pending combinators."""

    def make_finding(
        path: Column, keyword: Column, combinator_id=None, n_branches=None
    ) -> Column:
        fields = dict(path=path, word=keyword, branch=part.branch)
        fields |= dict(
            choice=lit(combinator_id).cast("long"), branches=lit(n_branches).cast("int")
        )
        return struct(*(field.alias(name) for name, field in fields.items()))

    def defer_combinator(keyword: Column, branches: Column) -> Column:
        finding = make_finding(
            part.path, keyword, _combinator_id(part, keyword), size(branches)
        )
        return when(~_requires_single_branch(keyword, branches), array(finding))

    def build_field_paths(field_names: Column) -> Column:
        return transform(field_names, lambda name: concat(part.path, lit("."), name))

    invalid_paths = {
        keyword: when(is_violated, array(part.path))
        for keyword, is_violated in _keyword_checks(part).items()
    }
    invalid_paths |= {
        keyword: build_field_paths(names)
        for keyword, names in _invalid_fields(part).items()
    }

    def get_violations(keyword: Column) -> Column:
        cases = (when(keyword == name, paths) for name, paths in invalid_paths.items())
        return transform(
            coalesce(*cases, array()), lambda path: make_finding(path, keyword)
        )

    violations = flatten(
        transform(_present_keywords(part, tuple(invalid_paths)), get_violations)
    )
    return concat(violations, _flat_map_combinators(part, defer_combinator))


def _keyword_checks(part: Column) -> Mapping[str, Column]:
    """Map each keyword that constrains a whole part to a condition that is true if violated."""
    rules = part.rules
    value_json = to_json(part.value)
    number = when(part.kind == "number", _to_double(part.value))
    items = transform(part.items, lambda item: to_json(item))
    divisor = rules["multipleOf"].try_cast(_DECIMAL_TYPE)
    enum_values = transform(
        rules["enum"].try_cast(_ARRAY), lambda option: to_json(option)
    )
    checks = {
        "type": ~_has_type(part, rules["type"]),
        "enum": ~array_contains(enum_values, value_json),
        "const": to_json(rules["const"]) != value_json,
        "exclusiveMinimum": _to_double(rules["exclusiveMinimum"]) >= number,
        "exclusiveMaximum": _to_double(rules["exclusiveMaximum"]) <= number,
        "multipleOf": try_mod(_cast_if_kind(part, "number", _DECIMAL_TYPE), divisor)
        != 0,
        "uniqueItems": (to_json(rules["uniqueItems"]) == "true")
        & (array_distinct(items) != items),
    }
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", number),
        ("minLength", "maxLength", length(_cast_if_kind(part, "string", "string"))),
        ("minItems", "maxItems", array_size(part.items)),
        ("minProperties", "maxProperties", array_size(map_keys(part.fields))),
    ):
        checks[min_keyword] = _to_double(rules[min_keyword]) > actual
        checks[max_keyword] = _to_double(rules[max_keyword]) < actual
    return checks


def _invalid_fields(part: Column) -> Mapping[str, Column]:
    """Map each keyword that constrains an object's field names to the names that violate it."""
    rules = part.rules
    field_names = map_keys(part.fields)
    declared_names = coalesce(map_keys(rules["properties"].try_cast(_OBJECT)), array())
    forbids_additional = _is_false(rules["additionalProperties"])
    return {
        "required": array_except(
            rules["required"].try_cast("array<string>"), field_names
        ),
        "additionalProperties": when(
            forbids_additional, array_except(field_names, declared_names)
        ),
    }


def _resolve_combinators(findings: Column) -> Column:
    """Resolve combinators innermost first, and format the violations that fail the root value."""

    def is_violated(combinator: Column, n_matched: Column) -> Column:
        return (
            when(combinator.word == "anyOf", n_matched == 0)
            .when(combinator.word == "oneOf", n_matched != 1)
            .otherwise(n_matched > 0)
        )

    def resolve(violations: Column, combinator: Column) -> Column:
        failed_branches = F.filter(
            violations.branch, lambda branch: branch.choice == combinator.choice
        )
        n_matched = combinator.branches - size(array_distinct(failed_branches.number))
        return when(
            is_violated(combinator, n_matched), concat(violations, array(combinator))
        ).otherwise(violations)

    def is_known_violation(finding: Column) -> Column:
        return finding.choice.isNull() | (
            (finding.branches == 0) & is_violated(finding, lit(0))
        )

    combinators = reverse(F.filter(findings, lambda finding: finding.branches > 0))
    violations = aggregate(combinators, F.filter(findings, is_known_violation), resolve)
    root_violations = F.filter(violations, lambda violation: violation.branch.isNull())
    return transform(
        root_violations,
        lambda violation: concat_ws(":", violation.path, violation.word),
    )


def _present_keywords(part: Column, keywords: tuple[str, ...]) -> Column:
    """Return the ``keywords`` present in a part's schema, so that only those are evaluated."""
    return array_intersect(lit(list(keywords)), map_keys(part.rules))


def _cast_if_kind(part: Column, json_type: str, data_type: str) -> Column:
    return when(part.kind == json_type, part.value.try_cast(data_type))


def _is_false(schema: Column) -> Column:
    return schema.try_cast("boolean").eqNullSafe(False)


def _to_double(value: Column) -> Column:
    return to_json(value).try_cast("double")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]
