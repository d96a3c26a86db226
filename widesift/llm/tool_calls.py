"""Format chats with tool use: link calls to results, sort and validate them, and write JSON.

Everything here is a DataFrame expression; no Python runs on the executors.

``messages`` have ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` and ``tool_call_id``. A
call has an ``id``, the tool's ``name``, its ``arguments`` as JSON text, and ``depends_on``, the ids
of calls whose results it needs. A message with the role ``tool`` is the result of the call that its
``tool_call_id`` references. ``tools`` have a ``name`` and ``parameters``, a JSON Schema string.

Canonical JSON has sorted keys at every depth, no whitespace, and decimals without trailing zeros,
so equal conversations serialise to identical strings.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    floor,
    json_array_length,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from widesift.llm.json_schema import max_validation_depth, find_violations
from widesift.llm.texts import text_or_empty
from widesift.operators.key_filter import BloomFilter
from widesift.operators.ordering import running_totals
from widesift.sources.tables import union_all
from widesift.sources.workspace import checkpoint

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MAX_BROADCAST_BYTES = 8 << 20
_RESULT_ROLE = "tool"


def format_chats(
    messages: DataFrame, tools: DataFrame, part_entries: int = 1000
) -> DataFrame:
    """Combine ``link_tool_calls`` and ``serialise_conversations``, linking each message once."""
    max_entries = F.sum(1 + coalesce(array_size("tool_calls"), lit(0))).alias("count")
    sizes = messages.groupBy("conv_id").agg(max_entries)
    return _serialise(
        _build_link_tables(messages, tools), _build_linked_entries, sizes, part_entries
    )


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one entry per text, call and result, with its ``kind``, ``faults`` and ``json``.

    Sorting by ``conv_id`` and ``place`` gives a topological order. Messages are ordered by turn,
    nulls first, with ties broken by content hash. A message's calls are grouped into levels
    (``wave``) that depend only on earlier levels. Each level is followed by its results, regardless
    of where they were logged.

    Invalid rows are kept, with their error codes listed in ``faults``:

    * calls: ``unknown_tool``, ``invalid_json`` (the arguments are then written as a string), each
      schema violation, ``no_result``, ``repeated_call``, ``cycle`` (in or downstream of a cycle;
      sorted last) and ``unknown_dependency`` (not found in this or an earlier message);
    * results: ``no_call`` (left at its own turn), ``repeated_result`` and ``before_call``.

    Null ids never match. Null text defaults to empty, null arguments to ``{}`` and a null role to
    ``unknown``. Rows with a null ``conv_id`` form one conversation. Duplicate rows are kept. Tools
    are deduplicated by name, keeping the maximum schema string; a tool without a parseable schema
    accepts any arguments.
    """
    return _build_linked_entries(*_build_link_tables(messages, tools))


def serialise_conversations(entries: DataFrame, part_entries: int = 1000) -> DataFrame:
    """Aggregate entries into JSON arrays: ``conv_id``, ``part``, counts, ``faults`` and ``json``.

    Conversations with more than ``part_entries`` entries are split into parts numbered from 0, so
    no row or task holds an entire large conversation. Only those conversations need to be ranked.
    """
    sizes = entries.groupBy("conv_id").count()
    return _serialise([entries], lambda df: df, sizes, part_entries)


def _build_link_tables(messages: DataFrame, tools: DataFrame) -> list[DataFrame]:
    """Build the input DataFrames for ``_build_linked_entries``, each with a ``conv_id`` column."""
    content_hash = xxhash64("role", "text", "tool_calls", "tool_call_id").alias(
        "content"
    )
    normalised = messages.select(
        "conv_id",
        struct(col("turn").cast("long").alias("turn"), content_hash).alias("message"),
        coalesce("role", lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
        coalesce(array_compact("tool_calls"), array()).alias("calls"),
        _call_join_key(col("tool_call_id")),
    )
    calls = checkpoint(_validate_calls(normalised, tools))
    call_index = checkpoint(
        _build_call_index(calls, normalised.filter(col("role") == _RESULT_ROLE))
    )
    unmet_deps = checkpoint(_find_unmet_dependencies(calls, call_index))
    return [
        normalised,
        calls,
        call_index.withColumn("conv_id", col("link.conv_id")),
        unmet_deps,
    ]


def _build_linked_entries(
    placed: DataFrame, calls: DataFrame, ledger: DataFrame, unmet: DataFrame
) -> DataFrame:
    is_result = col("role") == _RESULT_ROLE
    has_only_calls = (size("calls") > 0) & (col("text") == "")
    text_entries = _entries(
        placed.filter(~is_result & ~has_only_calls),
        "text",
        _sort_key(col("message")),
        array().cast("array<string>"),
        content=col("text"),
        role=col("role"),
    )
    ledger = ledger.drop("conv_id").hint("shuffle_hash")
    result_entries = _build_result_entries(placed.filter(is_result), ledger)
    return union_all(
        [text_entries, _build_call_entries(calls, ledger, unmet), result_entries]
    )


def _serialise(
    tables: Sequence[DataFrame],
    to_entries: Callable[..., DataFrame],
    sizes: DataFrame,
    part_entries: int,
) -> DataFrame:
    """Serialise ``to_entries(*tables)``, given an upper bound on each conversation's ``count``.

    Oversized conversations are split off in the input tables, so no entry is computed twice.
    """
    conv_id, multipart_dfs = col("conv_id"), []
    oversized = checkpoint(sizes.filter(col("count") > part_entries))
    if oversized.count():
        bloom_filter = BloomFilter(oversized, conv_id)
        maybe_oversized, tables = zip(
            *(bloom_filter.split(table, conv_id) for table in tables)
        )
        entries = checkpoint(to_entries(*maybe_oversized))
        ranked = running_totals(entries, ["conv_id"], ["place"], {"n": lit(1)})
        part = floor(col("n_before") / part_entries).alias("part")
        multipart_dfs.append(ranked.select(*entries.columns, part))
    parts = union_all(
        [to_entries(*tables).withColumn("part", lit(0).cast("long")), *multipart_dfs]
    )
    sorted_json = sort_array(collect_list(struct("place", "json")))["json"]
    return parts.groupBy("conv_id", "part").agg(
        count("*").alias("n_entries"),
        count_if(col("kind") == "call").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_list("faults")))).alias("faults"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("json"),
    )


def _validate_calls(placed: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per call with its sort key, canonical arguments and validation errors.

    Errors that require a join to the call index are added later. ``needs`` lists the call's
    dependencies on calls in other messages.
    """
    local_ids = col("calls.id")
    external_deps = transform(
        "calls", lambda call: array_except(call.depends_on, local_ids)
    )
    messages_with_calls = placed.filter(size("calls") > 0).withColumns(
        {"waves": _topological_levels(col("calls")), "needs": external_deps}
    )
    indexed_call = posexplode(arrays_zip("calls", "waves", "needs")).alias(
        "index", "each"
    )
    exploded = messages_with_calls.select("conv_id", "message", "role", indexed_call)
    calls = exploded.select("*", "each.calls.*", col("each.waves").alias("wave"))
    arguments = coalesce("arguments", lit("{}"))
    parsed_calls = calls.join(_build_tool_catalogue(tools), "name", "left").withColumn(
        "parsed", _parse(arguments)
    )
    parsed, level = col("parsed"), col("wave")
    call_errors = _error_codes(
        unknown_tool=col("known").isNull(),
        invalid_json=parsed.isNull(),
        cycle=level.isNull(),
    )
    max_depth = max_validation_depth(arguments, col("schema_text"))
    schema_errors = when(
        parsed.isNotNull(), find_violations(parsed, col("schema"), max_depth)
    )
    return parsed_calls.select(
        "conv_id",
        _call_join_key(col("id")),
        _sort_key(
            col("message"), coalesce(level, lit(2**31 - 1)), col("index")
        ).alias("place"),
        "role",
        "name",
        coalesce(parsed, col("arguments").cast("variant")).alias("arguments"),
        sort_array(array_distinct(array_compact("depends_on"))).alias("depends_on"),
        coalesce(array_compact("each.needs"), array()).alias("needs"),
        concat(call_errors, coalesce(schema_errors, array())).alias("faults"),
    )


def _topological_levels(calls: Column) -> Column:
    """Compute the topological level of each call in a message using Kahn's algorithm.

    A call gets the first level at which none of its dependencies in the message are pending. Calls
    in or downstream of a cycle stay null. Iterations after the first empty level are no-ops.
    """

    def assign_ready_calls(
        levels: Column, level: Column, pending_ids: Column
    ) -> Column:
        def resolve_level(call: Column, assigned: Column) -> Column:
            is_blocked = arrays_overlap(call.depends_on, pending_ids).eqNullSafe(True)
            return coalesce(assigned, when(~is_blocked, level))

        return zip_with(calls, levels, resolve_level)

    def add_level(levels: Column, level: Column) -> Column:
        pending_ids = zip_with(
            calls, levels, lambda call, assigned: when(assigned.isNull(), call.id)
        )
        # Bind the pending ids to a lambda argument to evaluate them once per level, not per call.
        updated = transform(
            array(pending_ids), lambda ids: assign_ready_calls(levels, level, ids)
        )[0]
        return when(
            (level == 1) | array_contains(levels, level - 1), updated
        ).otherwise(levels)

    initial_levels = array_repeat(lit(None).cast("int"), size(calls))
    return aggregate(sequence(lit(1), size(calls)), initial_levels, add_level)


def _parse(text: Column) -> Column:
    """Parse JSON as a variant; return null unless it is exactly one value with unique keys."""
    # Spark's parser stops after the first value, so wrap the text in an array to force a full parse.
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    return when(is_single_value, try_parse_json(text))


def _build_tool_catalogue(tools: DataFrame) -> DataFrame:
    """Return each tool's ``schema`` and ``schema_text``, with a broadcast hint if small enough."""
    deduplicated = checkpoint(
        tools.groupBy("name").agg(F.max("parameters").alias("parameters"))
    )
    n_bytes = deduplicated.agg(
        F.sum(octet_length(concat_ws(" ", "name", "parameters")))
    ).first()[0]
    schema = _parse(col("parameters"))
    new_cols = {"known": lit(True), "schema": schema, "schema_text": to_json(schema)}
    parsed = deduplicated.withColumns(new_cols).drop("parameters")
    return parsed.hint(
        "broadcast" if (n_bytes or 0) <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )


def _build_call_index(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Hash-join calls and results into one row per join key.

    Both sides are aggregated first, so duplicate keys cannot cause join fan-out.
    """
    has_id = col("link.id").isNotNull()
    call_stats = (
        calls.filter(has_id)
        .groupBy("link")
        .agg(count("*").alias("n_calls"), F.min(struct("place", "name")).alias("first"))
    )
    result_counts = (
        results.filter(has_id).groupBy("link").agg(count("*").alias("n_results"))
    )
    return call_stats.join(result_counts.hint("shuffle_hash"), "link", "full")


def _find_unmet_dependencies(calls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return calls with a dependency that is not found in the same or an earlier message."""
    dependencies = calls.select("conv_id", "place", explode("needs").alias("needed"))
    is_met = col("first.place.message") <= col("place.message")
    return (
        dependencies.select("conv_id", "place", _call_join_key(col("needed")))
        .join(ledger.hint("shuffle_hash"), "link", "left")
        .filter(~is_met.eqNullSafe(True))
        .select("conv_id", "place")
        .distinct()
    )


def _build_call_entries(
    calls: DataFrame, ledger: DataFrame, unmet: DataFrame
) -> DataFrame:
    call_key = struct("conv_id", "place").alias("call")
    has_external_deps = size("needs") > 0
    unmet_flags = unmet.select(call_key, lit(True).alias("is_unmet"))
    dependents = (
        calls.filter(has_external_deps)
        .select("*", call_key)
        .join(unmet_flags, "call", "left")
        .drop("call")
    )
    flagged = calls.filter(~has_external_deps).unionByName(
        dependents, allowMissingColumns=True
    )
    link_errors = _error_codes(
        no_result=col("n_results").isNull(),
        repeated_call=col("n_calls") > 1,
        unknown_dependency=col("is_unmet"),
    )
    depends_on = when(size("depends_on") > 0, col("depends_on")).alias("depends_on")
    return _entries(
        flagged.join(ledger, "link", "left"),
        "call",
        col("place"),
        concat("faults", link_errors),
        role=col("role"),
        tool_call=struct("arguments", depends_on, "link.id", "name"),
    )


def _build_result_entries(results: DataFrame, ledger: DataFrame) -> DataFrame:
    call_key = col("first.place")
    message_key = col("message")
    result_key = _sort_key(
        call_key.message, call_key.wave, call_key["index"], result=message_key
    )
    errors = _error_codes(
        no_call=call_key.isNull(),
        repeated_result=col("n_results") > 1,
        before_call=message_key.turn < call_key.message.turn,
    )
    return _entries(
        results.join(ledger, "link", "left"),
        "result",
        when(call_key.isNull(), _sort_key(message_key)).otherwise(result_key),
        errors,
        content=col("text"),
        name=col("first.name"),
        role=col("role"),
        tool_call_id=col("link.id"),
    )


def _entries(
    df: DataFrame, kind: str, sort_key: Column, errors: Column, **fields: Column
) -> DataFrame:
    record = struct(*(fields[name].alias(name) for name in sorted(fields)))
    return df.select(
        "conv_id",
        sort_key.alias("place"),
        lit(kind).alias("kind"),
        errors.alias("faults"),
        to_json(record, {"ignoreNullFields": "true"}).alias("json"),
    )


def _sort_key(
    message: Column,
    level: Column | int = 0,
    index: Column | int = 0,
    result: Column | None = None,
) -> Column:
    """Build the sort key for a message's text (level 0), a call, or that call's ``result``."""
    return struct(
        message.alias("message"),
        lit(level).alias("wave"),
        lit(result is not None).alias("is_result"),
        lit(index).alias("index"),
        (message if result is None else result).alias("source"),
    )


def _call_join_key(call_id: Column) -> Column:
    return struct("conv_id", call_id.alias("id")).alias("link")


def _error_codes(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, code) for code, condition in conditions.items()))
    )
