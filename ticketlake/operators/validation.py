"""Validation of JSON messages against the ticket schema, for both batch and streaming input.

Each message is parsed once, in the JVM, into the following columns:

* the six ticket fields, using the last value of any duplicate key;
* ``keys``, all keys of the object, or null if the message is not exactly one JSON object;
* ``is_json``, whether the message is exactly one JSON value of any type;
* ``non_strings``, the ticket fields whose value is neither a string nor null.

Every rule is then a cheap predicate over those columns, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, when

from ticketlake.functions.timestamps import rfc3339_instant
from ticketlake.operators.preparation import DEFAULT_CUSTOMER, normalize_category
from ticketlake.partitioning import (
    select_with_pushdown_barrier,
    repartition_small_input,
)
from ticketlake.schema import CATEGORIES, TICKET_FIELDS, TICKET_ID_PATTERN

_FIELD_NAMES_SQL = f"array{TICKET_FIELDS}"
EXTRA_KEYS_SQL = f"array_except(keys, {_FIELD_NAMES_SQL})"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Matches values that may be a JSON number, boolean, array or object that Spark coerced to a string.
_LOOKS_LIKE_JSON = r'^(?:[\[{"]|(?:true|false|[-+.\deE]++)\z)'


@dataclass(frozen=True)
class Rule:
    """A validation rule: its error ``code``, a SQL predicate true on violation, and SQL for the invalid ``fields``."""

    code: str
    broken: str
    fields: str = "array(CAST(NULL AS string))"


def _build_field_rules(code: str, predicate_template: str, *fields: str) -> list[Rule]:
    return [
        Rule(code, predicate_template.format(field=field), f"array('{field}')")
        for field in fields
    ]


# In order of precedence: a message's error is the first rule that it violates.
RULES = (
    Rule("malformed", "NOT is_json"),
    Rule("not_object", "is_json AND keys IS NULL"),
    *_build_field_rules(
        "required", "NOT array_contains(keys, '{field}')", *TICKET_FIELDS
    ),
    Rule("additional", f"size({EXTRA_KEYS_SQL}) > 0", f"sort_array({EXTRA_KEYS_SQL})"),
    *_build_field_rules(
        "type",
        "array_contains(IF({field} IS NULL, keys, non_strings), '{field}')",
        *TICKET_FIELDS,
    ),
    *_build_field_rules(
        "pattern",
        f"{{field}} NOT RLIKE r'{TICKET_ID_PATTERN}' AND NOT array_contains(non_strings, '{{field}}')",
        "ticket_id",
    ),
    *_build_field_rules("min_length", "{field} = ''", "customer", "subject", "body"),
    *_build_field_rules(
        "enum",
        f"{{field}} NOT IN {CATEGORIES} AND NOT array_contains(non_strings, '{{field}}')",
        "category",
    ),
)


def _parse_with_sentinel_sql(json_col: str, element_type: str) -> str:
    """Build SQL that parses ``json_col`` as the first element of an array, followed by a sentinel.

    Spark's parser stops after one value and ignores trailing text. Inside an array, trailing text either fails
    to parse or displaces the sentinel. The sentinel contains a hash of the input so the input cannot forge it.
    """
    array_sql = f"'[' || {json_col} || ',' || {_sentinel_sql(json_col)} || ']'"
    return f"from_json({array_sql}, 'array<{element_type}>', {_STRICT_JSON_OPTIONS})"


def _sentinel_sql(json_col: str) -> str:
    return f"""('{{"seal":"' || xxhash64({json_col}) || '"}}')"""


def parse_tickets(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``keys`` and the six ticket fields from the JSON objects in ``json_col``.

    Missing fields and JSON nulls become null; other non-string values are returned as their JSON text.
    """
    sentinel_check = f"size(_parsed) = 2 AND _parsed[1]['seal'] = CAST(xxhash64({json_col}) AS string)"
    parsed = (
        df.selectExpr(
            "*",
            f"{_parse_with_sentinel_sql(json_col, 'map<string, string>')} AS _parsed",
        )
        .selectExpr("*", f"IF({sentinel_check}, _parsed[0], NULL) AS _object")
        .selectExpr(
            "*",
            "reverse(map_keys(_object)) AS keys",
            "reverse(map_values(_object)) AS _values",
        )
    )
    last_values = (
        f"get(_values, int(array_position(keys, '{name}')) - 1) AS {name}"
        for name in TICKET_FIELDS
    )
    return select_with_pushdown_barrier(parsed, df.columns, "keys", *last_values)


def parse_landing_tickets(lines: DataFrame) -> DataFrame:
    """Parse each non-blank landing line into a ticket. All six fields are null if the line is not a JSON object."""
    return parse_tickets(
        repartition_small_input(lines.where(r"btrim(line_text, ' \t') != ''")),
        "line_text",
    )


def with_json_types(parsed: DataFrame, json_col: str) -> DataFrame:
    """Add ``is_json`` and ``non_strings`` to the result of :func:`parse_tickets`.

    The first parse cannot distinguish ``5`` from ``"5"``, or ``[]`` from malformed JSON. Only those ambiguous
    rows are parsed again, this time preserving their types.
    """
    non_strings_sql = ", ".join(
        f"IF(({name} RLIKE r'{_LOOKS_LIKE_JSON}') IS TRUE"
        f" AND NOT to_json(from_json({json_col}, '{name} variant').{name}) <=> to_json(CAST({name} AS variant)),"
        f" '{name}', '')"
        for name in TICKET_FIELDS
    )
    is_single_value = f"slice({_parse_with_sentinel_sql(json_col, 'string')}, 2, 2) <=> array({_sentinel_sql(json_col)})"
    return select_with_pushdown_barrier(
        parsed,
        parsed.columns,
        f"keys IS NOT NULL OR {is_single_value} AS is_json",
        f"array_remove(array({non_strings_sql}), '') AS non_strings",
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse ``msg_value``. ``payload`` holds its text; for invalid UTF-8 it is null and ``payload_bytes`` is set."""
    payloads = (
        messages.withColumn(
            "payload", expr("try_validate_utf8(CAST(msg_value AS string))")
        )
        .withColumns(
            {
                "payload_bytes": expr("IF(payload IS NULL, msg_value, NULL)"),
                "msg_key": expr("nullif(msg_key, '')"),
            }
        )
        .drop("msg_value")
    )
    return with_json_types(parse_tickets(payloads, "payload"), "payload")


def with_verdict(decoded: DataFrame, check_dates: bool = False) -> DataFrame:
    """Add ``error`` (the first violated rule, or null if valid) and the offending ``field``.

    The schema declares ``created_at`` as a date-time, but any string passes unless ``check_dates`` is set.
    """
    when_clauses = " ".join(
        f"WHEN {rule.broken} THEN named_struct('error', '{rule.code}', 'field', {rule.fields}[0])"
        for rule in RULES
    )
    first_error = expr(f"CASE {when_clauses} END")
    if check_dates:
        date_error = expr("named_struct('error', 'format', 'field', 'created_at')")
        first_error = coalesce(
            first_error, when(rfc3339_instant("created_at").isNull(), date_error)
        )
    return decoded.select("*", inline(array(first_error)))


def validate(messages: DataFrame, check_dates: bool = False) -> DataFrame:
    """Decode messages and validate them against the ticket schema."""
    return with_verdict(decode(messages), check_dates)


def explode_rule_violations(decoded: DataFrame) -> DataFrame:
    """Return all violations in each decoded message, one row per ``rule`` and ``field``."""
    violations_sql = ", ".join(
        f"IF({rule.broken}, named_struct('rule', '{rule.code}', 'fields', {rule.fields}), NULL)"
        for rule in RULES
    )
    return (
        decoded.where(" OR ".join(f"({rule.broken})" for rule in RULES))
        .selectExpr("*", f"inline(array({violations_sql}))")
        .selectExpr("*", "explode(fields) AS field")
        .drop("fields")
    )


def validate_for_routing(messages: DataFrame, check_dates: bool = False) -> DataFrame:
    """Validate messages, keeping only what :func:`valid_tickets` and :func:`dead_letters` need, for caching."""
    return validate(messages, check_dates).selectExpr(
        "* EXCEPT (payload, keys, is_json, non_strings, field)",
        "IF(error IS NULL, NULL, payload) AS payload",
    )


def valid_tickets(validated: DataFrame) -> DataFrame:
    """Return valid messages as tickets, with the offset used to order their versions."""
    return validated.where("error IS NULL").select(*TICKET_FIELDS, "msg_offset")


def dead_letters(validated: DataFrame) -> DataFrame:
    """Return rejected messages with their full payloads and error codes."""
    return validated.where("error IS NOT NULL").select(
        "msg_offset", "published_at", "msg_key", "payload", "payload_bytes", "error"
    )


def repair_dead_letters(rejected_messages: DataFrame) -> DataFrame:
    """Revalidate dead letters after applying the same fixes as the preparation step.

    For JSON objects, extra keys are dropped, a missing customer is set to the default and a string category
    is normalized. The stored error is renamed to ``error_before``; the payload is left unchanged.
    """
    messages = rejected_messages.selectExpr(
        "* EXCEPT (payload, payload_bytes, error)",
        "coalesce(CAST(payload AS binary), payload_bytes) AS msg_value",
        "error AS error_before",
    )
    is_string = expr(
        "category IS NOT NULL AND NOT array_contains(non_strings, 'category')"
    )
    repaired = decode(messages).withColumns(
        {
            "keys": expr(
                f"array_intersect(array_append(keys, 'customer'), {_FIELD_NAMES_SQL})"
            ),
            "customer": coalesce("customer", lit(DEFAULT_CUSTOMER)),
            "category": when(is_string, normalize_category("category")).otherwise(
                col("category")
            ),
        }
    )
    return with_verdict(repaired)
