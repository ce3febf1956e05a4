"""Strict JSON parsing without error recovery or type coercion.

Spark's parser ignores text after the first value and coerces 7 to "7". Here each line must be exactly one object,
and dynamically typed fields remain variants until extracted as their actual type. For lines passed through
`allow_duplicate_keys`, duplicate keys resolve to the last value at any nesting depth.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.functions.columns import as_column, bind_once

_MEMBERS_SCHEMA = "map<string, variant>"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Randomized so that input data cannot forge the sentinel.
_SENTINEL_KEY = f"seal_{secrets.token_hex(16)}"

_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.E-]*+|[^"\d-]++'


def allow_duplicate_keys(lines_df: DataFrame) -> DataFrame:
    """Allow duplicate variant keys session-wide, as Spark has no parser option for it. Return the input unchanged."""
    lines_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return lines_df


def _parse_single_object(line: Column | str, schema: str) -> Column:
    # The sentinel is the second and last array element only if the line contains exactly one value.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        as_column(line),
        F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed[_SENTINEL_KEY]
        is_single_value = (F.size(items) == 2) & F.get(items, 1)[
            _SENTINEL_KEY
        ].isNotNull()
        return F.when(parsed["corrupt"].isNull() & is_single_value, F.get(items, 0))

    return bind_once(
        F.from_json(
            wrapped, f"{_SENTINEL_KEY} array<{schema}>, corrupt string", _STRICT_OPTIONS
        ),
        unwrap_if_valid,
    )


def parse_fields(line: Column | str, fields_ddl: str) -> Column:
    """Parse a line into a struct. Return null unless it is a single JSON object that matches the schema.

    `fields_ddl` is a DDL string such as "id bigint, note variant". Numeric and struct fields accept only values of
    their own type. String fields accept any value as its JSON text.
    """
    return _parse_single_object(line, f"struct<{fields_ddl}, {_SENTINEL_KEY} boolean>")


def parse_members(line: Column | str) -> Column:
    """Parse a line into a map of variants, keeping the last value per key. Return null unless it is a single object."""

    def keep_last_per_key(members: Column) -> Column:
        keys = F.reverse(F.map_keys(members))
        entries = F.reverse(F.map_entries(members))
        return F.map_from_entries(
            F.filter(
                entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
            )
        )

    def deduplicate_keys(members: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(F.map_keys(members))) < F.size(members)
        return F.when(has_duplicates, keep_last_per_key(members)).otherwise(members)

    return bind_once(_parse_single_object(line, _MEMBERS_SCHEMA), deduplicate_keys)


def as_fields(value: Column, names: Iterable[str]) -> Column:
    """Extract the named members of a JSON object as a struct of variants. Return null for other types."""
    return value.try_cast(f"struct<{', '.join(f'{name} variant' for name in names)}>")


def as_members(value: Column) -> Column:
    """Cast a JSON object to a map of variants. Return null for other types."""
    return value.try_cast(_MEMBERS_SCHEMA)


def as_items(value: Column) -> Column:
    """Cast a JSON array to an array of variants. Return null for other types."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Extract the value of a JSON string. Return null for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Extract a 64-bit integer written without a fraction or exponent. Return null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def is_absent(value: Column) -> Column:
    """Check whether the field is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def get_member_ignore_case(members: Column, name: str) -> Column:
    """Return the value of the last member whose key matches `name` case-insensitively. `name` must be lowercase."""
    matches = F.filter(
        F.map_entries(members), lambda member: F.lower(member["key"]) == name
    )
    return F.try_element_at(matches, F.lit(-1))["value"]


def canonical_text(value: Column) -> Column:
    """Serialize a variant to canonical JSON so equal values give equal strings: keys are sorted and 1e2 becomes 100."""

    def normalize_token(token: Column) -> Column:
        decimals = (token.try_cast(f"decimal(38, {scale})") for scale in (0, 19, 37))
        lossless = (
            F.when(
                d.cast("double") == token.try_cast("double"),
                F.to_json(d.cast("variant")),
            )
            for d in decimals
        )
        return F.when(
            token.rlike(r"\A-?\d.*(E|\.0\z)"), F.coalesce(*lossless, token)
        ).otherwise(token)

    def normalize_numbers(text: Column) -> Column:
        # Only numbers parsed as doubles need normalizing: they serialize with an exponent or a trailing ".0".
        tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0)
        return F.when(
            text.rlike(r"\dE|\.0[,}\]]"),
            F.array_join(F.transform(tokens, normalize_token), ""),
        ).otherwise(text)

    return bind_once(F.to_json(value), normalize_numbers)
