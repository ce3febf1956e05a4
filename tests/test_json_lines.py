"""Tests that all JSON Lines readers parse objects consistently. Inputs are synthetic, many deliberately malformed."""

from fwdlake.analysis import controller, dumps
from fwdlake.model import events
from fwdlake.model.directives import validate_lines
from tests.builders import directive_line, event_line, number_lines, rows_of, table

# Trailing content that could close and reopen the JSON wrapper around a line.
JSON_INJECTION_PAYLOADS = [
    '],"x":[1',
    '],"line_closed":true} junk',
    ',{}],"x":[{}',
    '],"line_items":[{}',
    ",{}",
    "]}",
    ",",
    " {}",
]


def get_rejection_reasons(spark, lines: list[str]) -> list:
    validated_df = validate_lines(
        table(
            spark.newSession(),
            "directive_lines",
            number_lines(lines, file_name="f", first_id=0),
        )
    )
    return [
        row[1:]
        for row in sorted(rows_of(validated_df, "line_no", "reason", "agent_id"))
    ]


def statuses(spark, pairs: list[tuple[str, str]]) -> list[str]:
    lines = [
        {"dump_name": f"{i:02d}", "side": side, "line_no": 1, "line": line}
        for i, pair in enumerate(pairs)
        for side, line in zip(dumps.SIDES, pair)
    ]
    comparison_df = dumps.compare(table(spark.newSession(), "dump_lines", lines))
    return [
        status for _, status in sorted(rows_of(comparison_df, "dump_name", "status"))
    ]


def test_rejects_trailing_content_after_object(spark):
    assert {
        reason
        for reason, _ in get_rejection_reasons(
            spark, [directive_line() + text for text in JSON_INJECTION_PAYLOADS]
        )
    } == {"json"}
    assert set(
        statuses(spark, [("{}" + text, "{}") for text in JSON_INJECTION_PAYLOADS])
    ) == {"invalid_json"}
    lines = [
        event_line("CurrentStatusEvent") + text for text in JSON_INJECTION_PAYLOADS
    ]
    log_df = table(spark, "event_lines", number_lines(lines, file_name="f"))
    assert rows_of(controller.audit_event_log(log_df), "state", "line_count") == [
        ("malformed", len(lines))
    ]
    assert (
        events.malformed_lines(log_df).count(),
        events.parse_status_series(log_df).count(),
    ) == (len(lines), 0)


def test_duplicate_key_uses_last_value_without_dropping_other_directives(spark):
    line = '{"type":"PDBulkInsertionEvent","pds":[{"near_ttl":1,"near_ttl":2},{"near_ttl":3,"x":[{"k":1,"k":2}]}]}'
    log_df = table(
        spark.newSession(), "event_lines", number_lines([line], file_name="f")
    )
    assert rows_of(events.parse_inserted_directives(log_df), "item_no", "near_ttl") == [
        (0, 2),
        (1, 3),
    ]
    assert rows_of(controller.audit_event_log(log_df), "state") == [("typed",)]
    assert events.malformed_lines(log_df).isEmpty()


def test_directive_keys_are_case_insensitive(spark):
    note_lines = [
        directive_line()[:-1] + f',"{key}":{{"k":1,"k":2}}}}'
        for key in ("note", "Note")
    ]
    escaped_keys = (
        directive_line()
        .replace("agent_id", "\\u0041ge\\u004Et_id")
        .replace("protocol", "\\u0050rotocol")
    )
    escaped_value = directive_line().replace('"a"', '"\\u0041\\\\u0042"')
    assert get_rejection_reasons(spark, [*note_lines, escaped_keys, escaped_value]) == [
        (None, "a")
    ] * 3 + [(None, "A\\u0042")]


def test_dump_lines_are_compared_by_parsed_value(spark):
    equal = [
        ("100", "1e2"),
        ("1", "1.0"),
        ("[0.00001,12345678901]", "[1E-5,1.2345678901e10]"),
        ("0", "-0e0"),
        ("1" + "0" * 25, "1e25"),
        ("1e300", "10e299"),
        ('{"k":1,"k":2}', '{"k":2}'),
        ('["\\"1.0,",2]', '["\\"1.0,",2e0]'),
    ]
    different = [
        ("100", "1e3"),
        ("1e-300", "0"),
        ('"1.0,"', '"1,"'),
        ('"1E2"', '"100"'),
        ('{"k":1,"k":2}', '{"k":1}'),
    ]
    pairs = [
        (f'{{"v":{stored}}}', f'{{"v":{http}}}') for stored, http in equal + different
    ]
    assert statuses(spark, pairs) == ["match"] * len(equal) + ["mismatch"] * len(
        different
    )
