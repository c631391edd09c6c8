from __future__ import annotations

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fnmatch import fnmatchcase

import pytest

from tablegate.functions import names, values
from tablegate.functions.sql import typed_literal, quote_identifier, literal, is_in
from tablegate.functions.wire import DEFAULT_FORMAT, ExchangeFormat, xml_escape
from tests.helpers import evaluate, override_conf

CASES = {
    "ids": (
        values.as_id("x"),
        {
            "12": 12,
            "+012.00": 12,
            "-0": 0,
            "9007199254740993": 2**53 + 1,
            "-9223372036854775808": -(2**63),
        }
        | dict.fromkeys(
            [
                "3.5",
                " 17",
                "17\n",
                "1e3",
                "12.",
                ".0",
                "NULL",
                "",
                "9223372036854775808",
                "١٢",
                None,
            ]
        ),
    ),
    "truncation": (
        values.truncate_number("x"),
        {
            "003": "3",
            "+3.9": "3",
            "-0.75": "0",
            "-10.5": "-10",
            "9" * 60 + ".5": "9" * 60,
            "3,5": None,
        },
    ),
    "smallint": (
        values.as_type("x", "smallint"),
        {"32767.0": 32767, "-32768": -32768, "32768": None, "1.5": None},
    ),
    "decimal": (
        values.as_type("x", "decimal(3,1)"),
        {
            "1.25": Decimal("1.3"),
            "-1.25": Decimal("-1.3"),
            "99.949": Decimal("99.9"),
            "99.95": None,
            "1e1": None,
        },
    ),
    "date": (
        values.as_type("x", "date"),
        {
            "2024-02-29": date(2024, 2, 29),
            "2024-02-29 23:59:59": date(2024, 2, 29),
            "1000-01-01": date(1000, 1, 1),
        }
        | dict.fromkeys(
            [
                "2023-02-29",
                "2024-02-29 24:00:00",
                "2024-2-9",
                "2024-02-29T00:00:00",
                "0000-01-01",
            ]
        ),
    ),
    "boolean": (
        values.as_type("x", "boolean"),
        {"TRUE": True, "false": False, "yes": None, "1": None, " true": None},
    ),
    "underscored": (
        names.snake_case("x"),
        {"PhysicalSamples": "physical_samples", "aDNA": "a_d_n_a", "Åb": "åb"},
    ),
    "pascal": (
        names.pascal_case("x"),
        {"sample_groups": "SampleGroups", "taxa": "Taxa"},
    ),
    "camel": (
        names.camel_case("x"),
        {"sample_group_id": "sampleGroupId", "note": "note", "address_1": "address1"},
    ),
    "clean integer": (
        DEFAULT_FORMAT.clean("x", "'java.lang.Short'"),
        {"3.0": "3", "NULL": None, "": None, "many": None, None: None},
    ),
    "clean untyped": (
        DEFAULT_FORMAT.clean("x", "string(NULL)"),
        {"3.0": "3.0", " NA ": " NA ", "null": "null"},
    ),
    "parent class": (
        ExchangeFormat(class_prefix="a.b.").parent_class("x"),
        {"a.b.Sites": "Sites", "aXb.Sites": None},
    ),
    "xml": (
        xml_escape("x"),
        {
            "&amp; <'\">": "&amp;amp; &lt;'\"&gt;",
            "\r\n\t": "&#13;\n\t",
            "\0\x1f": 2 * chr(0xFFFD),
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_scalar_function(spark, case):
    sql, expected = CASES[case]
    assert dict(zip(expected, evaluate(spark, sql, expected))) == expected


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(spark):
    with override_conf(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        sql = f"unix_seconds({values.as_type('x', 'timestamp')})"
        assert evaluate(spark, sql, ["1970-01-02", "1970-01-01 00:01:00"]) == [
            86400,
            60,
        ]


@pytest.mark.parametrize(("precision", "scale"), [(4, 2), (2, 0), (2, 2)])
def test_decimal_overflow_matches_exact_rounding(spark, precision, scale):
    rng = random.Random(1)

    def random_digits() -> str:
        return "".join(rng.choices("0459", weights=[2, 1, 1, 8], k=rng.randint(1, 4)))

    inputs = [
        rng.choice(["", "-", "+"])
        + random_digits()
        + rng.choice(["", "." + random_digits()])
        for _ in range(2000)
    ]
    rounded = [
        Decimal(text).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
        for text in inputs
    ]
    expected = [abs(number) >= 10 ** (precision - scale) for number in rounded]
    assert (
        evaluate(
            spark, values.overflows_decimal("x", str(precision), str(scale)), inputs
        )
        == expected
    )


@pytest.mark.parametrize(
    "pattern",
    ["date_updated", "*_uuid", "(*", "*id*", "*", "s*_?d", "[a-s]ite*", "100%"],
)
def test_matches_any_follows_glob_semantics(spark, pattern):
    headers = [
        "date_updated",
        "dateXupdated",
        "DATE_UPDATED",
        "a\n_uuid",
        "site_uuid_1",
        "(a)",
        "site_id",
        "site_id\n",
    ]
    expected = [fnmatchcase(header, pattern) for header in headers]
    assert evaluate(spark, names.matches_any("x", [pattern]), headers) == expected


def test_quoting_escapes_literals_and_identifiers(spark):
    # Synthetic SQL injection payload.
    text = "it's \\' ${env:HOME} `a`.b \" \n --"
    result_df = spark.range(1).selectExpr(
        f"{literal(text)} AS {quote_identifier('a.`b` (c)')}",
        typed_literal([text], "array<string>"),
        is_in("id", []),
    )
    assert result_df.columns[0] == "a.`b` (c)"
    assert tuple(result_df.first()) == (text, [text], False)
