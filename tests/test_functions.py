import hashlib
import hmac
import itertools
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from carestrata.functions.dates import (
    EXTENDED_FORMATS,
    age_in_years,
    parse_date,
    parse_moment,
)
from carestrata.functions.text import (
    normalize_text_or_null,
    hmac_sha256,
    text_format_mask,
)
from carestrata.session import session_settings
from tests.support import make_df, to_tuples


def evaluate_expression(spark, expression, texts):
    return dict(
        to_tuples(
            make_df(spark, [(text,) for text in texts], "text string").select(
                "text", expression
            )
        )
    )


def reference_parse_date(text):
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)(?:[ T](\d\d?):(\d\d?):(\d\d?))?",
        text.strip(" "),
        re.ASCII,
    )
    try:
        return datetime(*map(int, match.groups("0"))).date() if match else None
    except ValueError:
        return None


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Apia",
        },
    ],
)
def test_parse_date_matches_reference_for_all_component_combinations(spark, settings):
    times = [
        " 0:0:0",
        "T23:59:59 ",
        " 24:00:00",
        " 1:60:0",
        " 1:2",
        " 1:2:3.4",
        "T1:2:3Z",
    ]
    combinations = itertools.product(
        ["", " ", "\t", "+"],
        ["0000", "0001", "1582", "1900", "2000", "2011", "9999", "202", "02020"],
        ["-0", "-2", "-02", "-10", "-12", "-13", "-002", "/2", ""],
        ["-0", "-4", "-10", "-29", "-30", "-32", ""],
        ["", "  ", "\n", "\u00a0", "T", " junk", *times],
    )
    texts = ["".join(components) for components in combinations]
    with session_settings(spark, settings):
        assert evaluate_expression(spark, parse_date("text"), texts) == {
            text: reference_parse_date(text) for text in texts
        }


def test_extended_date_formats_are_parsed_strictly(spark):
    valid = ["2020-3-4", " 3/4/2020 ", "03/04/2020", "4-Mar-2020", "04-MAR-2020"]
    invalid = [
        None,
        "",
        "003/4/2020",
        "3/4/20",
        "2/30/2020",
        "4-March-2020",
        "4-Abc-2020",
    ]
    invalid += ["3/4/0000", "3/4/2020 1:2:3"]
    parsed = evaluate_expression(
        spark, parse_date("text", EXTENDED_FORMATS), valid + invalid
    )
    assert parsed == {
        **dict.fromkeys(valid, date(2020, 3, 4)),
        **dict.fromkeys(invalid),
    }


def test_parse_date_tries_only_listed_formats_in_order(spark):
    expected = {
        "3.4.2020": date(2020, 4, 3),
        "3.14.2020": date(2020, 3, 14),
        "3x4x2020": None,
        "2020-3-4": None,
    }
    assert (
        evaluate_expression(
            spark, parse_date("text", ["d.M.yyyy", "M.d.yyyy"]), expected
        )
        == expected
    )


@pytest.mark.parametrize("formats", [[], ["yy-M-d"], ["EEE yyyy"]])
def test_parse_date_rejects_unsupported_formats(formats):
    with pytest.raises(ValueError):
        parse_date("text", formats)


def test_parse_timestamp_ntz_requires_exact_format(spark):
    invalid = [
        "2026-1-2 03:04:05",
        "2026-01-02T03:04:05",
        "2026-01-02 03:04:60",
        "2026-02-30 03:04:05",
        "2026-01-02",
    ]
    parsed = evaluate_expression(
        spark, parse_moment(col("text")), ["2026-01-02 03:04:05", *invalid]
    )
    assert parsed == {
        "2026-01-02 03:04:05": datetime(2026, 1, 2, 3, 4, 5),
        **dict.fromkeys(invalid),
    }


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    expected = {
        "2004-02-28": None,
        "2004-02-29": 0,
        "2014-02-28": 9,
        "2014-03-01": 10,
        "2024-02-29": 20,
    }
    assert (
        evaluate_expression(
            spark, age_in_years(lit(date(2004, 2, 29)), parse_date("text")), expected
        )
        == expected
    )


def test_normalize_text_uppercases_and_trims_only_spaces(spark):
    expected = {
        " é1 ": "É1",
        "straße": "STRASSE",
        "\ta\u00a0": "\tA\u00a0",
        "  ": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, normalize_text_or_null("text"), expected) == expected
    )


def test_format_mask_replaces_only_ascii_digits_and_letters(spark):
    assert evaluate_expression(spark, text_format_mask("text"), [" 14-Mär-２4 "]) == {
        " 14-Mär-２4 ": "99-aäa-２9"
    }


# Dummy secrets, for testing only.
@pytest.mark.parametrize("secret", ["short", "ü" * 32, "longer than one block " * 5])
def test_hmac_sha256_matches_standard_library(spark, secret):
    expected = {
        text: hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()
        for text in ("P1", "", "ид")
    }
    assert evaluate_expression(
        spark, hmac_sha256(col("text"), secret), [*expected, None]
    ) == {**expected, None: None}
