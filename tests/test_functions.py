"""Edge-case tests for column functions. Inputs are synthetic; many are deliberately malformed."""

from __future__ import annotations

import csv
import itertools
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tablewright.functions import amounts, contacts, csv_text, dates, noise, text
from tablewright.plans.staging import clean_status
from tests.support import create_df, settings

MARCH_4 = date(2024, 3, 4)

CASES = {
    text.trim_text: {" reno ": "reno", "\treno\xa0": "\treno\xa0", None: None},
    text.clean_code: {" nv": "NV", "ß": "SS", "": "", None: None},
    text.squeeze_spaces: {
        " Tea  Pot": "Tea Pot",
        "a   b": "a  b",
        "a    b": "a  b",
        None: None,
    },
    text.match_key: {"TEA  Pot ": "tea pot", "ÉCLAIR": "éclair"},
    text.clean_category: {
        " ART SUPPLIES": "Art supplies",
        "éTÉ": "Été",
        "": "",
        None: None,
    },
    text.shape: {"17 Mar 2025": "99 a 9999", " é9\t": " é9\t", "": ""},
    clean_status: {
        " SHIPPED": "Shipped",
        "canceled": "Pending",
        "": "Pending",
        None: "Pending",
    },
    contacts.clean_email: {
        " Ana@EXAMPLE.com ": "ana@example.com",
        "none": "none",
        **dict.fromkeys(["", " ", "N/A", " n/a ", None]),
    },
    contacts.clean_phone: {
        **dict.fromkeys(
            ["(212) 555-0101", "212.555.0101", "+12125550101"], "2125550101"
        ),
        "1234567890": "1234567890",
        **dict.fromkeys(
            ["555-0101", "22125550101", "212-555-0101 x12", "２１２5550101", "", None]
        ),
    },
    amounts.clean_id: {
        " 007 ": 7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["0" * 19, "+1", "1.0", "1\n", "\t1", "１", "", None]),
    },
    amounts.clean_quantity: {
        **dict.fromkeys(["", "  ", "1e2", "0" * 30 + "1"], 1),
        **dict.fromkeys(["abc", "\t", "-", ".5", "\xa02"], 0),
        "3.7": 3,
        "\n+3": 3,
        " -2 ": -2,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([str(2**63), None]),
    },
    amounts.clean_price: {
        **dict.fromkeys(
            ["$5", "", ".", "NaN", "0e99", "1e-999999999", "1e-99999999999"], 0
        ),
        **dict.fromkeys(
            ["5.", "5e", "\t+5d", "0" * 50 + "5", "5." + "0" * 50, "500E-2"], 5
        ),
        "1,299.00": 1,
        "12abc": 12,
        ".5": Decimal("0.50"),
        "0.005": Decimal("0.01"),
        "-2.345": Decimal("-2.35"),
        "9" * 16 + ".994": Decimal("9" * 16 + ".99"),
        **dict.fromkeys(
            ["9" * 16 + ".995", "4e30", "1e2147483647", "1e99999999999", None]
        ),
    },
    dates.clean_date: {
        **dict.fromkeys(
            ["2024-03-04", "2024-3-4", "3/4/2024", "04-03-2024", " 3/4/24\r\n"], MARCH_4
        ),
        "1/2/68": date(2068, 1, 2),
        "1/2/69": date(1969, 1, 2),
        "2/29/00": date(2000, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["2/29/1900", "13/1/2024", "04-03-24", "2024/03/04", "+12023-1-6", "2024"]
        ),
        **dict.fromkeys(
            ["1/1/0000", "2024-03-04T1", "x\n3/4/24", "\xa03/4/24", "", None]
        ),
    },
    noise.strip_phone: {"(290) 555-0143": "2905550143", "+ 1290.555": "290.555"},
    noise.double_first_space: {"a b c": "a  b c", " a": "  a", "a": "a"},
}


def apply(spark, function, values) -> dict:
    df = create_df(spark, [(value,) for value in values], "value string").repartition(2)
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_edge_cases(spark, function, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, function, CASES[function]) == CASES[function]


def test_clean_date_matches_strptime(spark):
    def parse_date(value):
        for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%d-%m-%Y", "%m/%d/%y"):
            try:
                return datetime.strptime(value, date_format).date()
            except ValueError:
                pass
        return None

    date_parts = [
        "0",
        "2",
        "02",
        "12",
        "13",
        "29",
        "31",
        "00",
        "68",
        "69",
        "123",
        "0001",
        "2023",
        "2024",
    ]
    values = [
        sep.join(parts)
        for parts in itertools.product(date_parts, repeat=3)
        for sep in "-/"
    ]
    assert apply(spark, dates.clean_date, values) == {
        value: parse_date(value) for value in values
    }


def test_character_ngrams_count_code_points(spark):
    actual = apply(
        spark,
        lambda col: text.character_ngrams(col, 3),
        ["aaaa", "a\U0001f375\nb", "ab"],
    )
    assert actual == {
        "aaaa": ["aaa"],
        "a\U0001f375\nb": ["a\U0001f375\n", "\U0001f375\nb"],
        "ab": [],
    }


def test_csv_validation_and_parsing_match_strict_reader(spark):
    def parse_fields(line):
        is_valid = re.fullmatch(r'(("([^"]|"")*"|[^",]*),){3}', line + ",")
        return next(csv.reader([line], strict=True)) if is_valid else None

    lines = [
        "".join(chars)
        for n in range(8)
        for chars in itertools.product('",\\', repeat=n)
    ]
    lines += [' a ,"' + 'x""' * 20_000 + '",é\t', '"a" ,b,c']
    actual = apply(
        spark,
        lambda c: when(csv_text.is_valid_record(c, 3), csv_text.split_record(c)),
        lines,
    )
    assert actual == {line: parse_fields(line) for line in lines}


def test_permute_position_has_no_collisions(spark):
    boundary_df = create_df(spark, [(-(2**63),), (2**63 - 1,)], "id long")
    ids_df = spark.range(-500_000, 500_000).union(boundary_df)
    assert (
        ids_df.select(noise.permute_position(F.col("id"), 42)).distinct().count()
        == 1_000_002
    )


def test_epoch_micros_ignores_daylight_saving(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30),
        datetime(1, 1, 1),
        datetime(9999, 7, 1, 0, 0, 0, 1),
    ]
    df = create_df(spark, [(ts,) for ts in timestamps], "moment timestamp_ntz")
    actual = [
        micros for (micros,) in df.select(dates.epoch_micros(df.moment)).collect()
    ]
    assert actual == [
        (ts - datetime(1970, 1, 1)) // datetime.resolution for ts in timestamps
    ]
