"""Edge-case tests for column expressions, with ANSI mode on and off. The malformed strings are synthetic."""

import math
import re
from datetime import date
from itertools import product

from pyspark.sql import functions as F

from creditloom.functions import numeric, parsing, text
from creditloom.policy import PAYMENT_BEHAVIOURS
from creditloom.workspace import create_small_df


def assert_column_mapping(spark, column_fn, cases: dict, data_type: str = "string"):
    df = create_small_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_normalize_lowercases_and_trims_spaces_but_not_tabs(either_spark):
    assert_column_mapping(
        either_spark,
        text.normalize,
        {" CUS_0xAB ": "cus_0xab", "A\t": "a\t", "  ": "", None: None},
    )


def test_extract_number_returns_first_match(either_spark):
    cases = {
        "41_": 41,
        "__5000__": 5000,
        "-500": -500,
        "1,234.5": 1,
        ".5": 5,
        "1e-05": 1,
        "12.": 12,
        "12345678.0": 12345678,
    }
    assert_column_mapping(
        either_spark,
        text.extract_number,
        {**cases, "_": None, "４２": None, "": None, None: None},
    )


def test_needed_repair_flags_values_changed_by_cleaning(either_spark):
    cases = {
        "38": False,
        " 38\t": False,
        "+4": False,
        "1e0": False,
        "": False,
        None: False,
    }
    cases |= {
        "38_": True,
        "_": True,
        ".5": True,
        "1e-05": True,
        "1f": True,
        "NaN": True,
    }
    assert_column_mapping(
        either_spark,
        lambda value: text.needed_repair(value, text.number_text(value)),
        cases,
    )


def test_duration_requires_plural_years_and_months(either_spark):
    cases = {
        "10 Years and 9 Months": 129,
        "1 Year and 2 Months": None,
        "5 Years": None,
        "2 years and 1 months": None,
    }
    assert_column_mapping(
        either_spark,
        text.duration_in_months,
        {**cases, "9999999999 Years 0 Months": 119999999988, None: None},
    )


def test_clean_category_maps_placeholders_to_na(either_spark):
    cases = {
        "_______": "na",
        "  ": "na",
        None: "na",
        "日本": "na",
        " Media_Manager ": "media_manager",
        "NM": "nm",
    }
    assert_column_mapping(either_spark, text.clean_category, cases)


def test_restrict_category_maps_unlisted_values_to_unknown(either_spark):
    cases = {
        " Low_spent_Small_value_payments": "low_spent_small_value_payments",
        "Low_spent_Large_value_payments": "unknown",
    }
    assert_column_mapping(
        either_spark,
        lambda value: text.restrict_category(value, PAYMENT_BEHAVIOURS),
        {**cases, None: "unknown"},
    )


def test_split_enumeration_deduplicates_and_preserves_order(either_spark):
    cases = {
        "B Loan, A Loan, and B Loan": ["b loan", "a loan"],
        "Not Specified": [],
        "A,and B": ["a", "and b"],
        None: None,
    }
    assert_column_mapping(
        either_spark,
        lambda value: text.split_enumeration(value, ["not specified"]),
        cases,
    )


def test_split_enumeration_matches_reference_split_on_short_strings(spark):
    texts = [
        "".join(parts) for parts in product(["a", "and", " ", "\t", ","], repeat=6)
    ]
    item_lists = (
        [item.strip(" ") for item in re.split(r",|\s+and\s+", value)] for value in texts
    )
    expected = [[item for item in dict.fromkeys(items) if item] for items in item_lists]
    assert_column_mapping(
        spark, text.split_enumeration, dict(zip(texts, expected, strict=True))
    )


def test_very_long_strings_are_fully_parsed_in_linear_time(spark):
    spaces, digits = " " * 1_000_000, "1" * 1_000_000
    assert_column_mapping(
        spark,
        text.split_enumeration,
        {f"a{spaces}b{spaces}and c": [f"a{spaces}b", "c"]},
    )
    assert_column_mapping(
        spark, text.duration_in_months, {f"{digits}{spaces}x 2 Years and 1 Months": 25}
    )


def test_null_arrays_are_treated_as_empty(either_spark):
    assert_column_mapping(
        either_spark,
        lambda value: text.item_count(F.split(value, ",")),
        {"a,b": 2, None: 0},
    )
    assert_column_mapping(
        either_spark,
        lambda value: text.empty_if_null(F.split(value, ",")),
        {"a": ["a"], None: []},
    )


def test_ratio_is_zero_without_a_positive_denominator(either_spark):
    assert_column_mapping(
        either_spark,
        lambda value: numeric.ratio_or_zero(F.lit(5), value),
        {2: 2.5, 0: 0, -100: 0, None: 0},
        "int",
    )
    assert_column_mapping(
        either_spark,
        lambda value: numeric.ratio_or_zero(value, F.lit(2)),
        {None: None},
        "int",
    )


def test_to_cents_rounds_half_away_from_zero(either_spark):
    cases = {
        0.125: 13,
        -0.125: -13,
        1.005: 100,
        0.004999999999999999: 0,
        1e12: 10**14,
        None: None,
    }
    assert_column_mapping(either_spark, numeric.to_cents, cases, "double")


def test_array_literals_are_exact(spark):
    values = [0.1, -1e-300, 1 / 3, math.inf, -math.inf]
    assert spark.range(1).select(
        numeric.double_array(values), numeric.double_array([])
    ).first() == (values, [])


def test_parse_decimal_is_strict(either_spark):
    cases = {
        "12.": 12,
        ".5": 0.5,
        "+1E2": 100,
        "NaN": None,
        "1d": None,
        " 1": None,
        "1\n": None,
        ".": None,
        "0x1p3": None,
    }
    assert_column_mapping(either_spark, parsing.parse_decimal, cases)


def test_day_in_path_requires_valid_date_before_file_extension(either_spark):
    cases = {
        "a/2022_01_01/b_2023_07_01.csv": date(2023, 7, 1),
        "b_2023_02_30.csv": None,
        "2023_07_01/b.csv": None,
    }
    assert_column_mapping(
        either_spark,
        parsing.day_in_path,
        {**cases, "b_2023_07_01.csv.gz": None, "b_0000_01_01.csv": None},
    )


def test_split_csv_line_follows_quoting_rules(either_spark):
    long_field = 'x""' * 50_000
    cases = {
        'a,"b,""c""",,""': ["a", 'b,"c"', None, None],
        'a\\, b ,"\\"': ["a\\", " b ", "\\"],
        f'"{long_field}",1': [long_field.replace('""', '"'), "1"],
        'a"b': None,
        '"a" ,b': None,
        '"a': None,
    }
    assert_column_mapping(
        either_spark,
        lambda line: F.transform(parsing.split_csv_line(line), parsing.unquote),
        cases,
    )
