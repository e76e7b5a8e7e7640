from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.months import month_starts, parse_date
from tests.builders import FEB, JAN, MAR


def test_range_includes_month_of_start_date():
    assert month_starts("2023-01-15", "2023-03-01") == (JAN, FEB, MAR)
    assert month_starts("2023-01-20", "2023-01-05") == (JAN,)


def test_range_is_empty_when_end_precedes_start_month():
    assert month_starts("2023-03-01", "2023-02-28") == ()


@pytest.mark.parametrize(
    "text", ["", "2023-02-30", "01/07/2023", "2023_07_01", "2023-07-01 00:00"]
)
def test_malformed_dates_are_rejected(text):
    with pytest.raises(ValueError):
        parse_date(text)


def test_timestamps_are_truncated_to_dates():
    assert parse_date(datetime(2023, 1, 1, 12)) == JAN


@given(
    st.dates(date(2019, 1, 1), date(2026, 1, 1)),
    st.dates(date(2019, 1, 1), date(2026, 1, 1)),
)
def test_range_contains_exactly_the_month_starts_within_bounds(start, end):
    days = map(
        date.fromordinal, range(start.replace(day=1).toordinal(), end.toordinal() + 1)
    )
    assert month_starts(start, end) == tuple(day for day in days if day.day == 1)
