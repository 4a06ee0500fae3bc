"""The default report date is the latest camp day that can be true."""

import datetime as dt

import pytest

from fieldreport import schemas
from fieldreport.plans.context import Job, latest_camp_day
from fieldreport.sources.tables import Inputs


def inputs(spark, camps):
    """Tables without rows but for tests with the given camp and arrival times, made up for the test."""
    rows = [(f"{i:024x}", "A", "7", "d", "D", "o", camp, 200, 0, arrival) for i, (camp, arrival) in enumerate(camps)]
    frames = {name: spark.createDataFrame([], schema) for name, schema in schemas.TABLES.items()}
    return Inputs(**{**frames, "user_tests": spark.createDataFrame(rows, schemas.USER_TESTS)})


def test_a_camp_dated_after_its_arrival_does_not_move_the_report(spark):
    day = dt.datetime(2026, 5, 3, 9)
    given = inputs(spark, [(day, day + dt.timedelta(days=2)), (dt.datetime(2062, 5, 3), day), (None, day)])
    assert latest_camp_day(given) == dt.date(2026, 5, 3)
    assert Job(spark, given, "2026-04-30").as_of == dt.date(2026, 4, 30)


def test_without_camps_a_date_must_be_given(spark):
    with pytest.raises(ValueError):
        latest_camp_day(inputs(spark, []))
