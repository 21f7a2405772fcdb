"""Test ingesting payloads into staging and landing documents and snapshots as JSON."""

import json

import pytest

from stopclock.plans import landing
from stopclock.sources import layout
from stopclock.sources.inputs import read_table
from tests.builders import DAY, utc_time, day, make_poll, make_polls_df, table
from tests.comparing import assert_same_rows, collect_records, values

NOW = utc_time("12:00", day(3))


def read_staged_texts(warehouse) -> dict:
    return dict(values(warehouse[layout.STAGED_FILES].read(), "file_date", "file_text"))


def test_landed_journeys_round_trip_losslessly(spark, warehouse, odd_dir):
    edge_case_poll = make_poll(
        train_type='"\\\n\t 𝐳', fetched_at=utc_time("12:00:00.000001")
    )
    journeys_df = read_table(spark, odd_dir, "journeys").union(
        make_polls_df(edge_case_poll)
    )
    landing.land_journeys(warehouse, journeys_df)
    landed_df = landing.land_journeys(warehouse, journeys_df).read()
    assert_same_rows(
        collect_records(landed_df.drop("feed_date")), collect_records(journeys_df)
    )


def test_landing_rerun_overwrites_only_affected_partition(warehouse):
    landing.land_journeys(
        warehouse, make_polls_df(make_poll(), make_poll(fetched_at=utc_time("22:00")))
    )
    landed_df = landing.land_journeys(
        warehouse, make_polls_df(make_poll(train_number=2))
    ).read()
    assert values(landed_df, "feed_date", "train_number") == [(DAY, 2), (day(1), 1)]
