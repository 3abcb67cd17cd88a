"""Tests for the bit packing and column order that reduce compressed shuffle size."""

from __future__ import annotations

import re

import pytest

from blocktime.functions.frames import create_local_df
from blocktime.functions.packing import BitPackingLayout
from blocktime.operators import features
from blocktime.session import MIN_SLICE_ROWS
from tests.conditions import create_isolated_session
from tests.made_up import completed, flight


@pytest.fixture
def shuffles(spark, capsys):
    """Return the ordered input columns of each shuffle in the window feature plan."""
    flights = [
        flight(i, tail_number=f"Z{i}", origin=f"Q{i}", reporting_airline=f"X{i}")
        for i in range(40)
    ]
    features.with_window_features(
        completed(create_isolated_session(spark, {MIN_SLICE_ROWS: 4}), flights)
    ).explain("formatted")
    return [
        re.findall(r"(\w+)#", inputs)
        for inputs in re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    ]


@pytest.mark.parametrize(
    ("bits", "columns", "words"), [(13, 14, 3), (32, 4, 2), (33, 3, 2), (48, 4, 3)]
)
def test_bit_packing_round_trips_across_word_boundaries(spark, bits, columns, words):
    edge_values = [1 - 2 ** (bits - 1), None, 2 ** (bits - 1) - 1, 0, 1]
    records = [
        [edge_values[(row + column) % len(edge_values)] for column in range(columns)]
        for row in range(len(edge_values))
    ]
    df = create_local_df(
        spark,
        records,
        ", ".join(f"number_{column} bigint" for column in range(columns)),
    )
    layout = BitPackingLayout.of(df, df.agg(*BitPackingLayout.ranges(df)).first())
    packed_df = df.withColumns(layout.words()).drop(*df.columns)
    assert len(packed_df.columns) == words
    assert (
        packed_df.withColumns(layout.columns()).select(df.columns).collect()
        == df.collect()
    )


def test_shuffle_columns_start_with_features_and_end_with_codes(shuffles):
    assert len(shuffles) == 4
    for shuffle_columns in shuffles:
        feature_columns = [
            column for column in shuffle_columns if column in features.WINDOW_FEATURES
        ]
        assert shuffle_columns[: len(feature_columns) + 1] == [
            *feature_columns,
            "_word_0",
        ]
        assert shuffle_columns[-5:] == [
            "origin",
            "dest",
            "carrier_code",
            "tail_number",
            "_slice",
        ]


def test_hourly_flight_count_is_shuffled_once(shuffles):
    assert (
        sum(
            "origin_hourly_flight_count" in shuffle_columns
            for shuffle_columns in shuffles
        )
        == 1
    )
