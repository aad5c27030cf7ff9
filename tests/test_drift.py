"""Test drift between stored and incoming measures against hand-computed values and a NumPy reference."""

import math

import numpy as np

from tests.support import assert_same_rows, make_df, sample
from wakeline.plans import loads
from wakeline.quality.drift import delivery_drift, measure_drift


def test_drift_for_shifted_equal_all_null_and_empty_samples(spark):
    samples = {
        "shifted": ([-1.0, 2.0, 3.0, 4.0, None], [3.0, 3.0, math.inf]),
        "equal": ([0.0, 1.0], [1.0, -0.0, 0.0, 1.0]),
        "emptied": ([5.0], [None]),
        "absent": ([], []),
    }
    sources = {
        name: tuple(make_df(spark, "x double", zip(values)) for values in pair)
        for name, pair in samples.items()
    }
    expected = [
        ("shifted", "x", 4, 3, 0.2, 0.0, 2.5, 3.0, 0.5),
        ("equal", "x", 2, 4, 0.0, 0.0, 0.5, 0.5, 0.0),
        ("emptied", "x", 1, 0, 0.0, 1.0, 5.0, None, None),
        ("absent", "x", 0, 0, None, None, None, None, None),
    ]
    assert_same_rows(measure_drift(sources), expected)


def reference_drift(*columns):
    stored, incoming = samples = [
        np.sort(column.drop_null().to_numpy()) for column in columns
    ]
    ecdfs = [
        np.searchsorted(values, np.append(stored, incoming), "right") / len(values)
        for values in samples
        if len(values)
    ]
    return (
        *map(len, samples),
        *(column.null_count / len(column) for column in columns),
        *(float(np.median(values)) if len(values) else None for values in samples),
        float(np.abs(ecdfs[0] - ecdfs[1]).max()) if len(ecdfs) == 2 else None,
    )


def test_delivery_drift_matches_reference_on_ingested_rows(
    spark, small_dir, many_tasks
):
    expected = []
    for ingest in (
        loads.ingest_emissions,
        loads.ingest_positions,
        loads.ingest_weather,
    ):
        source, incoming = (
            ingest.__name__.replace("ingest", "raw"),
            ingest(spark, small_dir).toArrow(),
        )
        stored, measures = sample(small_dir, source), [
            field.name for field in incoming.schema if field.type == "double"
        ]
        expected += [
            (source, name, *reference_drift(stored[name], incoming[name]))
            for name in measures
        ]
    assert_same_rows(delivery_drift(spark, small_dir), expected)
