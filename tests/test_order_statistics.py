"""Tests for exact quantiles, trends and clipped ranges against brute-force reference implementations."""

import itertools
import math
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr

from rowgate.operators.ordering import Trend, check_trends
from rowgate.operators.quantiles import QuantileRequest, exact_quantiles
from rowgate.operators.ranges import apply_ranges, compute_clipped_ranges, learn_ranges
from rowgate.session import session_settings


def test_exact_quantiles_match_sorted_list(frame):
    rng = random.Random(2)
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(1000)],
        "hot": [rng.choice([5.0, 5.0, rng.uniform(-9, 9)]) for _ in range(700)],
        "odd": [-math.inf, math.inf, math.inf, 0.0, -0.0, math.nan, None, 1e308],
        "zeros": [rng.choice([0.0, -0.0, -1e-9, 1e-9]) for _ in range(300)],
        "empty": [None, math.nan],
        None: [3.0],
    }
    fractions = ["0", "0.07", "0.5", "0.999", "1"]
    rows = frame(
        "name string, value double",
        [(name, value) for name, values in groups.items() for value in values],
    )
    specs = {
        f"q{index}": pair
        for index, pair in enumerate(itertools.product((0, 1), fractions))
    }
    requests = {
        label: QuantileRequest(series, float(fraction))
        for label, (series, fraction) in specs.items()
    }
    quantiles_df = exact_quantiles(
        rows, [col("value"), -col("value")], requests, by=["name"]
    )

    expected = {}
    for name, (label, (series, fraction)) in itertools.product(groups, specs.items()):
        valid_values = (
            value
            for value in groups[name]
            if value is not None and not math.isnan(value)
        )
        sorted_values = sorted(-value if series else value for value in valid_values)
        position = Fraction(fraction) * len(sorted_values)
        if sorted_values:
            lower = max(math.ceil(position) - 1, 0)
            upper = min(math.floor(position), len(sorted_values) - 1)
            expected[name, label] = sorted_values[lower], sorted_values[upper]
    rows = quantiles_df.collect()
    assert {
        (row.name, label): row[label][:2] for row in rows for label in specs
    } == expected
    assert {row.name: row.q0.n for row in rows}.items() >= {
        "spread": 1000,
        "hot": 700,
        "odd": 6,
    }.items()


def compute_monotonicity_stats(points, rising):
    """Scan (order, value) points sequentially and return the step count, violation count and first violation."""
    non_null = [
        (order, value if rising else -value)
        for order, value in points
        if value is not None
    ]
    sort_keys = sorted(
        {order for order, _ in non_null},
        key=lambda order: -math.inf if order is None else order,
    )
    steps = {
        order: [value for key, value in non_null if key == order] for order in sort_keys
    }
    violations = [
        order
        for prev, order in itertools.pairwise(sort_keys)
        if min(steps[order]) < max(steps[prev])
    ]
    return len(sort_keys), len(violations), min(violations, default=None)


@pytest.mark.parametrize("by", [[], ["part"]])
def test_trends_match_sequential_scan_across_segments(spark, frame, by):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            order,
            None if rng.random() < 0.2 else (order or 0) + rng.randrange(3),
            # Long runs of nulls leave some segments with no values for this column.
            -order if order in (3, 4, 200, 390) else None,
        )
        for order in [None, None, *range(400), *[77] * 200]
    ]
    columns = {"noisy": 2, "sparse": 3}
    trends = [
        Trend(f"{name}_{rising}", col(name), rising)
        for name in columns
        for rising in (True, False)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = frame("part string, at int, noisy int, sparse int", rows)
        results = check_trends(df, col("at"), trends, by).collect()
    assert len(results) == (3 if by else 1)
    for group, name, rising in itertools.product(results, columns, (True, False)):
        points = [
            (row[1], row[columns[name]])
            for row in rows
            if not by or row[0] == group.part
        ]
        assert tuple(group[f"{name}_{rising}"]) == compute_monotonicity_stats(
            points, rising
        )


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_timestamp_trends_match_sequential_scan_across_dst_end(spark, frame, kind):
    rng = random.Random(4)
    points = [
        (minute, (minute or 0) + rng.randrange(3))
        for minute in [None, None, *range(400), *[77] * 200]
    ]
    event_time = expr(
        f"CAST('2025-10-26 00:00:00' AS {kind}) + make_dt_interval(0, 0, minute)"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        df = frame("minute int, value int", points)
        trends = [Trend("found", col("value"), rising=True)]
        assert (
            check_trends(df, event_time, trends).first().found[:2]
            == compute_monotonicity_stats(points, rising=True)[:2]
        )
        assert check_trends(
            df.where("minute IS NULL"), event_time, trends
        ).first().found[:2] == (1, 0)


def clip_outliers(values, max_cuts):
    cuts = 0
    while len(values) > 1:
        mean, margin = statistics.mean(values), 3 * statistics.stdev(values)
        inliers = [value for value in values if mean - margin <= value <= mean + margin]
        if len(inliers) == len(values) or cuts == max_cuts:
            return (
                cuts,
                len(values),
                max(mean - margin, 0) if min(values) >= 0 else mean - margin,
                mean + margin,
            )
        cuts, values = cuts + 1, inliers
    return cuts, len(values), None, None


@pytest.mark.parametrize("max_cuts", [2, 50])
def test_clipped_ranges_match_iterative_sigma_clipping(frame, max_cuts):
    rng = random.Random(4)
    series = {
        "long tail": [rng.lognormvariate(0, 1) for _ in range(2000)],
        "far from zero": [1e9 + rng.gauss(0, 1) for _ in range(500)] + [1e9 + 50],
        "wild": [float(rng.randrange(-5, 5)) for _ in range(300)]
        + [1e18, -1e12, 1e6, 1e3],
        "constant": [0.1] * 30,
        "single": [4.0],
        "empty": [],
        "tiny": [rng.gauss(0, 1e-200) for _ in range(100)] + [1.0],
        "extremes": [rng.gauss(0, 1) for _ in range(100)] + [1.7e308, -1.7e308],
    }
    baseline = [rng.gauss(5000, 1500) for _ in range(300)]
    outliers = (
        sign * magnitude
        for sign in (1, -1)
        for magnitude in (1e34, 3.4028235e38, 1e100, 1e200)
    )
    series |= {repr(outlier): [*baseline, outlier] for outlier in outliers}
    df = frame(
        "series string, value double",
        [(name, value) for name in series for value in series[name]],
    )
    results = compute_clipped_ranges(df, list(series), max_cuts=max_cuts)
    assert [result.series for result in results] == list(series)
    for result in results:
        cuts, inlier_count, *bounds = clip_outliers(series[result.series], max_cuts)
        assert (result.cuts, result.kept) == (cuts, inlier_count), result.series
        assert [result.min_value, result.max_value] == (
            bounds if None in bounds else pytest.approx(bounds, rel=1e-11)
        )
        assert result.kept + result.dropped == len(series[result.series])


def test_ranges_are_learned_and_applied_per_group(frame):
    history_df = frame(
        "role string, pay double",
        [("a", 1.0), ("a", 3.0), ("a", 5.0), ("a", math.inf), ("b", 7.0)],
    )
    incoming_df = frame(
        "role string, pay double",
        [("a", 9.0), ("a", -1.0), ("a", None), ("b", 7.0), (None, 7.0)],
    )
    result_df = apply_ranges(
        incoming_df,
        col("pay"),
        learn_ranges(history_df, col("pay"), ["role"]),
        ["role"],
    )
    assert {row[:2]: row[2:] for row in result_df.collect()} == {
        ("a", 9.0): (0, 9, True),
        ("a", -1.0): (0, 9, False),
        ("a", None): (0, 9, None),
        ("b", 7.0): (None, None, None),
        (None, 7.0): (None, None, None),
    }
