"""The operators against brute force, on random rows with a hot key, ties, nulls and times on block edges."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.records import at
from wardline.functions.times import DAY, HOUR, MICROSECOND, time_block_index
from wardline.operators.components import connected_components
from wardline.operators.expand import (
    CHUNK_ROWS,
    count_duplicates,
    explode_range,
    restore_copies,
)
from wardline.operators.joins import (
    salted_join,
    broadcast_or_salted_join,
    interval_join,
)
from wardline.operators.logistic import fit_ridge_logistic
from wardline.operators.matching import match_nearest_untreated
from wardline.operators.measures import max_measure, min_measure, sum_measure
from wardline.operators.neighbours import latest_within, asof_join_nearest, next_within
from wardline.operators.ranks import compute_roc_auc, compute_exact_median
from wardline.operators.running import with_running_aggregates, with_asof_aggregates
from wardline.operators.sessions import sessionize
from wardline.operators.thinning import throttle_events
from wardline.operators.trailing import with_rolling_aggregates

SERIES_SCHEMA = "key string, time timestamp_ntz, value double"


def generate_series(seed: int, count: int = 400, hours: int = 500) -> list[tuple]:
    pick = random.Random(seed)
    keys = ["hot", "hot", "hot", "a", "b", "c"]
    return [
        (
            pick.choice(keys),
            at(pick.randrange(0, hours, 2), pick.choice([0, 0, 0, 1, -1])),
            float(pick.randrange(-5, 50)),
        )
        for _ in range(count)
    ]


def deduplicate_by_key_and_time(rows: list[tuple]) -> list[tuple]:
    return sorted({row[:2]: row for row in rows}.values())


@pytest.mark.parametrize("block", [None, HOUR])
def test_trailing(spark, block):
    rows = [
        *generate_series(1),
        ("a", None, 1.0),
        ("a", None, 2.0),
        ("gap", at(0), None),
    ]
    measures = {
        "sum": sum_measure("value", 6 * HOUR),
        "min": min_measure("value", 48 * HOUR),
        "max": max_measure("value", 12 * HOUR),
    }

    def over(reduce, key, end, span):
        inside = (
            (lambda time: time is None)
            if end is None
            else (lambda time: time and end - span <= time <= end)
        )
        values = [
            value
            for own, time, value in rows
            if own == key and inside(time) and value is not None
        ]
        return reduce(values) if values else None

    expected = [
        (
            key,
            time,
            value,
            *(
                over(reduce, key, time, measures[reduce.__name__].span)
                for reduce in (sum, min, max)
            ),
        )
        for key, time, value in rows
    ]
    assert_rows_equal(
        with_rolling_aggregates(
            spark.createDataFrame(rows, SERIES_SCHEMA), ["key"], "time", measures, block
        ),
        expected,
    )


def test_trailing_sum_keeps_no_trace_of_a_huge_earlier_value(spark):
    frame = spark.createDataFrame(
        [("a", at(0), 1e18), ("a", at(1), 0.1), ("a", at(7), 0.0), ("a", at(8), 0.0)],
        SERIES_SCHEMA,
    )
    sums = (
        with_rolling_aggregates(
            frame, ["key"], "time", {"sum": sum_measure("value", 6 * HOUR)}
        )
        .orderBy("time")
        .collect()
    )
    assert [row["sum"] for row in sums[2:]] == [0.1, 0.0]


def test_trailing_rejects_a_block_that_does_not_divide_the_span(spark):
    with pytest.raises(ValueError, match="divide"):
        with_rolling_aggregates(
            spark.createDataFrame([], SERIES_SCHEMA),
            ["key"],
            "time",
            {"sum": sum_measure("value", 6 * HOUR)},
            4 * HOUR,
        )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running(spark, inclusive):
    rows = deduplicate_by_key_and_time(generate_series(2))

    def so_far(key, end):
        values = [
            value
            for own, time, value in rows
            if own == key and (time < end or inclusive and time == end)
        ]
        return (sum(values), max(values)) if values else (None, None)

    measures = {"sum": sum_measure("value"), "max": max_measure("value")}
    result = with_running_aggregates(
        spark.createDataFrame(rows, SERIES_SCHEMA),
        ["key"],
        ["time"],
        time_block_index("time", DAY),
        measures,
        inclusive,
    )
    assert_rows_equal(
        result, [(key, time, value, *so_far(key, time)) for key, time, value in rows]
    )


def test_totals_as_of(spark):
    events = generate_series(3)
    probes = [
        *generate_series(4, 100),
        (None, at(9), 0.0),
        ("hot", None, 0.0),
        ("new", at(9), 0.0),
    ]

    def so_far(key, end):
        values = [
            value for own, time, value in events if own == key and end and time <= end
        ]
        return sum(values) if values else None

    asking = spark.createDataFrame(probes, SERIES_SCHEMA).withColumnRenamed(
        "value", "tag"
    )
    result = with_asof_aggregates(
        asking,
        spark.createDataFrame(events, SERIES_SCHEMA),
        "key",
        "time",
        {"sum": sum_measure("value")},
    )
    assert_rows_equal(
        result, [(key, time, tag, so_far(key, time)) for key, time, tag in probes]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_interval_join(spark, how):
    points = [
        *generate_series(5),
        (None, at(5), 0.0),
        ("hot", None, 0.0),
        ("a", datetime(5000, 1, 1), 0.0),
    ]
    spans = [
        (key, start, start + timedelta(hours=4 * length))
        for key, start, length in generate_series(6, 20)
    ]
    spans += [
        ("a", at(400), datetime(9999, 12, 31)),
        ("b", None, at(900)),
        (None, at(0), at(900)),
    ]

    def joined(point):
        key, time, _ = point
        own = [
            span[1:] for span in spans if None not in (*span, time) and span[0] == key
        ]
        holding = [(opens, closes) for opens, closes in own if opens <= time <= closes]
        added = {
            "inner": holding,
            "left": holding or [(None, None)],
            "left_semi": [()] if holding else [],
            "left_anti": [] if holding else [()],
        }
        return [(*point, *bounds) for bounds in added[how]]

    intervals = spark.createDataFrame(
        spans, "key string, opens timestamp_ntz, closes timestamp_ntz"
    )
    result = interval_join(
        spark.createDataFrame(points, SERIES_SCHEMA),
        intervals,
        "key",
        "time",
        "opens",
        "closes",
        how,
    )
    assert_rows_equal(result, [row for point in points for row in joined(point)])


def test_salted_and_size_checked_joins_equal_a_plain_one(spark):
    rows = spark.createDataFrame(
        [*generate_series(7), (None, None, None)], SERIES_SCHEMA
    )
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, tag int"
    )
    assert_rows_equal(
        salted_join(rows, lookup, ["key"], "time"), rows.join(lookup, "key", "left")
    )
    for max_bytes in (0, 1000):
        assert_rows_equal(
            broadcast_or_salted_join(rows, lookup, ["key"], "time", max_bytes),
            rows.join(lookup, "key"),
        )


def test_neighbours(spark):
    readings = deduplicate_by_key_and_time(generate_series(8, 250))
    probes = [row[:2] for row in generate_series(9)]
    limit = 6 * HOUR
    frame = spark.createDataFrame(readings, SERIES_SCHEMA)
    asking = spark.createDataFrame(probes, "key string, time timestamp_ntz")

    def closest(key, moment, first, last):
        found = [
            (time, value)
            for own, time, value in readings
            if own == key and first <= time <= last
        ]
        return min(
            found, key=lambda row: (abs(row[0] - moment), row), default=(None, None)
        )

    assert_rows_equal(
        latest_within(asking, frame, "key", "time", ["value"], limit).select(
            "key", "time", "value_time", "value"
        ),
        [(key, time, *closest(key, time, time - limit, time)) for key, time in probes],
    )
    assert_rows_equal(
        asof_join_nearest(asking, frame, "key", "time", "value", limit).select(
            "key", "time", "value_time", "value"
        ),
        [
            (key, time, *closest(key, time, time - limit, time + limit))
            for key, time in probes
        ],
    )
    assert_rows_equal(
        next_within(frame, "key", "time", "value", limit),
        [
            (key, time, value, *closest(key, time, time + MICROSECOND, time + limit))
            for key, time, value in readings
        ],
    )


def test_sessionize(spark):
    rows = generate_series(10)
    gap = 6 * HOUR
    sessions = {}
    for key, time, value in sorted(rows):
        own = sessions.setdefault(key, [])
        if not own or time - own[-1][-1][0] > gap:
            own.append([])
        own[-1].append((time, value))
    expected = [
        (key, number, session[0][0], session[-1][0], sum(value for _, value in session))
        for key, own in sessions.items()
        for number, session in enumerate(own, 1)
    ]
    assert_rows_equal(
        sessionize(
            spark.createDataFrame(rows, SERIES_SCHEMA),
            "key",
            "time",
            gap,
            {"sum": sum_measure("value")},
        ),
        expected,
    )


@pytest.mark.parametrize("max_steps", [10_000, 250, 30, 1])
def test_thin_gives_the_same_picks_however_far_keys_are_cut(spark, max_steps):
    steady = [("steady", at(hour * 0.7), 0.0) for hour in range(900)]
    rows = deduplicate_by_key_and_time(generate_series(11, 900, 1500) + steady)
    quiet = 4 * HOUR
    picks = []
    last = {}
    for key, time, _ in rows:
        previous, number = last.get(key, (datetime.min, 0))
        if time - previous >= quiet:
            last[key] = (time, number + 1)
            picks.append((key, *last[key]))
    assert_rows_equal(
        throttle_events(
            spark.createDataFrame(rows, SERIES_SCHEMA), "key", "time", quiet, max_steps
        ),
        picks,
    )


def test_ranges_longer_than_a_chunk(spark):
    frame = spark.createDataFrame(
        [(1, 2 * CHUNK_ROWS + 1), (5, 4), (None, 3)], "first int, last int"
    )
    numbers = explode_range(frame, "number", "first", "last").select("number")
    assert_rows_equal(numbers, [(number,) for number in range(1, 2 * CHUNK_ROWS + 2)])


def test_copies_round_trip(spark):
    frame = spark.createDataFrame(
        generate_series(12, 50) * 3 + [(None, None, None)] * 2, SERIES_SCHEMA
    )
    assert_rows_equal(restore_copies(count_duplicates(frame, *frame.columns)), frame)


def test_exact_median(spark):
    pick = random.Random(13)
    groups = {
        "narrow": [1000 + pick.random() for _ in range(300)],
        "wide": [
            pick.choice([-1, 0, 1]) * 10.0 ** pick.randrange(-300, 300)
            for _ in range(301)
        ],
        "pair": [1.0, 1e6],
        None: [2.0, 2.0, 3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result = compute_exact_median(
        spark.createDataFrame(rows, "key string, value double"),
        ["key"],
        "value",
        "median",
    )
    assert_rows_equal(
        result, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_area_under_curve(spark):
    pick = random.Random(14)
    cases = [pick.randrange(-3, 9) + pick.choice([0, 1e-7]) for _ in range(70)]
    controls = [pick.randrange(-6, 6) + pick.choice([0, 1e-7]) for _ in range(90)]
    rows = [("a", float(score), True) for score in cases] + [
        ("a", float(score), False) for score in controls
    ]
    frame = spark.createDataFrame(
        [*rows, ("a", None, True), ("b", 1.0, True)],
        "key string, score double, ill boolean",
    )
    share = statistics.mean(
        (case > control) + (case == control) / 2
        for case in cases
        for control in controls
    )
    assert_rows_equal(
        compute_roc_auc(frame, ["key"], "score", "ill"),
        [("a", 70, 90, share), ("b", 1, 0, None)],
    )


def test_components_of_a_chain_a_star_and_a_ring(spark):
    edges = [(f"c{number:03}", f"c{number + 1:03}") for number in range(299)]
    edges += [("s", f"s{number}") for number in range(50)] * 2 + [
        ("r1", "r2"),
        ("r3", "r2"),
        ("r3", "r1"),
        ("x", "x"),
    ]
    graph = spark.createDataFrame(edges, "one string, other string")
    found = dict(connected_components(graph, "one", "other").collect())
    assert sorted(Counter(found.values()).values()) == [3, 51, 300]
    assert all(node[0] == component[0] for node, component in found.items())


def test_ridge_logistic_reaches_a_zero_gradient_despite_an_outlier_and_separation(
    spark,
):
    rows = [
        (-1.0, 0.0, 9, 2),
        (0.5, 0.0, 7, 3),
        (2.0, 1.0, 500, 500),
        (800.0, 0.0, 1, 0),
    ]
    fitted = fit_ridge_logistic(
        spark.createDataFrame(rows, "a double, b double, trials int, successes int"),
        ["a", "b"],
    )
    table = np.array(rows)
    design = np.column_stack([np.ones(len(rows)), table[:, :2]])
    residual = table[:, 2] / (1 + np.exp(-design @ fitted)) - table[:, 3]
    assert design.T @ residual + fitted * [0, 1, 1] == pytest.approx(
        [0, 0, 0], abs=1e-8
    )


@pytest.mark.parametrize(
    "score_of", [lambda n: n / 1000, lambda n: 0.5 + n * 1e-9, lambda n: n // 100 / 10]
)
def test_nearest_untreated_among_sparse_dense_and_tied_scores(spark, score_of):
    pick = random.Random(15)
    units = {
        f"u{number}": (number % 2, score_of(draw))
        for number, draw in enumerate(pick.sample(range(1001), 120))
    }
    shares = {"rare": 0.1, "common": 0.8, "all": 1}
    treated = {
        (unit, drug)
        for unit in units
        for drug, share in shares.items()
        if pick.random() < share
    }
    rows = [(unit, *facts) for unit, facts in units.items()]
    result = match_nearest_untreated(
        spark.createDataFrame(rows, "unit string, stratum int, score double"),
        spark.createDataFrame(sorted(treated), "unit string, drug string"),
        unit="unit",
        treatment="drug",
        score="score",
        strata=["stratum"],
    ).collect()

    assert sorted((row.unit, row.drug) for row in result) == sorted(treated)
    for row in result:
        gaps = {
            unit: abs(score - row.score)
            for unit, (stratum, score) in units.items()
            if stratum == row.stratum and (unit, row.drug) not in treated
        }
        assert (
            gaps[row.partner.unit] == min(gaps.values())
            if gaps
            else row.partner is None
        )
