"""Tags used together against a count of all sets, and drop-out against hand-computed shares."""

import datetime as dt
import os
from collections import Counter
from itertools import combinations

import pytest

from ergflow.functions.labels import tag_set
from ergflow.operators.sessions import clean_sessions
from ergflow.plans.engagement_reports import dropout_curve, frequent_tag_sets, tags_used_together
from ergflow.sources.tables import read_measurements


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_tag_sets_equal_a_count_of_all_sets(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    rows = clean_sessions(read_measurements(spark, tables)).select(tag_set().alias("t")).where("size(t) > 0").collect()
    counts = Counter(s for r in rows for n in range(1, len(r.t) + 1) for s in combinations(sorted(r.t), n))
    expected = {}
    for tags, n in counts.items():
        if len(tags) > 1 and n * 1000 >= len(rows):
            lift = n / len(rows)
            for tag in tags:
                lift /= counts[tag,] / len(rows)
            expected[tags] = (n, pytest.approx(lift))
    assert {tuple(r.tags): (r.sessions, r.lift) for r in frequent_tag_sets(spark, tables).collect()} == expected


def test_tag_sets_of_untagged_sessions(spark):
    rows = spark.createDataFrame([(None,), ([],), ([" ", None],)], "tags array<string>")
    assert tags_used_together(rows).count() == tags_used_together(rows.limit(0)).count() == 0


def test_dropout_counts_active_athletes_as_at_risk(spark):
    days = {1: (0, 10), 2: (0, 20), 3: (0, 730), 4: (5, 25), 5: (700,), None: (0,)}  # athletes 3 and 5 are still active
    rows = [(a, dt.date(2020, 1, 1) + dt.timedelta(d)) for a, found in days.items() for d in found]
    got = [tuple(r) for r in dropout_curve(spark.createDataFrame(rows, "athlete_id bigint, date date")).orderBy("cohort", "days").collect()]
    assert got == [(2020, 10, 4, 1, 0.75), (2020, 20, 3, 2, pytest.approx(0.25))]
