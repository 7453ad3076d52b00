"""Sessions, booking labels and counts of searchers, on whole tables and on cases built here."""

import pytest

from slaterank.operators import sessions as U
from slaterank.plans import audience, result_sql

from compare import assert_same, duck_rows

SPANS = """
    WITH days AS (SELECT DISTINCT day FROM searches WHERE day IS NOT NULL)
    SELECT a.day, b.day, count(DISTINCT s.day), count(DISTINCT s.user_id)
    FROM days a JOIN days b ON a.day <= b.day JOIN searches s ON s.day BETWEEN a.day AND b.day
    GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job", ["search_sessions"])
def test_jobs_equal_their_statements(spark, request, which, job):
    folder = request.getfixturevalue(which)
    assert assert_same(getattr(audience, job)(spark, folder), result_sql()[job], folder) > 0


def test_sessions_do_not_depend_on_blocks(spark):
    seconds = [0, 1800, 3601, 3601, 9000, 10_000, 11_800, 20_000, 21_800, 23_600, 25_400, 27_201]
    requests = spark.createDataFrame([(7, s) for s in seconds] + [(8, 5), (None, 5), (9, None)], "user_id long, ts long")
    expected = {(8, 5, 5)}
    start = before = None
    for s in seconds:
        start = s if before is None or s - before > 1800 else start
        before = s
        expected.add((7, s, start))
    for block in (100, 2000, 86_400):
        found = U.session_starts(requests, block_seconds=block).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_labels_wait_for_the_end_of_the_week(spark):
    week = U.WEEK_SECONDS
    rows = [
        (1, 5, 7, 0, True, False),
        (2, 5, 7, week, None, True),  # exactly a week later
        (3, 6, 7, 10, True, None),
        (4, 6, 8, 20, True, True),  # another user's booking
        (5, 6, 7, week + 9, True, False),
        (6, 6, 7, 9, True, False),
    ]
    log = spark.createDataFrame(rows, "search_id long, item_id long, user_id long, ts long, clicked boolean, booked boolean")
    found = {r.search_id: (r.booked_in_week, r.seconds_to_booking) for r in U.booking_labels(log).collect()}
    assert found == {1: (True, week), 3: (None, None), 4: (True, 0), 5: (None, None), 6: (False, None)}


def test_spans_of_days_come_close_to_exact_counts(spark, medium):
    found = {(r.first_day, r.last_day): (r.days, r.searchers) for r in audience.distinct_searchers(spark, medium).collect()}
    exact = {(a, b): (days, users) for a, b, days, users in duck_rows(SPANS, medium)[1]}
    assert found.keys() == exact.keys()
    assert all(found[k][0] == exact[k][0] and abs(found[k][1] / exact[k][1] - 1) <= 0.02 for k in exact)


def test_a_new_day_leaves_other_summaries(spark, tmp_path):
    path = str(tmp_path / "days")
    for rows in ([(1, 0), (2, 0), (2, 1)], [(3, 1), (4, 1)], [(1, 5)]):
        stored = audience.store_daily_searchers(spark.createDataFrame(rows, "user_id long, day int"), path)
    assert {(r.first_day, r.last_day): round(r.searchers) for r in U.searchers_in_spans(stored).collect()} == {
        (0, 0): 2, (0, 1): 4, (0, 5): 4, (1, 1): 2, (1, 5): 3, (5, 5): 1,
    }
