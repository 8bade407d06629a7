"""Versions, deliveries and trends of reviews, against the same results stated in SQL."""

import datetime
import random

import pytest

from hourglass.plans import deliveries, trends, versions
from tests.conftest import sf_dir
from tests.oracle import assert_matches, duckdb_rows

CASES = {
    "score_review_versions": (versions.score_review_versions, versions.SCORE_REVIEW_VERSIONS_SQL),
    "delivery_changes": (deliveries.delivery_changes, deliveries.DELIVERY_CHANGES_SQL),
    "review_bursts": (trends.review_bursts, trends.REVIEW_BURSTS_SQL),
    "reviewer_streaks": (trends.reviewer_streaks, trends.REVIEWER_STREAKS_SQL),
    "hours_subtotals": (trends.hours_subtotals, trends.HOURS_SUBTOTALS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_history_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    assert_matches(job(spark, sf_dir(scale)), sql, sf_dir(scale))


def test_versions_of_a_hot_key_hold_at_any_moment(spark):
    """One key with most rows, many at the same moment, over several slices of time."""
    rng = random.Random(1)
    start = datetime.datetime(2020, 1, 1)

    def moment():
        return start + datetime.timedelta(hours=6 * rng.randrange(60))

    rows = [(rng.choice(["hot"] * 8 + ["a", None]), i, moment()) for i in range(400)]
    asked = [(rng.choice(["hot"] * 8 + ["a", None, "new"]), i, moment()) for i in range(300)]
    got = versions.latest_as_of(
        spark.createDataFrame(asked, "name string, ask long, at timestamp_ntz"),
        spark.createDataFrame(rows, "name string, id long, since timestamp_ntz"),
        ["name"], "at", "since", ["id"],
    ).collect()
    expected = {
        ask: max(((since, i) for key, i, since in rows if key == name and since <= at), default=None)
        for name, ask, at in asked
    }
    assert {r.ask: r.version and (r.version.since, r.version.id) for r in got} == expected


def test_differences_turn_the_old_delivery_into_the_new(spark):
    """Checked on counts of whole records, copies included."""
    from collections import Counter

    rows = spark.read.parquet(f"{sf_dir('odd')}/reviews.parquet").collect()
    record = {r.row_id: repr(r[1:10]) for r in rows}
    changes = deliveries.delivery_changes(spark, sf_dir("odd")).collect()
    years = [r.arrived_at.year for r in rows]
    held = Counter()
    for year in range(min(years), max(years) + 1):
        for c in changes:
            if c.delivery == year:
                assert held[record[c.row_id]] == c.n_before
                held[record[c.row_id]] = c.n_after
        assert +held == Counter(record[r.row_id] for r in rows if r.arrived_at.year in (year, year - 1))


REVIEWERS_SQL = """
WITH typed AS (SELECT product_id, username, date_trunc('month', try_cast(date AS DATE)) AS month FROM reviews
               WHERE product_id IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_cast(date AS DATE) IS NOT NULL)
SELECT a.product_id, strftime(a.month, '%Y-%m'), count(DISTINCT b.username)
FROM (SELECT DISTINCT product_id, month FROM typed) a
JOIN typed b ON a.product_id = b.product_id AND b.month BETWEEN a.month - INTERVAL 11 MONTH AND a.month
GROUP BY ALL
"""


def test_merged_summaries_count_reviewers_within_the_stated_error(spark, tmp_path):
    data = sf_dir("sf0.1")
    stored = str(tmp_path / "summaries")
    got = {(r[0], r[1]): r[2] for r in trends.reviewers_in_twelve_months(spark, data, stored).collect()}
    exact = {(p, m): n for p, m, n in duckdb_rows(REVIEWERS_SQL, data)[1]}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    span = trends.reviewers_between(spark.read.parquet(stored), "2014-03", "2015-08").collect()
    sql = "SELECT count(DISTINCT username) FROM reviews WHERE product_id = '{}' AND date BETWEEN '2014-03-01' AND '2015-08-31'"
    busiest = max(span, key=lambda r: r.n_reviewers)
    (n,), = duckdb_rows(sql.format(busiest.product_id), data)[1]
    assert abs(busiest.n_reviewers - n) <= 0.05 * n


def test_summaries_stay_small_for_any_number_of_reviewers(spark):
    many = spark.range(300_000).selectExpr("'7' AS product_id", "'2015-01-02' AS date", "cast(id AS string) AS username")
    row = trends.reviewer_summaries(many).first()
    assert len(row.reviewers) < 20_000
