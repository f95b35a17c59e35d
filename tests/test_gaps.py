"""Missing dates in every daily feed."""

from stratum import runs
from stratum.feeds import DAILY_FEEDS


def test_feeds_have_gaps_of_their_own(spark, sf):
    rows = runs.series_date_gaps_all_feeds(spark, sf).collect()
    alone = runs.series_date_gaps(spark, sf).collect()
    assert {tuple(r)[1:] for r in rows if r.feed == "epidemiology"} == {tuple(r) for r in alone}
    assert {r.feed for r in rows} <= set(DAILY_FEEDS)
    assert all(r.missing_days == (r.gap_end - r.gap_start).days + 1 > 0 for r in rows)
