"""Test streaming jobs across micro-batch boundaries, failures and restarts."""

from datetime import datetime, timedelta

import pytest
from screentally.session import settings
from screentally.storage.versions import VersionedFolder
from screentally.streaming.deliveries import open_rating_stream
from screentally.streaming.job import STATE_SETTINGS
from screentally.streaming.ratings import IngestRatings
from screentally.streaming.sessions import RatingSessions
from screentally.streaming.summaries import DailyVolume, TrendingMovies
from tests.datasets import SCHEMAS, numbered, write_table
from tests.support import collect_sorted

SUNDAY = datetime(2024, 1, 7)
SUNDAY_EPOCH_SECONDS = 1_704_585_600


class Inbox:
    """Stream source folder for test ratings of movie 1, given as (user_id, rating, seconds after SUNDAY)."""

    def __init__(self, path):
        self.path = path
        self._lines = 0

    def deliver(self, *ratings):
        rows = [
            (
                self._lines + index,
                user_id,
                1,
                rating,
                SUNDAY_EPOCH_SECONDS + offset_seconds,
                SUNDAY,
            )
            for index, (user_id, rating, offset_seconds) in enumerate(ratings)
        ]
        write_table(
            self.path / f"delivery-{self._lines}" / "rows.parquet",
            SCHEMAS["weekly_ratings"],
            rows[::-1],
        )
        self._lines += len(rows)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.fixture
def new_job(spark, inbox, tmp_path):
    movies = spark.range(1, 2).toDF("movie_id")
    return lambda job_cls: job_cls(
        VersionedFolder(spark, str(tmp_path / "out")), str(inbox.path), lambda: movies
    )


def test_running_query_deduplicates_by_first_arrival(spark, inbox, new_job):
    job = new_job(IngestRatings)
    inbox.deliver((1, 9.0, 0), (1, 3.0, 0), (2, 1.0, 0), (2, 2.0, 0))
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        inbox.deliver((1, 4.0, 0), (2, 5.0, 0), (3, 3.25, -(10**9)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result().select("user_id", "rating")) == [
        (2, 1.0),
        (3, 3.3),
    ]
    assert not set(STATE_SETTINGS) & set(spark.conf.getAll)


def test_running_query_picks_up_movies_delivered_after_start(spark, inbox, tmp_path):
    write_table(
        tmp_path / "raw_movies.parquet",
        SCHEMAS["raw_movies"],
        numbered((2, "Old", "War")),
    )
    write_table(
        tmp_path / "weekly_movies.parquet" / "first.parquet",
        SCHEMAS["weekly_movies"],
        [],
    )
    inbox.deliver((1, 1.0, 0))
    job = open_rating_stream(
        "ingest",
        VersionedFolder(spark, str(tmp_path / "out")),
        str(inbox.path),
        str(tmp_path),
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        new_movie = numbered((1, "New", "War", SUNDAY))
        write_table(
            tmp_path / "weekly_movies.parquet" / "second.parquet",
            SCHEMAS["weekly_movies"],
            new_movie,
        )
        inbox.deliver((2, 2.0, 0))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result().select("user_id", "movie_id")) == [(2, 1)]


class FailsBeforePublishing(DailyVolume):
    def apply(self, batch, draft):
        super().apply(batch, draft)
        raise OSError("made-up failure")


class FailsAfterPublishing(DailyVolume):
    def _publish(self, batch, batch_id):
        super()._publish(batch, batch_id)
        raise OSError("made-up failure")


@pytest.mark.parametrize("failing", [FailsBeforePublishing, FailsAfterPublishing])
def test_failed_batch_is_applied_exactly_once_after_restart(inbox, new_job, failing):
    two_weeks = 14 * 86_400
    inbox.deliver((1, 2.0, -two_weeks), (2, 5.0, -two_weeks - 1))
    with pytest.raises(Exception, match="made-up failure"):
        new_job(failing).catch_up()
    inbox.deliver((1, 2.0, -two_weeks), (3, 3.0, -two_weeks))
    job = new_job(DailyVolume)
    job.catch_up()

    cutoff_date = (SUNDAY - timedelta(days=14)).date()
    assert job.result().orderBy("rating_day").collect() == [
        (cutoff_date - timedelta(days=1), 0, None, 1),
        (cutoff_date, 2, 2.5, 0),
    ]
    assert [row.user_id for row in job.late_ratings().collect()] == [2]


def test_trending_recomputation_reads_only_batches_overlapping_affected_windows(
    inbox, new_job
):
    versions_read = []

    class TrendingMoviesSpy(TrendingMovies):
        def _touched_days(self, added, draft):
            days, start = super()._touched_days(added, draft)
            versions_read.append(
                {int(file.split("/")[-3][1:]) for file in days.inputFiles()}
                - {draft.number}
            )
            return days, start

    for user_id, rating, day in [
        (1, 1.0, -12),
        (2, 2.0, -6),
        (3, 9.0, -9),
        (4, 4.0, 0),
    ]:
        inbox.deliver((user_id, rating, day * 86_400))
        new_job(TrendingMoviesSpy).catch_up()
    assert versions_read == [set(), {1}, set(), {2}]
    counts = {
        (row.window_start - SUNDAY).days: row.ratings_count
        for row in new_job(TrendingMoviesSpy).result().collect()
    }
    assert counts == dict.fromkeys(range(-18, 1), 1) | {-12: 2, -6: 2}


def test_out_of_order_rating_merges_two_sessions(inbox, new_job):
    def run_and_collect_sessions():
        job = new_job(RatingSessions)
        job.catch_up()
        rows = collect_sorted(job.result())
        return [
            (user_id, (start - SUNDAY).seconds, (end - SUNDAY).seconds, n)
            for user_id, start, end, n, _ in rows
        ]

    inbox.deliver((1, 1.0, 100), (1, 1.0, 3_700), (2, 1.0, 0), (2, 1.0, 1_801))
    assert run_and_collect_sessions() == [
        (1, 100, 100, 1),
        (1, 3_700, 3_700, 1),
        (2, 0, 0, 1),
        (2, 1_801, 1_801, 1),
    ]
    inbox.deliver((1, 1.0, 1_900), (1, 1.0, 50))
    assert run_and_collect_sessions() == [
        (1, 50, 3_700, 4),
        (2, 0, 0, 1),
        (2, 1_801, 1_801, 1),
    ]


def test_restart_fails_when_checkpoint_is_missing(spark, inbox, new_job):
    job = new_job(IngestRatings)
    with job.folder.draft() as draft:
        draft.notes["batch_id"] = 0
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.catch_up()
