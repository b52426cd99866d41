"""Tests for how often the tag-rating join shuffles the ratings. The rows are synthetic."""

from screentally.session import settings
from screentally.sources.raw_tables import RawTables
from screentally.storage.versions import VersionedFolder
from screentally.streaming.tag_matches import TagRatingMatches
from tests.datasets import numbered, write_data_folder
from tests.support import capture_shuffle_rows, collect_sorted

BATCH_SIZE = 2_000


def test_ratings_without_matching_tag_are_not_shuffled_for_join(
    spark, tmp_path, no_broadcast
):
    ratings = numbered(
        *((user_id, 1, 3.0, 7_000) for user_id in [*range(2 * BATCH_SIZE), 0])
    )
    tags = numbered(
        *((user_id, 1, "odd", 7_300) for user_id in (0, 3_000, 0, 1, 3_001))
    )
    raw_tables = RawTables(
        spark, write_data_folder(tmp_path, raw_ratings=ratings, raw_tags=tags)
    )
    events_df = raw_tables["tags"].unionByName(
        raw_tables["ratings"], allowMissingColumns=True
    )
    in_first_batch = (
        f"line_no < IF(tag IS NULL, {ratings[BATCH_SIZE][0]}, {tags[2][0]})"
    )
    folder = VersionedFolder(spark, str(tmp_path / "out"))
    job = TagRatingMatches(
        folder, "tags", "ratings", lambda: spark.range(1, 2).toDF("movie_id")
    )
    for batch_df in (
        events_df.filter(in_first_batch),
        events_df.filter(f"NOT {in_first_batch}"),
    ):
        with settings(
            spark, {"spark.sql.shuffle.partitions": "2"}
        ), capture_shuffle_rows(spark) as shuffle_counts:
            with folder.draft() as draft:
                job.apply(batch_df, draft)
    assert collect_sorted(job.result().select("user_id", "seconds_after")) == [
        (user_id, 300) for user_id in (0, 1, 3_000, 3_001)
    ]
    assert sum(shuffle_counts) < 5 * BATCH_SIZE
