"""Streaming jobs that aggregate ratings incrementally, without rereading the ratings of earlier batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.functions.genres import explode_genres
from screentally.functions.ratings import rounded_mean, rollup_aggregates, totals
from screentally.operators.ranking import top_per_group
from screentally.storage.keyed_table import KeyedTable
from screentally.storage.versions import DraftVersion, VersionedFolder
from screentally.streaming.ratings import RatingStream, is_late


class GenreSummary(RatingStream):
    """Publishes the rating count, mean and latest timestamp per genre. ``movies`` must have ``genre_bits``."""

    def take_in(self, ratings: DataFrame, draft: DraftVersion) -> None:
        batch_totals = ratings.groupBy("genre_bits").agg(
            *totals(), F.max("rating_date").alias("last_rating_date")
        )
        summary = (
            _combine_with_published(
                self.folder,
                "genre_summary",
                explode_genres(batch_totals).drop("genre_bits"),
            )
            .groupBy("genre_name")
            .agg(
                *rollup_aggregates(),
                F.max("last_rating_date").alias("last_rating_date"),
            )
        )
        draft.write("genre_summary", summary.withColumn("avg_rating", rounded_mean()))

    def result(self) -> DataFrame:
        summary = self.folder.current().read("genre_summary")
        return summary.select(
            "genre_name", "total_ratings", "avg_rating", "last_rating_date"
        )


class DailyVolume(RatingStream):
    """Maintains the daily rating count and mean. Late ratings are counted separately and written to a side table."""

    def take_in(self, ratings: DataFrame, draft: DraftVersion) -> None:
        draft.write("late_ratings", ratings.filter(is_late()))
        batch_totals = (
            ratings.withColumn("rating", F.when(~is_late(), F.col("rating")))
            .groupBy(F.col("rating_date").cast("date").alias("rating_day"))
            .agg(*totals(), F.count_if(is_late()).alias("late_ratings"))
        )
        volume = (
            _combine_with_published(self.folder, "daily_volume", batch_totals)
            .groupBy("rating_day")
            .agg(*rollup_aggregates(), F.sum("late_ratings").alias("late_ratings"))
        )
        draft.write("daily_volume", volume.withColumn("avg_rating", rounded_mean()))

    def result(self) -> DataFrame:
        volume = self.folder.current().read("daily_volume")
        return volume.select(
            "rating_day",
            F.col("total_ratings").alias("ratings_count"),
            "avg_rating",
            "late_ratings",
        )

    def late_ratings(self) -> DataFrame:
        """Return the side table of late ratings."""
        return self.folder.read_appended("late_ratings")


class TrendingMovies(RatingStream):
    """Maintains the most rated movies per 7-day sliding window, one starting each midnight. Excludes late ratings.

    Counts are stored per day rather than per window. Each batch recomputes the rankings from its earliest affected
    window onward, reading only the counts for those days.
    """

    WINDOW_DAYS = 7
    CHART_LENGTH = 10

    @property
    def _charts(self) -> KeyedTable:
        return KeyedTable(self.folder, "charts", ["window_start"])

    def take_in(self, ratings: DataFrame, draft: DraftVersion) -> None:
        day = F.col("rating_date").cast("date").alias("day")
        new_counts = draft.write(
            "daily_counts",
            ratings.filter(~is_late()).groupBy(day, "movie_id").agg(*totals()),
        )
        daily_counts, first_window_start = self._touched_days(new_counts, draft)
        window_totals = (
            daily_counts.filter(F.col("day") >= first_window_start)
            .withColumn("days_before", F.explode(F.lit(list(range(self.WINDOW_DAYS)))))
            .withColumn("start", F.date_sub("day", "days_before"))
            .filter(F.col("start") >= first_window_start)
            .groupBy("start", "movie_id")
            .agg(*rollup_aggregates())
        )
        rankings = top_per_group(
            window_totals,
            ["start"],
            [F.desc("total_ratings"), "movie_id"],
            self.CHART_LENGTH,
        ).select(
            F.col("start").cast("timestamp_ntz").alias("window_start"),
            F.col("rank").alias("movie_rank"),
            "movie_id",
            F.col("total_ratings").alias("ratings_count"),
            rounded_mean().alias("avg_rating"),
        )
        self._charts.upsert(draft, rankings)

    def result(self) -> DataFrame:
        return self._charts.read()

    def _touched_days(
        self, new_counts: DataFrame, draft: DraftVersion
    ) -> tuple[DataFrame, Column]:
        """Return the daily counts needed to recompute the affected windows, and the start of the first such window.

        The manifest records each batch's last day, so batches that end before that window are pruned without
        listing their files.
        """
        first_day, last_day = new_counts.agg(
            F.unix_date(F.min("day")), F.unix_date(F.max("day"))
        ).first()
        latest_version = self.folder.latest_with("daily_counts")
        prior_batches = draft.notes["last_days"] = (
            latest_version.notes["last_days"] if latest_version else []
        )
        if first_day is None:
            return new_counts, F.lit(None).cast("date")
        draft.notes["last_days"] = [*prior_batches, (draft.number, last_day)]
        start = first_day - (self.WINDOW_DAYS - 1)
        paths = [
            (self.folder.location_of(number) / "daily_counts").uri
            for number, day in prior_batches
            if day >= start
        ]
        daily_counts = (
            new_counts.union(self.spark.read.schema(new_counts.schema).parquet(*paths))
            if paths
            else new_counts
        )
        return daily_counts, F.date_from_unix_date(F.lit(start))


def _combine_with_published(
    folder: VersionedFolder, table: str, batch_totals: DataFrame
) -> DataFrame:
    """Union a batch's totals with the latest published totals, if any."""
    latest = folder.latest()
    return (
        batch_totals.unionByName(latest.read(table).select(*batch_totals.columns))
        if latest
        else batch_totals
    )
