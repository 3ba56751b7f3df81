"""Alerts for movies that are suddenly flooded with reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from cinetally.functions.dates import DAY_MICROS
from cinetally.streaming.state import start_with_partitions

ALERT_SCHEMA = "movie_id BIGINT, week DATE, alerted_at TIMESTAMP, weekly_average DOUBLE"
WEEKS = 8
# Movies are watched in so many groups, as each call costs far more than a movie. Checkpoints depend on it.
MOVIE_GROUPS = 1024


def _combiner():
    """The function that makes one row with their number of a movie's rows of one moment, before they go to its task."""

    # Defined in here, so that it travels to the executors by value.
    def combine(batches):
        for rows in batches:
            yield rows.groupby(["movie_id", "at"], as_index=False).size().rename(columns={"size": "reviews"})

    return combine


def _watcher(count_above: int, times_above: float):
    """The function that takes in new reviews of a group of movies and returns their alerts."""
    weeks_before, day_micros = WEEKS, DAY_MICROS

    def watch(key, chunks, state):
        import numpy as np
        import pandas as pd

        # Remembered: each movie's weeks with reviews, from eight weeks before its newest one.
        old_movie, old_week, old_reviews, old_alerted = (np.array(x, np.int64) for x in (state.get if state.exists else [[]] * 4))
        rows = pd.concat(chunks)
        at, reviews = rows["at"].to_numpy(), rows["reviews"].to_numpy()
        movies, movie = np.unique(np.concatenate([old_movie, rows["movie_id"]]), return_inverse=True)
        week = np.concatenate([old_week, (at // day_micros - 4) // 7])  # day 4 of 1970 + 1 was a Monday
        # One number per movie and week, with a gap of more than eight weeks between movies.
        first = week.min()
        span = week.max() - first + weeks_before + 1
        cells, cell = np.unique(movie * span + week - first, return_inverse=True)
        old_cell, cell = cell[: len(old_movie)], cell[len(old_movie) :]
        own = np.bincount(np.concatenate([old_cell, cell]), np.concatenate([old_reviews, reviews])).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(own)])
        average = (total[:-1] - total[np.searchsorted(cells, cells - weeks_before)]) / weeks_before
        needed = np.floor(np.maximum(count_above, times_above * average)).astype(np.int64) + 1

        newest = np.full(len(movies), -1)  # the last cell that each movie had before
        np.maximum.at(newest, movie[: len(old_movie)], old_cell)
        alerted = np.zeros(len(cells), bool)
        alerted[old_cell] = old_alerted
        is_new = np.bincount(cell, minlength=len(cells)) > 0
        flooded = np.flatnonzero((own >= needed) & is_new & ~alerted & (np.arange(len(cells)) >= newest[cells // span]))
        alerted[flooded] = True

        order = np.lexsort((at, cell))
        at, reviews, cell = at[order], reviews[order], cell[order]
        alerts = []
        for i, start, end in zip(flooded, np.searchsorted(cell, flooded), np.searchsorted(cell, flooded, "right")):
            so_far = np.cumsum(reviews[start:end])
            reached = start + np.searchsorted(so_far, needed[i] - own[i] + so_far[-1])
            alerts.append((movies[cells[i] // span], (cells[i] % span + first) * 7 + 4, at[reached], average[i]))

        last = cells[np.searchsorted(cells, (cells // span + 1) * span) - 1]  # of the same movie
        kept = cells >= last - weeks_before
        cells = cells[kept]
        state.update(tuple(x.tolist() for x in (movies[cells // span], cells % span + first, own[kept], alerted[kept])))
        if alerts:
            yield pd.DataFrame(alerts, columns=["movie_id", "monday", "at", "weekly_average"])

    return watch


def start_burst_alerts(
    reviews: DataFrame,
    result: str,
    checkpoint: str,
    *,
    count_above: int = 5,
    times_above: float = 3,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write one alert (:data:`ALERT_SCHEMA`) to ``result`` for each week in which a movie is flooded, while the week runs.

    That is the case once the movie's reviews so far in the week, Monday to Sunday
    in UTC by ``loaded_at``, are more than ``count_above`` and more than
    ``times_above`` times the weekly average of the eight weeks before. Weeks
    without reviews count as 0. ``alerted_at`` is the time of the review that made
    it so.

    ``reviews`` is a stream in order of ``loaded_at``; order within a micro-batch
    does not matter. Reviews of an earlier week than the movie's newest only
    count towards the average. Nine weeks per movie are remembered. Started
    again with the same ``checkpoint``, the stream goes on where it stopped and
    repeats no alert. ``trigger`` takes ``DataStreamWriter.trigger`` keywords; by
    default all that is there is processed. ``state_partitions`` sets how many
    partitions hold the counts from the first start on (default: the session's
    shuffle partitions); every micro-batch visits all of them.
    """
    moments = reviews.select("movie_id", F.unix_micros("loaded_at").alias("at")).mapInPandas(_combiner(), "movie_id long, at long, reviews long")
    group = F.pmod(F.xxhash64("movie_id"), F.lit(MOVIE_GROUPS))
    alerts = moments.withColumn("group", group).groupBy("group").applyInPandasWithState(
        _watcher(count_above, times_above),
        "movie_id long, monday int, at long, weekly_average double",
        "movies array<long>, weeks array<long>, reviews array<long>, alerted array<boolean>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    alerts = alerts.select(
        "movie_id", F.date_from_unix_date("monday").alias("week"), F.timestamp_micros("at").alias("alerted_at"), "weekly_average"
    )
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", result).option("checkpointLocation", checkpoint)
    return start_with_partitions(reviews.sparkSession, writer.trigger(**(trigger or {"availableNow": True})), state_partitions)
