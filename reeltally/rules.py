"""Business rules for the rating service, shared by every job."""

from dataclasses import dataclass

# Ratings outside this inclusive range are invalid.
MIN_RATING = 0
MAX_RATING = 5
STARS = range(MIN_RATING, MAX_RATING + 1)

# Maximum title length in the catalogue, in code points.
MAX_TITLE_LENGTH = 255

# Ratings are consumed from this topic into dumps of this size and merged every half hour.
REVIEW_TOPIC = "movie_reviews"
RECORDS_PER_DUMP = 50_000
CYCLE_SECONDS = 30 * 60

# A movie is ranked once its rating count exceeds the threshold; reports list REPORT_SIZE movies.
RANKING_THRESHOLD = 5000
REPORT_SIZE = 10


@dataclass(frozen=True)
class RankingPolicy:
    """Ranking settings: rating count threshold, report size and whether to insert missing rank rows."""

    threshold: int = RANKING_THRESHOLD
    report_size: int = REPORT_SIZE
    insert_missing: bool = False


DEFAULT_POLICY = RankingPolicy()
