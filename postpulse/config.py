"""Constants of the service: class bounds, limits, scorer weights and names."""

from __future__ import annotations

from dataclasses import dataclass

# Classes, in the order reports list them.
POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
CLASSES = (POSITIVE, NEGATIVE, NEUTRAL)

# Routing bounds: positive from +0.05, negative to -0.05, both inclusive.
POSITIVE_FROM = 0.05
NEGATIVE_TO = -0.05

# Audit tolerance for neutral rows (looser than routing on purpose).
NEUTRAL_AUDIT_TOLERANCE = 0.1

# Longest accepted author handle, in code points.
MAX_NAME_LENGTH = 40

# First field of a header line, in landed files and in messages.
HEADER_ID = "Tweet_ID"

# Header of a landed CSV post file.
CSV_HEADER = ("Tweet_ID", "Username", "Text", "Retweets", "Likes", "Timestamp")

# Metric labels of the archive-versus-live comparison, in report order.
METRIC_TOTAL_ENGAGEMENT = "Total Engagement (Likes + Retweets)"
METRIC_AVG_SCORE = "Average Sentiment Score"
METRIC_POSTS_PER_USER = "Average Tweets Per User"
METRIC_AVG_LIKES = "Average Likes Per Tweet"
METRIC_AVG_RETWEETS = "Average Retweets Per Tweet"
METRIC_POSITIVE_ENGAGEMENT = "Avg Engagement for Positive Tweets"
METRIC_NEGATIVE_ENGAGEMENT = "Avg Engagement for Negative Tweets"
METRIC_POSTS_PER_ACTIVE_USER = "Avg Tweets per Active User"


@dataclass(frozen=True)
class ScorerSettings:
    """Weights of the rule-based compound scorer (constants of the published VADER method, Hutto and Gilbert, ICWSM 2014).

    Word valences and modifier scalars come from tables; these are the
    heuristics' fixed weights.
    """

    caps_boost: float = 0.733  # an all-caps word among mixed-case words
    distance_weights: tuple = (1.0, 0.95, 0.9)  # modifier one, two, three words back
    contrast_before: float = 0.5  # words before the first contrast word
    contrast_after: float = 1.5  # words after it
    exclamation_boost: float = 0.292  # per '!' in the text
    max_exclamations: int = 4
    normalization_alpha: float = 15.0  # score = s / sqrt(s * s + alpha)
    places: int = 4


DEFAULT_SCORER = ScorerSettings()
