"""The report answers kept current while rows arrive as a stream."""

from forumlens.streaming.incremental import (
    current_state,
    maintain_aggregate,
    stream_table,
)
from forumlens.streaming.report_streams import (
    negative_votes_by_period_stream,
    posts_per_year_stream,
    top_badge_per_year_stream,
    top_questions_by_comment_score_stream,
    top_users_by_views_stream,
)

__all__ = [
    "current_state",
    "maintain_aggregate",
    "negative_votes_by_period_stream",
    "posts_per_year_stream",
    "stream_table",
    "top_badge_per_year_stream",
    "top_questions_by_comment_score_stream",
    "top_users_by_views_stream",
]
