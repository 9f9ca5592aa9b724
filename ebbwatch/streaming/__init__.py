"""Structured Streaming jobs that incrementally update tables as order line files arrive."""

from ebbwatch.streaming.alerts import SalesDropAlerts
from ebbwatch.streaming.clients import ActivitySpells, ClientProfiles
from ebbwatch.streaming.features import LiveScores, PeriodFeatures
from ebbwatch.streaming.job import StreamJob, arriving_feed, arriving_lines
from ebbwatch.streaming.landing import FeedLanding, PeriodClose

__all__ = [
    "ActivitySpells",
    "ClientProfiles",
    "FeedLanding",
    "LiveScores",
    "PeriodClose",
    "PeriodFeatures",
    "SalesDropAlerts",
    "StreamJob",
    "arriving_feed",
    "arriving_lines",
]
