"""Column names shared by all point tables."""

COORDINATES = ("x", "y")
MOTION = ("speed", "heading")
MEASURES = COORDINATES + MOTION

TRAIN = "train"
TEST = "test"

# A track is one vessel's reports. In tables that contain both splits, a vessel has one track per split.
# vessel_id comes first because Spark sorts fastest on a selective leading key.
VESSEL_KEY = ("vessel_id",)
VESSEL_SPLIT_KEY = ("vessel_id", "split")
LABELLED_TRACK_KEY = ("split", "vessel_id", "label")

# Sort keys within a track: row sequence for delivered tables, event time for the live feed.
TABLE_ORDER = ("seq",)
FEED_ORDER = ("sent_at", "message_id")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"
