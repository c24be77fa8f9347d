"""Playback domain constants: message schemas, allowed values and business rules."""

from datetime import timedelta

# Sort columns for log arrival order. `seq` alone is not chronological.
ARRIVAL_ORDER = ("record_ts", "seq")

# Sort columns for ordering a viewer's events by event time.
EVENT_TIME_ORDER = ("event_ts", "event_id")

# Key columns that identify a video player instance.
PLAYER_KEYS = ("user_id", "content_id", "device")

# Buffering storms are measured per minute and per site, which is a (content, region) pair.
SITE_KEYS = ("content_id", "region")
SITE_MINUTE_KEYS = (*SITE_KEYS, "window_start")

# Schema of the player event JSON payload.
EVENT_FIELDS = {
    "event_id": "string",
    "event_type": "string",
    "user_id": "string",
    "content_id": "string",
    "device": "string",
    "region": "string",
    "position_seconds": "int",
    "bitrate_kbps": "int",
    "timestamp": "string",
}
REQUIRED_FIELDS = ("event_id", "event_type", "user_id", "content_id", "timestamp")

# Columns of a decoded event: the payload fields, with `timestamp` parsed into `event_ts`.
EVENT_COLUMNS = (*(name for name in EVENT_FIELDS if name != "timestamp"), "event_ts")

# Allowed values of the payload's enum fields. Matching is case- and whitespace-sensitive.
ALLOWED_VALUES = {
    "event_type": ("PLAY", "PAUSE", "HEARTBEAT", "BUFFERING", "STOP"),
    "device": ("TV", "MOBILE", "WEB", "CONSOLE"),
    "region": ("EU-FR", "EU-DE", "EU-ES", "US-EAST", "US-WEST", "APAC"),
}

# Schema of the catalog item JSON payload.
ITEM_FIELDS = {
    "content_id": "string",
    "title": "string",
    "type": "string",
    "genre": "string",
    "duration_seconds": "int",
    "released_year": "int",
}
ITEM_COLUMNS = tuple(name for name in ITEM_FIELDS if name != "content_id")

# Downstream consumers match on these strings: the label for each reject reason, and the
# fallback title and genre for content missing from the catalog.
REJECT_LABELS = {
    "unreadable": "JSON illisible (tronque, vide ou mal forme)",
    "missing_field": "champ requis absent ou null",
    "out_of_range": "type invalide ou valeur hors bornes (position_seconds/timestamp)",
    "unknown_enum": "valeur enum inconnue (event_type/device/region)",
}
UNKNOWN_TITLE = "titre inconnu"
UNKNOWN_GENRE = "genre inconnu"

EVENTS_TOPIC = "playback.events"
CATALOG_TOPIC = "catalog"

# Message header that stores a replayed record's original arrival time, in epoch milliseconds.
ARRIVAL_HEADER = "ts_ms"

# Minimum number of buffering events per content, region and minute to qualify as a storm.
STORM_THRESHOLD = 30

HEARTBEAT_INTERVAL = timedelta(seconds=30)
SESSION_GAP = timedelta(minutes=30)

# Allowed lateness for streaming jobs: the maximum delay from event time to arrival time.
MAX_LATENESS = timedelta(minutes=180)
