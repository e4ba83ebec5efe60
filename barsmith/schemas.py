"""One place for every fixed schema and default the library uses.

Schemas are never inferred. Times are naive wall-clock timestamps
(``timestamp_ntz``): the feed carries no zone, and keeping them naive makes
window alignment and look-back arithmetic independent of the session zone.
"""

from __future__ import annotations

import datetime as dt

# Stored price type of the raw and processed tables.
PRICE = "decimal(18,4)"

# Window length of the stream job and the stored aggregates.
WINDOW = "5 minutes"

# Defaults of the report and training jobs: look-back in days, the "now" of
# a replayed report, rows needed to train, trees per forest, held-out share.
DEFAULT_DAYS = 30
DEFAULT_AS_OF = dt.datetime(2025, 3, 15, 0, 0, 0)
MIN_TRAIN_ROWS = 100
NUM_TREES = 100
TEST_FRACTION = 0.2

# Field names of one intraday response: the series key and the five
# numbered value keys of each bar.
SERIES_KEY = "Time Series (5min)"
OPEN_KEY = "1. open"
HIGH_KEY = "2. high"
LOW_KEY = "3. low"
CLOSE_KEY = "4. close"
VOLUME_KEY = "5. volume"

# Text format of a bar time inside responses and topic messages.
BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
BAR_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Longest symbol the raw table accepts.
MAX_SYMBOL_LENGTH = 10

TABLE_SCHEMAS: dict[str, str] = {
    "quote_responses": (
        "response_id bigint, symbol string, source string, fetched_at timestamp_ntz, "
        "status_code int, body string"
    ),
    "bar_messages": "msg_id bigint, topic_partition int, published_at timestamp_ntz, value string",
    "raw_bars": (
        "ingest_seq bigint, batch_id bigint, symbol string, timestamp timestamp_ntz, "
        f"open {PRICE}, high {PRICE}, low {PRICE}, close {PRICE}, volume bigint"
    ),
    "processed_windows": (
        "batch_id bigint, store string, symbol string, window_start timestamp_ntz, "
        f"window_end timestamp_ntz, avg_price {PRICE}, total_volume bigint, "
        f"max_price {PRICE}, min_price {PRICE}"
    ),
    "symbol_requests": "request_id bigint, requested_at timestamp_ntz, route string, symbol string",
    "prediction_log": (
        "prediction_id bigint, symbol string, window_start timestamp_ntz, "
        "predicted_at timestamp_ntz, model_version string, predicted_change double"
    ),
    "watchlists": "watchlist_id bigint, name string, symbols string, created_at timestamp_ntz",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
        "value double, props string"
    ),
}

# Columns of one stored window, as the processed table keeps it.
WINDOW_COLUMNS = [
    "symbol",
    "window_start",
    "window_end",
    "avg_price",
    "total_volume",
    "max_price",
    "min_price",
]

# The six columns a history read returns (no window_end).
HISTORY_COLUMNS = ["symbol", "window_start", "avg_price", "total_volume", "max_price", "min_price"]

# Columns of the raw bar table.
RAW_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "ingest_seq"]

# Model features, in order, and the label.
FEATURES = ["avg_price", "total_volume", "max_price", "min_price", "volume_change"]
LABEL = "label"

# A topic message as the consumer decodes it. A number must be a JSON
# number; a double's shortest text is what a decimal is rounded from.
MESSAGE_FIELDS = "symbol string, timestamp string, open double, high double, low double, close double, price double, volume double"

REPORT_COLUMNS = ["symbol", "last_price", "30_day_avg", "30_day_high", "30_day_low", "30_day_volume"]
