"""Business constants. Operators use them as keyword defaults, so callers can override them."""

# Trade surveillance.
MT4, MT5 = "MT4", "MT5"
BUY, SELL = 0, 1
ENTRY_IN, ENTRY_OUT = 0, 1
EXCLUDING_MARK_PREFIX = "1"
SHORT_HOLD_SECONDS = 60
PAIR_WINDOW_SECONDS = 30
BUCKET_SECONDS = 30
PAIR_THRESHOLD = 10

# Rate feed.
QUOTE_CURRENCY = "USD"
BASE_PAIR = "BTCUSD"
LOCAL_ZONE = "Europe/Moscow"
BACKFILL_DAYS = 180
POLL_HOURS = 3
DAILY_RUN_UTC_HOUR = 19
