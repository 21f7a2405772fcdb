"""Business rules that define the metrics. Operators use these values as defaults."""

# Punctuality: an arrival is late if its delay exceeds this many minutes.
LATE_THRESHOLD_MINUTES = 3
TARGET_PCT = 90

# Alternative lateness thresholds, in minutes, that dashboard users can select.
SELECTABLE_THRESHOLDS = range(1, 11)

# Minimum arrivals for a station to be included in the gold table and in reports.
GOLD_MIN_STOPS = 10
REPORT_MIN_STOPS = 50
RANKING_LENGTH = 10

# Inclusive delay ranges, in minutes, for the charts and the plausibility check.
HISTOGRAM_RANGE = (-10, 60)
DISTRIBUTION_RANGE = (-15, 90)
PLAUSIBLE_RANGE = (-60, 600)

# Disruptions: minimum delays for a train to appear on the board and to count as severely late,
# and the number of severely late trains that raises the traffic status to an alert.
DISRUPTED_MINUTES = 10
SEVERE_MINUTES = 30
ALERT_SEVERE_TRAINS = 3

# Live map: lower bounds of the medium and fast speed bands, and train types with a route line.
MEDIUM_SPEED_KMH = 60
FAST_SPEED_KMH = 140
LONG_DISTANCE_TYPES = ("IC", "S", "P", "MUS", "AE")

# Staging: lookback window of a routine run, in complete days, and payload TTLs.
DAYS_BACK = 7
JOURNEY_TTL_DAYS = 14
STATION_TTL_DAYS = 30

# Locale: the network's country, time zone and weekday display labels (Monday first).
HOME_COUNTRY = "FI"
LOCAL_ZONE = "Europe/Helsinki"
WEEKDAY_LABELS = (
    "Maanantai",
    "Tiistai",
    "Keskiviikko",
    "Torstai",
    "Perjantai",
    "Lauantai",
    "Sunnuntai",
)

# Timetable row types.
ARRIVAL = "ARRIVAL"
DEPARTURE = "DEPARTURE"
STOP_TYPES = (ARRIVAL, DEPARTURE)
