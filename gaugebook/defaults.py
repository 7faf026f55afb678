"""Default settings for the weather and meter feeds. Jobs accept overrides as parameters."""

from datetime import date

# Synoptic, routine aviation and special aviation reports. Other types are summaries.
REPORT_TYPES = ("FM-12", "FM-15", "FM-16")

# Name of the weather service's hourly station dataset.
SERVICE_DATASET = "local-climatological-data"

# Start dates for the initial load of a station or meter with no existing data.
WEATHER_START = date(2000, 1, 1)
METER_START = date(2023, 2, 1)

# Number of free-text lines before the header of the published station list.
CATALOG_PREAMBLE_LINES = 6

# Sentinel values that mark a station ID part as unassigned.
UNASSIGNED_ID_PARTS = {"awsmsc": "999999", "wban": "99999"}

# Maximum concurrent requests and maximum attempts per request.
FETCH_PARALLELISM = 5
FETCH_ATTEMPTS = 3

# Outdoor temperature, in degrees Fahrenheit, at which buildings are neither heated nor cooled.
BALANCE_TEMPERATURE = 65
