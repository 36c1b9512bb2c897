"""Business rules and defaults for the ranking. Temperatures are in tenths of a degree Celsius."""

from datetime import date

# Gazetteer place type for towns, and element code for the daily maximum temperature.
TOWN_TYPE = "Stadt"
DAILY_HIGH = "TMAX"

# Bounding box for assigning a station to a town: maximum (latitude, longitude) offsets in degrees.
TOWN_BOX = (0.05, 0.1)

# Radii of a town and of its surrounding area, as ground distances in km.
TOWN_RADIUS_KM = 5.0
SURROUNDINGS_KM = 25.0

# A day counts as hot when the city's median exceeds the baseline by at least this margin.
HOT_MARGIN = 30

# Minimum and maximum temperatures accepted by the data quality checks.
PLAUSIBLE_RANGE = (-900, 600)

# Default periods for loading and ranking.
DEFAULT_YEARS = (2020, 2021)
DEFAULT_AS_OF = date(2021, 3, 31)
DEFAULT_NIGHTS = (date(2020, 12, 31), date(2021, 3, 30), DEFAULT_AS_OF)
HISTORY_START = date(2020, 1, 1)
HISTORY_END = date(2021, 6, 30)
