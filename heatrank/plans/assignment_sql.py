"""Common table expressions for brute-force assignment of stations to towns."""

TOWNS = "towns AS (SELECT place_id, name, lat, lon, province FROM gazetteer WHERE typ = 'Stadt')"

IN_BOX = """
    isfinite(lat) AND isfinite(lon)
    AND latitude BETWEEN lat - 0.05::DOUBLE AND lat + 0.05::DOUBLE
    AND longitude BETWEEN lon - 0.1::DOUBLE AND lon + 0.1::DOUBLE"""

BOX_DISTANCE = (
    "4 * (latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon)"
)

NEAREST_FIRST = f"{BOX_DISTANCE}, name NULLS LAST, lat, lon"

BOX_PAIRS = f"""{TOWNS},
box_pairs AS (
    SELECT station_id, latitude, longitude, state, towns.* FROM station_list JOIN towns ON {IN_BOX}
)"""

ASSIGNED = f"""{BOX_PAIRS},
assigned AS (
    SELECT * FROM box_pairs
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY {NEAREST_FIRST}, place_id) = 1
)"""

DISTANCES = """
distances AS (
    SELECT station_id, place_id, name,
           2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(latitude - lat) / 2), 2)
               + cos(radians(latitude)) * cos(radians(lat))
                 * pow(sin(radians(longitude - lon) / 2), 2)))) AS distance_km
    FROM (SELECT * FROM station_list WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
         (SELECT * FROM towns WHERE abs(lat) <= 90 AND abs(lon) <= 180)
)"""
