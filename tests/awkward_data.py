"""A small edge-case dataset for tests. All data, including the malformed lines, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import make_line_rows

# name, lat, lon, type, province
PLACES = [
    ("Alpha", 52.5, 13.4, "Stadt", "North"),
    ("Beta", 52.5, 13.55, "Stadt", "North"),
    ("Chain", 52.5, 13.7, "Stadt", "North"),
    ("Alpha", 48.0, 11.0, "Stadt", "South"),
    ("alpha ", 48.0, 11.0, "Stadt", "South"),
    (None, 48.0, 11.0, "Stadt", None),
    (None, 49.0, 9.0, "Stadt", None),
    ("", 49.0, 9.25, "Stadt", ""),
    ("Zeta", 50.0, 7.9375, "Stadt", None),
    ("Äther", 50.0, 8.0625, "Stadt", "South"),
    ("Twice", -33.0, -70.0, "Stadt", "South"),
    ("Twice", -33.0, -70.0, "Stadt", "North"),
    ("Dateline", 10.0, 179.99, "Stadt", "Far"),
    ("Pole", 89.99, 0.0, "Stadt", "Far"),
    ("Zero", -0.0, 0.0, "Stadt", "Far"),
    ("Lonely", 52.62, 13.4, "Stadt", "North"),
    ("Blank", 40.0, 20.0, "Stadt", "Far"),
    ("Nowhere", None, 13.4, "Stadt", "North"),
    ("NaN", math.nan, math.nan, "Stadt", "North"),
    ("Endless", math.inf, 13.4, "Stadt", "North"),
    ("Huge", 1e300, -1e300, "Stadt", "Far"),
    ("Village", 52.4, 13.4, "Gemeinde", "North"),
    ("Lower", 52.4, 13.4, "stadt", "North"),
    ("Untyped", 52.4, 13.4, None, "North"),
]

STATIONS = {
    "centre": (52.5, 13.4),
    "between": (52.5, 13.47),
    "link": (52.51, 13.62),
    "edge": (52.5 + 0.05, 13.4 - 0.1),
    "outside": (52.5501, 13.4),
    "rural": (52.4, 13.4),
    "south": (48.01, 11.01),
    "unnamed": (49.0, 9.01),
    "empty-name": (49.0, 9.24),
    "tied": (50.0, 8.0),
    "twin-a": (-33.01, -70.01),
    "twin-b": (-33.01, -70.01),
    "east": (10.0, 179.98),
    "west": (10.0, -179.99),
    "over-pole": (89.99, 180.0),
    "": (0.0, -0.0),
    "nulls": (40.0, 20.0),
    "no-latitude": (None, 13.4),
    "nan": (math.nan, math.nan),
    "endless": (math.inf, 13.4),
    "huge": (1e300, -1e300),
    "placeholder": (-999.9, -999.9),
    "mute": (52.5, 13.71),
}

REPORTING_STATION_IDS = [
    *(name for name in STATIONS if name != "mute"),
    "CENTRE",
    "unlisted",
    None,
]

# Short date ranges around trailing-year boundaries, a leap day and a year rollover.
START_DATES = (
    "2019-02-26 2019-03-29 2020-02-27 2020-03-29 2020-12-29 2021-02-26 2021-03-29"
)
DAYS = [
    date.fromisoformat(start) + timedelta(n)
    for start in START_DATES.split()
    for n in range(5)
]

GAZETTEER_FILES = {
    "a/places.tab": [
        "entry_no\tname\tlat\tlon\ttyp\tarea",
        "1\tAlpha\t52.5\t13.4\tStadt\t12",
        "1\tAlpha\t52.5\t13.4\tStadt\t12",
        '2\t"Bad ""Alt""\tstadt"\t52.5\t13.55\t"Stadt"\t3.5',
        "",
        "3\t Köln \t50,9\t?\tStadt",
        "4\t\t49\t9\tStadt\t",
        "5\tExtra\t49\t9\tStadt\t1\t",
        "6\tShort",
        "9223372036854775808\tSpaced\t1e1\t+9\tStadt ",
    ],
    "b/places.tab": [
        "typ\tlon\tlat\tname\tnever",
        "Stadt\t-70.0\t-33\t#Süd",
        "Stadt\t.5\t5.\tDots",
    ],
    "c/places.tab": ["name\tlonely"],
}

STATION_FILES = {
    "a/stations.txt": [
        "XA000000001  52.5100   13.3900   40.0    MÜNCHEN 𝔘 NORD                 GSN     10384",
        "XA000000002  52.5000   13.5400   41.5 BE BETA",
        "XA000000002  52.5000   13.4000   41.5 BE BETA AGAIN",
        "XA000000003 -33.0100  -70.0",
        "",
        "      ",
        "             49.0000    9.0000",
        "XA000000004 ********    9.0000",
        "XA000000005  10.0000   10.0000",
        "XA000000006  49.0100    9.0100",
        "XA000000006  49.0100    9.0100",
    ],
    "b/stations.txt": ["", " \t "],
}


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table."""
    rng = random.Random(7)
    return {
        "gazetteer": [(100 - index, *place) for index, place in enumerate(PLACES)],
        "station_list": [
            (name, *position, rng.choice([None, -999.9, 30.0, 400.0]))
            for name, position in STATIONS.items()
        ],
        "observations": _generate_observations(rng),
        "observation_fixes": _generate_fixes(rng),
        "station_changes": _generate_changes(rng),
        "rank_requests": _generate_requests(),
        "gazetteer_lines": make_line_rows(GAZETTEER_FILES),
        "station_lines": make_line_rows(STATION_FILES),
        "observation_lines": make_line_rows(_generate_observation_files(rng)),
    }


def _generate_observations(rng: random.Random) -> list[tuple]:
    rows = []
    for station in REPORTING_STATION_IDS:
        temperature_offset = rng.choice([0, 0, 20, 40])
        days = (
            DAYS[:12] if station == "east" else DAYS[22:] if station == "tied" else DAYS
        )
        for day in [*days, None]:
            for _ in range(15 if station == "centre" else rng.choice([0, 1, 1, 2, 3])):
                base_value = 100 + temperature_offset + 10 * rng.randrange(5)
                value = rng.choices(
                    [base_value, base_value + 1, None, -9999, 2**31 - 1],
                    [30, 4, 3, 1, 1],
                )
                element = rng.choices(
                    ["TMAX", "TMIN", "TAVG", "tmax", None], [20, 4, 2, 1, 1]
                )
                flags = [rng.choice([None] * 9 + ["X"]) for _ in range(2)]
                delay = timedelta(rng.choice([-20, 0, 1, 1, 7, 8, 120]))
                row = (
                    station,
                    day,
                    *element,
                    None if station == "nulls" else value[0],
                    *flags,
                )
                rows.append((*row, rng.choice("EES"), None, (day or DAYS[0]) + delay))
    return rows + rng.sample(rows, 100)


def _generate_fixes(rng: random.Random) -> list[tuple]:
    rows = [
        (
            fix_id,
            rng.choice(["insert", "update", "update", "delete", "DELETE", None]),
            rng.choice([*REPORTING_STATION_IDS[:8], "mute", None]),
            rng.choice([*DAYS[15:24], None]),
            rng.choice(["TMAX"] * 6 + ["TMIN", None]),
            rng.choice([None, 50, 300, 300]),
            datetime(2021, 5, rng.randint(1, 3)),
        )
        for fix_id in rng.sample(range(1000), 300)
    ]
    return rows + rng.sample(rows, 30)


def _generate_changes(rng: random.Random) -> list[tuple]:
    return [
        (
            change_id,
            rng.choice([*REPORTING_STATION_IDS[:10], "unlisted", None]),
            rng.choice(["open", "move", "move", "close", "inspect", None]),
            rng.choice([*DAYS[10::6], None]),
            *rng.choice([*list(STATIONS.values())[:12], (None, None)]),
        )
        for change_id in rng.sample(range(1000), 70)
    ]


def _generate_requests() -> list[tuple]:
    cities = ["Alpha", "alpha ", "Beta", "Blank", "Dateline", "", "Village", None]
    dates = [
        "2021-03-31",
        "2020-02-29",
        "2021-02-28",
        "2020-01-30",
        "2022-04-02",
        "2022-04-03",
    ]
    boundary_dates = ["0001-01-01", "9999-12-31"]
    malformed_dates = [
        "2021-02-29",
        "2021-3-31",
        "20210331",
        "2021-03-31\n",
        "0000-01-01",
        "",
        None,
    ]
    requests = [
        (city, day)
        for city in cities
        for day in dates + boundary_dates + malformed_dates
    ]
    return [
        (request_id, *request, datetime(2021, 7, 1))
        for request_id, request in enumerate(requests * 2)
    ]


def _generate_observation_files(rng: random.Random) -> dict[str, list[str]]:
    station_ids = [f"XA00000000{index}" for index in range(1, 8)] + ["xa000000001", ""]
    malformed_lines = [
        "",
        " ",
        "ID,DATE,ELEMENT,DATA,M,Q,S,TIME",
        "XA000000001",
        "XA000000001,20200401",
        "XA000000001,20200401,TMAX",
        "XA000000001,20200401,TMAX,5,,,E,,",
        "XA000000001,20200230,TMAX,abc,,,E,",
        "XA000000001,2020041,TMAX,5,,,E,",
        "XA000000001,00000101,TMAX,5,,,E,",
        "XA000000001,15821010,TMAX,5,,,E,",
        'XA000000001,20200401,"TMAX","5",,,E,',
    ]
    files = {
        f"{subdir}/{year}.csv.gz": [*malformed_lines]
        for subdir in "ab"
        for year in (2019, 2020, 2021)
    }
    for day in DAYS:
        for station in station_ids:
            edge_case_values = ["", "35.5", "-0", "NaN", "1e2", " 5", "5."]
            value = rng.choice([*edge_case_values, *[str(10 * rng.randrange(12))] * 20])
            obs_time = rng.choice(["", "0700", "2400", "2401", "0060", "700"])
            year = min(day.year + (rng.random() < 0.1), 2021)
            line = f"{station},{day:%Y%m%d},{rng.choice(['TMAX'] * 5 + ['TMIN'])},{value},,,E,"
            files[f"{rng.choice('ab')}/{year}.csv.gz"].append(line + obs_time)
    return files
