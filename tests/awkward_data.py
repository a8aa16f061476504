"""Generators for small input tables with frequent edge cases. All rows, including malformed ones, are synthetic."""

import math
from datetime import date, datetime, time, timedelta, timezone
from random import Random

COUNTRIES = (
    ["US"] * 5
    + ["India"] * 2
    + ["China", "Mainland China", "Macau", "us", "Far, Away", None]
)
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
STATES = [
    *(
        "Alder",
        "alder ",
        "Alders",
        "Birch",
        "All",
        "Unknown",
        "Guam",
        "",
        " Lead",
        "NA",
        "#1",
        None,
    ),
    *(
        'Say "when"',
        "Comma, Isle",
        "Back\\slash",
        "Two\nLines",
        "Caf\u00e9",
        "Cafe\u0301",
        "\uff21",
        "\U0001f600",
    ),
]
# The days around each cutoff date used by a rule, plus a contiguous date range.
BOUNDARY_DATES = [
    date(2020, 1, 22),
    date(2020, 3, 21),
    date(2020, 4, 11),
    date(2020, 6, 10),
    date(2021, 2, 23),
]
DAYS = [
    boundary + timedelta(offset) for boundary in BOUNDARY_DATES for offset in (-1, 0, 1)
]
CONSECUTIVE_DAYS = [date(2020, 11, 1) + timedelta(offset) for offset in range(140)]

GLOBAL_HEADERS = [
    "Province/State,Country/Region,Updated,Confirmed,Deaths,Recovered",
    "\ufeffCountry_Region,Province/State,Updated,Recovered,Confirmed,Deaths,Note,Note",
    "Code,County,Province_State,Country_Region,Updated,Lat,Lon,Confirmed,Deaths,Recovered,Note,Confirmed",
    "\ufeffCode,County,Country_Region,Province_State,Updated,Lat,Lon,Deaths,Confirmed,Recovered,Note,,Agency,Form",
]
US_HEADERS = [
    "Province_State,Country_Region,Updated,Lat,Lon,Confirmed,Deaths,Recovered",
    "\ufeffCountry_Region,Province_State,Updated,Lat,Lon,Recovered,Deaths,Confirmed"
    + ",Extra" * 12,
]
BAD_HEADERS = [
    None,
    "",
    GLOBAL_HEADERS[0] + ",Lat",
    GLOBAL_HEADERS[2].replace("Province_State", "Province/State"),
    US_HEADERS[0].replace("Deaths", "Confirmed"),
    US_HEADERS[0].replace("Deaths", " Deaths"),
]
EDGE_CASE_FILE_NAMES = [
    *(
        "notes.csv",
        "02-30-2020.csv",
        "01-01-0000.csv",
        "\u0664-12-2020.csv",
        "04-12-20.csv",
        ".csv",
        "_04-12-2020.csv",
    ),
    *(
        "04-12-2020.CSV",
        "04-12-2020.csv\n",
        "04-12-2020 (1).csv",
        "a+b %41.csv",
        "old",
        "old/04-12-2020.csv",
    ),
    *("../04-12-2020.csv", "04-12-2020.csv/part-0.csv"),
]
COUNT_CELLS = ["7", "7.0", '"7"', "12", "30", "-3", "007", "", "NA", '"null"'] * 6 + [
    *(
        "17.5",
        '"1,204"',
        "pending",
        " 7",
        "7.",
        "+7",
        "1e3",
        "\u0667",
        "9" * 15,
        "9" * 16,
    ),
]
OTHER_CELLS = ["a", '"a"', "", "N/A", '""'] * 20 + [
    "b",
    '""""',
    "c\\",
    '"x, ""y"""',
    '"' + 'long "" ' * 3000 + '"',
]


def _utc_timestamp(day: date, hours: float) -> datetime:
    return datetime.combine(day, time(), timezone.utc) + timedelta(hours=hours)


def _random_measures(rng: Random) -> dict:
    values = [None, None, 0, 0, -4, 5, 5, 100, 250, 3_000_000_000]
    return {
        measure: rng.choice(values) for measure in ("confirmed", "deaths", "recovered")
    }


def _random_report(rng: Random, day: date) -> dict:
    return {
        "report_date": day,
        "country": rng.choice(COUNTRIES),
        "state": rng.choice(STATES),
        "last_update": rng.choice(
            [None, _utc_timestamp(day, 20), _utc_timestamp(day, 21)]
        ),
        "received_at": _utc_timestamp(
            day, rng.choice([-30, 24, 24, 27, 47.9999, 48, 900])
        ),
        **_random_measures(rng),
    }


def _with_duplicates(
    rng: Random, records: list[dict], **overrides: object
) -> list[dict]:
    duplicates = [
        record | rng.choice([{}, overrides])
        for record in rng.choices(records, k=len(records) // 4)
    ]
    return rng.sample(records + duplicates, len(records) + len(duplicates))


def _generate_global_reports(rng: Random) -> list[dict]:
    coordinates = [
        (0.0, 0.0),
        (-0.0, 5.0),
        (0.0, 5.0),
        (None, 1.0),
        (math.nan, 1.0),
        (91.0, 0.0),
        (-0.1, -0.1),
    ]
    coordinates += [(10.0, 179.95), (10.0, -179.95), (89.9, 10.0), (89.9, -170.0)]
    random_reports = [
        _random_report(rng, rng.choice(DAYS))
        | dict(zip(("latitude", "longitude"), rng.choice(coordinates)))
        | {
            "place_id": rng.choice([None, -1, *range(30)]),
            "note": rng.choice([None, "", "one\ntwo"]),
        }
        for _ in range(900)
    ]
    series_reports = []
    for place_id in range(100, 112):
        location = {
            "country": "US",
            "state": STATES[place_id % 5],
            "latitude": 40 + place_id % 7 * 0.2,
            "longitude": 9.0,
        }
        cases = 0
        for day in CONSECUTIVE_DAYS:
            cases += rng.choice([0, 0, 0, 0, 0, 3, 20, 60, -10])
            if rng.random() < 0.85:
                place_counts = {
                    "place_id": place_id,
                    "confirmed": cases,
                    "deaths": cases // 40,
                }
                series_reports.append(
                    _random_report(rng, day) | location | place_counts
                )
    return _with_duplicates(
        rng, random_reports + series_reports, county="Second version"
    )


def _generate_us_reports(rng: Random) -> list[dict]:
    return _with_duplicates(
        rng,
        [
            _random_report(rng, rng.choice(DAYS + CONSECUTIVE_DAYS[:9]))
            for _ in range(500)
        ],
        tested=1,
    )


def _random_csv_line(rng: Random, header: str) -> str:
    def random_cell(column: str) -> str:
        if column in ("Confirmed", "Deaths", "Recovered"):
            return rng.choice(COUNT_CELLS)
        if not column.endswith(("State", "Region")):
            return rng.choice(OTHER_CELLS)
        text = (
            rng.choice(STATES if column.endswith("State") else COUNTRIES) or ""
        ).replace("\n", "\t")
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.2
            else text
        )

    cells = [random_cell(column) for column in header.split(",")]
    line = ",".join(cells)
    malformed_lines = [
        "",
        "   ",
        "\t",
        line + ",",
        line + '"',
        '"' + line,
        ' "a",' + line,
        ",".join(cells[:4]),
        header,
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def _generate_archive(rng: Random) -> tuple[list[dict], list[dict]]:
    files, lines = [], []
    for feed, headers in (("global", GLOBAL_HEADERS), ("us", US_HEADERS)):
        name_variants = [
            [f"{day:%m-%d-%Y}.csv", f"{day.month}-{day.day}-{day.year}.csv"]
            for day in DAYS
        ]
        for name in [
            rng.choice(rng.choice(name_variants)) for _ in range(40)
        ] + EDGE_CASE_FILE_NAMES:
            file_id = rng.getrandbits(40) - 2**38
            header = rng.choice(headers if rng.random() < 0.8 else BAD_HEADERS)
            delivered_at = _utc_timestamp(
                rng.choice([date(2020, 4, 1), date(2021, 1, 1)]),
                rng.choice([-1e-6, 0, 0, 5]),
            )
            files.append(
                dict(
                    file_id=file_id,
                    feed=feed,
                    file_name=name,
                    header_line=header,
                    delivered_at=delivered_at,
                )
            )
            csv_lines = [
                _random_csv_line(rng, header or headers[0])
                for _ in range(rng.choice([0, 12, 25, 25]))
            ]
            lines += [
                {"file_id": file_id, "line_text": text}
                for text in csv_lines + csv_lines[:3]
            ]
    lines.append({"file_id": 0, "line_text": "belongs,to,no,file"})
    return files, [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def _generate_demographics(rng: Random) -> list[dict]:
    def random_value(low: float, high: float) -> float | None:
        valid_value = round(rng.uniform(low, high), 1)
        return rng.choice(
            [valid_value] * 20 + [None, None, math.nan, math.inf, -1.0, 2 * high]
        )

    return [
        {
            "country": country,
            "state": state,
            "population": rng.choice(
                [None, 0, -5, 1000, 1000, 5000, 20_000, 70_001, 5_000_000_000]
            ),
            "urban_pct": (urban_pct := random_value(0, 100)),
            "rural_pct": rng.choice([100 - (urban_pct or 0), random_value(0, 100)]),
            "hdi": random_value(0.5, 1),
            "gdp_ppp_billions": random_value(0, 50),
        }
        for country in ("US", "India", "China", "Far, Away")
        for state in [*STATES, "Never Reports"]
        if state is not None and rng.random() < 0.7
    ]


def _generate_corrections(rng: Random) -> list[dict]:
    records = [
        {
            "correction_id": correction_id,
            "country": rng.choice(["US", "US", "US", "Far, Away", None]),
            "state": rng.choice(["Alder", "Birch", "", "Newfound", None]),
            "report_date": rng.choice([*DAYS[4:10], None]),
            "withdrawn": rng.random() < 0.3,
            "issued_at": _utc_timestamp(CONSECUTIVE_DAYS[0], rng.randrange(4)),
            **_random_measures(rng),
        }
        for correction_id in range(-20, 400)
    ]
    return _with_duplicates(rng, records)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    rng = Random(seed)
    files, lines = _generate_archive(rng)
    aliases = [
        {
            "country": rng.choice(COUNTRIES),
            "old_name": rng.choice(STATES),
            "new_name": rng.choice(STATES),
            "listed_on": rng.choice([None, *DAYS[:2]]),
        }
        for _ in range(110)
    ]
    reviews = [
        {
            "review_id": review_id,
            "place_id": rng.randrange(98, 104),
            "report_date": rng.choice(CONSECUTIVE_DAYS[:60]),
            "corrupt": rng.choice([True, False, None]),
        }
        for review_id in range(300)
    ]
    return {
        "global_reports": _generate_global_reports(rng),
        "us_reports": _generate_us_reports(rng),
        "snapshot_files": files,
        "snapshot_lines": lines,
        "demographics": _generate_demographics(rng),
        "corrections": _generate_corrections(rng),
        "state_aliases": _with_duplicates(rng, aliases),
        "point_reviews": reviews,
    }
