"""Edge-case input tables. All data, including the corrupted text, is synthetic test data."""

import datetime
import io
import math
import random
import zipfile

from tests.support import at, make_reading

# The telemetry spans the US daylight saving time transition on 10 March.
FIRST_HOUR, LAST_HOUR = 24 * 26, 24 * 71

HEADER = (
    "container_visit_uuid;customer_uuid;container_uuid;HardwareType;EventTime;AvPowerCons;"
    "TtlEnergyConsHour;TtlEnergyCons;TemperatureSetPoint;TemperatureAmbient;TemperatureReturn;"
    "RemperatureSupply;ContainerSize;stack_tier"
)

VALID_PAYLOAD = (
    '{"TempAmbient": 11.5, "TempSetPoint": -20, "YardVolume": 2, '
    '"Hour": 5, "DayOfWeek": 0, "Month": 3}'
)

# Names that differ only in case or Unicode form, or sort differently by code point and in UTF-16.
HARDWARE_MODELS = (
    "Model-A",
    "model-a",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "",
    "\N{ICE CUBE}",
    "ﬁ",
)

EDGE_CASE_TIMESTAMPS = (
    *(
        None,
        "",
        "   ",
        "\t",
        "soon",
        "2024-02-30",
        "2024-03-09T24:00",
        "2024-03-09T10:60",
    ),
    *(
        "2024-03-09t10:00",
        "2024-03-09  10:00",
        "2024-03-09Z",
        "2024-3-9",
        "2024-03-09T10",
    ),
    *(
        "2024-03-09T10:00:60",
        "2024-03-09T10:00:00.",
        "2024-03-09T10:00\n",
        "２０２４-03-09",
    ),
    *(
        "2024-03-09",
        " 2024-03-09 10:00Z ",
        "2024-03-09T10:30:00",
        "2024-03-10T02:00-00:30",
    ),
    *(
        "2024-03-09T10:00:00.0000009",
        "2024-03-09T10:00:00.1234567+05:45",
        "2024-03-09 10:00+0100",
    ),
)
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "-",
        ".",
        ",",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "25F",
        "1d",
        "0x10",
    ),
    *("1.234,5", "1 000", "1_000", "١٢", "1e", "1e1.5", "\t1", "1\n", "--1"),
    *(" 1,5 ", "1e3", "-2,5E-1", "+.5", "5.", "-0", "007"),
)


def _generate_busy_terminal_readings(rng: random.Random) -> list[dict]:
    rows = []
    for hour in range(FIRST_HOUR, LAST_HOUR):
        if rng.random() < 0.02 or 24 * 40 <= hour < 24 * 42:
            continue
        ambient = 10 + 6 * math.sin(hour * math.tau / 24) + rng.gauss(0, 1)
        for unit in range(1 + hour // 24 % 3):
            row = make_reading(
                hour + rng.choice([0] * 20 + [0.5, 0.999]),
                visit_id=f"v{unit}-{hour // 100}",
                customer_id=rng.choice(["u1", "U1", "u1 ", ""]),
                container_id=f"c{unit}",
                hardware_type=rng.choice(HARDWARE_MODELS),
                power_w=round(1500 + 40 * ambient + rng.gauss(0, 50)) / 2,
                ambient_c=ambient + unit / 10,
                return_c=rng.gauss(-19, 1),
                container_size=rng.choice(["40", "20", " 45 ", "40ft", ""]),
                stack_tier=rng.choice([1.0, 2.0, 2.5, 10.0, -0.0, 0.0, 1e-4, 1.5e7]),
                received_at=at(hour + rng.choice([1] * 20 + [24, 30, 170])),
            )
            for name, value in row.items():
                if name not in ("terminal_id", "received_at") and rng.random() < 0.02:
                    edge_values = (
                        [math.nan, math.inf, -math.inf, -5.0]
                        if isinstance(value, float)
                        else []
                    )
                    row[name] = rng.choice([None, *edge_values])
            rows.append(row)
            if rng.random() < 0.03:
                rows.append(row | {"received_at": at(LAST_HOUR)})
    return [
        row | {"received_at": min(row["received_at"], at(LAST_HOUR + 1))}
        for row in rows
    ]


def readings() -> list[dict]:
    """Return a long, dirty time series for one terminal and degenerate cases for the others."""
    rng = random.Random(7)
    late_arrival = at(LAST_HOUR)
    recent_hours = range(LAST_HOUR - 220, LAST_HOUR - 10)
    null_fields = dict.fromkeys(
        ("visit_id", "customer_id", "container_id", "hardware_type")
    )
    rows = [
        *_generate_busy_terminal_readings(rng),
        *(
            make_reading(h, terminal_id=2, ambient_c=0.1, hardware_type="Steady")
            for h in recent_hours
        ),
        *(make_reading(None, terminal_id=3) for _ in range(3)),
        *(
            make_reading(h, terminal_id=4, ambient_c=None, power_w=h % 5, **null_fields)
            for h in recent_hours
        ),
        make_reading(
            0, terminal_id=5, ts=datetime.datetime(1969, 12, 31, 23, 59, 59, 5)
        ),
        make_reading(FIRST_HOUR + 400, terminal_id=6, power_w=-5.0),
        make_reading(
            FIRST_HOUR + 400, terminal_id=6, power_w=-7.0, received_at=late_arrival
        ),
        make_reading(FIRST_HOUR + 401, terminal_id=6, power_w=None),
        make_reading(
            FIRST_HOUR + 401, terminal_id=6, power_w=math.nan, received_at=late_arrival
        ),
        make_reading(FIRST_HOUR, terminal_id=6, received_at=late_arrival),
        make_reading(
            LAST_HOUR - 48, terminal_id=6, power_w=-900.0, received_at=late_arrival
        ),
    ]
    rng.shuffle(rows)
    return rows


def format_iso_hour(hour: float) -> str:
    """Format an hour offset as an ISO 8601 UTC timestamp, as used in the target list."""
    return f"{at(hour).isoformat()}Z"


def targets() -> list[tuple]:
    """Return targets before, during and after the readings, and for a terminal with no readings."""
    return [
        *((1, format_iso_hour(hour)) for hour in range(LAST_HOUR - 60, LAST_HOUR + 40)),
        *((1, text) for text in EDGE_CASE_TIMESTAMPS),
        *((2, format_iso_hour(LAST_HOUR - hours)) for hours in (30, 29, 29, 28, 0)),
        (3, "never"),
        (4, format_iso_hour(FIRST_HOUR)),
        (4, format_iso_hour(LAST_HOUR + 0.5)),
        (6, format_iso_hour(LAST_HOUR - 24)),
        (6, format_iso_hour(LAST_HOUR + 9000)),
        (7, format_iso_hour(LAST_HOUR)),
    ]


def make_weather_rows() -> list[tuple]:
    """Return observations with duplicates and missing values, some predating the readings."""
    rng = random.Random(8)
    rows = [
        (
            1,
            at(hour / 2),
            *(rng.choice([v, v, None, math.nan]) for v in (hour % 17, hour % 5)),
        )
        for hour in rng.choices(range(2 * FIRST_HOUR - 400, 2 * LAST_HOUR), k=900)
    ]
    return [
        *rows,
        *rows[:50],
        (1, None, 3.0, 1.0),
        (2, at(0), 4.0, math.inf),
        (9, at(0), 1.0, 1.0),
    ]


def line(
    hour: float, power: str = "1000", hardware: str = "Model-A", time: str = ""
) -> str:
    """Return a release CSV line whose default values match ``make_reading(hour)``."""
    return (
        f"v1;u1;c1;{hardware};{time or at(hour)};{power};1000;5000;-20;10;-19;-21;40;1"
    )


def make_release_texts() -> list[str | None]:
    """Return release file contents covering header and row parsing edge cases."""
    reordered_lines = [
        ";".join(reversed(text.split(";")))
        for text in (HEADER, line(3), line(4, "7,25"))
    ]
    quoted = ['"a;b"', '"say ""hi"""', '""', '""""', 'mid"quote', '"x"tail', ' "a"']
    quoted += ['"never closed', '"a""']
    numbers, times = (
        [t for t in cases if t and "\n" not in t]
        for cases in (EDGE_CASE_NUMBERS, EDGE_CASE_TIMESTAMPS)
    )
    return [
        None,
        "",
        "\ufeff\r\n\n",
        HEADER,
        "\n".join(
            [
                HEADER.replace("AvPowerCons", "avpowercons"),
                line(0),
                line(1) + ";x",
                "a;b",
            ]
        ),
        "\n".join([f'"{HEADER}', line(0)]),
        "\ufeff"
        + "\r\n".join([HEADER, line(0), "", line(0), HEADER, line(1, "-3"), " ", ""]),
        "\ufeff\n\n"
        + "\n".join([HEADER, line(0, "1e3", time="2024-01-01T01:00+01:00"), HEADER]),
        "\n".join(
            [
                HEADER,
                line(2) + ";",
                line(2) + ";x;y",
                "v1;u1;c1;;2024-01-01 02:30",
                ";;",
            ]
        ),
        "\n".join(
            [
                HEADER,
                *(line(5, hardware=text) for text in quoted),
                line(5, hardware="a\rb"),
            ]
        ),
        "\n".join([HEADER, *(line(6, text) for text in numbers)]),
        "\n".join([HEADER, *(line(7, time=text) for text in times)]),
        "\n".join(
            [
                f'{HEADER}; TemperatureSupply ;"AvPowerCons";Rack',
                line(8) + ';-2;5;"R;1"',
            ]
        ),
        "\n".join(text.rsplit(";", 2)[0] for text in (HEADER, line(9))),
        "\n".join(
            [
                HEADER,
                line(FIRST_HOUR),
                line(FIRST_HOUR + 400, "-5"),
                line(FIRST_HOUR, "1"),
            ]
        ),
        "\n".join(reordered_lines),
    ]


def make_zip_archive(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_archives() -> list[bytes | None]:
    """Return the zipped release files, followed by five invalid archives."""
    csv_text = f"{HEADER}\n{line(LAST_HOUR - 48)}\n{line(LAST_HOUR - 192, '333,3')}\n"
    uncompressed_zip = make_zip_archive({"release.csv": csv_text}, zipfile.ZIP_STORED)
    return [
        *(
            make_zip_archive({"release.csv": text})
            for text in make_release_texts()
            if text is not None
        ),
        make_zip_archive(
            {
                "old/release.csv": csv_text,
                "release.csv": csv_text.encode().replace(b"-A", b"\xff"),
            }
        ),
        uncompressed_zip,
        None,
        b"",
        uncompressed_zip[:-30],
        uncompressed_zip.replace(b"333,3", b"444,4"),
        make_zip_archive({"Release.csv": csv_text, "old/release.csv": csv_text}),
    ]


def submissions() -> tuple[list[tuple], list[tuple]]:
    """Return submission metadata and rows covering ties, excess files and each validation error."""
    hours = [format_iso_hour(LAST_HOUR - offset) for offset in (30, 29, 28, 0)]

    def make_valid_rows(prediction: float) -> list[tuple]:
        return [(time, str(prediction), str(prediction + 0.5)) for time in hours]

    files = [
        *((2, 10, make_valid_rows(1.6 - attempt / 10)) for attempt in range(7)),
        (2, 11, make_valid_rows(1.2)),
        (2, 12, make_valid_rows(1.2)),
        (2, 13, make_valid_rows(1.0)[1:]),
        (
            2,
            13,
            [
                *make_valid_rows(1.0),
                (format_iso_hour(3), "1", "1"),
                (None, "1", "1"),
                ("junk", "1", "1"),
            ],
        ),
        (
            2,
            13,
            [
                (hours[0], None, "9"),
                (hours[0].replace("Z", "+00:00"), "5", None),
                *make_valid_rows(1.0),
            ],
        ),
        (
            2,
            13,
            [(hours[0], "-1", "-2"), (hours[1], "2", "1"), *make_valid_rows(1.0)[2:]],
        ),
        (2, 14, []),
        (
            1,
            10,
            [
                (format_iso_hour(LAST_HOUR - 60 + n), text, text)
                for n, text in enumerate(EDGE_CASE_NUMBERS)
            ],
        ),
        (1, 11, [(text, "1,5", "2") for text in EDGE_CASE_TIMESTAMPS]),
        (7, 10, [(format_iso_hour(LAST_HOUR), "1", "1")]),
        (8, 10, []),
    ]
    metadata = [
        (99 - n, terminal, team, at(n // 2))
        for n, (terminal, team, _) in enumerate(files)
    ]
    submission_rows = [
        (99 - n, line_number, *values)
        for n, (_, _, rows) in enumerate(files)
        for line_number, values in enumerate(rows, start=1)
    ]
    return metadata, [*submission_rows, (1, 1, hours[0], "1", "1")]


def make_payloads() -> list[str | None]:
    """Return valid, malformed and incorrectly typed prediction request payloads."""
    valid = VALID_PAYLOAD
    field_values = (
        *(
            "3.0",
            "3.5",
            "30",
            "-0",
            "1e2",
            "1e999",
            "2147483647",
            "2147483648",
            "-2147483648",
        ),
        *(
            '"4"',
            '"4.0"',
            '" 4"',
            '"04"',
            '"+4"',
            '"4,5"',
            '"NaN"',
            '""',
            '"4\\n"',
            '"\\u0034"',
        ),
        *("null", "true", "[4]", '{"Hour": 4}', "NaN", "04", ".5", "1" + "0" * 30),
    )
    return [
        *(
            None,
            "",
            " ",
            "null",
            "3",
            '"text"',
            "{}",
            "[]",
            f"[{valid}]",
            valid[:-1],
            f"\n {valid}\t",
        ),
        *(
            valid,
            valid + " x",
            valid + valid,
            f"{valid},{valid}",
            valid + "]",
            valid.replace('"', "'"),
        ),
        *(
            valid.replace("Hour", "hour"),
            valid[:-1] + ",}",
            valid[:-1] + ', "Note": {"a": [1, 2]}}',
        ),
        *(valid[:-1] + f', "Hour": {text}}}' for text in field_values),
        *(valid[:-1] + f', "TempAmbient": {text}}}' for text in field_values),
    ]


def make_input_tables() -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    submission_metadata, submission_rows = submissions()
    requests = [
        (n, (1, 2, 3, 7)[n % 4], at(n * 2), text)
        for n, text in enumerate(make_payloads() * 2)
    ]
    return {
        "container_readings": readings(),
        "forecast_targets": targets(),
        "weather_observations": make_weather_rows(),
        "release_files": [
            (n, 6, at(-n // 2), text) for n, text in enumerate(make_release_texts())
        ],
        "release_archives": [
            (n, 6, at(n), content) for n, content in enumerate(make_archives())
        ],
        "submissions": submission_metadata,
        "submission_rows": submission_rows,
        "scoring_requests": [*requests, *requests[::5]],
    }
