"""Synthetic tables sampled from small sets of boundary values, so ties and edge cases are common.

Sequence numbers and IDs are negative, so the rows can be combined with the sample tables.
"""

import random

from tests.support import (
    at,
    write_dataset,
    make_file_record,
    make_ais_message,
    make_forecast_response,
)

IMO_NUMBERS = [
    "1234567",
    "1234567",
    "1234567",
    " 1234567",
    "-123456",
    "0",
    "",
    None,
    *(str(7000000 + n) for n in range(40)),
]
MMSIS = ["188888888"] * 4 + [
    "257000010",
    "257000021",
    "257000032",
    "000000007",
    "12",
    "",
    None,
]
NAMES = [
    "Anna",
    " Anna ",
    "anna",
    "Anna\t",
    "Åse",
    "\N{SAILBOAT}",
    "\N{SPEEDBOAT}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    " ",
    "",
    None,
]
SHIP_TYPES = [
    "Bulk carrier",
    "Bulk carrier",
    " Bulk carrier",
    "BULK CARRIER",
    "Oil tanker",
    "",
    None,
]
COORDINATES = [
    *(
        (latitude, longitude)
        for latitude in (58.0, 60.0, 60.004, 61.0, 62.0)
        for longitude in (4.0, 4.5, 5.0, 6.0)
    ),
    *(
        (latitude, longitude)
        for latitude in (-0.001, 0.0, 90.0)
        for longitude in (-180.0, -179.999, 0.0, 180.0)
    ),
    (91.0, 181.0),
    (None, 5.0),
    (60.0, None),
]


def write_edge_case_dataset(data_dir, seed):
    rng = random.Random(seed)

    def random_fields(**choices):
        return {name: rng.choice(values) for name, values in choices.items()}

    def random_coordinates():
        return dict(zip(("latitude", "longitude"), rng.choice(COORDINATES)))

    def random_timestamp(step_minutes, max_steps):
        seconds = 60 * step_minutes * rng.randint(-max_steps, max_steps) + rng.choice(
            [0, 0, 0, 1, 59]
        )
        return at(seconds=seconds) if rng.random() > 0.02 else None

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)

    load_times = [at(hours=hours) for hours in (-1, 0, 1, 30)]
    emissions = [
        random_fields(
            imo_number=IMO_NUMBERS,
            vessel_name=NAMES,
            ship_type=SHIP_TYPES,
            reporting_period=[2018, 2019, 2023, None],
            port_of_registry=NAMES,
            total_co2_emissions_mt=[
                1.005,
                2.675,
                10.5,
                100.0,
                100.0,
                12345.675,
                0.0,
                -1.0,
                None,
            ],
            a_total_fuel_consumption_mt=[0.125, 33.345, -1.005, 0.0, None],
            distance_travelled_nm=[1000.0, 1000.0, 800.0, 12.5, 0.0, -5.0, None],
            deadweight_tonnes=[1000.0, 2000.0, 3000.0, 4000.0, 0.0, None],
            gross_tonnage=[500.0, None],
            average_speed_knots=[10.05, 12.0, None],
            time_at_sea_hours=[0.5, 100.25, None],
            annual_average_eeoi=[0.000001, 0.000002, None],
            annual_average_co2_kg_per_nm=[100.0, 105.0, 33.0, 0.0, None],
            loaded_at=load_times,
        )
        for _ in range(900)
    ]
    registry = [
        random_fields(
            imo_number=IMO_NUMBERS,
            design_type=NAMES,
            hull_type=[
                "Inverted bow",
                "Axe bow ",
                "Conventional",
                "conventional",
                None,
            ],
            has_x_bow=[True, False, None],
            owner=NAMES,
            ship_category=NAMES,
        )
        for _ in range(40)
    ]
    positions = [
        {"seq": seq, "received_at": random_timestamp(10, 70), **random_coordinates()}
        | random_fields(
            mmsi=MMSIS,
            imo_number=IMO_NUMBERS[:10],
            vessel_name=NAMES,
            destination=NAMES,
            ship_type=[0, 52, 70, 100, None],
            speed_knots=[0.0, 0.0, 0.49, 0.5, 12.0, 102.2, 102.3, -1.0, None],
            course=[0.0, 90.0, 360.0, None],
            navigation_status=[1, 1, 5, None],
            loaded_at=load_times,
        )
        for seq in rng.sample(range(-10_000, 0), 2000)
    ]
    weather = [
        {"forecast_time": random_timestamp(30, 16), **random_coordinates()}
        | random_fields(
            wave_height_m=[-0.5, 0.1, 1.005, 1.25, 2.49, 2.5, 4.0, 14.0, None],
            wind_speed_ms=[0.0, 7.125, 312.5, None],
            water_temperature_c=[-0.05, 7.25, None],
            current_speed_ms=[0.0005, 0.25, None],
            loaded_at=load_times,
        )
        for _ in range(300)
    ]
    timestamp_strings = [
        "2025-10-24 00:10:00",
        "2025-10-24T00:09:59.999Z",
        "2025-10-24T01:10:00+01:00",
        "2025-13-01 00:00:00",
    ]
    messages = [
        make_ais_message(
            seq,
            rng.choice(timestamp_strings),
            vessel=random_fields(
                MMSI=[*MMSIS, 188888888],
                IMO=IMO_NUMBERS,
                ShipName=NAMES,
                ShipType=[70, "70", None],
            ),
            **random_fields(
                Latitude=[58, 65.0, 65.1, "60", None],
                Longitude=[0, 10.0, 5.5, -0.1],
                Sog=[1.5, "n/a", True, None],
            ),
        )
        for seq in range(-400, 0)
    ]
    forecast_times = [
        f"2025-10-{day}T{hour:02}:00:00{zone}"
        for day, hour in ((23, 23), (24, 0), (24, 1))
        for zone in ("Z", "+01:00")
    ]
    responses = [
        make_forecast_response(
            response_id,
            random_fields(
                **{
                    hour: [0.5, 4.0, "4", None]
                    for hour in rng.sample([*forecast_times, "soon"], rng.randint(0, 3))
                }
            ),
            rng.choice(load_times),
            *rng.choice(COORDINATES[:8]),
        )
        for response_id in range(-60, 0)
    ]
    return write_dataset(
        data_dir,
        raw_emissions=add_duplicates(emissions),
        raw_registry=registry + registry[:5],
        raw_positions=add_duplicates(positions),
        raw_weather=add_duplicates(weather),
        ais_messages=add_duplicates(messages),
        forecast_responses=responses,
        emission_files=[
            make_file_record(-1, "IMO Number,Reporting Period\n1234567,2023\n,\n")
        ],
        registry_files=[make_file_record(-1, "imo_number\n1234567\n")],
    )
