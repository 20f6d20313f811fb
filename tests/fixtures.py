"""Eight hand-written tickets (made up for the tests) split into three yearly extract tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tixforest.sources.extracts import SOURCE_COLUMNS

# fiscal_year, make, body, agency, expiration, plate type, street, cross street, color, year, description
EIGHT_TICKETS = [
    (2021, "TOYOT", "4DSD", "T", "20220131", "PAS", "Broadway", None, "GY", "2015", "No Standing"),
    (2021, "FORD", "VAN", "T", "20211130", "COM", "5th Ave", "W 34th St", "WH", "2018", "Double Parking"),
    (2021, "HONDA", "SUBN", "P", "0", "PAS", "Broadway", None, "BK", "0", None),
    (2022, "TOYOT", "SUBN", "V", "20230228", "PAS", "10th Ave", "W 42nd St", "GREY", "2020", "Speeding"),
    (2022, "FORD", "VAN", "T", "20211130", "COM", "5th Ave", "W 34th St", "WH", "2018", "Double Parking"),
    (2022, None, "4DSD", "T", "88888888", "OMT", "Broadway", None, "BK", "2015", "No Standing"),
    (2023, "TESLA", "4DSD", "V", "20240630", "PAS", "10th Ave", None, "WH", "2022", "Speeding"),
    (2023, "FORD", "VAN", "T", "20230228", "SRF", "5th Ave", "W 34th St", "GY", "2018", "Double Parking"),
]

EXPECTED_DICTIONARIES = {
    "vehicle_make": [None, "FORD", "HONDA", "TESLA", "TOYOT"],
    "vehicle_body_type": ["4DSD", "SUBN", "VAN"],
    "issuing_agency": ["P", "T", "V"],
    "vehicle_expiration_date": ["0", "20211130", "20220131", "20230228", "20240630", "88888888"],
    "plate_type": ["COM", "OMT", "PAS", "SRF"],
    "street_name": ["10th Ave", "5th Ave", "Broadway"],
    "intersecting_street": [None, "W 34th St", "W 42nd St"],
    "vehicle_color": ["BK", "GREY", "GY", "WH"],
    "vehicle_year": ["0", "2015", "2018", "2020", "2022"],
    "violation_description": [None, "Double Parking", "No Standing", "Speeding"],
}

# Examples for target plate_type in input order: label, then the nine feature ids.
EXPECTED_PLATE_TYPE_EXAMPLES = [
    (2.0, [4.0, 0.0, 1.0, 2.0, 2.0, 0.0, 2.0, 1.0, 2.0]),
    (0.0, [1.0, 2.0, 1.0, 1.0, 1.0, 1.0, 3.0, 2.0, 1.0]),
    (2.0, [2.0, 1.0, 0.0, 0.0, 2.0, 0.0, 0.0, 0.0, 0.0]),
    (2.0, [4.0, 1.0, 2.0, 3.0, 0.0, 2.0, 1.0, 3.0, 3.0]),
    (0.0, [1.0, 2.0, 1.0, 1.0, 1.0, 1.0, 3.0, 2.0, 1.0]),
    (1.0, [0.0, 0.0, 1.0, 5.0, 2.0, 0.0, 0.0, 1.0, 2.0]),
    (2.0, [3.0, 0.0, 2.0, 4.0, 0.0, 0.0, 3.0, 4.0, 3.0]),
    (3.0, [1.0, 2.0, 1.0, 3.0, 1.0, 1.0, 2.0, 2.0, 1.0]),
]

_ATTRS = ("vehicle_make", "vehicle_body_type", "issuing_agency", "vehicle_expiration_date", "plate_type",
          "street_name", "intersecting_street", "vehicle_color", "vehicle_year", "violation_description")


def write_eight_tickets(spark: SparkSession, folder: str, reorder: bool = True) -> None:
    """Write the tickets as summons_fy2021/2022/2023 tables; later years get other column orders
    and only FY2022 and FY2023 carry a meter number, like the real extracts."""
    for year in (2021, 2022, 2023):
        rows = []
        for i, t in enumerate(EIGHT_TICKETS):
            if t[0] != year:
                continue
            values = dict(zip(_ATTRS, t[1:]))
            row = {}
            for name, _ in SOURCE_COLUMNS:
                if name == "summons_number":
                    row[name] = 1_000_000_000 + i
                elif name == "extracted_at":
                    row[name] = dt.datetime(year - 1, 8, 1, 6, 0, i)
                elif name in values:
                    row[name] = values[name]
                elif name == "issue_date":
                    row[name] = f"08/0{1 + i % 9}/{year - 1}"
                elif name == "violation_code":
                    row[name] = str(10 + i)
                elif name == "issuing_agency":
                    row[name] = values["issuing_agency"]
                else:
                    row[name] = f"{name[:3]}{i}"
            rows.append(row)
        names = [n for n, _ in SOURCE_COLUMNS if not (year == 2021 and n == "meter_number")]
        if reorder and year > 2021:
            names = list(reversed(names)) if year == 2022 else names[5:] + names[:5]
        types = {n: t for n, t in SOURCE_COLUMNS}
        from pyspark.sql import types as T

        schema = T.StructType([T.StructField(n, types[n]) for n in names])
        spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema).coalesce(1).write.parquet(
            f"{folder}/summons_fy{year}.parquet"
        )
