"""The ticket attributes the models work on, and how a target name is resolved."""

from __future__ import annotations

# The ten predicted-or-predicting ticket attributes, in the fixed order that defines feature slots.
ATTRIBUTES: tuple[str, ...] = (
    "vehicle_make",
    "vehicle_body_type",
    "issuing_agency",
    "vehicle_expiration_date",
    "plate_type",
    "street_name",
    "intersecting_street",
    "vehicle_color",
    "vehicle_year",
    "violation_description",
)

# Header spelling of each attribute in the yearly CSV extracts.
HEADERS: dict[str, str] = {
    "vehicle_make": "Vehicle Make",
    "vehicle_body_type": "Vehicle Body Type",
    "issuing_agency": "Issuing Agency",
    "vehicle_expiration_date": "Vehicle Expiration Date",
    "plate_type": "Plate Type",
    "street_name": "Street Name",
    "intersecting_street": "Intersecting Street",
    "vehicle_color": "Vehicle Color",
    "vehicle_year": "Vehicle Year",
    "violation_description": "Violation Description",
}

# The six attributes that are trained as targets in the multi-target evaluation.
MODELLED_TARGETS: tuple[str, ...] = (
    "vehicle_make",
    "vehicle_body_type",
    "issuing_agency",
    "plate_type",
    "vehicle_color",
    "vehicle_year",
)

# The plate id is profiled alongside the ten attributes but never encoded.
PROFILED_COLUMNS: tuple[str, ...] = ATTRIBUTES + ("plate_id",)


def slug(name: str) -> str:
    """Column name of a header: lower case, spaces as underscores."""
    return name.strip().lower().replace(" ", "_")


def resolve_target(name: str, attributes: tuple[str, ...] = ATTRIBUTES) -> str:
    """Return the slug of a target given as slug, header ('Vehicle Make') or 'Vehicle_Make'.

    Raises ``ValueError`` for anything else, before any Spark work is started.
    """
    if not isinstance(name, str):
        raise ValueError(f"target must be a string, got {name!r}")
    if name in attributes:
        return name
    for attr in attributes:
        header = HEADERS.get(attr)
        if header is not None and name in (header, header.replace(" ", "_")):
            return attr
    raise ValueError(f"unknown target {name!r}; expected one of {', '.join(attributes)}")


def feature_order(target: str, attributes: tuple[str, ...] = ATTRIBUTES) -> list[str]:
    """The attributes that predict ``target``: the list without the target, order kept."""
    target = resolve_target(target, attributes)
    return [a for a in attributes if a != target]
