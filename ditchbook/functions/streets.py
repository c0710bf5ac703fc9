"""Format and parse street addresses using the county's four address fields."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ditchbook.functions.evaluation import bind
from ditchbook.functions.text import normalize_address

STREET_FIELDS = ("streetnumb", "streetdir", "streetname", "streettype")

DIRECTIONS = ("N", "S", "E", "W", "NORTH", "SOUTH", "EAST", "WEST")

# Maps each full street type to the county's abbreviation.
STREET_TYPES = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "DRIVE": "DR",
    "ROAD": "RD",
    "LANE": "LN",
    "PLACE": "PL",
    "COURT": "CT",
    "CIRCLE": "CIR",
    "BOULEVARD": "BLVD",
    "WAY": "WAY",
}

# House number patterns. PLAIN_NUMBER is digits only; ANY_NUMBER also matches "12A" and "12 1/2".
PLAIN_NUMBER = "[0-9]+"
ANY_NUMBER = "[0-9]+[A-Z]?(?: [0-9]/[0-9])?"

_DIRECTION = "|".join(DIRECTIONS)
_STREET_TYPE = "|".join([*STREET_TYPES, *STREET_TYPES.values()])
_STREET = f"(?:({_DIRECTION}) )?(.+?)(?: ({_STREET_TYPE})(?: (.+))?)?"


def join_fields(*fields: Column | str) -> Column:
    """Concatenate ``fields`` with single spaces, returning null if any field is null."""
    return F.concat(*[part for field in fields for part in (F.lit(" "), field)][1:])


def assemble_street_address() -> Column:
    """Concatenate a parcel's street number, direction, name and type, without trimming."""
    return join_fields(*STREET_FIELDS)


def parse_street_address(text: Column | str, number: str = PLAIN_NUMBER) -> Column:
    """Parse ``text`` into a struct of the four street fields and ``extra`` (words after the type).

    Case, periods and commas are ignored, and the direction and type are abbreviated. Missing fields
    are null. All fields are null unless the text is a house ``number`` followed by more words.
    """
    normalized = normalize_address(F.replace(F.replace(text, F.lit(".")), F.lit(",")))
    return _with_regex_groups(normalized, f"({number}) {_STREET}", _build_street_struct)


def site_address(text: Column | str) -> Column:
    """Standardize ``text`` to the county's address format, dropping any unit or remarks.

    Returns null for placeholders and for house number 0, which marks land without an address.
    """

    def standardize(street: Column) -> Column:
        address = F.concat_ws(" ", *[street[field] for field in STREET_FIELDS])
        return F.when(street["streetnumb"] != "0", address)

    return bind(parse_street_address(text, ANY_NUMBER), standardize)


def parse_site_address(site: Column | str) -> Column:
    """Parse ``site`` into ``core`` (number and name) and optional ``direction`` and ``type``."""

    def build_struct(
        number: Column, direction: Column, name: Column, street_type: Column
    ) -> Column:
        core = join_fields(number, name)
        return F.struct(
            core.alias("core"), direction.alias("direction"), street_type.alias("type")
        )

    return _with_regex_groups(
        site, f"({ANY_NUMBER}) (?:([NSEW]) )?(.+?)(?: ({_STREET_TYPE}))?", build_struct
    )


def _with_regex_groups(
    normalized: Column | str, pattern: str, func: Callable[..., Column]
) -> Column:
    """Match ``pattern`` once and pass its capture groups (null if unmatched) to ``func``."""
    group_indices = range(1, re.compile(pattern).groups + 1)
    # Normalized text contains no tabs, so a tab is a safe group delimiter.
    delimited = F.regexp_replace(
        normalized, f"^{pattern}$", "".join(f"\t${n}" for n in group_indices)
    )

    def unpack(groups: Column) -> Column:
        return func(
            *[F.when(F.get(groups, n) != "", F.get(groups, n)) for n in group_indices]
        )

    return bind(F.split(delimited, "\t"), unpack)


def _build_street_struct(
    number: Column, direction: Column, name: Column, street_type: Column, extra: Column
) -> Column:
    abbreviations = F.create_map(
        *[F.lit(form) for forms in STREET_TYPES.items() for form in forms]
    )
    return F.struct(
        number.alias("streetnumb"),
        F.substring(direction, 1, 1).alias("streetdir"),
        name.alias("streetname"),
        F.coalesce(abbreviations[street_type], street_type).alias("streettype"),
        extra.alias("extra"),
    )
