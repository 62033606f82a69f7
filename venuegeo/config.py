"""Constants of the capacity model: thresholds, word lists and factors."""

from __future__ import annotations

from dataclasses import dataclass, field

# Spherical (web) Mercator sphere radius in metres (EPSG:3857).
EARTH_RADIUS = 6378137.0

# Square feet per square Mercator unit used by the sizing rules.
SQFT_PER_UNIT = 10.764

# Description keywords that make a premises alcohol-related (substring match
# on the lower-cased text).
USE_INCLUDE_TERMS = (
    "bar", "restaurant", "lounge", "cocktail", "tavern",
    "brewery", "hotel", "patio", "food", "historic",
)

# Description keywords that disqualify a premises even when an include term
# is present (substring match on the lower-cased text).
USE_EXCLUDE_TERMS = (
    "residential", "coffee", "barber", "venue", "manufacturing", "grocery",
    "wholesale", "child", "market", "school", "education", "classroom",
    "medical", "residence", "swimming", "theater", "lodging", "transient",
    "university", "gallery", "salon", "studio", "office", "warehouse",
)

# Occupancy-load texts that are known placeholders rather than loads.
LOAD_SENTINELS = ("0", "8-12", "113 (INSIDE)", "575     = 240 2ND FLOOR; 335 3RD FLOOR")

# Boundary levels from most to least specific.
GAZETTEER_LEVELS = ("place", "region", "country")


@dataclass(frozen=True)
class CapacityParams:
    """Thresholds of the venue capacity build.

    ``fill_from_known`` fills a missing area with the mean of the nearest bars that have one, instead
    of dividing by ``neighbours`` even when some lack it.  ``carry_licence`` keeps the licence flag
    of bars without premises."""

    licence_radius: float = 50.0
    licence_max_cost: int = 4
    premises_radius: float = 50.0
    premises_max_cost: int = 5
    area_cap: int = 10000
    cap_exempt_names: tuple = ("DC Star",)
    usable_share: float = 0.5
    sqft_per_person: int = 15
    neighbours: int = 5
    fill_from_known: bool = False
    carry_licence: bool = False
    include_terms: tuple = field(default=USE_INCLUDE_TERMS)
    exclude_terms: tuple = field(default=USE_EXCLUDE_TERMS)
    load_sentinels: tuple = field(default=LOAD_SENTINELS)
