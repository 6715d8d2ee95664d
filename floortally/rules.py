"""Business rules: the codes and rates a casino group uses to classify play."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class HouseRules:
    """Business settings shared by every job. String comparisons are case- and whitespace-sensitive."""

    # Floor zones whose machines are reported as hybrids rather than slots.
    hybrid_zones: tuple[str, ...] = ("ZONE W", "WT")
    # Game code for poker, which is reported separately from the other table games.
    poker_game: str = "5023"
    # Last-name prefixes that mark an unidentified patron.
    placeholder_prefixes: tuple[str, ...] = ("Refused", "Unknown")
    # Reward points per unit of currency, by site code.
    point_rates: Mapping[str, int] = field(
        default_factory=lambda: {"43": 800, "56": 400, "58": 200, "197": 300}
    )
    # Device type codes.
    machine_types: tuple[int, ...] = (1, 2)
    table_types: tuple[int, ...] = (3,)
    # Session status codes.
    finished_status: str = "CLOSED"
    open_status: str = "OPEN"
    void_status: str = "VOID"
    # The patron id recorded for play without a loyalty card.
    no_card_id: int = 0
    # Longer sessions are treated as clock errors and excluded from all timelines.
    longest_session_seconds: int = 86_400

    def __post_init__(self) -> None:
        for site, rate in self.point_rates.items():
            if not isinstance(rate, int) or rate <= 0:
                raise ValueError(
                    f"the point rate of site {site!r} must be a positive integer, not {rate!r}"
                )

    @classmethod
    def from_json(cls, text: str) -> "HouseRules":
        """Parse rules from a JSON object of overrides to the defaults."""
        overrides = json.loads(text).items()
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides
            }
        )


DEFAULT_RULES = HouseRules()
