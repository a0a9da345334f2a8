"""Debt collection thresholds and letter schedules. Pass custom ``Rules`` to any job to override the defaults."""

import json
from dataclasses import dataclass
from decimal import Decimal
from typing import Self

from claimloom.codes import ProviderClass


@dataclass(frozen=True)
class LetterSchedule:
    """Collection schedule for one provider class, in days since the debt was created."""

    provider_type: str
    opens_at: int
    first_letter_at: int
    stops_at: int
    small_balance_stops_at: int

    def __post_init__(self):
        if not self.first_letter_at <= self.small_balance_stops_at <= self.stops_at:
            raise ValueError(
                f"{self.provider_type}: first letter, early stop and stop must come in this order"
            )


@dataclass(frozen=True)
class Rules:
    # Debts below this amount get neither a case nor a letter.
    collection_minimum: Decimal = Decimal(25)
    # Debts below this amount use the schedule's ``small_balance_stops_at``.
    small_balance: Decimal = Decimal(50)
    # A provider's remaining debts are written off if their total is below this amount.
    write_off_limit: Decimal = Decimal(100)
    # Explanation codes that make a partial reduction collectable.
    collectable_codes: tuple[str, ...] = ("THS", "VXD", "PHI")
    # Provider warning code that identifies the VA class.
    va_warning: str = "8017"
    days_between_letters: int = 2
    calendars: tuple[LetterSchedule, ...] = (
        LetterSchedule(
            ProviderClass.PAR,
            opens_at=1,
            first_letter_at=1,
            stops_at=10,
            small_balance_stops_at=7,
        ),
        LetterSchedule(
            ProviderClass.NON_PAR,
            opens_at=2,
            first_letter_at=2,
            stops_at=6,
            small_balance_stops_at=6,
        ),
        LetterSchedule(
            ProviderClass.VA,
            opens_at=2,
            first_letter_at=1,
            stops_at=5,
            small_balance_stops_at=5,
        ),
    )

    def __post_init__(self):
        if self.days_between_letters < 1:
            raise ValueError("Letters must be at least one day apart")

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Build rules from the defaults and a JSON object of overrides, such as ``{"write_off_limit": 250}``."""
        overrides = json.loads(text, parse_float=Decimal)
        if "calendars" in overrides:
            overrides["calendars"] = [
                LetterSchedule(**schedule) for schedule in overrides["calendars"]
            ]
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )


STANDARD_RULES = Rules()
