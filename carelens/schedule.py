"""The vaccines of the national schedule and their 19 doses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Vaccine:
    name: str
    concept_id: int
    numbers: tuple[int, ...]
    stock_type_id: str


@dataclass(frozen=True)
class Dose:
    vaccine: Vaccine
    number: int

    @property
    def name(self) -> str:
        return f"{self.vaccine.name}_{self.number}"

    @property
    def form_field(self) -> str:
        """The vaccination form field that records this dose."""
        return "bcg" if self.name == "bcg_1" else self.name


VACCINES = (
    Vaccine("bcg", 886, (1, 2), stock_type_id="1"),
    Vaccine("opv", 783, (0, 1, 2, 3, 4), stock_type_id="2"),
    Vaccine("pcv", 162342, (1, 2, 3), stock_type_id="4"),
    Vaccine("penta", 1685, (1, 2, 3), stock_type_id="3"),
    Vaccine("rota", 159698, (1, 2), stock_type_id="5"),
    Vaccine("measles", 36, (1, 2), stock_type_id="6"),
    Vaccine("mr", 162586, (1, 2), stock_type_id="6"),
)

# All doses keyed by name and ordered by vaccine, as on an immunisation card.
DOSES = {
    dose.name: dose
    for dose in (
        Dose(vaccine, number) for vaccine in VACCINES for number in vaccine.numbers
    )
}

# Doses grouped by visit. This defines the column order of the wide reports.
_VISIT_SCHEDULE = (
    ("bcg_1", "opv_0"),
    ("opv_1", "pcv_1", "penta_1", "rota_1"),
    ("opv_2", "pcv_2", "penta_2", "rota_2"),
    ("opv_3", "pcv_3", "penta_3"),
    ("measles_1", "mr_1", "opv_4"),
    ("measles_2", "mr_2", "bcg_2"),
)
DOSES_BY_VISIT = tuple(DOSES[name] for visit in _VISIT_SCHEDULE for name in visit)

# Display name for each vaccine type ID in stock reports.
STOCK_TYPE_NAMES = {
    "1": "BCG",
    "2": "OPV",
    "3": "Penta",
    "4": "PCV",
    "5": "Rota",
    "6": "M/MR",
}

# The age in days at which each routine dose is due.
DUE_AGE_DAYS = {
    "bcg_1": 0,
    "opv_1": 42,
    "pcv_1": 42,
    "penta_1": 42,
    "rota_1": 42,
    "opv_2": 70,
    "pcv_2": 70,
    "penta_2": 70,
    "rota_2": 70,
    "opv_3": 98,
    "pcv_3": 98,
    "penta_3": 98,
    "measles_1": 274,
    "measles_2": 548,
}

# The measles-rubella vaccine is a valid substitute for the measles-only vaccine.
SUBSTITUTES = {"measles_1": ("mr_1",), "measles_2": ("mr_2",)}

# The minimum number of days between two doses of a series.
MINIMUM_INTERVAL_DAYS = 28
