"""Deployment-specific codes for encounter types, concepts, tags and accounts."""

from datetime import date, datetime


class EncounterType:
    BIRTH = 1
    GROWTH = 2
    VACCINATION = 4
    SERVICE = 5
    DEATH = 6
    ADVERSE_EVENT = 7
    UPDATE = 8


class Concept:
    WEIGHT = 5089
    BIRTH_WEIGHT = 5916
    Z_SCORE = 162584
    DATE_GIVEN = 1410
    DOSE_NUMBER = 1418
    VITAMIN_A = 161534
    DEWORMING = 159922
    YES = 1065
    FIRST_SEEN = 163260
    PLACE_OF_BIRTH = 1572
    BIRTH_FACILITY = 163531
    OTHER_FACILITY = 160632
    HIV_EXPOSURE = 1396
    HIV_POSITIVE = 703
    OUTSIDE_CATCHMENT = 160636


class LocationTag:
    LOWEST_LEVEL = 2
    FACILITY = 4
    ZONE = 5


class IdentifierType:
    CHILD_REGISTER = 17


class AttributeType:
    CARD_NUMBER = 20
    PHOTO = 29


# Encounter types in which a child receives care, as opposed to administrative ones.
CARE_ENCOUNTERS = (
    EncounterType.GROWTH,
    EncounterType.VACCINATION,
    EncounterType.SERVICE,
)

# Lowercased gender values found in the medical record system.
MALE_SPELLINGS = ("male", "m", "1")
FEMALE_SPELLINGS = ("female", "f", "2")

# The demo (training) account, which has a different id in each data store.
DEMO_USERNAME = "biddemo"
DEMO_PERSON_ID = 2
DEMO_PROVIDER_ID = 1

# The user that data repairs and migrations are attributed to.
SYSTEM_USER_ID = 1

LOCAL_ZONE = "Africa/Harare"

# The date range covered by the register extract. Jobs never read the system clock, so reruns are deterministic;
# these defaults apply when the caller provides no run date or time.
REGISTER_START = date(2013, 7, 1)
DEFAULT_RUN_DATE = date(2019, 6, 30)
DEFAULT_RUN_TIME = datetime(2019, 7, 1)
