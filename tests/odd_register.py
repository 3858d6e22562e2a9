"""Generate a small register with frequent nulls, duplicates, dangling references and malformed values.

All data is synthetic, and the invalid JSON is intentional. Values are drawn from small pools so that
ties and collisions are common.
"""

import json
import random
from datetime import date, datetime, timedelta

ENTITIES = [f"entity-{i}" for i in range(40)] + ["", None]
USERNAMES = [
    "ann",
    "Ann",
    "ANN ",
    "bob",
    "cat",
    "dan",
    "eve",
    "biddemo",
    "BidDemo",
    "nobody",
    "2",
    "",
    None,
]
NAMES = [
    "Mira",
    "mira ",
    "Mirra",
    "Míra",
    "Mia",
    "Tendo",
    "TENDO",
    "Lu",
    "a.c*",
    "",
    None,
]
LOCATION_NAMES = [
    "so Hill",
    "we Lake",
    "So Ford",
    "so so Twice",
    "Hill",
    'The "Post", North',
    "Other",
    "so",
]
LOCATION_UUIDS = [f"place-{i}" for i in range(22)]
REGISTER_IDS = [f"Z{i}" for i in range(25)] + ["z1 ", "0", "none", "", None]
DATE_STRINGS = [
    *[
        "2018-03-01",
        "2018-03-01T00:00:00.000+02:00",
        "2018-03-01T23:30:00.000-05:00",
        "2018-03-31 08:15:00",
    ],
    *[
        "2018-04-01T10:00:00Z",
        "2-4-2018",
        "31-01-2018",
        "2019-05-31",
        "2014-07-01",
        "2014-06-30",
        "2017-12-31",
    ],
    *[
        "30-02-2018",
        "2018-02-30",
        "2018-3-1",
        "2018",
        " 2018-03-01",
        "unknown",
        "",
        None,
    ],
]
NUMERIC_INPUTS = [
    "7.5",
    " 7.5 ",
    "-0.4",
    "+3",
    ".5",
    8,
    6.5,
    7.0,
    "7,5",
    "7kg",
    "NaN",
    "1e3",
    "",
    None,
]
TIMESTAMPS = [
    datetime(*start) + timedelta(days=days, minutes=minutes)
    for start in ((2017, 1, 31), (2018, 6, 2))
    for days in (0, 1, 27, 28, 56, 365, 366)
    for minutes in (0, 0, 0, 600)
]
VACCINE_CONCEPTS = [886, 783, 162342, 1685, 1685, 1685, 159698, 36, 162586]
FORM_VALUES_BY_EVENT_TYPE = {
    "Birth Registration": {
        "First_Health_Facility_Contact": DATE_STRINGS,
        "Birth_Weight": NUMERIC_INPUTS,
        "Place_Birth": ["1588AAAA", "1536AAAA", "1588", "A1", "77AAAA", None],
        "Birth_Facility_Name": [*LOCATION_UUIDS[:5], "Other", "other", "so Raw", None],
        "Birth_Facility_Name_Other": ["so Elsewhere", "", None],
        "Home_Facility": LOCATION_UUIDS,
        "PMTCT_Status": ["703".ljust(36, "A"), "703", "664".ljust(36, "A"), None],
    },
    "Vaccination": dict.fromkeys(
        [
            "bcg",
            "bcg_1",
            "bcg_2",
            "opv_0",
            "pcv_1",
            "penta_1",
            "penta_1_dose",
            "PENTA_2",
            "mr_1",
            "measles_2",
            None,
        ],
        ["2018-03-01", None],
    ),
    "Growth Monitoring": {
        "Weight_Kgs": NUMERIC_INPUTS,
        "Z_Score_Weight_Age": NUMERIC_INPUTS,
        "bcg": ["1"],
    },
    "Recurring Service": dict.fromkeys(
        [
            "vit_a",
            "vit_a_1",
            "vit_a_1_dose",
            "deworming_2",
            "dewormingX",
            "itn_1",
            "itn_overdose",
        ],
        ["1065AAAA", 1065, "1066AAAA", None],
    ),
    "AEFI": {
        "Reaction": [" Fever ", "RASH", None],
        "Notes": ["Aunt of MIRA", "tendo", "a.c*", "abcc", "Z1234"],
    },
}
EVENT_TYPES = [*FORM_VALUES_BY_EVENT_TYPE] * 6 + [
    "Death",
    "Out of Area Service - Vaccination",
    "Update Birth Registration",
    "aefi",
    None,
]


class _EdgeCaseBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def one(self, *options):
        return self.pick(options)

    def some(self, factory, max_size: int = 3):
        """Generate a random list that may be null, be empty or contain nulls."""
        if self.random.random() < 0.05:
            return None
        size = self.random.randint(self.one(0, 1, 1), max_size)
        return [None if self.random.random() < 0.05 else factory() for _ in range(size)]

    def maybe_id(self, stop: int):
        return None if self.random.random() < 0.12 else self.random.randrange(1, stop)

    def voided(self):
        return self.one(0, 0, 0, 0, 0, 1, None)

    def epoch_millis(self, timestamp: datetime) -> int:
        return int((timestamp - datetime(1970, 1, 1, 2)).total_seconds()) * 1000

    def misshape(self, record: dict) -> dict:
        """Return a copy with some keys randomly dropped and some containers replaced by empty or mistyped values."""
        corrupted = {
            key: value for key, value in record.items() if self.random.random() > 0.03
        }
        for key, value in corrupted.items():
            if isinstance(value, (dict, list)) and self.random.random() < 0.03:
                corrupted[key] = self.one("text", "", 5, None, {}, [], [7])
        return corrupted

    def text(self, value):
        text = json.dumps(
            value, ensure_ascii=self.one(True, False), indent=self.one(None, None, 1)
        )
        if self.random.random() < 0.05:
            malformed = [
                text[:-2],
                text + "}",
                text + ",",
                f"{text[:-1]},{text[-1]}",
                text.replace("null", "NaN"),
            ]
            return self.one(
                *malformed, None, "", "[]", "null", "Bad gateway", f"[{text}]"
            )
        return text

    def version(self):
        timestamp = self.pick(TIMESTAMPS[:8]) + timedelta(
            hours=self.one(0, 0, 24, -24), seconds=self.one(0, 0, 1, -1)
        )
        return self.one(None, *[self.epoch_millis(timestamp) + self.one(0, 999)] * 7)

    def client(self) -> dict:
        def make_address():
            fields = {
                "address1": f"Near {self.pick(NAMES)}",
                "address2": self.one("Plot 1, Hill", "", None, 4),
            }
            return self.misshape(
                {"addressFields": {**fields, "address3": self.pick(LOCATION_UUIDS)}}
            )

        attributes = {
            "Home_Facility": self.pick(LOCATION_UUIDS),
            "inactive": self.one(True, "true", *[False] * 8),
            "lost_to_follow_up": self.one(True, *["false"] * 8, None),
            "NRC_Number": self.one("123/45/6", 7, None),
            "CHW_Phone_Number": "0123",
            "other": self.one([1, "a"], {"b": None}, 2.5, "é"),
        }
        identifiers = {
            "ZEIR_ID": self.pick(REGISTER_IDS),
            "M_ZEIR_ID": self.one("Z1_mother", "Z2_mother", None),
        }
        return self.misshape(
            {
                "type": self.one(*["Client"] * 9, "client"),
                "baseEntityId": self.pick(ENTITIES),
                "serverVersion": self.version(),
                "firstName": self.pick(NAMES),
                "middleName": self.pick(NAMES),
                "lastName": self.pick(NAMES),
                "gender": self.one("Male", "Female", "", None),
                "birthdate": self.pick(DATE_STRINGS),
                "deathdate": self.pick(DATE_STRINGS + [None] * 150),
                "dateCreated": self.pick(DATE_STRINGS),
                "identifiers": self.misshape(
                    {
                        **identifiers,
                        "EPI ID": 12,
                        "MRS_UUID": f"person-{self.maybe_id(60)}",
                    }
                ),
                "attributes": self.misshape(attributes),
                "relationships": self.misshape(
                    {"mother": self.some(lambda: self.pick([*ENTITIES, "gone"]), 2)}
                ),
                "addresses": self.some(make_address, 2),
            }
        )

    def event(self) -> dict:
        event_type = self.pick(EVENT_TYPES)
        fields = FORM_VALUES_BY_EVENT_TYPE.get(
            event_type, FORM_VALUES_BY_EVENT_TYPE["Vaccination"]
        )

        def make_answer():
            field = self.pick(list(fields))
            return self.misshape(
                {
                    "formSubmissionField": field,
                    "values": self.some(lambda: self.pick(fields[field]), 2),
                }
            )

        return self.misshape(
            {
                "type": self.one(*["Event"] * 12, "Client", None),
                "eventType": event_type,
                "baseEntityId": self.pick([*ENTITIES, "gone"]),
                "serverVersion": self.version(),
                "eventDate": self.pick(DATE_STRINGS),
                "dateCreated": self.pick(DATE_STRINGS),
                "providerId": self.pick(USERNAMES),
                "locationId": self.pick([*LOCATION_UUIDS, *["Hill", "", None] * 4]),
                "identifiers": {
                    "MRS_UUID": self.one(
                        None, *[f"visit-{self.random.randrange(250)}"] * 5
                    )
                },
                "obs": self.some(make_answer, 7),
            }
        )

    def stored_document(self, index: int) -> dict:
        body = self.one(self.client, self.event, self.event, self.event, self.event)()
        header = self.misshape(
            {
                "_id": self.one(*[f"doc-{index}"] * 20, index),
                "_rev": self.one("1-a", None),
            }
        )
        return {"doc_id": f"doc-{index}", "doc": self.text(header | body)}

    def message(self, message_id: int) -> dict:
        def make_upload(factory):
            header = {
                self.one(
                    "_id", "id", "id", "name"
                ): f"doc-{self.random.randrange(560, 640)}"
            }
            return (
                header | {self.one("_rev", "revision"): f"{message_id}-b"} | factory()
            )

        def make_contact():
            return self.misshape(
                {
                    "uuid": self.one("c1", "c2"),
                    "blocked": self.one(True, None),
                    "stopped": False,
                }
            )

        def make_child_entry():
            names = {name: self.pick(NAMES) for name in ("firstName", "lastName")}
            return self.misshape(
                {"child": names | {"fullName": self.one("Full Name", "", None, None)}}
            )

        def make_sync_payload():
            factories = {
                "clients": self.client,
                "events": self.event,
                "stocks": lambda: {"value": self.one(5, "five")},
            }
            keys = self.one(
                ["clients", "events"], ["clients", "events"], ["stocks"], []
            )
            return self.misshape(
                {key: self.some(lambda: make_upload(factories[key])) for key in keys}
            )

        body_factories = {
            "sync": make_sync_payload,
            "contacts": lambda: self.misshape({"results": self.some(make_contact)}),
            "children": lambda: self.some(make_child_entry),
            "ping": dict,
        }
        channel = self.one("sync", *body_factories)
        return {
            "message_id": message_id,
            "channel": channel,
            "sent_at": self.pick(TIMESTAMPS),
            "body": self.text(body_factories[channel]()),
        }

    def core_record(self, record_id: int) -> dict:
        kind = self.one(
            "client", "client", "event", "event", "action", "alert", "media"
        )
        record = {
            "record_id": record_id,
            "kind": kind,
            "base_entity_id": self.pick([*ENTITIES, None, None]),
        }
        if kind == "client":
            identity_fields = {
                "first_name": self.pick(NAMES),
                "last_name": self.pick(NAMES),
                "unique_id": self.one("Z1234", None),
            }
            return (
                record
                | identity_fields
                | {
                    "relational_id": self.pick([*ENTITIES, "gone"]),
                    "body": self.text(self.client()),
                }
            )
        body = (
            self.event()
            if kind == "event"
            else {self.one("baseEntityId", "entityId"): self.pick(ENTITIES), "n": 1}
        )
        return record | {"body": None if kind == "media" else self.text(body)}

    def encounter(self, encounter_id: int) -> dict:
        encounter_time = self.pick(TIMESTAMPS)
        delay = timedelta(
            days=self.one(0, 0, 0, -1, 7, 8, 36),
            minutes=self.one(0, 29, 30, 60, 91, 121, 1440),
        )
        return {
            "encounter_id": encounter_id,
            "encounter_type": self.one(1, 2, 2, 2, 4, 4, 4, 4, 5, 8, 3),
            "patient_id": self.one(
                self.random.randrange(1, 66), self.random.randrange(1, 6)
            ),
            "location_id": self.one(self.maybe_id(27), self.maybe_id(3)),
            "provider_id": self.maybe_id(12),
            "encounter_datetime": encounter_time,
            "date_created": encounter_time + delay,
            "uuid": f"visit-{self.random.randrange(500)}",
            "voided": self.one(*[0] * 9, 1),
        }

    def observations(self, encounters: list[dict]) -> list[dict]:
        values_by_concept = {
            5089: ("value_numeric", [3.0, 4.5, 4.5, 6.0, 0.0, 50.0, 5000.0, None]),
            162584: (
                "value_numeric",
                [-6.0, -6.1, -3.0, -3.1, -2.0, -2.5, 0.3, 5.0, None],
            ),
            161534: ("value_coded", [1065, 1066, None]),
            159922: ("value_coded", [1065, 1066]),
            1572: ("value_coded", [1588, 1536, 77, None]),
            1396: ("value_coded", [703, 664, 77, None]),
            160636: ("value_boolean", [0, 1, None]),
            163260: ("value_datetime", [TIMESTAMPS[0], datetime(17, 5, 1), None]),
            163531: (
                "value_text",
                [*LOCATION_UUIDS[:5], "Other", "OTHER", "so Raw", None],
            ),
            160632: ("value_text", ["so Elsewhere", None]),
        }
        obs_ids = self.random.sample(range(1, 100_000), 20_000)
        obs_rows = []

        def add_observation(encounter: dict, concept_id: int, **fields) -> int:
            obs_rows.append(
                {
                    "obs_id": obs_ids.pop(),
                    "encounter_id": self.one(
                        *[encounter["encounter_id"]] * 30, None, 9999
                    ),
                    "person_id": self.one(*[encounter["patient_id"]] * 20, 1),
                    "concept_id": concept_id,
                    "location_id": self.one(encounter["location_id"], None),
                    "obs_datetime": self.one(
                        *[encounter["encounter_datetime"]] * 5, self.pick(TIMESTAMPS)
                    ),
                    "date_created": encounter["date_created"],
                    **fields,
                }
            )
            return obs_rows[-1]["obs_id"]

        for encounter in encounters:
            for concept_id in self.random.choices(
                [5089] * 6 + [162584] * 2 + list(values_by_concept),
                k=self.random.randint(0, 4),
            ):
                column, options = values_by_concept[concept_id]
                add_observation(encounter, concept_id, **{column: self.pick(options)})
            for _ in range(
                self.random.randint(0, 3)
                if encounter["encounter_type"] in (4, 5)
                else 0
            ):
                group_id = add_observation(
                    encounter, self.pick([*VACCINE_CONCEPTS, 161534])
                )
                for _ in range(self.one(0, 1, 1, 1, 2)):
                    add_observation(
                        encounter,
                        1418,
                        obs_group_id=group_id,
                        value_numeric=self.one(
                            0.0, 1.0, 1.0, 2.0, 3.0, 1.5, 1e12, None
                        ),
                    )
                    date_given = self.one(
                        *[encounter["encounter_datetime"]] * 4,
                        self.pick(TIMESTAMPS),
                        None,
                    )
                    add_observation(
                        encounter,
                        1410,
                        obs_group_id=self.one(*[group_id] * 9, 0),
                        value_datetime=date_given,
                    )
        return obs_rows

    def person(self, person_id: int) -> dict:
        def make_address():
            return {
                "address2": self.one("Plot 1", "Plot 2", None),
                "address3": self.one("Hill", "Other", "other", None),
                "address4": self.pick([*LOCATION_NAMES, "Nowhere", None]),
                "address5": self.one("Far", None),
                "state_province": self.one("North", None),
                "date_created": self.one(TIMESTAMPS[0], TIMESTAMPS[9], None),
                "voided": self.voided(),
            }

        def make_identifier():
            identifier = self.pick(
                [*REGISTER_IDS, "Z1_mother", "Z2_mother", "Z3_mother"]
            )
            return {
                "identifier": identifier,
                "identifier_type": self.one(17, 17, 17, 18, None),
                "voided": self.voided(),
            }

        def make_name():
            return {
                "given_name": self.pick(NAMES),
                "family_name": self.pick(NAMES[:2] * 4 + NAMES),
                "voided": self.voided(),
            }

        def make_attribute():
            return {
                "attribute_type": self.one(20, 20, 20, 29, None),
                "value": self.pick(REGISTER_IDS),
                "creator": 3,
            }

        month_boundaries = [
            date(2018, 6, 30),
            date(2018, 7, 1),
            date(2017, 7, 31),
            date(2014, 7, 1),
            date(2017, 1, 31),
        ]
        return {
            "person_id": person_id,
            "uuid": f"person-{person_id}",
            "gender": self.one("M", "male", "1", "F", "FEMALE", "2", "U", "", None),
            "birthdate": self.one(*month_boundaries, *month_boundaries[-1:] * 4, None),
            "voided": self.one(*[0] * 9, 1),
            "patient_created": self.one(*TIMESTAMPS[:9], None),
            "names": self.some(make_name),
            "identifiers": self.some(make_identifier),
            "attributes": self.some(make_attribute),
            "addresses": self.some(make_address),
            "relatives": self.some(
                lambda: {
                    "person_a": self.maybe_id(130),
                    "relationship": self.one("Mother", "Father"),
                },
                2,
            ),
        }

    def stock_move(self) -> dict:
        timestamp = self.pick(
            [*TIMESTAMPS[:20], datetime(2019, 6, 30), datetime(2019, 7, 1)]
        )
        return {
            "stock_id": f"move-{self.random.randrange(900)}",
            "vaccine_type_id": self.one("1", "1", "3", "6", "7", " 1", None),
            "transaction_type": self.one(
                "received", "issued", "issued", "loss_adjustment", "Issued", None
            ),
            "providerid": self.pick(USERNAMES),
            "to_from": self.one(
                None,
                None,
                "",
                " padded ",
                'a, "b"',
                "two\nlines",
                "cr\r\nlf",
                "back\\slash",
            ),
            "value": self.one(10, 20, -10, -10, 0, None),
            "date_created": self.one(
                *[self.epoch_millis(timestamp) + self.one(0, 0, -1, 400)] * 12, None
            ),
        }

    def location(self, location_id: int) -> dict:
        return {
            "location_id": location_id,
            "name": self.pick(LOCATION_NAMES),
            "parent_location": self.maybe_id(28),
            "uuid": self.pick(LOCATION_UUIDS),
            "tag_ids": self.some(lambda: self.one(2, 4, 4, 5, 5, 3)),
            "org_unit_uid": self.one(
                "a/b", "a7b", "A7b", "//", f"unit{location_id}", None
            ),
        }

    def worker(self, person_id: int) -> dict:
        def make_membership():
            return {
                "uuid": f"member-{person_id}",
                "voided": self.voided(),
                "team_location_id": self.maybe_id(28),
                "team_role": self.one("Nurse", "Nurse", None),
                "location_ids": self.some(lambda: self.random.randrange(1, 28)),
            }

        return {
            "person_id": person_id,
            "username": (
                "biddemo" if person_id == 2 else self.pick([*USERNAMES[:7], None])
            ),
            "provider_id": 1 if person_id == 2 else self.maybe_id(10),
            "provider_name": self.one(f"Worker {person_id}", "", None, None),
            "names": self.some(
                lambda: {
                    "given_name": self.pick(NAMES),
                    "family_name": self.pick(NAMES),
                },
                2,
            ),
            "memberships": self.some(make_membership),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    builder = _EdgeCaseBuilder(seed)
    encounters = [builder.encounter(i) for i in range(1, 700)]
    messages = [builder.message(i) for i in range(200)]
    photo_paths = [
        f"{folder}{stem}{extension}"
        for stem in REGISTER_IDS[:-1]
        for folder, extension in (
            ("", ".jpg"),
            ("", ".PNG"),
            ("", ".jpg.png"),
            ("", ".jpeg"),
            ("old/", ".jpg"),
        )
    ]
    return {
        "doc_store": [builder.stored_document(i) for i in range(600)],
        "encounters": encounters,
        "obs": builder.observations(encounters),
        "persons": [builder.person(i) for i in range(1, 61)],
        "stock_moves": [
            move
            for _ in range(500)
            for move in [builder.stock_move()] * builder.one(1, 1, 2)
        ],
        "core_records": [builder.core_record(i) for i in range(300)],
        "inbox": messages + builder.random.sample(messages, 40),
        "photo_files": [
            {
                "file_path": path,
                "size_bytes": builder.one(0, 9),
                "modified_at": builder.pick(TIMESTAMPS[:5]),
            }
            for path in builder.random.sample(photo_paths, 60)
        ],
        "locations": [builder.location(i) for i in range(1, 25)],
        "staff": [builder.worker(i) for i in range(1, 14)],
        "concept_names": [
            {
                "concept_name_id": i,
                "concept_id": builder.one(1588, 1536, 703, 664, None),
                "name": builder.one("POSITIVE", "Negative", "At home", "Clinic"),
                "locale": builder.one("en", "en", "en_GB", "fr"),
                "concept_name_type": builder.one("FULLY_SPECIFIED", "SHORT", None),
                "date_created": builder.one(TIMESTAMPS[0], None),
            }
            for i in range(50)
        ],
        "name_pool": [
            {"name_id": i, "name": builder.one(*[f"Pool{i % 40}"] * 9, None)}
            for i in range(50)
        ],
    }
