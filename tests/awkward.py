"""Generate random edge-case tables, constrained only by their declared keys and required columns.

Values are drawn from small pools, so ties and boundary values are common. The data is skewed: one
member, one subdivision and one address each account for about a third of the rows. All data,
including the corrupted payloads, is synthetic.
"""

import html
import json
import random

from tests.support import day

_IDS = ["7", "07", "9", "10", "", "Oak Acres", "7:1", "12", "13"]
_PLACEHOLDERS = [
    "",
    " ",
    "-",
    "   ",
    "NA",
    "🏠🏠",
    "Ditch",
    "ditch",
    "UNKNOWN",
    "0",
    "1 A",
    "～ x",
]
_NUMBERS = ["1", "5", "9", "10", "012", "12", "12A", "12 1/2", "0", "1234567890"]
_NAMES = [
    "Oak",
    "Oaks",
    "Oka",
    "Straße",
    "Peñón",
    "Penón",
    "St",
    "North",
    "A%_*+/~ & <B>",
]
_SPACES = [" "] * 8 + ["  ", "\t", "\xa0", "\u2003", "\x1f", "\n"]
_STATUSES = [200] * 14 + [204, 302, 399, 400, 404, 404, 500, 599, 600, None]
_INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "<html>",
    "{'id': 1}",
    "[1]",
]


def generate_edge_case_tables(seed):
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self):
        parcels = [(self.randrange(60), *self.parcel_fields()) for _ in range(150)]
        sightings = [
            (
                seq,
                *map(self.or_null, (self.member(), self.parent(), self.address())),
                self.time(),
            )
            for seq in self.sample(range(10**6), 600)
        ]
        page_addresses = {
            f"{subdivision_id}:{' '.join(address.upper().split())}": (
                subdivision_id,
                address,
                self.time(),
                self.time(),
            )
            for subdivision_id, address in [
                (self.parent(), self.address()) for _ in range(60)
            ]
        }
        return {
            "api_subdivisions": [
                (
                    key,
                    self.name(),
                    self.time(),
                    self.time(),
                    self.choice([None, day(-7), day(-8)]),
                )
                for key in self.sample(_IDS, 6)
            ],
            "api_addresses": [
                (
                    str(key),
                    self.or_null(self.parent()),
                    self.address(),
                    self.time(),
                    self.time(),
                )
                for key in self.sample(range(150), 100)
            ],
            "page_subdivisions": [
                (key, self.name(), self.time(), self.time())
                for key in self.sample(_IDS, 4)
            ],
            "page_addresses": [
                (key, *values) for key, values in page_addresses.items()
            ],
            "catalog_responses": self.responses(
                40, lambda: self.choice("AAB"), self.catalog
            ),
            "schedule_responses": self.responses(300, self.parent, self.schedule),
            "search_responses": self.responses(80, self.term, self.search),
            "catalog_pages": self.pages(8, lambda: "A", self.dropdown),
            "schedule_pages": self.pages(80, self.parent, self.schedule_page),
            "sightings": sightings + self.choices(sightings, k=60) + sightings[:1] * 40,
            "parcels": parcels + self.choices(parcels, k=20),
            "parcel_reviews": [
                (
                    key,
                    self.member(),
                    self.randrange(70),
                    self.choice([True, False, None]),
                    queued_at,
                )
                for key, queued_at in enumerate(self.time() for _ in range(120))
            ],
        }

    def or_null(self, value):
        return None if self.random() < 0.06 else value

    def time(self):
        return day(
            self.choice([-326, -8, 0, 0, 1, 6, 7, 7, 8, 14, 21, 29, 30, 35, 39]),
            minutes=self.choice([0, 0, 0, 30, 60, 150]),
            microseconds=self.choice([0, 0, 0, 1]),
        )

    def parent(self):
        return self.choice(_IDS + ["7"] * 4 + ["999"])

    def member(self):
        return (
            "9"
            if self.random() < 0.3
            else self.choice(["", "09", *map(str, range(60))])
        )

    def name(self):
        return self.choice(["Oak Acres", "oak acres", "Peña's & Co", " Elm ", ""])

    def address(self):
        if self.random() < 0.4:
            return self.choice(_PLACEHOLDERS + ["5 N Oak St"] * 30)
        words = [
            self.choice(_NUMBERS),
            self.choice(["N", "N", "N", "N.", "north", ""]),
            self.choice(_NAMES),
            self.choice(["St", "St", "St", "Street", "Ave,", "Way St #2", ""]),
        ]
        text = "".join(word + self.choice(_SPACES) for word in words)
        return self.choice([str.strip, str.upper, str])(text)

    def term(self):
        return self.address()[: self.randrange(14)]

    def parcel_fields(self):
        pools = (
            _NUMBERS + [""],
            ["N", "N", " N", ""],
            _NAMES[:5] + [""],
            ["ST", "st", "AVE", ""],
        )
        return [self.or_null(self.choice(pool)) for pool in pools]

    def on_the_wire(self, key):
        return (
            int(key) if key.isdigit() and key[0] != "0" and self.random() < 0.7 else key
        )

    def record(self, **fields):
        if self.random() < 0.03:
            return self.choice([None, 3, "", [fields], json.dumps(fields)])
        if self.random() < 0.05:
            name = self.choice(list(fields))
            fields |= self.choice([{name: None}, {name.upper(): fields.pop(name)}])
        if self.random() < 0.2:
            fields["odd.field"] = self.choice(
                [1.5, True, None, [], {"id": 1, "address": "x"}]
            )
        return fields

    def records(self, make_record):
        return [make_record() for _ in range(self.choice([0, 1, 2, 3, 6]))]

    def catalog(self):
        return self.records(
            lambda: self.record(
                id=self.on_the_wire(self.choice(_IDS[:7])), name=self.name()
            )
        )

    def schedule(self):
        details = self.records(
            lambda: self.record(
                memberId=self.on_the_wire(self.member()), address=self.address()
            )
        )
        if self.random() < 0.05:
            details = self.choice(
                ["", json.dumps(details), {"memberId": 1, "address": "x"}, 0]
            )
        return self.record(
            subdivisionId=self.on_the_wire(self.parent()), scheduleDetails=details
        )

    def search(self):
        def make_result():
            return self.record(
                waterAccountNumber=f"00{self.randrange(30)}",
                completeAddress=self.address() + self.choice(["", ", Town"]),
                subdivisionId=self.on_the_wire(self.parent()),
            )

        return make_result() if self.random() < 0.5 else self.records(make_result)

    def body(self, payload):
        text = json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        if self.random() < 0.85:
            return text
        return self.choice(
            [*_INVALID_PAYLOADS, text[:-1], text + "]", text + text, f"{text},{text}"]
        )

    def responses(self, count, make_key, make_payload):
        rows = [
            (make_key(), self.choice(_STATUSES), self.body(make_payload()), self.time())
            for _ in range(count)
        ]
        return self.landed(rows)

    def pages(self, count, make_key, make_content):
        ignored_markup = "<script>'<h2>Full schedule</h2>'</script><!-- <mat-option>x</mat-option> -->"
        rows = [
            (
                make_key(),
                self.or_null(f"<html>{ignored_markup}{make_content()}</html>"),
                self.time(),
            )
            for _ in range(count)
        ]
        return self.landed(rows)

    def landed(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return [
            (seq, *row) for seq, row in zip(self.sample(range(10**12), len(rows)), rows)
        ]

    def marked_up(self, text):
        escaped = (
            html.escape(text, quote=False)
            .replace("\xa0", "&nbsp;")
            .replace("\n", "<BR>")
        )
        return self.choice(
            ["{}", '<a title="a > b">{}</a><!---->', " <b>{}</b>\n"]
        ).format(escaped)

    def dropdown(self):
        def make_option():
            value_attr = self.choice(
                [f' value="{self.parent()}"'] * 3 + ["", ' data-value="3"']
            )
            return f"<mat-option{value_attr}>{self.marked_up(self.name())}</MAT-OPTION>"

        return "".join(self.records(make_option))

    def schedule_page(self):
        variants = ["&nbsp;Full <i>schedule</i>", "Full Schedule"]
        heading = self.choice(["Full schedule"] * 6 + variants)
        rows = self.records(
            lambda: f"<TR><td>{self.marked_up(self.address())}</td><td>6</td></TR>"
        )
        table = (
            "<table><thead><tr><td>ADDRESS</td></tr></thead><tr><th>Monday</th></tr>"
            f"{''.join(rows)}<tfoot><tr><td>Total</td></tr></tfoot></table>"
        )
        legend = "<table><tr><td>Legend</td></tr></table>"
        return f"{legend}<h3>{heading}</h3>{self.choice([table] * 5 + [table * 2, ''])}"
