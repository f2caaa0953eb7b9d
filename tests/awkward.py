"""Synthetic tables with far more dirty values, ties and skew than real data.

The corrupted text, addresses and phone numbers here are invented for the tests.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta

from careworth.sources.datasets import DATASETS

_MISSING_VALUES = [
    None,
    "",
    " ",
    "N/A",
    "NULL",
    " NULL ",
    "-",
    "Not Available",
    "not available",
    "\tNA",
]
_MALFORMED_NUMBERS = (
    "1,200 12% 1d 0x1p3 inf NaN 1e999 1_0 \N{FULLWIDTH DIGIT THREE} .".split()
)
_PADDING = [" ", "\t", "\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]
_NAMES = [
    "General",
    " Mercy, Inc. ",
    'St "Jo"',
    "Back\\slash\\",
    "Two\nLines",
    "Three\r\n\r\nLines",
    "100% Care",
    "a_b",
    "CLÍNICA",
    "医院",
    "#1 Care",
    '"',
    "'; --",
]
_DATES = (
    "01/02/2022 01-02-2022 2022-01-02 12/31/2020 02/30/2022 1/2/2022 01/02-2022".split()
)
_MEASURES = {
    "spending": {"MSPB-1": "0.8 .9 1 1.0 1.10 1.125 1.25 0 -1".split(), "X": ["9"]},
    "survey": {
        f"H_{topic}_STAR_RATING": ["1", "2.", "+3", "4", "5e0"]
        for topic in ("HSP_RATING", "RECMND", "QUIET")
    },
    "readmission": {
        "Hybrid_HWR": ["12", "14", "14.5", "15", "16", "20"],
        "MSPB-1": ["-3"],
    },
    "infection": {
        f"HAI_{infection_type}_{metric}": ["0", "0.25", "0.5", "1", "2", "8"]
        for infection_type in (1, 6, 7)
        for metric in ("SIR", "NUMERATOR", "EXPECTED")
    },
}


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int, hospitals: int) -> None:
        super().__init__(seed)
        self.ids = [f"{i % 3}{i:09}" for i in range(hospitals)] + ["12F", "12f", "7"]

    def dirty(self, text: str) -> str | None:
        """Return the text, occasionally padded with whitespace or replaced by a missing value."""
        pad = self.choice(_PADDING)
        return self.choices(
            [text, pad + text, text + pad, self.choice(_MISSING_VALUES)], [40, 1, 1, 3]
        )[0]

    def hot(self, values: list[str]) -> str:
        """Sample with skew: the first value a third of the time, otherwise a uniform choice."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def facility(self) -> str | None:
        base_id = self.hot(self.ids)
        variants = [
            base_id,
            f"{base_id}.0",
            base_id.lstrip("0"),
            f"{base_id}.00",
            ".0",
            "NA.0",
        ]
        return self.dirty(self.choices(variants, [160, 16, 8, 2, 1, 1])[0])

    def figure(self, values: list[str]) -> str | None:
        return self.dirty(
            self.choice(_MALFORMED_NUMBERS if self.random() < 0.05 else values)
        )

    def hospital(self) -> dict:
        fields = {
            "facility_name": self.choice(_NAMES),
            "address": f"{self.randrange(150)} {self.choice(['Elm St', 'ELM ST'])}",
            "city": "Ashby",
            "state": self.hot(["TX", "NY", "CA", "OH", "PR", "tx", "ZZ"]),
            "zip_code": self.choice(["00501", "00502"]),
            "county": self.hot(["Lake", "Hill"]),
            "phone": self.hot(
                [f"(555) 010-{line:04}" for line in range(120)] + ["555-0100"] * 30
            ),
            "hospital_type": self.hot(["Acute Care", "Children's", "Psychiatric"]),
            "ownership": self.choice(["Public", "Nonprofit, Other"]),
            "emergency_services": "Yes",
        }
        row = {name: self.dirty(text) for name, text in fields.items()}
        row["facility_id"] = self.facility()
        return {**row, "overall_rating": self.figure(list("123459"))}

    def measure(self, dataset: str) -> dict:
        measure_id, values = self.choice(list(_MEASURES[dataset].items()))
        value = self.figure(values)
        return {
            "facility_id": self.facility(),
            "measure_id": self.dirty(
                measure_id.lower() if self.random() < 0.03 else measure_id
            ),
            "score": value,
            "star_rating": value,
            "completed_surveys": self.figure(["0", "30", "500", "-5"]),
            "denominator": self.figure(["0", "25", "4000"]),
            "compared_to_national": self.dirty(self.choice(["Better", "Worse"])),
            "footnote": self.choice([None] * 20 + _NAMES),
            "start_date": self.dirty(self.hot(_DATES)),
            "end_date": self.dirty(self.hot(_DATES)),
        }

    def feed(self, revisions: list[dict]) -> list[dict]:
        """Add IDs and timestamps with ties and boundary values, then duplicate some revisions."""
        events = []
        for revision_id, revision in enumerate(revisions, start=1):
            published_at = datetime(
                2023, self.randint(1, 12), self.choice([1, 1, 2, 9])
            )
            published_at -= timedelta(microseconds=self.choice([0, 0, 1]))
            delay = timedelta(
                days=self.choice([0, 7, 90]), microseconds=self.choice([0, 1])
            )
            timestamps = {
                "received_at": published_at + delay,
                "published_at": published_at,
            }
            if self.random() < 0.04:
                timestamps["published_at"] = None
            events.append({"revision_id": revision_id, **timestamps, **revision})
        return events + self.sample(events, len(events) // 10) + events[:1] * 50

    def delivery(self) -> dict:
        dataset = self.choice(DATASETS)
        columns = [name for name in dataset.headers if self.random() > 0.04]
        if self.random() < 0.3:
            self.shuffle(columns)
        header = [dataset.headers[name] for name in columns]
        if self.random() < (0.5 if dataset.repairs_key_header else 0.05):
            header[0] = self.choice(["", " ", "Unnamed: 0"])
        header += self.choice([[], [], ["Notes"], [header[-1]], ["Two\nLines"]])
        records = [header]
        for _ in range(self.randrange(6)):
            row = (
                self.hospital()
                if dataset.name == "roster"
                else self.measure(dataset.name)
            )
            fields = [row.get(name) for name in columns] + ["spare", "", ""]
            records.append(
                fields[: len(header) + self.choice([0] * 8 + [-2, 1, -len(header)])]
            )
        buffer = io.StringIO()
        newline = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator=newline, quoting=quoting).writerows(records)
        content = (
            self.choice(["", "", "\N{BYTE ORDER MARK}", newline]) + buffer.getvalue()
        )
        malformed = self.choice(
            [None, "", "\r\n\n", "\N{BYTE ORDER MARK}", "<html>Try later</html>"]
        )
        return {
            "dataset": self.choices([dataset.name, None, "imaging"], [20, 1, 1])[0],
            "file_name": f"extract_{self.randrange(5)}.csv",
            "content": self.choices(
                [content, content.removesuffix(newline), malformed], [6, 3, 1]
            )[0],
        }


def generate_edge_case_tables(
    seed: int = 0, hospitals: int = 200
) -> dict[str, list[dict]]:
    """Generate rows for all ten tables. About a third of the facility IDs are a single hot key."""
    generator = _EdgeCaseGenerator(seed, hospitals)
    measure_tables = {
        f"{name}_measures": [
            generator.measure(name) for _ in range(3 * hospitals * len(measures))
        ]
        for name, measures in _MEASURES.items()
    }
    revised_datasets = [generator.choice(list(_MEASURES)) for _ in range(5 * hospitals)]
    change_types = generator.choices(
        ["upsert", "delete", "UPSERT", None], [12, 4, 1, 1], k=2 * hospitals
    )
    repeated_hospital = generator.hospital()
    source_files = [generator.delivery() for _ in range(150)]
    search_terms = [
        None,
        "",
        "  ",
        " GENERAL\t",
        "%",
        "_",
        "\\",
        '"',
        "clínica",
        "clinica",
        "\n",
    ]
    return {
        "hospital_roster": [generator.hospital() for _ in range(3 * hospitals)]
        + [repeated_hospital] * 3,
        **measure_tables,
        "source_files": source_files + source_files[:10] + source_files[:1] * 60,
        "measure_revisions": generator.feed(
            [
                {**generator.measure(name), "dataset": generator.dirty(name)}
                for name in revised_datasets
            ]
        ),
        "roster_revisions": generator.feed(
            [
                generator.choice([repeated_hospital, generator.hospital()])
                | {"facility_id": generator.facility(), "change_type": change_type}
                for change_type in change_types
            ]
        ),
        "dashboard_views": [
            {
                "state": generator.choice([None, None, "", "TX", " TX", "XX"]),
                "ownership": generator.choice([None, "", "Public"]),
                "hospital_type": generator.choice([None, None, "Children's"]),
                "search_text": search_term,
            }
            for search_term in search_terms * 3
        ],
        "report_selections": [
            {
                "facility_id": generator.choice(
                    [None, "", generator.facility(), generator.facility()]
                ),
                "state": generator.choice([None, "", "TX", "NY", "XX"]),
            }
            for _ in range(hospitals)
        ],
    }
