"""Generate a small synthetic shop dataset covering the edge cases the table schemas allow.

Includes negative and very large keys, a hot key with a third of the rows, duplicates, nulls in every
nullable field, commit times out of log order, and deliberately malformed messages and CSV lines.
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import date, timedelta

from tests.builders import START, Inbox, to_epoch_days, message
from tests.plain_avro import write_frame
from tidemill.schema import TABLES, Field, Table
from tidemill.sources.registry import parse_record

KEYS = [-5, 0, *range(1, 30), 2**40]
_TEXTS = ["", " ", "Ann", "ann ", 'say "hi", \\', "Жé😀", "null"]
_NAMES = [*_TEXTS, "😀" * 100, "x" * 101]
_AMOUNTS = [0.0, -3.5, 0.125, 1.005, 2.675, 19.99, 0.1 + 0.2, 1e6]
_MALFORMED_VALUES = [
    b"",
    b"  ",
    b"[]",
    b"null",
    b"7",
    b'{"id":1,',
    b"\xff\xfe",
    b'{"payload":{"id":1}}',
    b"{}",
]
_MALFORMED_CELLS = [
    "",
    "x",
    "2.5",
    " 7 ",
    "+007",
    "1e400",
    "NaN",
    "2024-2-30",
    "2024-1-5",
    "9" * 20,
    "a" * 101,
    '"',
    '""',
]


def write_edge_case_data(input_dir: Inbox, seed: int) -> None:
    gen = _EdgeCaseGenerator(seed)
    for table in TABLES:
        input_dir.deliver(f"db_{table.name}", gen.stored_rows(table))
    request_factories = {
        "signup_requests": lambda: (
            gen.maybe(gen.choice(_NAMES)),
            gen.maybe(gen.email()),
        ),
        "cart_lines": lambda: (
            gen.randrange(-3, 60),
            gen.maybe(gen.key()),
            gen.maybe(gen.key()),
            gen.maybe(2),
        ),
        "stock_deltas": lambda: (gen.maybe(gen.key()), gen.maybe(gen.randint(-12, 10))),
    }
    for name, make_fields in request_factories.items():
        input_dir.deliver(
            name,
            gen.with_repeats(
                [(7 * n, *make_fields(), gen.instant()) for n in range(-5, 120)]
            ),
        )
    input_dir.deliver(
        "change_events", gen.with_repeats([gen.change(3 * n) for n in range(-10, 700)])
    )
    positions = [
        (table, partition, offset)
        for table in TABLES
        for partition in range(3)
        for offset in range(80)
    ]
    input_dir.deliver(
        "topic_messages",
        [gen.message(*position) for position in gen.sample(positions, 700)],
    )
    input_dir.deliver(
        "csv_lines",
        [
            line
            for load_id in range(14)
            for table in TABLES
            for line in gen.csv_file(load_id, table)
        ],
    )
    input_dir.deliver("avro_schemas", _REGISTRY)
    input_dir.deliver(
        "avro_messages",
        [gen.avro_message(*position) for position in gen.sample(positions, 400)],
    )


def _schema_json(fields: Sequence[Field], nullable: bool = False) -> str:
    avro_types = {
        field.name: {"bigint": "long", "date": "int"}.get(field.type, field.type)
        for field in fields
    }
    avro_fields = [
        {"name": name, "type": [avro_type, "null"] if nullable else avro_type}
        for name, avro_type in avro_types.items()
    ]
    return json.dumps({"type": "record", "name": "Row", "fields": avro_fields})


# Schemas per table: key, value, evolved value (reordered, nullable and added fields), and an unsupported schema.
_REGISTRY = [
    entry
    for base_id, table in zip(range(10, 50, 10), TABLES, strict=True)
    for entry in [
        (base_id, f"{table.topic}-key", 1, _schema_json(table.fields[:1])),
        (base_id + 1, f"{table.topic}-value", 1, _schema_json(table.fields)),
        (
            base_id + 2,
            f"{table.topic}-value",
            2,
            _schema_json([Field("channel", "string"), *table.fields[::-1]], True),
        ),
        (
            base_id + 3,
            f"{table.topic}-value",
            3,
            _schema_json([Field("picture", "bytes")]),
        ),
    ]
]
_RECORDS = {
    schema_id: parse_record(schema_json) or ()
    for schema_id, _, _, schema_json in _REGISTRY
}


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.1):
        return None if self.random() < null_rate else value

    def with_repeats(self, rows: list) -> list:
        rows += self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def key(self) -> int:
        return 1 if self.random() < 1 / 3 else self.choice(KEYS)

    def email(self) -> str:
        return self.choice(
            ["u{}@example.com", " U{}@Example.com ", "Ü{}@example.com"]
        ).format(self.randrange(150))

    def instant(self):
        """Return a random timestamp, biased towards quarter boundaries and exact one-hour gaps."""
        day = self.choice([0, 90, 91, 182, 200, 274, 335, 340, self.randrange(366)])
        return START + timedelta(days=day, minutes=self.choice([0, 0, 60, 61, 1439]))

    def value(self, field: Field):
        if field.name == "email":
            return self.email()
        return {
            "bigint": self.key,
            "int": lambda: self.randint(-2, 3),
            "double": lambda: self.choice(_AMOUNTS),
            "string": lambda: self.choice(_TEXTS),
            "date": lambda: date(2024, 1, 1)
            + timedelta(self.choice([-20_000, 1, 2, 3, self.randrange(366)])),
        }[field.type]()

    def row(self, table: Table, key: int) -> dict:
        return {field.name: self.value(field) for field in table.fields} | {
            table.key: key
        }

    def stored_rows(self, table: Table) -> list[tuple]:
        keys = (
            range(-3, 150)
            if len(table.foreign_keys) > 1
            else {1, *self.sample(KEYS, 26)}
        )
        return [tuple(self.row(table, key).values()) for key in keys]

    def change(self, seq: int) -> tuple:
        table = self.choice(TABLES)
        key = self.key()
        committed_at = self.instant()

        def make_row_image() -> dict | None:
            # Limit the distinct row images per key so that no-op updates are common.
            gen = _EdgeCaseGenerator(f"{key} {self.randrange(3)}")
            row = {
                name: to_epoch_days(v) if isinstance(v, date) else v
                for name, v in gen.row(table, key).items()
            }
            return self.maybe({name: gen.maybe(value) for name, value in row.items()})

        op = self.choice(["c", "c", "r", "u", "u", "u", "u", "d", None, "t"])
        captured_ms = self.maybe(
            int(committed_at.timestamp() * 1000) + self.randint(-50, 5000)
        )
        schema = self.choice(["public"] * 9 + ["Public"])
        return (
            seq,
            schema,
            table.name,
            key,
            op,
            committed_at,
            captured_ms,
            make_row_image(),
            make_row_image(),
        )

    def message(self, table: Table, partition: int, offset: int) -> tuple:
        key = self.key()
        row = {
            name: str(v) if isinstance(v, date) else v
            for name, v in self.row(table, key).items()
        }
        corrupted_row = row | {
            self.choice([*row, "note"]): self.choice(
                [None, "7", 2.5, 2**63, True, [1], "2024-1-5", 3]
            )
        }
        value = self.choice(
            [
                *[row] * 6,
                corrupted_row,
                corrupted_row,
                None,
                self.choice(_MALFORMED_VALUES),
            ]
        )
        key_variants = [
            *[key] * 9,
            None,
            b'{"id',
            json.dumps({table.key: key}).encode(),
        ]
        return message(
            table, offset, self.choice(key_variants), value, partition, self.instant()
        )

    def avro_message(self, table: Table, partition: int, offset: int) -> tuple:
        def make_frame(subject_suffix: str) -> bytes | None:
            subject_schema_ids = [
                schema_id
                for schema_id, subject, _, _ in _REGISTRY
                if subject == f"{table.topic}-{subject_suffix}"
            ]
            schema_id = self.choice(
                subject_schema_ids if self.random() < 0.8 else list(_RECORDS)
            )
            row = {
                name: self.value(Field(name, field_type))
                for name, field_type, _ in _RECORDS[schema_id]
            }
            encoded = write_frame(
                schema_id,
                _RECORDS[schema_id],
                {name: self.maybe(v, 0.05) for name, v in row.items()},
            )
            return encoded and self.choice(
                [
                    *[encoded] * 12,
                    encoded + b"more",
                    encoded[:-1],
                    encoded[:3],
                    b"\1" + encoded[1:],
                ]
            )

        return message(
            table,
            offset,
            make_frame("key"),
            make_frame("value"),
            partition,
            self.instant(),
        )

    def csv_file(self, load_id: int, table: Table) -> list[tuple]:
        if self.random() < 0.07:
            return []
        error_rate = self.choice([0, 0, 0, 0.05, 0.3])
        header = self.sample([*table.columns, "remark"], len(table.columns) + 1)

        def make_cell(value) -> str:
            if self.random() < error_rate:
                return self.choice([*_MALFORMED_CELLS, "1", "1", "1000"])
            return (
                '"{}"'.format(value.replace('"', '""') or "-")
                if isinstance(value, str)
                else str(value)
            )

        lines = [",".join(header)]
        for row_index in range(self.randrange(1, 8)):
            row = self.row(table, 1000 * (load_id + 1) + row_index)
            row |= {
                key.name: self.choice([1, 1000 * (load_id + 1)])
                for key in table.foreign_keys
            }
            lines.append(",".join(make_cell(row.get(name, "-")) for name in header))
        return [
            (load_id, table.name, line_no, text)
            for line_no, text in enumerate([*lines, ""], 1)
        ]
