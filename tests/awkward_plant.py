"""Generate a small synthetic export folder with a high rate of edge cases.

Timestamps are drawn from a coarse grid, so shared boundaries, nested windows and duplicate keys
are common. Strings and CSV lines are deliberately corrupted.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from millwright.sources.schemas import FEED_SCHEMAS
from tests.samples import Record, write_plant_export

START = datetime(2025, 4, 5)
NOTES = [
    'said "stop", then\nleft',
    "back\\slash\\",
    "#7",
    " two\r\nlines ",
    "😀",
    "～",
    "\t",
]
# Values a lenient cast would accept as timestamps, e.g. a mistyped year or spreadsheet serial date.
LOOK_ALIKE_TIMES = ["20255-03-17 08:00:00", "45733", "250317", "-2025-03-17 08:00:00"]
LOOK_ALIKE_TIMES += ["\x012025-03-17 08:00:00", "2025-03-17\x01"]
BAD_TIMES = [
    None,
    "",
    "unknown",
    "06/04/2025 10:00",
    "2025-02-30 10:00:00",
    "2025-04-06 25:00:00",
]
BAD_TIMES += LOOK_ALIKE_TIMES


class _RecordGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *options: object) -> object:
        return self.random.choice(options)

    def mostly(
        self, default: object, *alternatives: object, share: float = 0.1
    ) -> object:
        return self.pick(*alternatives) if self.random.random() < share else default

    def instant(self) -> datetime:
        jitter = timedelta(microseconds=self.mostly(0, -1, 1, 250_000))
        day_offset = self.mostly(self.random.randrange(3), -400, 9, share=0.03)
        return (
            START
            + timedelta(days=day_offset, minutes=30 * self.random.randrange(48))
            + jitter
        )

    def spelled(self, ts: datetime) -> str | None:
        east_of_utc = (ts + timedelta(hours=1)).isoformat() + "+01:00"
        west_of_utc = (ts - timedelta(minutes=330)).isoformat() + "-05:30"
        text = self.mostly(
            str(ts), f" {ts}\t", f"{ts.isoformat()}Z", east_of_utc, west_of_utc
        )
        return self.mostly(text, *BAD_TIMES, share=0.04)

    def day(self) -> str | None:
        text = f"2025-04-0{self.random.randint(3, 8)}"
        invalid_dates = (None, "", "soon", "45733")
        return self.mostly(
            text, f" {text} ", f"{text} 99:00", *invalid_dates, share=0.25
        )

    def category(self, *values: str) -> str | None:
        value = self.pick(*values)
        return self.mostly(
            value, value.upper(), f" {value} ", f"{value}\t", "", " ", None, share=0.3
        )

    def number(self, mean: float, stddev: float) -> float | None:
        value = round(self.random.gauss(mean, stddev), 3)
        return self.mostly(value, None, math.nan, math.inf, -math.inf, -999.0, 9 * mean)

    def quantity(self, max_value: int) -> int | None:
        return self.mostly(
            self.random.randint(0, max_value), None, 0, 0, 0, -1, 2**31 - 1
        )

    def line(self) -> Record:
        return {
            "factory_id": self.mostly(
                "north", "south", "south", "North", "", None, share=0.3
            ),
            "line_id": self.mostly(
                "press", "lathe", "lathe", "press ", None, share=0.2
            ),
        }

    def comma_list(self, *codes: str) -> str | None:
        entries = [
            self.category(*codes) or "" for _ in range(self.random.randint(0, 6))
        ]
        return self.mostly(",".join(entries), None)

    def reading(self) -> Record:
        line = self.line()
        staff_id = f"op-{self.random.randrange(4) + (8 if line['factory_id'] == 'south' else 0)}"
        agency_id = f"agency-{line['factory_id']}"
        return {
            "timestamp": self.spelled(self.instant()),
            **line,
            "shift": self.category("Morning", "Spät"),
            "product_id": self.mostly("hinge", "x", None, "", "😀", "～", share=0.4),
            "order_id": self.mostly("order-1", "x", None, "", "order-2", share=0.4),
            "planned_qty": self.quantity(100),
            "produced_qty": self.quantity(100),
            "scrap_qty": self.quantity(10),
            "defects_count": self.quantity(3),
            "defect_type": self.category("Burr", "Crack", "Éclat"),
            "cycle_time_s": self.number(12, 2),
            "oee": self.number(0.7, 0.2),
            "availability": self.number(0.9, 0.1),
            "performance": self.number(0.8, 0.1),
            "quality": self.number(0.95, 0.05),
            "machine_state": self.category("Running", "Running", "Stopped"),
            "downtime_reason": self.category("None", "Jam", *NOTES),
            "maintenance_type": self.category("Service"),
            "maintenance_due_date": self.day(),
            "vibration_mm_s": self.mostly(
                self.random.gauss(2.5, 0.2), None, math.nan, 14, share=0.04
            ),
            "temperature_c": self.number(60, 3),
            "pressure_bar": self.number(6, 0.2),
            "energy_kwh": self.number(14, 5),
            "operator_id": self.mostly(staff_id, None, f"{staff_id} ", agency_id),
            "workorder_status": self.category("Released", "Completed"),
        }

    def event(self) -> Record:
        start = self.instant()
        minutes = self.mostly(self.pick(0, 30, 30, 60, 90), -30, 600, 1440, share=0.08)
        duration = (
            timedelta(days=401) if start.year < 2025 else timedelta(minutes=minutes)
        )
        return {
            "event_id": self.mostly(
                f"event-{self.random.randrange(250)}", None, "", share=0.03
            ),
            **self.line(),
            "maintenance_type": self.category("Service", "Repair"),
            "reason": self.category(
                "Unplanned Breakdown", "Belt breakdown", "Routine", *NOTES[:2]
            ),
            "start_time": self.spelled(start),
            "end_time": self.spelled(start + duration),
            "downtime_min": self.mostly(
                minutes, None, -5, 31, 32, 2**31 - 1, share=0.2
            ),
            "technician_id": self.pick("fitter-1", "fitter-2", "Fitter-2", None),
            "parts_used": self.comma_list("Belt", "Seal", "Öl", "Pin"),
            "cost_eur": self.mostly(
                round(self.random.uniform(50, 900), 2), None, 0.0, -1.0, 200.0
            ),
            "outcome": self.category("Fixed", "Stopgap"),
            "next_due_date": self.day(),
        }

    def operator(self) -> Record:
        primary_line = self.line()
        return {
            "operator_id": self.mostly(
                f"op-{self.random.randrange(1, 16)}", None, "", "OP-1"
            ),
            "name": self.category("Noor Example", "Müster, Kim", *NOTES[:2]),
            "factory_id": primary_line["factory_id"],
            "primary_line": primary_line["line_id"],
            "primary_shift": self.pick("Morning", "Morning", "morning", None),
            "skill_level": self.category("Lead", "Trainee"),
            "certifications": self.comma_list("Crane", "Welding"),
            "team": self.category("Heron", "Élan"),
            "hire_date": self.day(),
            "overtime_eligible": self.pick(True, False, None),
            "hourly_rate_eur": self.pick(20.0, 31.5, None, -4.0),
            "reliability_score": self.pick(80.0, 99.5, None),
        }

    def roster_changes(self, count: int) -> list[Record]:
        """Generate changes across three batches, with arrival order independent of change ID."""
        return [
            {
                "change_id": i - 5,
                "arrived_at": START + timedelta(days=self.pick(1, 1.5, 183.09375)),
                "action": self.pick(
                    "upsert", "upsert", "delete", "delete", "Upsert", None
                ),
                **self.operator(),
            }
            for i in range(count)
        ]

    def with_repeats(
        self, rows: list[Record], source_rows: list[Record]
    ) -> list[Record]:
        """Add exact duplicates and single-column variants of ``source_rows``, then shuffle."""
        duplicates = self.random.sample(source_rows, len(source_rows) // 5)
        for row in self.random.sample(source_rows, len(source_rows) // 3):
            column = self.pick(*row)
            duplicates.append({**row, column: self.pick(*source_rows)[column]})
        return self.random.sample(rows + duplicates, len(rows) + len(duplicates))

    def csv_line(self, row: Record) -> str:
        fields = [self.csv_field(value) for value in row.values()]
        fields = self.mostly(fields, fields[:3], [*fields, "surplus", ""], share=0.2)
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.mostly(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        ).writerow(fields)
        return self.mostly(buffer.getvalue().rstrip("\r\n"), "", "   ", ",", share=0.05)

    def csv_field(self, value: object) -> str:
        if isinstance(value, str):
            return value if value.isprintable() and '"' not in value else "a, b"
        text = "" if value is None or not math.isfinite(value) else str(value)
        edge_cases = (
            "12 pcs",
            "12,5",
            "70F",
            "0x1p3",
            "+7",
            "1e3",
            ".5",
            "9" * 12,
            "yes",
            "TRUE",
        )
        return self.mostly(text, *edge_cases, share=0.03)

    def csv_lines(self) -> list[Record]:
        lines = []
        generators = {
            "readings": self.reading,
            "events": self.event,
            "roster": self.operator,
        }
        for feed, make_row in generators.items():
            columns = FEED_SCHEMAS[feed].names
            headers = {
                "plain": columns,
                "upper case": [name.upper() for name in columns],
                "quoted": [f'"{name}"' for name in columns],
                "longer": [*columns, ""],
                "shorter": columns[:4],
                "swapped": [columns[1], columns[0], *columns[2:]],
                "blank": [""],
                "_absent": None,
            }
            for variant, header in headers.items():
                file = {"file_name": f"{feed}/{variant}.csv", "feed": feed}
                data_lines = [
                    self.csv_line(make_row()) for _ in range(self.pick(0, 3, 40, 40))
                ]
                lines += [
                    {**file, "line_no": n, "line_text": t}
                    for n, t in enumerate(data_lines, 2)
                ]
                if header is not None:
                    lines.append({**file, "line_no": 1, "line_text": ",".join(header)})
        unknown_feed_file = {"file_name": "notes/other.csv", "feed": "notes"}
        return lines + [
            {**unknown_feed_file, "line_no": n, "line_text": f"a,{n}"} for n in (1, 2)
        ]


def write_edge_case_plant(folder: Path, seed: int) -> str:
    """Write all tables of an export folder and return its path."""
    generator = _RecordGenerator(seed)
    readings = [generator.reading() for _ in range(900)]
    events = [generator.event() for _ in range(160)]
    roster = [generator.operator() for _ in range(30)]
    return write_plant_export(
        folder,
        production_readings=generator.with_repeats(readings, readings),
        maintenance_events=generator.with_repeats(events, events),
        operator_roster=generator.with_repeats(roster, roster),
        reading_updates=generator.with_repeats(
            [generator.reading() for _ in range(60)], readings[:150]
        ),
        event_updates=generator.with_repeats(
            [generator.event() for _ in range(20)], events[:40]
        ),
        roster_updates=generator.with_repeats(
            [generator.operator() for _ in range(5)], roster[:10]
        ),
        csv_lines=generator.csv_lines(),
        roster_changes=generator.roster_changes(200),
    )
