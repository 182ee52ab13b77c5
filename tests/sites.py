"""Generate tracker sites for tests. All data is synthetic, including the malformed text."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from backlog_gate.schemas import ISSUE_FIELDS
from backlog_gate.sources.tracker import TABLE_SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
MONDAY = datetime(2025, 6, 30, tzinfo=UTC)

NULL_VALUES = [None, "", "N/A", "null", "nan", "#N/A N/A"]
INVALID_NUMBERS = [
    "2020-01-01",
    "1d",
    "0x1p-1",
    "0,5",
    "inf",
    "1e999",
    "\t1",
    "1\n",
    ".",
    "１",
]
WORDS = (
    "the a cache Cache login times out some stuff maybe v2 build 8a3f7230 regression Überlauf "
    'ТЕСТ 砂梯 🔥 é "quoted" a,b back\\slash\\ #hash 𝓥ector ７'
).split()
WORD_SEPARATORS = [" "] * 8 + [
    "  ",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "\x1f",
    "\xa0",
    "\u3000 ",
    "\u200b",
    "\x85",
]


def write_rows(
    data_dir: Path, table: str, rows: list[tuple], name: str | None = None
) -> None:
    """Write rows as a Parquet file with the schema of one of the tracker's tables."""
    columns = [column.split() for column in TABLE_SCHEMAS[table].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / f"{name or table}.parquet"
    )


def write_empty_site(data_dir: Path) -> str:
    """Write an empty Parquet file for each tracker table."""
    for table in TABLE_SCHEMAS:
        write_rows(data_dir, table, [])
    return str(data_dir)


def write_edge_case_site(data_dir: Path, seed: int = 7) -> str:
    """Write small tables with frequent ties, duplicates, missing values and malformed data."""
    for table, rows in EdgeCaseSiteGenerator(seed).tables().items():
        write_rows(data_dir, table, rows)
    return str(data_dir)


class EdgeCaseSiteGenerator:
    """Generates table rows from low-cardinality values to force ties and key collisions."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        """Generate all tables, each with its rows in random order."""
        export = self.export()
        updates = [(i, self.time(), *self.update(export)) for i in self.ids(500)]
        tables = {
            "issue_export": export,
            "issue_updates": updates + self.random.choices(updates, k=80),
            "export_files": [
                (i, f"exports/page {i % 20}.csv", self.time(), self.export_file())
                for i in self.ids(60)
            ],
            "issue_scores": [
                (i, self.key(), self.score(), self.score(), self.score())
                for i in self.ids(1200)
            ],
            "criticality_signal": self.signal(),
            "specificity_signal": [(key, 7.0, *rest) for key, *rest in self.signal()],
            "volatility_signal": self.signal(),
            "selection_rows": self.selections(),
            "stage_files": self.stage_files(),
            "gate_policies": self.policies(),
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def usually(self, default, *edge_cases, share: float = 0.08):
        return (
            self.random.choice(edge_cases) if self.random.random() < share else default
        )

    def ids(self, n: int) -> list[int]:
        """Generate unique, non-contiguous IDs, including negative and very large values."""
        starts = [-40, 65_000, 2**33, 2**62]
        return [self.random.choice(starts) + 3 * i for i in range(n)]

    def time(self) -> datetime:
        """Generate a timestamp on or near a week boundary, leaving one week in the range empty."""
        week = timedelta(weeks=self.random.choice([0, 1, 4]))
        return (
            MONDAY
            + week
            + timedelta(seconds=self.random.choice([-1, 0, 3600, 3601, 90_000]))
        )

    def key(self) -> str | None:
        edge_cases = ["A-1", "A-1", "A-1", "a-1", "A-1 ", "Ａ-1", "𝓐-1", *NULL_VALUES]
        return self.usually(f"A-{self.random.randrange(1100)}", *edge_cases, share=0.04)

    def summary(self) -> str | None:
        words = self.random.choices(WORDS, k=self.random.randint(4, 25))
        words.append(f"word{self.random.randrange(2000)}")
        text = "".join(self.random.choice(WORD_SEPARATORS) + word for word in words)
        edge_cases = [
            "x" * 29,
            "x" * 30,
            " " * 40,
            "🔥" * 29,
            "🔥" * 30,
            " y" * 15 + " \n",
            *NULL_VALUES,
        ]
        return self.usually(text, *edge_cases)

    def issue(self) -> tuple:
        created = str(self.random.randrange(95, 130))
        updated = str(
            int(MONDAY.timestamp()) + self.random.choice([-1, 0, 0, 86_400, 700_000])
        )
        priority = self.random.choice(
            ["Blocker", "Critical", "Major", "Major", "Minor", "Trivial"]
        )
        return (
            self.usually(str(self.random.randrange(2500)), *NULL_VALUES),
            self.key(),
            self.usually(
                "BIG",
                "small",
                "Small",
                "a/b=c",
                "砂" * 120,
                " ",
                *NULL_VALUES,
                share=0.25,
            ),
            self.usually(
                created,
                "1e2",
                " 100 ",
                "100.",
                "-0",
                "0",
                "+.5",
                *INVALID_NUMBERS,
                *NULL_VALUES,
            ),
            self.usually(
                updated,
                f"{updated}.5",
                "-1",
                "0",
                "4102444800",
                *INVALID_NUMBERS,
                *NULL_VALUES,
            ),
            self.usually(
                f"Type {self.random.randrange(13)}", "Unknown", "type 1", *NULL_VALUES
            ),
            self.usually(f"Status {self.random.randrange(13)}", *NULL_VALUES),
            self.usually(priority, "major", "Major ", "High", *NULL_VALUES),
            self.summary(),
            self.usually(
                None, '"', "\\", " ", "\r", "\ufeff", "text", *NULL_VALUES, share=0.3
            ),
        )

    def export(self) -> list[tuple]:
        issues = [self.issue() for _ in range(1300)]
        issues += self.random.choices(issues, k=100)
        return [(i, *issue) for i, issue in zip(self.ids(len(issues)), issues)]

    def update(self, export: list[tuple]) -> tuple:
        """Generate an update, sometimes reusing an exported key and its summary plus a newline."""
        fields = list(self.issue())
        exported = self.random.choice(export)[1:]
        key_idx = ISSUE_FIELDS.index("issue_key")
        summary_idx = ISSUE_FIELDS.index("summary")
        if self.random.random() < 0.3:
            fields[key_idx], fields[summary_idx] = (
                exported[key_idx],
                f"{exported[summary_idx]}\n",
            )
        return tuple(fields)

    def score(self) -> str | None:
        value = f"{self.random.randrange(41) / 40}"
        return self.usually(
            value, " .5 ", "25e-2", "-0.0", "-3", "7", *INVALID_NUMBERS, *NULL_VALUES
        )

    def signal(self) -> list[tuple]:
        edge_cases = [None, float("nan"), float("inf"), -float("inf"), 1.5]
        rows = [
            (
                self.key(),
                self.usually(self.random.randrange(21) / 20, *edge_cases),
                self.time(),
            )
            for _ in range(1200)
        ]
        return rows + self.random.choices(rows, k=50)

    def selections(self) -> list[tuple]:
        sizes = {
            "a.d/long.v2.csv": 620,
            "no extension": 50,
            "x/.hidden": 49,
            "ends./": 1,
            "b.": 70,
        }
        names = [name for name, size in sizes.items() for _ in range(size)]
        rows = []
        for i, name in zip(self.ids(len(names)), names):
            edge_cases = [
                "1.5",
                " 9 ",
                "1e1",
                *NULL_VALUES,
                *(INVALID_NUMBERS if name == "b." else []),
            ]
            rank = self.usually(str(self.random.randrange(60)), *edge_cases, share=0.3)
            rows.append((i, name, rank, self.key()))
        return rows

    def csv(self, records: list) -> str:
        """Serialise records as CSV, mixing all supported styles with occasional malformed rows."""

        def format_field(value: str | None) -> str:
            value = value or ""
            needs_quotes = value.startswith('"') or set(value) & set(",\r\n")
            if needs_quotes or self.random.random() < 0.2:
                return '"' + value.replace('"', '""') + '"'
            return value

        lines = [
            ",".join(
                map(format_field, self.usually(row, row[:-1], row[:1], [*row, "", ""]))
            )
            for row in records
        ]
        if self.random.random() < 0.2:
            bad_line = self.random.choice(
                ['"closed"early', 'a,"never closed', "," * 12 + "extra"]
            )
            lines.insert(self.usually(len(lines), len(lines) // 2, share=0.5), bad_line)
        line_endings = ["\n", "\n", "\r\n", "\r", "\n\n", "\n \t\xa0\r\n"]
        text = "".join(line + self.random.choice(line_endings) for line in lines)
        return self.usually(
            text, "\ufeff" + text, text.rstrip("\r\n"), "\n" + text, share=0.5
        )

    def export_file(self) -> str:
        return self.csv(
            [self.issue() for _ in range(self.random.choice([0, 1, 5, 40, 70]))]
        )

    def stage_files(self) -> list[tuple]:
        headers = {
            "scorer_input": ["req_id", "system", "class", "source", "issue_key"],
            "criticality": ["req_id", "C", "criticality", "c"],
            "specificity": ["req_id", "S", "S_final_sys", "S"],
            "volatility": ["req_id", "volatility_score"],
            "scores": ["issue_key", "C", "S", "V"],
            "notes": ["anything"],
        }
        files = []
        for run_id in range(40):
            for kind, names in headers.items():
                header = [
                    self.usually(name, name.swapcase(), "", "NA") for name in names
                ]
                self.random.shuffle(header)
                n_records = self.random.choice([0, 1, 2, 3, 8, 8])
                records = [
                    [self.cell(name) for name in header] for _ in range(n_records)
                ]
                if self.random.random() < 0.92:
                    text = self.usually(
                        self.csv([header, *records]), "", " \n", share=0.04
                    )
                    files.append((len(files), run_id, kind, f"{kind}.csv", text))
        return files

    def cell(self, column: str) -> str | None:
        if column in ("req_id", "issue_key"):
            return self.usually(
                f"A-{self.random.randrange(4)}", "two\nlines", *NULL_VALUES
            )
        return self.usually(self.score(), "1", " -2 ", share=0.3)

    def policies(self) -> list[tuple]:
        quantile = {
            "rule": "LOCKED_GATE_V2",
            "S_min_quantile": " 3e-1 ",
            "V_max_quantile": 0.7,
        }
        texts = [
            "{}",
            "",
            "null",
            "[{}]",
            "{} {}",
            "{'S_min': 1}",
            '{"rule": 1}',
            '{"S_min": null}',
            '{"S_min": true}',
            '{"S_min": [0.5]}',
            '{"S_min": "x", "S_min": 0.5, "V_max": "0.5", "S_min_quantile": "ignored"}',
            json.dumps(quantile),
            json.dumps(
                quantile
                | {"S_min_quantile": 0, "V_max_quantile": 1, "C_min": "ignored"}
            ),
            json.dumps(quantile | {"V_max_quantile": 1.01}),
            json.dumps({"nested": quantile, "c_min": 9, "C_min": 0.5}),
        ]
        return [(f"policy/{i}", text) for i, text in enumerate(texts)]
