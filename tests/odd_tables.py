"""Small tables of edge-case rows. All values, including the corrupt ones, are synthetic test data.

Rows are sampled from short value lists to produce duplicate keys, frequent ties and combinations of defects.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reviewmart import model
from reviewmart.functions.dates import OPEN_END
from reviewmart.sources.table import Table

NAN, INF = float("nan"), float("inf")

PRODUCTS = [*(f"P{n}" for n in range(14)), "p1", " P1", "Pé", "P\uff5e", "P\U0001f45f"]
REVIEWER_IDS = [*(f"U{n}" for n in range(9)), "u1", "U1 ", "", "U~1"]
BRANDS = [
    "Acme",
    "ACME ",
    "ac-me",
    "Ácme",
    "Élan",
    "***",
    "Unknown",
    "xGENERICx",
    "Not Mapped",
    "B, Ltd",
]
CATEGORIES = ["Shoes", "shoes", "Bags, Big", "Not Mapped", "\uff5e", "\U0001f45f", ""]
DELIVERIES = [
    datetime(2023, 1, 2, 6, tzinfo=UTC),
    datetime(2023, 2, 1, 23, 30, tzinfo=UTC),
    datetime(2023, 3, 12, 2, 30, 0, 500, tzinfo=UTC),
    datetime(2023, 10, 1, tzinfo=UTC),
    datetime(2023, 11, 5, 9, 30, tzinfo=UTC),
]
DAYS = [
    date(2021, 12, 31),
    *(date(2022, 1, n) for n in (1, 2, 5, 9)),
    date(2022, 4, 1),
    date(2023, 1, 3),
]

TEXTS = [
    None,
    "",
    " ",
    "plain",
    "N/A",
    "nan",
    "null ",
    "***",
    "! a",
    "\tCafé #1!\n",
    '"',
    '""',
    '"a"',
    'say "hi", twice',
    "a\\",
    '\\"',
    "\\n",
    "one\ntwo",
    "one\r\ntwo",
    "one\rtwo",
    "\n",
    "\r",
    "#first",
    "\u2003wide\xa0",
    "\x1cfield\x85",
    "\u200bzero",
    "\ufeffmark",
    "nul\x00byte",
    "\U0001f45f ok",
    ",",
    '",',
    ',"',
    '"\n"',
    "it's, ok",
    " edge ",
    "long " * 3000,
]
VOTE_LISTS = [
    None,
    "",
    "[]",
    "[ ]",
    "[1]",
    " [2,\t3]\n",
    "[1, 2, 3]",
    "[-1, 2]",
    "[5, 2]",
    "[-0, 0]",
    "[1.5, 2]",
    "[1e2]",
    "[01]",
    "[+1]",
    "[1,]",
    "[,]",
    "[null]",
    '["1"]',
    "[1] x",
    "[1 2]",
    "[[1]]",
    "[1, ",
    "[\u0661]",
    "[9223372036854775807, -9223372036854775808]",
    "[9223372036854775808]",
    "[-9223372036854775809]",
    "[1000000000000000000, 9223372036854775799]",
    "[10000000000000000000]",
]
NUMBERS = [
    None,
    "",
    " ",
    "5",
    "5.",
    ".5",
    "+5",
    "-5",
    "-0",
    "0",
    " 9.5 ",
    "\t9.5",
    "9.5\n",
    "1.2e2",
    "1E+2",
    "1e",
    "1e999",
    "$5",
    "$1,299.50",
    "4,5",
    "5d",
    "5f",
    "5 - 9",
    "1.2.3",
    ".",
    "NaN",
    "Infinity",
    "0x10",
    "1_0",
    "\u0665",
    "N/A",
]
INTEGERS = [
    None,
    "",
    "+1641000000",
    " 1641000000 ",
    "01641000000",
    "-1",
    "1641000000.0",
    "\t1",
    "1\n",
    "1e3",
    "soon",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
]
REVIEW_DATES = [
    None,
    "",
    "1 2, 2022",
    "01 02, 2022",
    "02 29, 2020",
    "02 29, 2021",
    "13 1, 2022",
    "0 1, 2022",
    "1 1, 0001",
    "1 1, 0000",
    "10 10, 1582",
    "12 31, 9999",
    "1 1, 22",
    "1 1,2022",
    " 1 1, 2022",
    "1 1, 2022\n",
    "2022-01-01",
    "001 1, 2022",
]
RATINGS = [
    None,
    NAN,
    INF,
    -INF,
    1e19,
    1e15,
    -0.0,
    0.0,
    0.4,
    0.5,
    -0.5,
    2.5,
    2.4,
    5.4,
    5.5,
    10.0,
    -1.0,
]
CATEGORY_LISTS = [
    None,
    "",
    "nan",
    "[]",
    "[[]]",
    "[[], ['Late']]",
    "['Flat']",
    "[['']]",
    "[[' ']]",
    "[['N/A']]",
    "junk",
    "[['Cut",
    "[['A'], [1]]",
    "[['A', None]]",
    "[['A', null]]",
    "[['A',]]",
    "[['A']] x",
    "[['A\nB']]",
    "[['\\xe9']]",
    " [ [ 'Shoes' ,\n'Boots' ] ] ",
    "[[\"Men's\", 'Hats']]",
    "[['12\" \\'Wide\\'']]",
    '[["It\\\'s"]]',
    "[['Caf\\u00e9\\t\\\\']]",
    "[['A > B'], ['A', 'B'], ['A', 'B', 'C']]",
]
RANK_MAPS = [
    None,
    "None",
    "{}",
    "{'Shoes': 1}",
    "{'Shoes': 2, \"Men's\": -7}",
    "{'Bags, Big': 3}",
    "{'': 0}",
    "{'Shoes': '1'}",
    "{'Shoes': 1.0}",
    "{'Shoes': 1,}",
    "{'Shoes': 9223372036854775808}",
    "{Shoes: 1}",
    "{'Shoes': null}",
    "[{'Shoes': 1}]",
    "{'Shoes",
]
MALFORMED_LINK_MAPS = [
    None,
    "{}",
    "{'also_bought': 'P1'}",
    "{'also_bought': ['P1', 2]}",
    "{'also_bought': ['P",
]
MALFORMED_RECORDS = [
    "",
    '"',
    '1,"cut off',
    '1,a"b,c',
    '1,"a"b,c',
    '1, "a",c',
    "1,a\nb,c",
    "1,a\r",
    '1,"a"\n',
]
TINY_RECORDS = [" ", '""', ",", "#", "7", '"\n"', ",,,,,,,,,", ",,,,,,,,,,"]


def to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table with the given schema, making every column nullable."""
    arrow_schema = pa.schema(
        (field.name, to_arrow_type(field.dataType)) for field in schema
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], arrow_schema
    )


def write_table(
    data_dir: Path, table: Table, rows: Iterable[Sequence], part: str = ""
) -> None:
    """Write rows as a Parquet table in ``data_dir``, or as an additional ``part`` file of that table."""
    path = data_dir / f"{table.name}.parquet"
    if part:
        path.mkdir(exist_ok=True)
        path /= f"{part}.parquet"
    pq.write_table(to_arrow_table(table.schema, rows), path)


class EdgeCaseRowGenerator:
    """Generate rows for every input table, deterministically for a given seed."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def tables(self) -> dict[Table, list[tuple]]:
        return {
            model.RAW_REVIEWS: self._with_copies(
                (n, *self._review(), self._pick(DELIVERIES)) for n in range(900)
            ),
            model.RAW_PRODUCTS: [
                (n, *self._product(), self._pick(DELIVERIES)) for n in range(400)
            ],
            model.REVIEW_RECORDS: self._records(
                [n, *self._review_text()] for n in range(400)
            ),
            model.PRODUCT_RECORDS: self._records(self._product() for _ in range(120)),
            model.STORED_PRODUCTS: self._with_copies(
                self._version() for _ in range(90)
            ),
            model.STORED_FACTS: self._with_copies(self._fact() for _ in range(400)),
            model.STORED_DATES: [
                (f"{day:%Y%m%d}", day, day.year, day.month, f"{day:%Y-%m}")
                for day in (*DAYS[:3], *DAYS[4:], date(2020, 6, 15))
            ],
            model.STORED_CATEGORIES: [
                (1, "Shoes"),
                (2, "Shoes"),
                (3, None),
                (4, ""),
                (5, "Unused"),
            ],
            model.STORED_REJECTS: self._with_copies(
                self._reject(n) for n in range(500)
            ),
            model.REVIEW_CHUNKS: self._uploads(
                self._records([n, *self._review_text()] for n in range(400))
            ),
            model.PRODUCT_CHUNKS: self._uploads(
                self._records(self._product() for _ in range(120))
            ),
        }

    def write(self, data_dir: Path) -> Path:
        for table, rows in self.tables().items():
            write_table(data_dir, table, rows)
        return data_dir

    def _mostly(
        self,
        typical_values: Sequence,
        edge_cases: Sequence,
        edge_case_rate: float = 0.15,
    ):
        return self._pick(
            edge_cases if self._random.random() < edge_case_rate else typical_values
        )

    def _with_copies(self, rows: Iterable[tuple]) -> list[tuple]:
        rows = list(rows)
        return rows + self._random.choices(rows, k=len(rows) // 8)

    def _review(self) -> list:
        return [
            self._mostly(REVIEWER_IDS[:3], [*REVIEWER_IDS, None, "N/A"], 0.4),
            self._mostly(
                PRODUCTS[:4], [*PRODUCTS, None, "", "Q1", "Q2", "unlisted"], 0.4
            ),
            self._mostly(["Sam"], TEXTS),
            self._mostly(["[0, 0]", "[1, 2]", "[2, 2]"], VOTE_LISTS),
            self._mostly(["fine"], TEXTS, 0.3),
            self._mostly([1.0, 1.0, 2.0, 4.0, 5.0], RATINGS),
            self._mostly(["ok"], TEXTS),
            self._mostly(["1641000000"], INTEGERS),
            self._mostly(
                [f"{day:%m} {day.day}, {day.year}" for day in DAYS], REVIEW_DATES
            ),
        ]

    def _review_text(self) -> list:
        fields = self._review()
        fields[5] = self._mostly(["1.0", "4", "4.5"], NUMBERS, 0.3)
        return fields

    def _reject(self, index: int) -> tuple:
        fields, day = self._review(), self._pick(DAYS)
        fields[7] = self._mostly(
            ["1641000000.0", "1641000000.000", fields[7]], ["1.50", "1.", ".0", "1.0 "]
        )
        fields[8] = self._mostly(
            [f"{day}", f"{day:%m} {day.day} {day.year}", fields[8]],
            ["2021-02-30", "2022-1-1"],
        )
        return (
            index,
            *fields,
            datetime(2022, 12, 1, tzinfo=UTC)
            + timedelta(hours=self._pick([-1, 0, 23, 24, 900])),
        )

    def _uploads(self, records: list[tuple]) -> list[tuple]:
        """Return the records as randomly chunked files with edge-case names, line endings and trailing newlines."""
        names = ["a.csv", "A.csv", "_b c+d%20*é/=:.csv", "", ".hidden"]
        files = {
            "empty.csv": "",
            "header.csv": "a,b\r\n",
            "marks.csv": "\ufeff\ufeff\nx",
        }
        for file_index, (name, terminator) in enumerate(
            zip(names, ["", "\n", "\r", "\r\n", "\n\n"])
        ):
            body = self._pick(["\n", "\r\n"]).join(
                record[3] for record in records[file_index :: len(names)]
            )
            files[name] = self._pick(["", "\ufeff"]) + body + terminator
        chunks = []
        for name, text in files.items():
            offsets = [
                0,
                *sorted(self._random.choices(range(len(text) + 1), k=300)),
                len(text),
            ]
            chunks += [
                (name, index // 2, text[start:end])
                for index, (start, end) in enumerate(pairwise(offsets))
            ]
        rows = [(chunk_id, *chunk) for chunk_id, chunk in enumerate(chunks)]
        return self._random.sample(rows, len(rows))

    def _product(self) -> list:
        extra_ids = [f"Q{n}" for n in range(60)]
        links = {
            relation: self._random.choices(
                [*PRODUCTS, *extra_ids, "unlisted", ""], k=self._pick([0, 1, 3])
            )
            for relation in self._random.sample(
                ["also_bought", "bought_together", "it's new"], 2
            )
        }
        return [
            self._mostly(["1", "2", "3"], [*extra_ids, *TEXTS], 0.3),
            self._mostly(PRODUCTS, [*extra_ids, None, "", "N/A"], 0.5),
            self._pick(RANK_MAPS),
            self._pick(["a.jpg", "b.jpg", None, "NULL"]),
            self._mostly(["[['Shoes', 'Boots'], ['Shoes']]"], CATEGORY_LISTS, 0.4),
            self._mostly(["Boot"], TEXTS),
            self._pick(TEXTS),
            self._mostly(["5"], NUMBERS, 0.3),
            self._mostly([repr(links)], MALFORMED_LINK_MAPS),
            self._mostly(["Acme"], [*BRANDS, None, " ", "None"], 0.2),
        ]

    def _records(self, rows: Iterable[list]) -> list[tuple]:
        def format_csv_field(value: object, always_quote: bool) -> str:
            text = "" if value is None else str(value)
            needs_quotes = always_quote or any(char in text for char in ',"\r\n')
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        records = ["a,header", "another,header", *MALFORMED_RECORDS, *TINY_RECORDS]
        for row in rows:
            field_count, always_quote = self._mostly(
                [10], [1, 2, 9, 11, 12]
            ), self._mostly([False], [True])
            record = ",".join(
                format_csv_field(value, always_quote)
                for value in [*row, "", "x"][:field_count]
            )
            records.insert(self._random.randint(2, len(records)), record)
        return [
            (n, f"file{n % 40}.csv", n // 2, text) for n, text in enumerate(records)
        ]

    def _moment(self) -> datetime:
        day = self._pick([date(2020, 1, 1), date(2021, 10, 3), *DAYS[:-1]])
        seconds = self._pick([0, 0, 60, 61, -1, 0.000001])
        return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
            seconds=seconds
        )

    def _version(self) -> tuple:
        is_current = self._random.random() < 0.45
        return (
            self._mostly(PRODUCTS[1:], [f"Q{n}" for n in range(2, 30)], 0.3),
            self._mostly(["Boot"], [None, "Other"]),
            self._mostly([5.0], [None, 0.0, -5.0, 7.5, 9.5, 120.0], 0.5),
            self._pick(["a.jpg", "a.jpg", None]),
            self._mostly(["Acme"], BRANDS, 0.4),
            self._mostly(["Shoes"], CATEGORIES, 0.4),
            self._moment(),
            (
                OPEN_END
                if self._mostly([is_current], [not is_current])
                else self._moment()
            ),
            is_current,
        )

    def _fact(self) -> tuple:
        day = self._mostly(
            DAYS, [date(2020, 6, 15), date(2021, 1, 9), date(2021, 10, 2)]
        )
        return (
            f"key{self._random.randrange(1000)}",
            self._pick(REVIEWER_IDS),
            self._mostly(PRODUCTS[:4], [*PRODUCTS, "Q3", "Q4", "unlisted"], 0.6),
            self._mostly([f"{day:%Y%m%d}"], ["20200615", "none"], 0.05),
            day,
            1641000000,
            self._pick([1.0, 4.33, 2.67, 4.5, 5.0, 0.0, -1.0, -0.01, 10.0]),
            self._pick([1, 1, 2, 0]),
            date(2022, 12, 1),
            self._pick([None, datetime(2022, 12, 1, 3, 0, 40, 123456, tzinfo=UTC)]),
            self._pick([None, 1, 2, 3, 4, 99]),
        )
