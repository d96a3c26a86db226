"""Small test tables with edge-case rows. All data and file corruption are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

INVALID_NUMBER_STRINGS = [
    "",
    "NA",
    "NaN",
    "1,000",
    "1d",
    "0x1p3",
    "True",
    "１",
    " 1",
    "inf",
    "-Infinity",
]
NUMBER_FORMAT_VARIANTS = [" 2.5 ", "1e3", "+.5", "3.", "007", "-0", "1e999"]
# Daylight saving time starts in New York the next day, skipping 02:00-03:00.
START_TIME = datetime(2024, 3, 9)

TIMESTAMP_TYPE = pa.timestamp("us")
IMPRESSION_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["id1", "id2", "id3"], pa.int64()),
        "id4": TIMESTAMP_TYPE,
        "id5": pa.date32(),
        "y": pa.string(),
        **dict.fromkeys(["f1", "f2", "f3", "f4"], pa.float64()),
        **dict.fromkeys(["f13", "f14"], pa.string()),
        "f61": pa.float64(),
        **dict.fromkeys(["f85", "f199"], pa.string()),
        **dict.fromkeys(["f315", "f318", "f319"], pa.float64()),
        **dict.fromkeys(["f354", "f363", "f365", "f366"], pa.string()),
    }
)


def impressions(n_rows: int, seed: int, is_test: bool = False) -> pa.Table:
    """Generate impressions whose label correlates with f1 and f13.

    A third of the rows share one hot key, and some rows are exact duplicates.
    """
    rng = random.Random(seed)

    def maybe_replace(value, *replacements, rate=0.1):
        return rng.choice(replacements) if rng.random() < rate else value

    rows = []
    for i in range(n_rows):
        interest = rng.uniform(0, 100)
        visits = rng.randrange(6)
        clicked = rng.random() < 1 / (1 + math.exp(7 - interest / 12 - visits / 3))
        shown_at = START_TIME + timedelta(
            minutes=rng.randrange(4 * 24 * 60), microseconds=i
        )
        label = maybe_replace(str(int(clicked)), f" {clicked:.1f}")
        row = {
            "id1": 2**40 + (0 if i % 3 == 0 else i),
            "id2": maybe_replace(70_000_000_000 + rng.randrange(40), None),
            "id3": maybe_replace(maybe_replace(rng.randrange(12), 1, rate=0.33), None),
            "id4": maybe_replace(shown_at, None),
            "id5": maybe_replace(
                shown_at.date() + timedelta(days=maybe_replace(0, 6)), None
            ),
            "y": maybe_replace(
                label, None, "", "2", "NaN", "pending", "inf", rate=0.06
            ),
            "f1": maybe_replace(interest, None, math.nan),
            "f2": maybe_replace(
                float(round(interest + rng.gauss(0, 20))), None, math.inf
            ),
            "f3": maybe_replace(rng.choice([0.0, -0.0, 1.0]), None, -math.inf),
            "f4": maybe_replace(None, -interest, rate=0.05),
            "f13": maybe_replace(str(visits), None, *INVALID_NUMBER_STRINGS),
            "f14": maybe_replace(
                f"{rng.randrange(3)}.0", None, *NUMBER_FORMAT_VARIANTS
            ),
            "f61": maybe_replace(visits * 1.5 + rng.random(), None),
            "f85": maybe_replace(f"{rng.expovariate(0.1):.2f}", None),
            "f199": maybe_replace("0", "1"),
            "f315": maybe_replace(1.7e9 + rng.randrange(1000), None),
            "f318": maybe_replace(0.1, None),
            "f319": rng.choice([None, math.nan]),
            "f354": rng.choice(["café", "café", "Fuel", "fuel ", "\U0001f600", "￮"]),
            "f363": "unlimited" if i % 5 == 0 else str(i % 4),
            "f365": str(i) if is_test else None,
            "f366": "4" if i == 7 else None,
        }
        rows.append(row)
    table = pa.Table.from_pylist(rows + rows[:5] * 3, IMPRESSION_SCHEMA)
    return table.drop_columns("y") if is_test else table


def events(n_rows: int = 300) -> pa.Table:
    """Generate display events with duplicate IDs across hours and some null timestamps."""
    rng = random.Random(3)
    devices = [None, {}, {"kind": "télé", "app_version": "1.2", "screen_width": 640}]

    def sample_column(values, dtype=None):
        return pa.array(rng.choices(values, k=n_rows), dtype)

    timestamps = [
        None,
        *(START_TIME + timedelta(hours=24, minutes=20 * step) for step in range(15)),
    ]
    device_fields = {
        "kind": pa.string(),
        "app_version": pa.string(),
        "screen_width": pa.int32(),
    }
    return pa.table(
        {
            "id_event": sample_column(range(2**60, 2**60 + 120)),
            "id2": sample_column([None, *range(70_000_000_030, 70_000_000_050)]),
            "id3": sample_column([None, 1, 1, 1, 2, 50]),
            "shown_at": sample_column(timestamps, TIMESTAMP_TYPE),
            "placement": sample_column([None, "", "Home", "home"]),
            "scroll_share": sample_column(
                [None, math.nan, 0.0, -0.0, 0.1], pa.float32()
            ),
            "device": sample_column(devices, pa.struct(device_fields)),
            "received_at": sample_column(timestamps[1:], TIMESTAMP_TYPE),
            "clicked_at": sample_column([None] * 20 + timestamps, TIMESTAMP_TYPE),
        }
    )


def transactions(n_rows: int = 300) -> pa.Table:
    """Generate payments skewed towards one merchant.

    Includes null merchant IDs, a merchant whose only amount is null, and duplicate rows.
    """
    rng = random.Random(4)
    merchants = [98, 99, *rng.choices([None, 1, 1, 1, 1, *range(2, 9)], k=n_rows - 2)]
    amounts = [
        None,
        *(Decimal(rng.randrange(-500, 3000)) / 100 for _ in range(n_rows - 1)),
    ]
    dates = [None, *(START_TIME.date() + timedelta(days=day) for day in range(-1, 4))]
    payments = pa.table(
        {
            "id_trans": [i // 2 for i in range(n_rows)],
            "id2": rng.choices(
                [None, 1, 2, *range(70_000_000_000, 70_000_000_009)], k=n_rows
            ),
            "id_merchant": merchants,
            "amount": pa.array(amounts, pa.decimal128(12, 2)),
            "is_online": rng.choices([None, True, False], k=n_rows),
            "posted_on": rng.choices(dates, k=n_rows),
            "industry": rng.choices(
                [None, "", " ", "fuel", " FUEL ", "fuel\t"], k=n_rows
            ),
        }
    )
    return pa.concat_tables([payments, payments.slice(2, 30)])


def make_offers_table() -> pa.Table:
    """Build an offer catalogue that omits some referenced offers and has one unreferenced offer."""
    return pa.table(
        {
            "id3": [1, 2, 3, 77],
            "industry": ["fuel", None, "", "travel"],
            "ends_on": [date(2024, 5, 1), None, None, date(2024, 5, 1)],
            "channels": [["app", None, "app"], [], None, ["e-mail"]],
        }
    )


def to_parquet_bytes(columns: dict | pa.Table, **options) -> bytes:
    """Serialise a table to Parquet bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink, **options)
    return sink.getvalue().to_pybytes()


def corrupt_column_chunk(content: bytes, group: int = 0, column: int = 0) -> bytes:
    """Overwrite one column chunk of a Parquet file, leaving the footer intact."""
    chunk = pq.read_metadata(pa.BufferReader(content)).row_group(group).column(column)
    start = chunk.dictionary_page_offset or chunk.data_page_offset
    size = chunk.total_compressed_size
    return content[:start] + b"\xff" * size + content[start + size :]


def make_uploads_table() -> pa.Table:
    """Build a landing zone table with schema drift, corrupt files and conflicting file versions."""
    base_columns = {
        "id1": [1, 2, None],
        "y": ["1", None, " 0"],
        "f1": [0.5, math.nan, math.inf],
    }
    valid_file = to_parquet_bytes({**base_columns, "f13": ["2", "1d", " 1e1"]})
    large_file = to_parquet_bytes(
        {"id1": range(2500), "y": ["0"] * 2500}, row_group_size=1200
    )
    drifted_columns = {
        "f14": [1.0],
        "f13": pa.array([Decimal("0.30")]),
        "f1": ["+.5"],
        "y": [1],
        "id2": pa.array([7], pa.int32()),
        "id1": ["9"],
    }
    nested_columns = {
        "id_event": [5, 6],
        "tags": [["a", None], None],
        "device": [{"kind": "tv"}, None],
    }
    files = [
        ("impressions/week1", "a.parquet", 1, valid_file),
        ("impressions/week1", "_drift é.parquet", 1, to_parquet_bytes(drifted_columns)),
        ("impressions/week1", "long.parquet", 1, large_file),
        ("impressions/week1", "bad-start.parquet", 2, corrupt_column_chunk(large_file)),
        (
            "impressions/week1",
            "bad-end.parquet",
            2,
            corrupt_column_chunk(large_file, group=2),
        ),
        ("impressions/week1/retry", "a.parquet", 2, valid_file),
        ("impressions/week1/retry", "a.parquet", 2, valid_file[:-9]),
        ("impressions/week1", "a.parquet", 0, large_file),
        (
            "impressions",
            "no-rows.parquet",
            3,
            to_parquet_bytes(pa.table(base_columns).slice(0, 0)),
        ),
        ("impressions2", "a.parquet", 3, valid_file),
        (
            "events",
            "nested.parquet",
            3,
            to_parquet_bytes(nested_columns, compression="zstd"),
        ),
        ("events", "B.PARQUET", 3, valid_file),
        ("events", "c.parquet.tmp", 3, valid_file),
        ("transactions", "zero.parquet", 3, b""),
        ("transactions", "really-csv.parquet", 3, b"id,amount\n1,2.50\n"),
        ("transactions", "only-magic.parquet", 3, b"PAR1\xff\xff\xff\xffPAR1"),
        ("docs", "readme.txt", 3, b"hello"),
    ]
    folders, names, days, contents = zip(*files)
    return pa.table(
        {
            "file_id": range(1, len(files) + 1),
            "folder": folders,
            "file_name": names,
            "modified_at": pa.array(
                [START_TIME + timedelta(days=day, hours=2) for day in days],
                TIMESTAMP_TYPE,
            ),
            "file_bytes": contents,
        }
    )


def write_part(
    data_dir: Path, table_name: str, part_index: int, table: pa.Table
) -> None:
    """Write one Parquet part file for a table in the data directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{part_index}.parquet")


def split_table(table: pa.Table, n_parts: int = 3) -> list[pa.Table]:
    """Split a table into contiguous slices."""
    part_size = math.ceil(len(table) / n_parts)
    return [table.slice(start, part_size) for start in range(0, len(table), part_size)]


def make_all_tables() -> dict[str, pa.Table]:
    """Build all test tables, keyed by table name."""
    return {
        "train_data": impressions(600, seed=1),
        "test_data": impressions(100, seed=2, is_test=True),
        "offer_events": events(),
        "card_transactions": transactions(),
        "offer_metadata": make_offers_table(),
        "landing_files": make_uploads_table(),
    }


def write_all_tables(data_dir: Path) -> None:
    """Write each table as a directory of Parquet part files."""
    for table_name, table in make_all_tables().items():
        for part_index, part in enumerate(split_table(table)):
            write_part(data_dir, table_name, part_index, part)
