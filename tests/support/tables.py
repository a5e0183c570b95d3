"""Helpers for building input tables from inline test rows. All values are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coldtally.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_PAGE_ENDING = ";\nconst stage = []; function render(){}</script></html>"

_RULES = [
    ("equipment", "ARS", "Ares com sonda"),
    ("equipment", "AR", "Ares"),
    ("equipment", "SY", "Syos"),
    ("equipment", "SW", "Sensor web"),
    ("thermal", "2 A 8", "Refrigerado"),
    ("thermal", "+2 A +8", "Refrigerado"),
    ("thermal", "-25", "Congelado"),
    ("mode", "RODO-AÉREO", "MultiModal"),
    ("mode", "RODO", "Rodoviário"),
    ("mode", "MULTI", "MultiModal"),
]
_LOOKUP_TABLES = {
    "label_rules": [(number, *rule) for number, rule in enumerate(_RULES, 1)][::-1],
    "state_codes": [
        ("SP", "Sudeste"),
        ("RJ", "Sudeste"),
        ("BA", "Nordeste"),
        ("AC", "Norte"),
    ],
    "dashboard_filters": [{"filter_id": 1}],
}


def parse_time(text: str | None) -> datetime | None:
    """Parse a string such as ``05-27`` or ``05-27 09:30`` as a datetime in 2026."""
    return text and datetime.fromisoformat(f"2026-{text}")


def shipment(order, logger, collected="05-01", delivered="05-03", **overrides) -> dict:
    """Build a stage row that defaults to a delivered shipment for site 1."""
    row = {"order_code": order, "logger": logger, "site_id": 1, "is_delivered": True}
    return {
        **row,
        "collected_at": parse_time(collected),
        "delivered_at": parse_time(delivered),
        **overrides,
    }


def change(
    change_id: int, changed: str, row: dict, received=None, deleted=False
) -> dict:
    """Build a record for either change feed."""
    timestamps = {
        "changed_at": parse_time(changed),
        "received_at": parse_time(received or changed),
    }
    return {"change_id": change_id, **timestamps, "is_deleted": deleted, **row}


def registry(*registrations: tuple) -> dict:
    """Build the three registry tables from (order, logger, time) tuples, with IDs starting at 1."""
    numbered = list(enumerate(registrations, 1))
    return {
        "registry_orders": [
            (n, order, f"client of {order}") for n, (order, _, _) in numbered
        ],
        "registry_devices": [(n, logger) for n, (_, logger, _) in numbered],
        "registry_items": [(n, n, n, parse_time(time)) for n, (_, _, time) in numbered],
    }


def page(data: str, ending: str = _PAGE_ENDING) -> str:
    """Build a dashboard HTML page that embeds the given data block."""
    return f"<html><style>p{{margin:0}}</style><script>const DATA = {data}{ending}"


def write_file(path: Path, table_name: str, rows: list) -> None:
    """Write rows to a Parquet file using the schema of ``table_name``.

    Rows are either tuples in column order or dicts, which may omit columns.
    """
    columns = SCHEMAS[table_name].columns
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, watched: tuple[str, ...] = (), **tables: list) -> str:
    """Write every input table. Tables in ``watched`` are directories, so tests can add files."""
    for name in SCHEMAS:
        path = folder / f"{name}.parquet"
        path = path / "first.parquet" if name in watched else path
        write_file(path, name, tables.get(name, _LOOKUP_TABLES.get(name, [])))
    return str(folder)
