"""Build a copy of the smallest tables with synthetic edge-case rows for testing.

The copy adds null-filled rows, negative ids, many duplicates of one row, edge-case strings, and
columns that are constant or entirely null.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    "",
    " ",
    "null",
    "a'b\"c`d\\",
    "café",
    "café",
    "～",
    "\U0001f600",
    "two\nlines",
    "${x}",
]
NON_NULLABLE_COLUMNS = {"loan_status", "depression", "calories"}
CONSTANT_COLUMN_OVERRIDES = {
    "loans": {"credit_years": 3},
    "survey_train": {"financial_stress": None},
    "episodes_train": {"ad_count": None, "host_popularity": 0.1},
    "workouts_train": {"height": 170.1},
    "participants_train": {"paq_a_total": None, "sex": 1.0},
}
KEYED_TABLES = ["loans"] + [
    f"{dataset}_{split}"
    for dataset in ("survey", "episodes", "workouts", "participants")
    for split in ("train", "test")
]
VALID_LINE_TEMPLATE = "1,30,50000,RENT,2.0,{},1000,9.5,0.1,N,3,{}"
EDGE_CASE_LINES = [
    "",
    ",,,,,,,,,,,",
    VALID_LINE_TEMPLATE.format('"a ""quoted"", purpose"', 0),
    VALID_LINE_TEMPLATE.format('stray"quote', 0),
    VALID_LINE_TEMPLATE.format('"left open', 0),
    VALID_LINE_TEMPLATE.format("CAR", 2**31),
    VALID_LINE_TEMPLATE.format("CAR", " 1"),
    VALID_LINE_TEMPLATE.format('"NA"', "+1"),
]


def _with_edge_case_rows(table_name: str, table: pa.Table) -> list[dict]:
    rows = table.to_pylist()
    string_columns = [
        field.name for field in table.schema if pa.types.is_string(field.type)
    ]
    null_row = {
        column: value if column in NON_NULLABLE_COLUMNS else None
        for column, value in rows[0].items()
    }
    extra_rows = [
        null_row,
        null_row,
        *[rows[1]] * (len(rows) // 2),
        *(rows[2] | dict.fromkeys(string_columns, text) for text in EDGE_CASE_STRINGS),
    ]
    rows += [
        row | {"id": f"z{i:07x}" if "id" in string_columns else -i}
        for i, row in enumerate(extra_rows, 1)
    ]
    return [row | CONSTANT_COLUMN_OVERRIDES.get(table_name, {}) for row in rows]


def write_edge_case_tables(source: str, target: Path) -> str:
    """Copy the source tables with edge cases added and return the output directory."""
    for table_name in (*KEYED_TABLES, "survey_extra", "loan_lines", "sensor_series"):
        table = pq.read_table(Path(source, f"{table_name}.parquet"))
        rows = (
            _with_edge_case_rows(table_name, table)
            if table_name in KEYED_TABLES
            else table.to_pylist()
        )
        if table_name == "survey_extra":
            rows += [{}, rows[0] | {"depression": "yes"}, *[rows[1]] * 40]
        elif table_name == "loan_lines":
            rows += [
                rows[0] | {"line_id": 10**9 + i, "raw_line": line}
                for i, line in enumerate(EDGE_CASE_LINES)
            ]
        elif table_name == "sensor_series":
            rows += [
                {"id": "0000000f", "step": 120, "light": float("nan")},
                *[rows[0]] * 500,
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{table_name}.parquet"
        )
    return str(target)
