"""DuckDB reference query for ``table_describe``."""

import re

from seasonloom.plans.inputs import DESCRIBED_TABLES
from seasonloom.sources.tables import SCHEMAS


def _column_stats_sql(table: str, column: str, data_type: str) -> str:
    kind = {"STRING": "text", "TIMESTAMP_NTZ": "time"}.get(data_type, "number")
    numeric_expr = {
        "text": "NULL::DOUBLE",
        "time": f"epoch({column})",
        "number": f"{column}::DOUBLE",
    }[kind]
    text_expr = column if kind == "text" else "NULL::VARCHAR"
    quartiles = ", ".join(
        f"list_sort(list(x))[floor((count(x) - 1) * {quantile} + 1.5)::BIGINT] AS {label}"
        for label, quantile in {"q25": 0.25, "median": 0.5, "q75": 0.75}.items()
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind, count(x) + count(text) AS n_values,
        count(*) - n_values AS n_missing, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, {quartiles},
        max(x) AS max_value, min(text) AS min_text, max(text) AS max_text
    FROM (SELECT if(isfinite({numeric_expr}), {numeric_expr}, NULL) AS x, {text_expr} AS text FROM {table})"""


TABLE_DESCRIBE = " UNION ALL ".join(
    _column_stats_sql(table, *field)
    for table in DESCRIBED_TABLES
    for field in re.findall(r"(?:^|, )(\w+) (\w+)", SCHEMAS[table])
)
