"""SQL fragments shared by the expected-result SQL of the queries.

The expected-result SQL states each query's result in plain SQL over views named
after the tables (``accidents``, ``accident_feed``, ``accident_csv_lines``);
tests run it on DuckDB and compare with the Spark result.
"""

from __future__ import annotations


def wall_clock_sql(col: str, allow_t: bool = True) -> str:
    """SQL for a wall-clock text column parsed to a timestamp, NULL when not a time.

    Mirrors ``crashlens.functions.wall_clock``: the layout is checked, a `T`
    separator becomes a space and fraction digits past microseconds are cut.
    """
    sep = "[ T]" if allow_t else " "
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}{sep}\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?') "
        f"THEN TRY_CAST(regexp_replace(replace({col}, 'T', ' '), '(\\.\\d{{6}})\\d+$', '\\1') AS TIMESTAMP) END)"
    )
