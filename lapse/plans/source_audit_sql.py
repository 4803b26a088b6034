"""Reference SQL (DuckDB dialect) for the audit of links between source tables, row by row."""

from lapse.plans.source_audit import LINKS

SOURCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}.{column}' AS link, count(*)::BIGINT AS all_rows, (count(*) - count(t.{column}))::BIGINT AS null_rows,
       count(t.{column}) FILTER (o.{column} IS NULL)::BIGINT AS lost_rows,
       count(DISTINCT t.{column}) FILTER (o.{column} IS NULL)::BIGINT AS lost_keys
FROM {table} t LEFT JOIN (SELECT DISTINCT {column} FROM {other}) o USING ({column})"""
    for table, column, other in LINKS)
