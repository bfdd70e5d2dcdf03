"""DuckDB reference queries for the ingestion and data preparation jobs."""

from tillwise.plans.filtering_sql import PREFILTER_LIGHT
from tillwise.sources.tables import LINE_COLUMNS, LINE_TYPES


def _parse_field_sql(name: str) -> str:
    pattern = r"-?[0-9]+(\.[0-9][0-9]?)?" if name == "sales_value" else "-?[0-9]+"
    field_expr = f"fields[list_position(names, '{name}')]"
    return f"if(regexp_full_match({field_expr}, '{pattern}'), try_cast({field_expr} AS {LINE_TYPES[name]}), NULL) AS {name}"


_VALIDATED_LINES_CTES = rf"""
files AS (SELECT DISTINCT file_name, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM purchase_files),
numbered AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no,
           [CASE name WHEN 'household_key' THEN 'user_id' WHEN 'product_id' THEN 'item_id' ELSE name END
            FOR name IN string_split(lower(lines[1]), ',')] AS names
    FROM files),
typed AS (
    SELECT *, {", ".join(map(_parse_field_sql, LINE_COLUMNS))}
    FROM (SELECT *, string_split(line, ',') AS fields FROM numbered WHERE line_no > 1 AND line != '')),
judged AS (
    SELECT *, CASE WHEN list_sort([name FOR name IN names IF name IN {LINE_COLUMNS}]) != {sorted(LINE_COLUMNS)}
                   THEN 'bad_header'
                   WHEN len(fields) != len(names) THEN 'field_count'
                   {" ".join(f"WHEN {name} IS NULL THEN 'bad_{name}'" for name in LINE_COLUMNS)} END AS reason
    FROM typed)"""

INGEST_PURCHASE_FILES = f"""
WITH {_VALIDATED_LINES_CTES}
SELECT file_name, {", ".join(LINE_COLUMNS)} FROM judged WHERE reason IS NULL"""

DELIVERY_REJECTS = f"""
WITH {_VALIDATED_LINES_CTES}
SELECT file_name, reason, count(*) AS n_lines, min(line_no) AS first_line_no
FROM judged WHERE reason IS NOT NULL GROUP BY ALL"""

_ITEMS_PER_WEEK_SQL = (
    "count(*) / nullif((SELECT max(week_no) FROM purchases) - min(week_no), 0)"
)

PREPARE_RETAIL_TABLES = f"""
WITH users AS (
    SELECT user_id, sum(sales_value)::DOUBLE / count(*) AS bill_avg, max(week_no) AS week_last_bill,
           {_ITEMS_PER_WEEK_SQL} AS items_per_week,
           count(*) AS n_lines, count(*) FILTER (masked_item_id = 999999) AS n_masked
    FROM ({PREFILTER_LIGHT}) GROUP BY user_id)
SELECT household_key AS user_id, households.* EXCLUDE (household_key), bill_avg, week_last_bill,
       items_per_week, coalesce(n_lines, 0) AS n_lines, coalesce(n_masked, 0) AS n_masked
FROM households LEFT JOIN users ON users.user_id = household_key"""

REFRESH_USER_FEATURES = f"""
WITH dated AS (
    SELECT *, loaded_at > (SELECT max(loaded_at) - INTERVAL 168 HOUR FROM purchases) AS is_new FROM purchases)
SELECT user_id,
       CASE WHEN NOT bool_or(is_new) THEN 'unchanged' WHEN bool_and(is_new) THEN 'inserted'
            ELSE 'updated' END AS change_type,
       count(*) AS n_lines, sum(sales_value)::DOUBLE / count(*) AS bill_avg, min(week_no) AS week_oldest_bill,
       max(week_no) AS week_last_bill, {_ITEMS_PER_WEEK_SQL} AS items_per_week
FROM dated GROUP BY user_id"""
