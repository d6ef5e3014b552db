"""Common table expressions (CTEs) shared by the SQL equivalents of the queries."""

from __future__ import annotations

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"
RESTRICTED_COUNTRIES_SQL = "('north korea', 'iran', 'cuba', 'myanmar', 'iraq', 'libya', 'sudan', 'zimbabwe', 'syria')"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def build_link_ctes(objects_table: str = "site_objects", suffix: str = "") -> str:
    """Build CTEs for ``site_pages``, all numeric ``hrefs``, and the ``links`` whose target page exists."""
    href_pattern = (
        rf"""(?i)href[{WHITE_SPACE}]*=[{WHITE_SPACE}]*["'']?([^"''>{WHITE_SPACE}]+)"""
    )
    return rf"""
site_pages{suffix} AS MATERIALIZED (
    SELECT regexp_extract(object_name, '[0-9]+')::BIGINT AS page_id, object_name, content_bytes
    FROM {objects_table} WHERE regexp_full_match(object_name, 'web/[0-9]{{1,18}}\.html')
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(object_name)) = 1
), hrefs{suffix} AS MATERIALIZED (
    SELECT page_id AS src, place, try_cast(split_part(href, '.', 1) AS BIGINT) AS dst
    FROM (
        SELECT page_id, unnest(found) AS href, generate_subscripts(found, 1) AS place
        FROM (SELECT page_id, regexp_extract_all(decode(content_bytes, 'replace'), '{href_pattern}', 1) AS found
              FROM site_pages{suffix})
    )
    WHERE regexp_full_match(split_part(href, '.', 1), '[+-]?[0-9]+') AND dst IS NOT NULL
), links{suffix} AS MATERIALIZED (
    SELECT src, dst FROM hrefs{suffix} WHERE dst IN (SELECT page_id FROM site_pages{suffix})
)"""


LINK_CTES = build_link_ctes()

CHANGED_STORE_CTE = """
changed_store AS (
    SELECT object_name, content_bytes FROM site_objects ANTI JOIN site_changes USING (object_name)
    UNION ALL
    SELECT object_name, content_bytes FROM site_changes
    QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY changed_at DESC, change_id DESC) = 1
        AND content_bytes IS NOT NULL
)"""

DEGREES_CTE = """
degrees AS (
    SELECT page_id,
           (SELECT count(*) FROM links WHERE src = page_id) AS out_degree,
           (SELECT count(*) FROM links WHERE dst = page_id) AS in_degree
    FROM site_pages
), directed_degrees AS (
    SELECT 'out' AS direction, out_degree AS degree FROM degrees UNION ALL SELECT 'in', in_degree FROM degrees
)"""


def _quintile_sql(quintile: int) -> str:
    position = f"{quintile} * (pages + 1) / 5"
    lower = f"greatest(1, least(floor({position}), pages - 1))::BIGINT"
    return f"x[{lower}] + coalesce(({position} - {lower}) * (x[{lower} + 1] - x[{lower}]), 0) AS q{quintile}"


DEGREE_SUMMARY_CTE = f"""
degree_summary AS (
    SELECT direction, pages, list_avg(x) AS avg, list_median(x) AS median, list_max(x) AS max, list_min(x) AS min,
           {_quintile_sql(1)}, {_quintile_sql(2)}, {_quintile_sql(3)}, {_quintile_sql(4)}
    FROM (SELECT direction, list(degree ORDER BY degree) AS x, count(*) AS pages FROM directed_degrees GROUP BY 1)
)"""


def _header_sql(name: str) -> str:
    return trim_sql(
        f"coalesce(list_filter(headers, lambda h: lower(h.header_name) = '{name}')[1].header_value, '')"
    )


REQUEST_CTES = rf"""
stated AS (
    SELECT DISTINCT id, received_at, http_method,
           {trim_sql("split_part(request_target, '?', 1)")} AS path,
           {_header_sql("x-country")} AS country, {_header_sql("x-client-ip")} AS client_ip, {_header_sql("x-gender")} AS gender,
           {_header_sql("x-age")} AS age_group, {_header_sql("x-income")} AS income_group,
           regexp_replace({_header_sql("x-time")}, '[{WHITE_SPACE}]+', ' ') AS time_text
    FROM raw_requests
), requests AS (
    SELECT *, coalesce(nullif(ltrim(path, '/'), ''), '(root)') AS requested_file,
           lower(country) IN {RESTRICTED_COUNTRIES_SQL} AS is_banned,
           CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                 AND time_text NOT LIKE '0000%' THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS stated_time,
           coalesce(stated_time, date_trunc('second', received_at)) AS request_time,
           replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS received_text
    FROM stated
)"""

CLASSIFIED_CTES = f"""{REQUEST_CTES}, classified AS (
    SELECT requests.*, object_name, content_bytes,
           CASE WHEN http_method <> 'GET' THEN 501 WHEN is_banned THEN 400
                WHEN contains(requested_file, '..') OR object_name IS NULL THEN 404
                WHEN read_error THEN 500 ELSE 200 END AS status_code
    FROM requests LEFT JOIN site_objects ON object_name = requested_file
)"""


def payload_value_sql(key: str) -> str:
    """Return SQL that extracts the last JSON value for a top-level key in ``payloads``, or null if it is missing."""
    return f"list_reverse(member_values)[list_position(list_reverse(member_keys), '{key}')]"


def payload_text_sql(key: str) -> str:
    """Return SQL that extracts a ``payloads`` value as text: ``?`` if it is missing, null if it is JSON null."""
    return f"CASE WHEN {payload_value_sql(key)} IS NULL THEN '?' ELSE {payload_value_sql(key)} ->> '$' END"


def payload_string_sql(key: str) -> str:
    """Return SQL that extracts a ``payloads`` value if it is a JSON string, and ``?`` otherwise."""
    return f"CASE WHEN json_type({payload_value_sql(key)}) = 'VARCHAR' THEN {payload_value_sql(key)} ->> '$' ELSE '?' END"


PAYLOADS_CTE = """
payloads AS (
    SELECT *, CASE WHEN text IS NULL THEN 'bad_utf8' WHEN NOT json_valid(text) THEN 'bad_json'
                   WHEN json_type(text) <> 'OBJECT' THEN 'not_object' ELSE 'ok' END AS outcome,
           CASE WHEN outcome = 'ok' THEN json_keys(text) END AS member_keys,
           CASE WHEN outcome = 'ok' THEN json_extract(text, '$.*') END AS member_values
    FROM (SELECT message_id, published_at, try(decode(payload)) AS text, count(*) AS deliveries
          FROM alert_messages GROUP BY ALL)
)"""

FLAT_FACTS_CTE = """
flat_facts AS (
    SELECT id, coalesce(client_ip, '') AS client_ip, coalesce(country, '') AS country, coalesce(gender, '') AS gender,
           try_cast(regexp_extract(age_group, '^[0-9]+') AS INTEGER) AS age, coalesce(income_group, '') AS income,
           is_banned, time_of_day, requested_file, request_time
    FROM request_logs
)"""

TRAINING_ROWS_CTE = (
    "training_rows AS (SELECT * FROM request_facts JOIN ip_addresses USING (client_ip))"
)

STAGE_ROWS_CTE = """
stage_rows AS (
    SELECT * FROM request_timings UNPIVOT INCLUDE NULLS
        (seconds FOR stage IN (header_extract_seconds, gcs_read_seconds, response_send_seconds, db_insert_seconds))
)"""


def build_ranked_groups_cte(table: str) -> str:
    """Build the ``ranked_groups`` CTE: demographic groups ranked by request count, ignoring case and accents."""
    return f"""
ranked_groups AS (
    SELECT report, min(spelling) AS label, count(*) AS request_count,
           row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, min(spelling) NULLS LAST)::INTEGER AS place
    FROM {table} UNPIVOT INCLUDE NULLS (spelling FOR report IN (country, gender, age_group, income_group))
    GROUP BY report, strip_accents(lower(spelling))
)"""
