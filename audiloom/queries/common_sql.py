"""DuckDB SQL fragments for the intermediate results, used to compose the `*_SQL` constants.

SQL cannot execute query strings stored in a table, so statements that involve query rules expect two tables
in addition to the inputs: `accepted_queries(query, bound_day)` and `stored_query_rows(query, bound_day, scode)`.
"""

from collections.abc import Iterable

from audiloom.functions.days import day_range, shift_day
from audiloom.queries.common import RUN_DATE


def id_type(column: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({column}, '[0-9]+') THEN NULL
        WHEN length({column}) = 32 AND {column} = upper({column}) THEN 'idfa'
        WHEN length({column}) = 36 AND {column} = lower({column}) AND NOT contains({column}, ',') THEN 'adid'
    END"""


def eligible(column: str) -> str:
    return f"({id_type(column)} IS NOT NULL AND NOT starts_with({column}, 'CID'))"


def entry_contains(words: Iterable[str], logical_op: str) -> str:
    escaped_words = (word.replace("'", "''") for word in words)
    predicates = (
        f"(contains(segment, '{word}') OR contains(description, '{word}'))"
        for word in escaped_words
    )
    return f" {logical_op} ".join(predicates)


PLATFORM_TYPE = "CASE lower(platform) WHEN 'ios' THEN 'idfa' WHEN 'ipados' THEN 'idfa' WHEN 'android' THEN 'adid' END"

PURCHASES = """
SELECT *, deviceid AS scode,
    CASE WHEN regexp_full_match(price, ' *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *')
        THEN TRY_CAST(price AS DOUBLE) END AS amount,
    CASE WHEN amount > 0 AND amount < 90000000 THEN floor(amount)::BIGINT ELSE 0 END AS spent
FROM commerce_events
WHERE event_name = 'purchase' AND deviceid <> '-' AND platform <> 'null'
"""

FLAGGED_TARGETS = """
SELECT *,
    coalesce(upper(split_part(replace(name, ' ', ''), '_', 1)) IN ('RFM', '소비자성향'), false) AS hidden,
    coalesce(upper(target_type) IN ('APCV2', 'IC')
        OR (upper(target_type) IN ('DEMO_GENDER', 'DEMO_AGE') AND name ILIKE '%new%'), false) AS exposed
FROM targets
"""

TARGET_ENTRIES = f"""
SELECT tsegment_cd::VARCHAR AS old_code, tsegment_cd::VARCHAR AS new_code, description AS segment,
    'target' AS table_name, '' AS description, exposure
FROM (
    SELECT *, 'no' AS exposure FROM ({FLAGGED_TARGETS}) WHERE hidden
    UNION ALL SELECT *, 'yes' FROM ({FLAGGED_TARGETS}) WHERE exposed)
"""

CATEGORY_ENTRIES = """
SELECT lv4_code AS old_code, '304' || lv4_code AS new_code, lv4_name AS segment, 'category' AS table_name,
    lv1_name || '>' || lv2_name || '>' || lv3_name || '>' || lv4_name AS description, 'yes' AS exposure
FROM categories WHERE day = '20230701'
"""

CATEGORY_ANCESTRY = " UNION ALL ".join(
    f"""SELECT '304' || lv4_code AS leaf, '30{level}' || lv{level}_code AS code, {level} AS level,
        lv{level}_name AS name
    FROM categories WHERE day = '20230701' AND lv{level}_code IS NOT NULL"""
    for level in (1, 2, 3, 4)
)

GEO_ENTRIES = """
SELECT admin_code AS old_code, prefix || admin_code AS new_code,
    coalesce(nullif(town, ''), nullif(city, ''), nullif(province, '')) AS segment, 'geo' AS table_name,
    rtrim(province || '>' || city || '>' || town, '>')
        || ' (prefix h = Home address, prefix w = work address)' AS description,
    'yes' AS exposure
FROM (
    SELECT admin_code, unnest(['h', 'w']) AS prefix,
        if(r1 = '-', '', r1) AS province, if(r2 = '-', '', r2) AS city, if(r3 = '-', '', r3) AS town
    FROM regions)
"""

BRAND_ENTRIES = """
SELECT nullif(old_code, '') AS old_code, nullif(new_code, '') AS new_code, nullif(segment, '') AS segment,
    nullif(table_name, '') AS table_name, nullif(description, '') AS description, nullif(exposure, '') AS exposure
FROM brands
"""

DICTIONARY = f"""
{TARGET_ENTRIES} UNION ALL {CATEGORY_ENTRIES} UNION ALL {GEO_ENTRIES} UNION ALL {BRAND_ENTRIES}
UNION ALL
SELECT code, '112233' || code, carrier, 'carrier', '112233 임의 접두사', 'yes'
FROM (VALUES ('0', 'SKT'), ('1', 'KT'), ('2', 'LGU'), ('3', 'ETC')) AS known(code, carrier)
"""

EXPOSED_CODES = f"SELECT DISTINCT new_code FROM ({DICTIONARY}) WHERE exposure = 'yes' AND new_code IS NOT NULL"

ACTIVITY_KEYS = """
SELECT day, deviceid AS scode, 'category_map' AS origin, unnest(map_keys(category_map)) AS map_key FROM activity
UNION ALL SELECT day, deviceid, 'brand_map', unnest(map_keys(brand_map)) FROM activity
"""

ACTIVITY_SEGMENTS = f"""
SELECT DISTINCT day, scode, new_code AS segment
FROM ({ACTIVITY_KEYS}) JOIN ({DICTIONARY}) ON old_code = map_key::VARCHAR
WHERE table_name = 'category' AND exposure = 'yes' AND new_code <> ''
"""


def select_latest_snapshot(table: str, run_date: str = RUN_DATE) -> str:
    return f"SELECT * FROM {table} WHERE day = (SELECT max(day) FROM {table} WHERE day <= '{run_date}')"


def signals(run_date: str = RUN_DATE) -> str:
    """Return SQL for the distinct (source, scode, segment) signals of a run date."""
    return f"""
    SELECT DISTINCT * FROM (
        SELECT 'activity' AS source, scode, segment FROM ({ACTIVITY_SEGMENTS}) WHERE day = '{shift_day(run_date, -1)}'
        UNION ALL
        SELECT 'persona', scode, unnest(list_concat(ic_segment_list, apc_segment_list))::VARCHAR
        FROM ({select_latest_snapshot("persona", run_date)}) WHERE ic_segment_list IS NOT NULL AND apc_segment_list IS NOT NULL
        UNION ALL
        SELECT 'locations', scode, 'h' || home_address
        FROM ({select_latest_snapshot("locations", run_date)}) WHERE home_address <> '0'
        UNION ALL
        SELECT 'locations', scode, 'w' || work_address
        FROM ({select_latest_snapshot("locations", run_date)}) WHERE work_address <> '0'
        UNION ALL
        SELECT 'predictions', scode, unnest(target_segments)::VARCHAR FROM ({select_latest_snapshot("predictions", run_date)})
        UNION ALL
        SELECT 'carriers', scode, new_code
        FROM ({select_latest_snapshot("carriers", run_date)}) JOIN ({DICTIONARY}) ON old_code = pred_carrier::VARCHAR
        WHERE table_name = 'carrier' AND exposure = 'yes')
    WHERE scode IS NOT NULL AND segment <> ''
    """


def select_eligible_signals(run_date: str = RUN_DATE) -> str:
    """Return SQL for the signals with an eligible ID and an exposed code."""
    return f"SELECT * FROM ({signals(run_date)}) WHERE {eligible('scode')} AND segment IN ({EXPOSED_CODES})"


def holdings(run_date: str = RUN_DATE) -> str:
    """Return SQL for distinct (scode, segment) rows: the exploded profiles, excluding audiences."""
    return f"SELECT DISTINCT scode, segment FROM ({select_eligible_signals(run_date)})"


def select_profiles(segments_sql: str, day: str) -> str:
    """Return SQL that aggregates distinct (scode, segment) rows into (scode, segments, day, scode_type)."""
    return f"""
    SELECT scode, string_agg(segment, ',' ORDER BY segment) AS segments, '{day}' AS day,
        {id_type("scode")} AS scode_type
    FROM ({segments_sql}) GROUP BY scode
    """


def select_active_rules(rules_table: str, run_date: str = RUN_DATE) -> str:
    return f"SELECT * FROM {rules_table} WHERE stat = 'use' AND custom_segment <> '' AND day <= '{run_date}'"


ACTIVE_AUDIENCES = f"""
SELECT custom_segment FROM ({select_active_rules("segment_rules")}) UNION SELECT custom_segment FROM ({select_active_rules("query_rules")})
"""


def select_code_rule_members(
    segments_sql: str,
    run_date: str = RUN_DATE,
    device: str = "scode",
    rules_table: str = "segment_rules",
) -> str:
    """Return SQL for distinct (<device>, custom_segment) memberships, given distinct (<device>, segment) rows."""
    return f"""
    SELECT DISTINCT {device}, custom_segment
    FROM ({segments_sql}) JOIN (
        SELECT *, unnest(codes) AS segment FROM (
            SELECT DISTINCT custom_segment, segment_sign, list_sort(list_distinct(segment_list)) AS codes
            FROM ({select_active_rules(rules_table, run_date)}))) USING (segment)
    GROUP BY {device}, custom_segment, segment_sign, codes
    HAVING count(*) >= if(segment_sign = 'and', len(codes), 1)
    """


def select_query_rule_members(
    run_date: str = RUN_DATE, rules_table: str = "query_rules"
) -> str:
    return f"""
    SELECT DISTINCT scode, custom_segment FROM ({select_active_rules(rules_table, run_date)}) JOIN stored_query_rows USING (query)
    WHERE bound_day = '{shift_day(run_date, -2)}' AND scode IS NOT NULL
    """


def members(run_date: str = RUN_DATE) -> str:
    """Return SQL for distinct (scode, custom_segment, scode_type) memberships from code-list and query rules."""
    return f"""
    SELECT *, {id_type("scode")} AS scode_type
    FROM (({select_code_rule_members(holdings(shift_day(run_date, -2)), run_date)}) UNION ({select_query_rule_members(run_date)}))
    """


def build_daily_run_ctes(start_date: str, end_date: str) -> str:
    """Build a WITH clause defining `members_<run date>` and `held_<run date>` for each run, assuming no prior state."""
    ctes = []
    for run_date in day_range(start_date, end_date):
        members_sql = f"({select_query_rule_members(run_date)})"
        if (evaluation_date := shift_day(run_date, -2)) >= start_date:
            members_sql += f" UNION ({select_code_rule_members(f'FROM held_{evaluation_date}', run_date)})"
        segments_sql = f"({holdings(run_date)}) UNION (FROM members_{run_date} WHERE {eligible('scode')})"
        ctes += [
            f"members_{run_date} AS MATERIALIZED ({members_sql})",
            f"held_{run_date} AS MATERIALIZED ({segments_sql})",
        ]
    return "WITH " + ", ".join(ctes)


def pairs(segments_sql: str) -> str:
    """Return SQL for (segment_a, segment_b, shared, devices_a, devices_b), given distinct (scode, segment) rows."""
    return f"""
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY segment) AS devices FROM ({segments_sql}))
    SELECT a.segment AS segment_a, b.segment AS segment_b, count(*) AS shared,
        a.devices AS devices_a, b.devices AS devices_b
    FROM counted a JOIN counted b ON a.scode = b.scode AND a.segment < b.segment
    GROUP BY ALL
    """
