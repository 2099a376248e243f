"""SQL implementations of the address jobs."""


def _extract_json_number(json_col: str, key: str) -> str:
    text_expr = f"({json_col} ->> '$.{key}')"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN {text_expr}::DOUBLE END"


def _responses_query(service: str) -> str:
    return f"""
    SELECT DISTINCT lookup_id, case_id, requested_at,
           CASE WHEN json_valid(response_body) THEN response_body END AS answer
    FROM address_lookups WHERE service = '{service}'
    """


GEOCODE_REQUESTS = """
SELECT case_id, coalesce(house_number || ', ' || street || ', ' || locality, ' ') AS street_address,
       coalesce(district, ' ') AS city, coalesce(postcode, ' ') AS pin_code,
       json_object(
           'streetAddress', street_address, 'city', city, 'pinCode', pin_code,
           'referenceId', case_id::TEXT
       )::TEXT AS request_body
FROM (
    SELECT case_id,
           regexp_replace(COLUMNS('house_number|street|locality|district|postcode'), '^XNA$', '')
    FROM address_lookups WHERE service = 'geocode'
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY requested_at DESC, lookup_id DESC) = 1
)
WHERE case_id NOT IN (SELECT case_id FROM loan_cases WHERE isfinite(lat) AND isfinite(lon))
"""

EARLIEST_LOCATIONS = f"""
SELECT case_id, lookup_id, requested_at, {_extract_json_number("answer", "lat")} AS lat,
       {_extract_json_number("answer", "lon")} AS lon,
       TRY_CAST(regexp_extract(answer ->> '$.Grid_id', '^[0-9]+$') AS BIGINT) AS grid_id
FROM ({_responses_query("geocode")}) WHERE lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY requested_at, lookup_id) = 1
"""

MERGED_LOCATIONS = f"""
SELECT case_id, attempts, lookup_id IS NOT NULL AS found, lookup_id, lat, lon, grid_id
FROM (SELECT case_id, count(*) AS attempts FROM ({_responses_query("geocode")}) GROUP BY case_id)
LEFT JOIN ({EARLIEST_LOCATIONS}) USING (case_id)
"""

AREA_PROFILES = f"""
WITH answers AS ({_responses_query("area_profile")}), entries AS (
    SELECT lookup_id, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS position
    FROM (SELECT lookup_id, json_extract(answer, '$.data[*]') AS items FROM answers)
)
SELECT lookup_id, coalesce(position, -1)::INT AS position, case_id, answer ->> '$.status' AS status,
       entry ->> '$.indicator' AS indicator, {_extract_json_number("entry", "value")} AS indicator_value,
       entry ->> '$.area.level' AS area_level, entry ->> '$.area.name' AS area_name
FROM answers LEFT JOIN entries USING (lookup_id)
"""
