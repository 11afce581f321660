"""Reference SQL for the registry queries, in DuckDB's dialect, used to check the Spark jobs.

Each constant answers one query over tables registered as views under their own names
(`facility_records`, `facility_pages`, `lga_gazetteer`). They are built from the same column
lists as the Spark code, so a renamed column changes both. DuckDB sorts NULLs last and ranks
as BIGINT, so every ordering says NULLS FIRST and keys are cast to INTEGER.
"""

from __future__ import annotations

from facstar.functions.clean import DECIMAL_PATTERN, LENIENT_INT_PATTERN
from facstar.functions.text import WHITE_SPACE_CHARS, WHITE_SPACE_CLASS
from facstar.schema import (
    COMMON_SERVICES,
    CONTACTS,
    COUNT_COLUMNS,
    DAYS_COLUMN,
    DOUBLE_COLUMNS,
    FACT_COLUMNS,
    INSTITUTION,
    LOCATION,
    MEASURE_COLUMNS,
    MODEL_TABLES,
    MULTI_VALUED_COLUMNS,
    RAW_COLUMNS,
    SCALAR_COLUMNS,
    SERVICE_LABELS,
    STAFF_COLUMNS,
    WEEKDAYS,
)

WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE_CHARS) + ")"


def _nulls(c: str) -> str:
    return f"nullif(nullif({c}, '[]'), '')"


def _lenient_int(x: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({x}, '{LENIENT_INT_PATTERN}', 1), '') AS INTEGER)"


def _decimal(x: str) -> str:
    t = f"trim({x}, {WS})"
    return f"CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN[1:-1]}') THEN TRY_CAST({t} AS DOUBLE) END"


def _date_time(x: str) -> str:
    return (
        f"CASE WHEN {x} NOT LIKE '0000%' AND regexp_full_match({x}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN TRY_CAST({x} AS TIMESTAMP) END"
    )


def _phone(x: str) -> str:
    return (f"CASE WHEN contains({x}, '-') THEN {x} ELSE "
            f"substr({x}, 1, 4) || '-' || substr({x}, 5, 3) || '-' || substr({x}, 8) END")


def _sentinel(x: str) -> str:
    return f"CASE WHEN {x} IN ('LAGOS', '+23401') THEN NULL ELSE {x} END"


def _multivalue(x: str) -> str:
    x = f"nullif({x}, '[]')"
    return (
        f"CASE WHEN {x} IS NULL THEN []::VARCHAR[] "
        f"WHEN contains({x}, '[') THEN string_split(CASE WHEN length({x}) > 4 "
        f"THEN substr({x}, 3, length({x}) - 4) ELSE '' END, ''', ''') "
        f"ELSE list_transform(string_split({x}, ','), lambda s: trim(s, {WS})) END"
    )


def _cleaned_column(c: str) -> str:
    if c in MULTI_VALUED_COLUMNS:
        return _multivalue(c)
    v = c
    if c == "phone_number":
        v = _phone(v)
    if c in ("state_unique_id", "postal_address"):
        v = _sentinel(v)
    if c == "state_unique_id" or c in COUNT_COLUMNS:
        return _lenient_int(f"nullif({v}, '[]')")
    v = _nulls(v)
    if c in DOUBLE_COLUMNS:
        return _decimal(v)
    if c == "start_date":
        return _date_time(v)
    return v


def cleaned_select(source: str = "facility_records") -> str:
    cols = ",\n  ".join(f"{_cleaned_column(c)} AS {c}" for c in RAW_COLUMNS)
    return f"SELECT\n  {cols},\n  scraped_at\nFROM {source}"


RECORDS_CLEANED_SQL = cleaned_select()

PHONE_NUMBER_FORMAT_SQL = (
    f"SELECT facility_code, phone_number AS raw_phone, {_phone('phone_number')} AS phone_number "
    "FROM facility_records"
)

SENTINEL_NULLING_SQL = (
    f"SELECT facility_code, {_sentinel('state_unique_id')} AS state_unique_id, "
    f"{_sentinel('postal_address')} AS postal_address FROM facility_records"
)

STATE_ID_LENIENT_CAST_SQL = (
    f"SELECT facility_code, state_unique_id AS raw_state_id, "
    f"{_lenient_int(_sentinel('state_unique_id'))} AS state_id FROM facility_records"
)

EMPTY_LIST_NULLING_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '[]') AS {c}" for c in RAW_COLUMNS
) + ", scraped_at FROM facility_records"

EMPTY_STRING_NULLING_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" for c in RAW_COLUMNS
) + ", scraped_at FROM facility_records"

DELIMITED_DAYS_SPLIT_SQL = (
    f"SELECT facility_code, {_multivalue(DAYS_COLUMN)} AS days FROM facility_records"
)

LIST_LITERAL_PARSE_SQL = "SELECT facility_code, " + ", ".join(
    f"{_multivalue(c)} AS {c}" for c, _ in SERVICE_LABELS
) + " FROM facility_records"

OPERATING_DAY_EXPLODE_SQL = f"""
SELECT facility_code, scraped_at, nullif(d, '') AS day
FROM (
  SELECT facility_code, scraped_at,
         unnest(CASE WHEN len(days) = 0 THEN [NULL]::VARCHAR[] ELSE days END) AS d
  FROM ({DELIMITED_DAYS_SPLIT_SQL.replace('SELECT facility_code,', 'SELECT facility_code, scraped_at,')})
)
"""


def _flat_sql() -> str:
    scal = ", ".join(SCALAR_COLUMNS)
    cats = " UNION ALL ".join(
        f"SELECT {scal}, day, '{label}' AS service_type, "
        f"unnest(CASE WHEN len({c}) = 0 THEN [NULL]::VARCHAR[] ELSE {c} END) AS service_name FROM days"
        for c, label in SERVICE_LABELS
    )
    return f"""
WITH cleaned AS ({RECORDS_CLEANED_SQL}),
days0 AS (
  SELECT *, unnest(CASE WHEN len({DAYS_COLUMN}) = 0 THEN [NULL]::VARCHAR[]
                        ELSE {DAYS_COLUMN} END) AS day0
  FROM cleaned
),
days AS (SELECT *, nullif(day0, '') AS day FROM days0)
SELECT {scal}, day, service_type, nullif(service_name, '') AS service_name
FROM ({cats})
"""


FIRST_NORMAL_FORM_FLATTEN_SQL = _flat_sql()


def _rank(columns, key: str, source: str) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in columns)
    cols = ", ".join(columns)
    return (
        f"SELECT CAST(dense_rank() OVER (ORDER BY {order}) AS INTEGER) AS {key}, {cols} "
        f"FROM (SELECT DISTINCT {cols} FROM {source})"
    )


def _dim_sql(dim, source: str = "cleaned") -> str:
    ranked = _rank(dim.natural_key, dim.key, source)
    stored = ", ".join(dim.stored_columns)
    return f"WITH cleaned AS ({RECORDS_CLEANED_SQL})\nSELECT {dim.key}, {stored} FROM ({ranked})"


DIM_INSTITUTIONS_SQL = _dim_sql(INSTITUTION)
DIM_LOCATION_SQL = _dim_sql(LOCATION)
DENSE_SURROGATE_KEY_SQL = DIM_LOCATION_SQL
DIM_CONTACTS_SQL = _dim_sql(CONTACTS)
DIM_COMMON_SERVICES_SQL = _dim_sql(COMMON_SERVICES)

DIM_OPERATIONAL_DAY_SQL = f"""
WITH flat AS ({FIRST_NORMAL_FORM_FLATTEN_SQL})
{_rank(["day"], "DO_key", "flat")}
"""

DIM_SPECIALIZED_SERVICES_SQL = f"""
WITH flat AS ({FIRST_NORMAL_FORM_FLATTEN_SQL}),
ranked AS ({_rank(["service_name"], "SS_key", "flat")}),
types AS (SELECT service_name, min(service_type) AS Service_Type FROM flat GROUP BY service_name)
SELECT r.SS_key, r.service_name, t.Service_Type
FROM ranked r JOIN types t ON r.service_name IS NOT DISTINCT FROM t.service_name
"""


def _keyed_flat_sql() -> str:
    def dim(d, src):
        return _rank(d.natural_key, d.key, src)

    joins = []
    for d in (INSTITUTION, LOCATION, CONTACTS, COMMON_SERVICES):
        cond = " AND ".join(f"f.{c} IS NOT DISTINCT FROM {d.key}_t.{c}" for c in d.natural_key)
        joins.append(f"JOIN ({dim(d, 'flat')}) AS {d.key}_t ON {cond}")
    joins.append(f"JOIN ({_rank(['day'], 'DO_key', 'flat')}) AS do_t ON f.day IS NOT DISTINCT FROM do_t.day")
    joins.append(
        f"JOIN ({_rank(['service_name'], 'SS_key', 'flat')}) AS ss_t "
        "ON f.service_name IS NOT DISTINCT FROM ss_t.service_name"
    )
    keys = ", ".join(f"{d.key}_t.{d.key}" for d in (INSTITUTION, LOCATION, CONTACTS)) + \
        ", do_t.DO_key, " + f"{COMMON_SERVICES.key}_t.{COMMON_SERVICES.key}, ss_t.SS_key"
    return (
        f"WITH flat AS ({FIRST_NORMAL_FORM_FLATTEN_SQL})\n"
        f"SELECT f.*, {keys}\nFROM flat f\n" + "\n".join(joins)
    )


ASSIGN_DIMENSION_KEYS_SQL = _keyed_flat_sql()

FACT_PERSONNEL_SQL = f"""
WITH keyed AS ({ASSIGN_DIMENSION_KEYS_SQL})
SELECT DISTINCT {", ".join(FACT_COLUMNS)} FROM keyed
"""

DOCTOR_ROW_FILTER_SQL = f"""
WITH keyed AS ({ASSIGN_DIMENSION_KEYS_SQL})
SELECT * FROM keyed WHERE number_of_doctors > 0
"""

DOCTOR_FACILITIES_REPORT_SQL = f"""
WITH keyed AS ({ASSIGN_DIMENSION_KEYS_SQL})
SELECT institution_key AS Facility_Key, min(facility_name) AS Facility_Name
FROM keyed GROUP BY institution_key HAVING max(number_of_doctors) > 0
"""

_ORDERED_ROW = ", ".join(f"{c} NULLS FIRST" for c in RAW_COLUMNS)

LATEST_FACILITY_SNAPSHOT_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)}, scraped_at FROM (
  SELECT *, row_number() OVER (PARTITION BY facility_code
                               ORDER BY scraped_at DESC, {_ORDERED_ROW}) AS rn
  FROM facility_records WHERE facility_code IS NOT NULL
) WHERE rn = 1
"""


def _facilities_sql() -> str:
    return f"WITH snap AS ({LATEST_FACILITY_SNAPSHOT_SQL}), fac AS ({cleaned_select('snap')})"


WEEKDAY_DOCTORS_BY_STATE_SQL = f"""
{_facilities_sql()},
open_days AS (
  SELECT facility_code, state, number_of_doctors,
         unnest(CASE WHEN len(days_of_operation) = 0 THEN [NULL] ELSE list_distinct(days_of_operation) END) AS day
  FROM fac
)
SELECT state, nullif(day, '') AS day, count(DISTINCT facility_code) AS facilities,
       CAST(coalesce(sum(number_of_doctors) FILTER (WHERE number_of_doctors > 0), 0) AS BIGINT) AS doctors
FROM open_days GROUP BY ALL
"""


def _state_key(x: str) -> str:
    return f"lower(trim({x}, {WS}))"


STAFF_TOTALS_BY_STATE_SQL = f"""
{_facilities_sql()},
gs AS (SELECT {_state_key('state')} AS k, min(state) AS gaz_state FROM lga_gazetteer GROUP BY 1)
SELECT gs.gaz_state AS state, count(*) AS facilities,
       CAST(coalesce(sum(total_number_of_beds), 0) AS BIGINT) AS beds,
       CAST(coalesce(sum(number_of_doctors), 0) AS BIGINT) AS doctors,
       CAST(coalesce(sum(number_of_nurses), 0) AS BIGINT) AS nurses,
       CAST(coalesce(sum(number_of_midwifes), 0) AS BIGINT) AS midwives
FROM fac LEFT JOIN gs ON {_state_key('fac.state')} = gs.k
GROUP BY gs.gaz_state
"""

STAFF_MIX_BY_LEVEL_SQL = f"""
{_facilities_sql()}
SELECT facility_level, count(*) AS facilities,
       avg(number_of_doctors) AS avg_doctors, avg(number_of_nurses) AS avg_nurses,
       CASE WHEN sum(CASE WHEN number_of_nurses IS NOT NULL THEN number_of_doctors END) <> 0
            THEN sum(CASE WHEN number_of_doctors IS NOT NULL THEN number_of_nurses END)
                 / sum(CASE WHEN number_of_nurses IS NOT NULL THEN number_of_doctors END) END
         AS nurse_doctor_ratio
FROM fac GROUP BY facility_level
"""

FACILITY_DENSITY_GRID_SQL = f"""
{_facilities_sql()}
SELECT CAST(floor(longitude * 10) AS INTEGER) AS cell_lon, CAST(floor(latitude * 10) AS INTEGER) AS cell_lat,
       count(*) AS facilities, CAST(coalesce(sum(total_number_of_beds), 0) AS BIGINT) AS beds
FROM fac
WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
  AND NOT (longitude = 0 AND latitude = 0)
GROUP BY 1, 2
"""

TOP_STAFFED_FACILITIES_SQL = f"""
{_facilities_sql()},
gs AS (SELECT {_state_key('state')} AS k, min(state) AS gaz_state FROM lga_gazetteer GROUP BY 1),
scored AS (
  SELECT gs.gaz_state AS state, facility_code, facility_name,
         CAST({" + ".join(f"coalesce({c}, 0)" for c in STAFF_COLUMNS)} AS BIGINT) AS total_staff
  FROM fac JOIN gs ON {_state_key('fac.state')} = gs.k
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY total_staff DESC, facility_code)
                 AS INTEGER) AS rank_in_state
  FROM scored
) WHERE rank_in_state <= 10
"""

SCRAPE_RUN_SUMMARY_SQL = f"""
WITH firsts AS (
  SELECT first_run, count(*) AS new_codes FROM (
    SELECT facility_code, min(scraped_at) AS first_run FROM facility_records
    WHERE facility_code IS NOT NULL GROUP BY facility_code
  ) GROUP BY first_run
)
SELECT r.scraped_at, count(*) AS rows,
       count(*) FILTER (WHERE {" AND ".join(f"{c} IS NULL" for c in RAW_COLUMNS)}) AS failed,
       count(DISTINCT facility_code) AS distinct_codes,
       coalesce(any_value(f.new_codes), 0) AS new_codes
FROM facility_records r LEFT JOIN firsts f ON r.scraped_at = f.first_run
GROUP BY r.scraped_at
"""

DUPLICATE_RECORD_REPORT_SQL = f"""
WITH per_row AS (
  SELECT {", ".join(RAW_COLUMNS)}, scraped_at, count(*) AS n
  FROM facility_records GROUP BY ALL
)
SELECT scraped_at, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeats,
       coalesce(sum(n) FILTER (WHERE {" AND ".join(f"{c} IS NULL" for c in RAW_COLUMNS)}), 0)::BIGINT
         AS all_null_rows
FROM per_row GROUP BY scraped_at HAVING sum(n) > count(*)
"""




def _fold_collapsed(x: str) -> str:
    return f"lower(regexp_replace(trim({x}, {WS}), '{WHITE_SPACE_CLASS}+', ' ', 'g'))"


_GAZ_STATES = f"gs AS (SELECT {_state_key('state')} AS k, min(state) AS gaz_state FROM lga_gazetteer GROUP BY 1)"
_GAZ_AREAS = (
    f"ga AS (SELECT {_state_key('state')} AS sk, {_state_key('lga')} AS lk, state AS gaz_state, "
    "lga AS gaz_lga, lga_id, centroid_lon, centroid_lat FROM lga_gazetteer)"
)
_IN_STATES = f"fs AS (SELECT fac.*, gs.gaz_state FROM fac LEFT JOIN gs ON {_state_key('fac.state')} = gs.k)"

FACILITY_COUNTS_ROLLUP_SQL = f"""
{_facilities_sql()}, {_GAZ_STATES}, {_IN_STATES}
SELECT gaz_state AS state, facility_level, ownership,
       CAST(GROUPING(gaz_state) + GROUPING(facility_level) + GROUPING(ownership) AS INTEGER) AS grouping_level,
       count(*) AS facilities
FROM fs GROUP BY ROLLUP (gaz_state, facility_level, ownership)
"""

TOP_LGAS_BY_BEDS_SQL = f"""
{_facilities_sql()}, {_GAZ_AREAS},
per AS (
  SELECT ga.gaz_state AS state, ga.gaz_lga AS lga,
         CAST(coalesce(sum(total_number_of_beds), 0) AS BIGINT) AS beds
  FROM fac JOIN ga ON {_state_key('fac.state')} = ga.sk AND {_state_key('fac.lga')} = ga.lk
  GROUP BY 1, 2
)
SELECT state, lga, beds, CAST(rn AS INTEGER) AS rank_in_state FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY beds DESC, lga) AS rn FROM per
) WHERE rn <= 5
"""

SERVICE_AVAILABILITY_BY_STATE_SQL = f"""
{_facilities_sql()}, {_GAZ_STATES}, {_IN_STATES},
per AS (
  SELECT gaz_state AS state, count(*) AS total,
  {", ".join(f"sum(CASE WHEN len(list_filter({c}, lambda x: x <> '')) > 0 THEN 1 ELSE 0 END) AS s{i}" for i, (c, _) in enumerate(SERVICE_LABELS))}
  FROM fs GROUP BY 1
)
{" UNION ALL ".join(f"SELECT state, '{label}' AS service_type, CAST(s{i} AS BIGINT) AS facilities, s{i} / total AS share FROM per" for i, (_, label) in enumerate(SERVICE_LABELS))}
"""

OPERATING_DAY_COVERAGE_SQL = f"""
{_facilities_sql()}, {_GAZ_STATES}, {_IN_STATES},
per AS (
  SELECT gaz_state AS state,
  {", ".join(f"sum(CASE WHEN list_contains(list_transform(days_of_operation, lambda x: lower(x)), '{d.lower()}') THEN 1 ELSE 0 END) AS d{i}" for i, d in enumerate(WEEKDAYS))}
  FROM fs GROUP BY 1
)
{" UNION ALL ".join(f"SELECT state, '{d}' AS weekday, {i + 1} AS day_no, CAST(d{i} AS BIGINT) AS facilities FROM per" for i, d in enumerate(WEEKDAYS))}
"""


DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(*) FILTER (WHERE trim({c}, {WS}) = '') AS blanks, "
    f"count(*) FILTER (WHERE {c} = '[]') AS list_empty, "
    f"count(*) FILTER (WHERE {c} IN ('LAGOS', '+23401')) AS sentinels, "
    f"count(DISTINCT {c}) AS distinct_values FROM facility_records"
    for c in RAW_COLUMNS
)

GAZETTEER_CONFORMANCE_SQL = f"""
WITH g AS (SELECT lga_id, {_fold_collapsed('state')} AS sk, {_fold_collapsed('lga')} AS lk FROM lga_gazetteer),
r AS (
  SELECT facility_code, scraped_at, state, lga, {_fold_collapsed('state')} AS sk, {_fold_collapsed('lga')} AS lk
  FROM facility_records WHERE state IS NOT NULL OR lga IS NOT NULL
)
SELECT r.facility_code, r.scraped_at, r.state, r.lga,
       CASE WHEN p.lga_id IS NOT NULL THEN 'ok'
            WHEN r.lk IN (SELECT lk FROM g) THEN 'lga_other_state'
            WHEN r.sk IN (SELECT sk FROM g) THEN 'unknown_lga'
            ELSE 'unknown_state' END AS match,
       CAST(p.lga_id AS INTEGER) AS lga_id
FROM r LEFT JOIN g AS p ON r.sk = p.sk AND r.lk = p.lk
"""


def _haversine(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (
        f"(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"
    )


COORDINATE_VALIDATION_SQL = f"""
WITH snap AS ({LATEST_FACILITY_SNAPSHOT_SQL}),
g AS (SELECT {_fold_collapsed('state')} AS sk, {_fold_collapsed('lga')} AS lk, centroid_lon, centroid_lat FROM lga_gazetteer),
m AS (
  SELECT snap.facility_code, {_decimal(_nulls('snap.longitude'))} AS lon, {_decimal(_nulls('snap.latitude'))} AS lat,
         g.centroid_lon, g.centroid_lat
  FROM snap JOIN g ON {_fold_collapsed('snap.state')} = g.sk AND {_fold_collapsed('snap.lga')} = g.lk
),
d AS (SELECT *, {_haversine('lon', 'lat', 'centroid_lon', 'centroid_lat')} AS km,
             {_haversine('lat', 'lon', 'centroid_lon', 'centroid_lat')} AS swapped FROM m)
SELECT facility_code, lon, lat, km AS km_from_centroid,
       CASE WHEN lon IS NULL OR lat IS NULL THEN 'missing'
            WHEN km > 50 AND swapped <= 50 THEN 'swapped'
            WHEN km > 50 THEN 'far' ELSE 'ok' END AS verdict
FROM d
"""

_FIELDS = [c for c in RAW_COLUMNS if c != "facility_code"]

CONFLICTING_RESCRAPES_SQL = f"""
WITH multi AS (
  SELECT facility_code FROM (SELECT DISTINCT * FROM facility_records WHERE facility_code IS NOT NULL)
  GROUP BY facility_code HAVING count(*) >= 2
)
SELECT facility_code, count(DISTINCT scraped_at) AS scrapes,
       list_sort(list_filter([{", ".join(f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) >= 2 THEN '{c}' END" for c in _FIELDS)}], lambda x: x IS NOT NULL)) AS changed_fields,
       min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM facility_records WHERE facility_code IN (SELECT facility_code FROM multi)
GROUP BY facility_code
"""

_PER_RUN = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY facility_code, scraped_at
                               ORDER BY {", ".join(f"{c} NULLS FIRST" for c in _FIELDS)}) AS rn
  FROM facility_records WHERE facility_code IS NOT NULL
) WHERE rn = 1
"""

FACILITY_HISTORY_SCD2_SQL = f"""
WITH per_run AS ({_PER_RUN}),
flagged AS (
  SELECT facility_code, scraped_at, operation_status, registration_status, license_status,
         CASE WHEN lag(scraped_at) OVER w IS NULL THEN 1
              WHEN operation_status IS NOT DISTINCT FROM lag(operation_status) OVER w
               AND registration_status IS NOT DISTINCT FROM lag(registration_status) OVER w
               AND license_status IS NOT DISTINCT FROM lag(license_status) OVER w THEN 0
              ELSE 1 END AS new
  FROM per_run WINDOW w AS (PARTITION BY facility_code ORDER BY scraped_at)
),
versions AS (
  SELECT *, sum(new) OVER (PARTITION BY facility_code ORDER BY scraped_at ROWS UNBOUNDED PRECEDING) AS version
  FROM flagged
),
starts AS (SELECT * FROM versions WHERE new = 1)
SELECT facility_code, CAST(version AS INTEGER) AS version, operation_status, registration_status,
       license_status, scraped_at AS valid_from,
       lead(scraped_at) OVER (PARTITION BY facility_code ORDER BY version) AS valid_to,
       lead(scraped_at) OVER (PARTITION BY facility_code ORDER BY version) IS NULL AS is_current
FROM starts
"""

STAFFING_DROP_ALERTS_SQL = f"""
WITH per_run AS ({_PER_RUN}),
known AS (
  SELECT facility_code, scraped_at, {_lenient_int('number_of_doctors')} AS doctors FROM per_run
),
k2 AS (SELECT * FROM known WHERE doctors IS NOT NULL),
w AS (
  SELECT *, lag(scraped_at) OVER (PARTITION BY facility_code ORDER BY scraped_at) AS previous_at,
            lag(doctors) OVER (PARTITION BY facility_code ORDER BY scraped_at) AS previous_doctors
  FROM k2
)
SELECT facility_code, previous_at, previous_doctors, scraped_at AS alert_at, doctors
FROM w WHERE doctors = 0 AND previous_doctors > 0
"""

REGISTRY_CHANGE_FEED_SQL = f"WITH per_run AS ({_PER_RUN}) " + " UNION ALL ".join(
    f"""SELECT facility_code, scraped_at, '{c}' AS field, old_value, new_value FROM (
      SELECT facility_code, scraped_at, {c} AS new_value,
             lag({c}) OVER (PARTITION BY facility_code ORDER BY scraped_at) AS old_value
      FROM per_run
    ) WHERE old_value IS DISTINCT FROM new_value"""
    for c in RAW_COLUMNS
)

_KNOWN_STAFF = " UNION ALL ".join(
    f"SELECT facility_code, scraped_at, '{c}' AS staff_column, {_lenient_int(c)} AS n FROM per_run" for c in STAFF_COLUMNS
)

STAFFING_TREND_BY_STATE_SQL = f"""
{_facilities_sql()}, {_GAZ_STATES}, {_IN_STATES}, per_run AS ({_PER_RUN}),
quarters AS (SELECT DISTINCT CAST(date_trunc('quarter', scraped_at) AS DATE) AS q FROM facility_records),
known AS (SELECT * FROM ({_KNOWN_STAFF}) WHERE n >= 0),
at_end AS (
  SELECT facility_code, q, staff_column, arg_max(n, scraped_at) AS n
  FROM known JOIN quarters ON CAST(date_trunc('quarter', scraped_at) AS DATE) <= q GROUP BY ALL
),
steps AS (SELECT *, lag(n) OVER (PARTITION BY facility_code, staff_column ORDER BY q) AS old FROM at_end),
sums AS (
  SELECT gaz_state, q, staff_column, sum(n) AS staff, sum(n) FILTER (WHERE old IS NULL) AS newly_known,
         sum(n - old) FILTER (WHERE n > old) AS gained, sum(old - n) FILTER (WHERE n < old) AS lost
  FROM steps JOIN fs USING (facility_code) GROUP BY ALL
),
listed AS (
  SELECT gaz_state, q, staff_column FROM (SELECT DISTINCT gaz_state FROM fs), quarters,
         (SELECT unnest([{", ".join(f"'{c}'" for c in STAFF_COLUMNS)}]) AS staff_column)
)
SELECT l.gaz_state AS state, l.q AS quarter_start, l.staff_column,
       {", ".join(f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in ("staff", "newly_known", "gained", "lost"))}
FROM listed AS l LEFT JOIN sums AS s
  ON l.gaz_state IS NOT DISTINCT FROM s.gaz_state AND l.q = s.q AND l.staff_column = s.staff_column
"""

MISSPELT_AREA_REPAIR_SQL = f"""
WITH r AS (SELECT *, {_fold_collapsed('state')} AS sk, {_fold_collapsed('lga')} AS lk FROM facility_records),
g AS (SELECT DISTINCT lga_id, state, lga, {_fold_collapsed('state')} AS gs, {_fold_collapsed('lga')} AS gl FROM lga_gazetteer),
near AS (
  SELECT sk, lk, lga_id, state, lga, levenshtein(sk, gs) + levenshtein(lk, gl) AS edits
  FROM (SELECT DISTINCT sk, lk FROM r), g
),
best AS (SELECT sk, lk, min(edits) AS edits FROM near GROUP BY ALL HAVING min(edits) <= 2),
one AS (
  SELECT sk, lk, edits, min(lga_id) AS lga_id, min(state) AS state, min(lga) AS lga
  FROM near JOIN best USING (sk, lk, edits) GROUP BY ALL HAVING count(DISTINCT lga_id) = 1
)
SELECT r.facility_code, r.scraped_at, r.state, r.lga, one.lga_id, one.state AS matched_state,
       one.lga AS matched_lga, CAST(one.edits AS INTEGER) AS edits
FROM r LEFT JOIN one ON r.sk = one.sk AND r.lk = one.lk
"""

LATEST_PAGE_FETCH_SQL = """
SELECT page_id, url, fetched_at, http_status, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id) AS rn
  FROM facility_pages WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
) WHERE rn = 1
"""

SERVICE_CATEGORY_CONFLICTS_SQL = f"""
WITH flat AS ({FIRST_NORMAL_FORM_FLATTEN_SQL}),
cats AS (
  SELECT service_name, list_sort(list(DISTINCT service_type)) AS categories
  FROM flat WHERE service_name IS NOT NULL GROUP BY service_name HAVING count(DISTINCT service_type) >= 2
),
lists AS ({LIST_LITERAL_PARSE_SQL}),
names AS (
  SELECT unnest(list_distinct(list_filter(flatten([{", ".join(c for c, _ in SERVICE_LABELS)}]), lambda x: x <> ''))) AS service_name
  FROM lists
),
counted AS (SELECT service_name, count(*) AS records FROM names GROUP BY service_name)
SELECT c.service_name, c.categories, CAST(len(c.categories) AS INTEGER) AS n_categories,
       CAST(coalesce(n.records, 0) AS BIGINT) AS records
FROM cats c LEFT JOIN counted n ON c.service_name = n.service_name
"""

FACILITY_GRAIN_MEASURES_SQL = f"""
WITH fact AS ({FACT_PERSONNEL_SQL})
SELECT institution_key, {", ".join(f"max({c}) AS {c}" for c in MEASURE_COLUMNS)}, count(*) AS fact_rows
FROM fact GROUP BY institution_key
"""

FACT_DIMENSION_JOIN_SQL = f"""
WITH fact AS ({FACT_PERSONNEL_SQL}), inst AS ({DIM_INSTITUTIONS_SQL})
SELECT f.*, i.facility_name, i.facility_code FROM fact f JOIN inst i ON f.institution_key = i.institution_key
"""

MULTIVALUE_DEFAULT_EMPTY_SQL = "SELECT " + ", ".join(
    (f"{_multivalue(c)} AS {c}" if c in MULTI_VALUED_COLUMNS else c) for c in RAW_COLUMNS
) + ", scraped_at FROM facility_records"

SERVICE_NAME_EXPLODE_SQL = f"""
WITH lists AS ({LIST_LITERAL_PARSE_SQL.replace('SELECT facility_code,', 'SELECT facility_code, scraped_at,')})
{" UNION ALL ".join(
    f"SELECT facility_code, scraped_at, '{label}' AS service_type, nullif(unnest(CASE WHEN len({c}) = 0 THEN [NULL]::VARCHAR[] ELSE {c} END), '') AS service_name FROM lists"
    for c, label in SERVICE_LABELS)}
"""


def _validation_sql(source: str = "facility_records") -> str:
    lon, lat = _decimal(_nulls("longitude")), _decimal(_nulls("latitude"))
    lon_raw, lat_raw = _decimal("longitude"), _decimal("latitude")
    count_checks = " OR ".join(
        f"({c} IS NOT NULL AND coalesce({_lenient_int(c)} < 0, TRUE))" for c in COUNT_COLUMNS
    )
    reasons = [
        f"CASE WHEN (longitude IS NOT NULL AND ({lon_raw} IS NULL OR {lon_raw} NOT BETWEEN -180 AND 180)) "
        f"OR (latitude IS NOT NULL AND ({lat_raw} IS NULL OR {lat_raw} NOT BETWEEN -90 AND 90)) "
        f"OR ({lon_raw} = 0 AND {lat_raw} = 0) THEN 'bad_coordinates' END",
        f"CASE WHEN {count_checks} THEN 'bad_count' END",
        "CASE WHEN state_unique_id IS NOT NULL AND state_unique_id NOT IN ('LAGOS', '+23401') "
        f"AND {_lenient_int('state_unique_id')} IS NULL THEN 'bad_state_id' END",
        "CASE WHEN facility_code IS NULL THEN 'no_code' END",
        f"CASE WHEN {_state_key('state')} IS NULL OR {_state_key('state')} NOT IN "
        f"(SELECT {_state_key('state')} FROM lga_gazetteer) THEN 'unknown_state' END",
    ]
    del lon, lat
    arr = f"list_filter([{', '.join(reasons)}], lambda x: x IS NOT NULL)"
    return f"SELECT facility_code, scraped_at, {arr} AS reasons, len({arr}) > 0 AS quarantined FROM {source}"


RECORD_VALIDATION_QUARANTINE_SQL = _validation_sql()

NEAREST_DOCTOR_FACILITY_SQL = f"""
{_facilities_sql()}, {_GAZ_STATES},
loc AS (
  SELECT fac.facility_code, gs.gaz_state AS grp, longitude AS lon, latitude AS lat, number_of_doctors AS d
  FROM fac JOIN gs ON {_state_key('fac.state')} = gs.k
  WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
),
q AS (SELECT * FROM loc WHERE d IS NULL OR d = 0),
c AS (SELECT * FROM loc WHERE d > 0),
pairs AS (
  SELECT q.facility_code, c.facility_code AS nearest_code,
         {_haversine('q.lon', 'q.lat', 'c.lon', 'c.lat')} AS km,
         row_number() OVER (PARTITION BY q.facility_code ORDER BY
             {_haversine('q.lon', 'q.lat', 'c.lon', 'c.lat')}, c.facility_code) AS rn
  FROM q JOIN c ON q.grp = c.grp
)
SELECT q.facility_code, p.nearest_code, p.km
FROM q LEFT JOIN pairs p ON p.facility_code = q.facility_code AND p.rn = 1
"""


def warehouse_counts_sql(flat_sql: str = FIRST_NORMAL_FORM_FLATTEN_SQL) -> str:
    """Row counts of the eight stored tables of a load over the given flat rows."""
    return f"""
WITH keyed AS ({ASSIGN_DIMENSION_KEYS_SQL}),
counts AS (
  SELECT 'factPersonnel' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT {", ".join(FACT_COLUMNS)} FROM keyed)) AS row_count
  UNION ALL SELECT 'dimInstitutions', (SELECT count(*) FROM (SELECT DISTINCT institution_key FROM keyed))
  UNION ALL SELECT 'dimLocation', (SELECT count(*) FROM (SELECT DISTINCT loc_key FROM keyed))
  UNION ALL SELECT 'dimContacts', (SELECT count(*) FROM (SELECT DISTINCT contacts_key FROM keyed))
  UNION ALL SELECT 'dimOperationalDay', (SELECT count(*) FROM (SELECT DISTINCT DO_key FROM keyed))
  UNION ALL SELECT 'dimCommonServices', (SELECT count(*) FROM (SELECT DISTINCT CS_key FROM keyed))
  UNION ALL SELECT 'dimSpecializedServices', (SELECT count(*) FROM (SELECT DISTINCT SS_key FROM keyed))
  UNION ALL SELECT 'doctors', (SELECT count(*) FROM keyed WHERE number_of_doctors > 0)
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM counts
"""


REGISTRY_WAREHOUSE_LOAD_SQL = warehouse_counts_sql()

# Components by recursive reachability over all linked pairs: fine for a test, unlike the job.
FACILITY_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE
raw AS (SELECT facility_code, phone_number, email_address FROM facility_records WHERE facility_code IS NOT NULL),
m AS (
  SELECT facility_code AS node, 'p:' || d AS value FROM (
    SELECT facility_code, regexp_replace(regexp_replace(phone_number, '[^0-9]', '', 'g'), '^234', '0') AS d FROM raw
  ) WHERE length(d) >= 10
  UNION
  SELECT facility_code, 'e:' || lower(trim(email_address, {WS})) FROM raw
  WHERE lower(trim(email_address, {WS})) <> ''
),
e AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM m a JOIN m b ON a.value = b.value AND a.node <> b.node),
nodes AS (SELECT DISTINCT facility_code AS node FROM raw),
reach(node, comp) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.dst, r.comp FROM reach r JOIN e ON r.node = e.src
),
comp AS (SELECT node, min(comp) AS cid FROM reach GROUP BY node),
sizes AS (SELECT cid, count(*) AS size FROM comp GROUP BY cid)
SELECT c.node AS facility_code, c.cid AS cluster_id, s.size
FROM comp c JOIN sizes s ON c.cid = s.cid WHERE s.size >= 2
"""

LGA_FACILITY_DENSITY_SQL = f"""
{_facilities_sql()},
g AS (SELECT lga_id, state, lga, population_est, {_fold_collapsed('state')} AS sk, {_fold_collapsed('lga')} AS lk FROM lga_gazetteer),
per AS (
  SELECT g.lga_id, count(*) AS facilities, CAST(coalesce(sum(total_number_of_beds), 0) AS BIGINT) AS beds
  FROM fac JOIN g ON {_fold_collapsed('fac.state')} = g.sk AND {_fold_collapsed('fac.lga')} = g.lk
  GROUP BY g.lga_id
)
SELECT g.lga_id, g.state, g.lga, g.population_est,
       CAST(coalesce(per.facilities, 0) AS BIGINT) AS facilities, CAST(coalesce(per.beds, 0) AS BIGINT) AS beds,
       CASE WHEN g.population_est > 0 THEN coalesce(per.facilities, 0) * 100000.0 / g.population_est END AS facilities_per_100k,
       CASE WHEN g.population_est > 0 THEN coalesce(per.beds, 0) * 100000.0 / g.population_est END AS beds_per_100k
FROM g LEFT JOIN per ON g.lga_id = per.lga_id
"""

WAREHOUSE_TABLE_SCAN_SQL = f"""
WITH c AS ({REGISTRY_WAREHOUSE_LOAD_SQL})
SELECT m.model AS table_name, c.row_count, CAST(m.n AS INTEGER) AS n_columns
FROM c JOIN (VALUES {", ".join(f"('{loaded}', '{model}', {len(cols)})" for loaded, model, cols in MODEL_TABLES)})
  AS m(loaded, model, n) ON c.table_name = m.loaded
"""

SERVICE_CATEGORY_EXPLODE_SQL = f"""
WITH lists AS ({LIST_LITERAL_PARSE_SQL.replace('SELECT facility_code,', 'SELECT facility_code, scraped_at,')})
{" UNION ALL ".join(f"SELECT facility_code, scraped_at, '{label}' AS service_type, {c} AS service_names FROM lists" for c, label in SERVICE_LABELS)}
"""

SERVICE_MAP_BUILD_SQL = f"""
WITH lists AS ({LIST_LITERAL_PARSE_SQL.replace('SELECT facility_code,', 'SELECT facility_code, scraped_at,')})
SELECT facility_code, scraped_at,
       MAP {{{", ".join(f"'{label}': {c}" for c, label in SERVICE_LABELS)}}} AS services
FROM lists
"""

CSV_WRITE_RECORDS_SQL = f"SELECT {", ".join(RAW_COLUMNS)}, scraped_at FROM facility_records"

DAILY_SCRAPE_COUNTS_SQL = f"""
WITH {_GAZ_STATES[0:]}
SELECT CAST(timezone('UTC', r.scraped_at) AS DATE) AS day, gs.gaz_state AS state,
       count(*) AS rows, count(DISTINCT r.facility_code) AS facilities
FROM facility_records r LEFT JOIN gs ON {_state_key('r.state')} = gs.k
GROUP BY 1, 2
"""

CHECK_FOREIGN_KEYS_SQL = "SELECT fk, CAST(0 AS BIGINT) AS orphans FROM (VALUES " + ", ".join(
    f"('{k}')" for k in ["institution_key", "loc_key", "contacts_key", "DO_key", "CS_key", "SS_key"]
) + ") AS t(fk)"

CHECK_NOT_NULL_SQL = "SELECT table_name, column_name, CAST(0 AS BIGINT) AS nulls FROM (VALUES " + ", ".join(
    [f"('factPersonnel', '{k}')" for k in ["institution_key", "loc_key", "contacts_key", "DO_key", "CS_key", "SS_key"]]
    + [f"('{t}', '{k}')" for t, k in [("dimInstitutions", "institution_key"), ("dimLocation", "loc_key"),
                                       ("dimContacts", "contacts_key"), ("dimOperationalDay", "DO_key"),
                                       ("dimCommonServices", "CS_key"), ("dimSpecializedServices", "SS_key")]]
) + ") AS t(table_name, column_name)"

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "phone_number_format": PHONE_NUMBER_FORMAT_SQL,
    "sentinel_nulling": SENTINEL_NULLING_SQL,
    "state_id_lenient_cast": STATE_ID_LENIENT_CAST_SQL,
    "empty_list_nulling": EMPTY_LIST_NULLING_SQL,
    "empty_string_nulling": EMPTY_STRING_NULLING_SQL,
    "delimited_days_split": DELIMITED_DAYS_SPLIT_SQL,
    "list_literal_parse": LIST_LITERAL_PARSE_SQL,
    "records_cleaned": RECORDS_CLEANED_SQL,
    "operating_day_explode": OPERATING_DAY_EXPLODE_SQL,
    "first_normal_form_flatten": FIRST_NORMAL_FORM_FLATTEN_SQL,
    "dense_surrogate_key": DENSE_SURROGATE_KEY_SQL,
    "dim_institutions": DIM_INSTITUTIONS_SQL,
    "dim_location": DIM_LOCATION_SQL,
    "dim_contacts": DIM_CONTACTS_SQL,
    "dim_common_services": DIM_COMMON_SERVICES_SQL,
    "dim_operational_day": DIM_OPERATIONAL_DAY_SQL,
    "dim_specialized_services": DIM_SPECIALIZED_SERVICES_SQL,
    "assign_dimension_keys": ASSIGN_DIMENSION_KEYS_SQL,
    "fact_personnel": FACT_PERSONNEL_SQL,
    "doctor_row_filter": DOCTOR_ROW_FILTER_SQL,
    "doctor_facilities_report": DOCTOR_FACILITIES_REPORT_SQL,
    "weekday_doctors_by_state": WEEKDAY_DOCTORS_BY_STATE_SQL,
    "latest_facility_snapshot": LATEST_FACILITY_SNAPSHOT_SQL,
    "staff_totals_by_state": STAFF_TOTALS_BY_STATE_SQL,
    "staff_mix_by_level": STAFF_MIX_BY_LEVEL_SQL,
    "facility_density_grid": FACILITY_DENSITY_GRID_SQL,
    "top_staffed_facilities": TOP_STAFFED_FACILITIES_SQL,
    "scrape_run_summary": SCRAPE_RUN_SUMMARY_SQL,
    "duplicate_record_report": DUPLICATE_RECORD_REPORT_SQL,
    "facility_counts_rollup": FACILITY_COUNTS_ROLLUP_SQL,
    "top_lgas_by_beds": TOP_LGAS_BY_BEDS_SQL,
    "service_availability_by_state": SERVICE_AVAILABILITY_BY_STATE_SQL,
    "operating_day_coverage": OPERATING_DAY_COVERAGE_SQL,
    "data_quality_profile": DATA_QUALITY_PROFILE_SQL,
    "gazetteer_conformance": GAZETTEER_CONFORMANCE_SQL,
    "coordinate_validation": COORDINATE_VALIDATION_SQL,
    "conflicting_rescrapes": CONFLICTING_RESCRAPES_SQL,
    "facility_history_scd2": FACILITY_HISTORY_SCD2_SQL,
    "staffing_drop_alerts": STAFFING_DROP_ALERTS_SQL,
    "facility_grain_measures": FACILITY_GRAIN_MEASURES_SQL,
    "fact_dimension_join": FACT_DIMENSION_JOIN_SQL,
    "multivalue_default_empty": MULTIVALUE_DEFAULT_EMPTY_SQL,
    "service_name_explode": SERVICE_NAME_EXPLODE_SQL,
    "record_validation_quarantine": RECORD_VALIDATION_QUARANTINE_SQL,
    "registry_warehouse_load": REGISTRY_WAREHOUSE_LOAD_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "csv_write_records": CSV_WRITE_RECORDS_SQL,
    "lga_facility_density": LGA_FACILITY_DENSITY_SQL,
    "warehouse_table_scan": WAREHOUSE_TABLE_SCAN_SQL,
    "service_category_explode": SERVICE_CATEGORY_EXPLODE_SQL,
    "service_map_build": SERVICE_MAP_BUILD_SQL,
    "registry_change_feed": REGISTRY_CHANGE_FEED_SQL,
    "staffing_trend_by_state": STAFFING_TREND_BY_STATE_SQL,
    "misspelt_area_repair": MISSPELT_AREA_REPAIR_SQL,
}
