"""Reference SQL for the jobs of :mod:`gridlake.plans.jobs`, in DuckDB's dialect.

Each constant states, over the raw input tables registered as views under
their own names (``climate_cube``, ``region_shapes``, ...), exactly what the
job of the same name returns.  The tests run both and compare the rows; they
are a second, independent statement of the rules, written as plain SQL
without any of the Spark plan's physical choices.

Jobs whose result cannot be stated exactly (approximate statistics, JSON
payload formatting, connected areas) have no constant here; their tests
check them against brute-force computations instead.

The shared ``WITH`` fragments below define the lake's dimensions and facts
once:

* grid points -- every pair of the climate cube's distinct latitudes and
  longitudes, ``id = lat_pos * n_lon + lon_pos + 1``;
* days -- the distinct dates of the monthly cubes plus the first day of
  every month of the yearly population range;
* variables -- manifest declarations (shape definitions skipped), first
  declaration winning, numbered in order of first occurrence;
* grid facts -- present (not NaN, not NULL), on-grid candidate values, one
  per (variable, day, cell), the greatest source file and then the latest
  time stamp winning;
* region facts -- the same for regional values of known region codes.
"""

from __future__ import annotations

# NaN tests in filters compare the value's text: DuckDB may answer ``isnan``
# from Parquet column statistics, which do not record NaN.

# ---- shared fragments (each ends without a trailing comma) -------------------

AXES = """
lat_axis AS (
  SELECT latitude, CAST(row_number() OVER (ORDER BY latitude) - 1 AS INTEGER) AS lat_pos
  FROM (SELECT DISTINCT latitude FROM climate_cube)),
lon_axis AS (
  SELECT longitude, CAST(row_number() OVER (ORDER BY longitude) - 1 AS INTEGER) AS lon_pos
  FROM (SELECT DISTINCT longitude FROM climate_cube)),
grid_points AS (
  SELECT CAST(lat_pos * (SELECT count(*) FROM lon_axis) + lon_pos + 1 AS BIGINT) AS id,
         latitude, longitude, lat_pos, lon_pos
  FROM lat_axis CROSS JOIN lon_axis)"""

GRID_FACTS = AXES + """,
grid_rows AS (
  SELECT 't2m' AS var_name, src_file, time, latitude, longitude, t2m AS value FROM climate_cube
  UNION ALL SELECT 'tp', src_file, time, latitude, longitude, tp FROM climate_cube
  UNION ALL SELECT 'R0', src_file, time, latitude, longitude, R0 FROM r0_cube
  UNION ALL SELECT 'total-population', src_file, time, latitude, longitude, total_population
  FROM population_cube),
grid_cand AS (
  SELECT var_name, src_file, time, CAST(time AS DATE) AS obs_date, latitude, longitude, value
  FROM grid_rows r
  WHERE value IS NOT NULL AND CAST(value AS VARCHAR) NOT IN ('nan', '-nan')
    AND latitude IN (SELECT latitude FROM lat_axis)
    AND longitude IN (SELECT longitude FROM lon_axis)),
grid_facts AS (
  SELECT var_name, CAST(year(obs_date) * 100 + month(obs_date) AS INTEGER) AS ym,
         obs_date, latitude, longitude, value
  FROM (SELECT *, row_number() OVER (
          PARTITION BY var_name, obs_date, latitude, longitude
          ORDER BY src_file DESC, time DESC) AS rn
        FROM grid_cand)
  WHERE rn = 1)"""

DAYS = """
pop_years AS (SELECT min(year(time)) AS y0, max(year(time)) AS y1 FROM population_cube),
days AS (
  SELECT CAST(time AS DATE) AS obs_date FROM climate_cube
  UNION SELECT CAST(time AS DATE) FROM r0_cube
  UNION SELECT CAST(time AS DATE) FROM region_cube
  UNION SELECT CAST(m AS DATE) FROM pop_years,
    generate_series(make_timestamp(y0, 1, 1, 0, 0, 0), make_timestamp(y1, 12, 1, 0, 0, 0),
                    INTERVAL 1 MONTH) g(m)),
time_points AS (
  SELECT CAST(row_number() OVER (ORDER BY obs_date) AS INTEGER) AS id, obs_date,
         CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         CAST(day(obs_date) AS INTEGER) AS day
  FROM days)"""

VARIABLES = """
var_flat AS (
  SELECT entry_id, pos, e.type AS type, e.name AS name, e.unit AS unit, e.grid AS grid,
         e.level AS level, e.description AS description, first_type
  FROM (SELECT entry_id, var_name[1].type AS first_type, unnest(var_name) AS e,
               generate_subscripts(var_name, 1) AS pos
        FROM source_manifest)),
var_types AS (
  SELECT CAST(row_number() OVER (ORDER BY entry_id, pos) AS INTEGER) AS id, name, unit, description
  FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY entry_id, pos) AS rn
        FROM var_flat WHERE first_type IS DISTINCT FROM 'definition')
  WHERE rn = 1)"""

REGION_FACTS = """
region_rows AS (
  SELECT 'R0' AS var_name, src_file, time, NUTS_ID AS nuts_id, R0 AS value FROM region_cube
  UNION ALL SELECT 't2m_mean', src_file, time, NUTS_ID, t2m_mean FROM region_cube),
region_facts AS (
  SELECT var_name, CAST(year(obs_date) * 100 + month(obs_date) AS INTEGER) AS ym, obs_date, nuts_id, value
  FROM (SELECT *, CAST(time AS DATE) AS obs_date, row_number() OVER (
          PARTITION BY var_name, CAST(time AS DATE), nuts_id ORDER BY src_file DESC, time DESC) AS rn
        FROM region_rows
        WHERE value IS NOT NULL AND CAST(value AS VARCHAR) NOT IN ('nan', '-nan')
          AND nuts_id IN (SELECT NUTS_ID FROM region_shapes))
  WHERE rn = 1)"""


def _membership(region_filter: str) -> str:
    """Grid points on or inside region polygons (even-odd rule per polygon part)."""
    return """
region_parts AS (
  SELECT nuts_id, part_no, unnest(part) AS ring, generate_subscripts(part, 1) AS ring_no
  FROM (SELECT NUTS_ID AS nuts_id, unnest(geometry) AS part, generate_subscripts(geometry, 1) AS part_no
        FROM region_shapes WHERE """ + region_filter + """)),
edges AS (
  SELECT nuts_id, part_no, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
  FROM region_parts, range(1, len(ring)) t(i)),
point_edges AS (
  SELECT e.nuts_id, e.part_no, g.id, g.latitude, g.longitude,
         (x2 - x1) * (g.latitude - y1) - (y2 - y1) * (g.longitude - x1) = 0
           AND g.longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
           AND g.latitude BETWEEN least(y1, y2) AND greatest(y1, y2) AS on_edge,
         (y1 > g.latitude) <> (y2 > g.latitude)
           AND g.longitude < x1 + (x2 - x1) * (g.latitude - y1) / (y2 - y1) AS crosses
  FROM edges e JOIN grid_points g
    ON g.latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
   AND g.longitude <= greatest(x1, x2)),
membership AS (
  SELECT DISTINCT nuts_id, id AS grid_id, latitude, longitude
  FROM (SELECT nuts_id, part_no, id, latitude, longitude,
               bool_or(on_edge) AS on_any_edge, sum(CAST(crosses AS INTEGER)) AS n_cross
        FROM point_edges GROUP BY ALL)
  WHERE on_any_edge OR n_cross % 2 = 1)"""


# ---- loads ----------------------------------------------------------------------

INGEST_MANIFEST = "WITH " + GRID_FACTS + "," + DAYS + "," + VARIABLES + "," + REGION_FACTS + """
SELECT 'regions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM region_shapes
UNION ALL SELECT 'var_types', count(*) FROM var_types
UNION ALL SELECT 'grid_points', count(*) FROM grid_points
UNION ALL SELECT 'time_points', count(*) FROM time_points
UNION ALL SELECT 'grid_values', count(*) FROM grid_facts
UNION ALL SELECT 'region_values', count(*) FROM region_facts"""

AUDIT_SOURCE_FILES = """
WITH declared AS (
  SELECT entry_id, filehash, coalesce(var_name[1].level, 'bronze') || '/' || filename AS path
  FROM source_manifest)
SELECT d.entry_id, d.path,
       CASE WHEN f.path IS NULL THEN 'missing'
            WHEN sha256(f.content) = d.filehash THEN 'ok' ELSE 'mismatch' END AS status,
       CASE WHEN f.path IS NULL THEN NULL ELSE sha256(f.content) END AS actual_hash,
       f.size
FROM declared d LEFT JOIN lake_files f ON f.path = d.path"""

LOAD_REGIONS = """
SELECT NUTS_ID AS nuts_id, CAST(LEVL_CODE AS INTEGER) AS levl_code, CNTR_CODE AS cntr_code,
       NAME_LATN AS name_latn, NUTS_NAME AS nuts_name, CAST(MOUNT_TYPE AS DOUBLE) AS mount_type,
       CAST(URBN_TYPE AS DOUBLE) AS urbn_type, CAST(COAST_TYPE AS DOUBLE) AS coast_type, geometry,
       (SELECT min(v.x) FROM (SELECT unnest(flatten(flatten(geometry))) AS v)) AS xmin,
       (SELECT min(v.y) FROM (SELECT unnest(flatten(flatten(geometry))) AS v)) AS ymin,
       (SELECT max(v.x) FROM (SELECT unnest(flatten(flatten(geometry))) AS v)) AS xmax,
       (SELECT max(v.y) FROM (SELECT unnest(flatten(flatten(geometry))) AS v)) AS ymax
FROM region_shapes"""

SCAN_REGIONS = LOAD_REGIONS

LOAD_VAR_TYPES = "WITH " + VARIABLES + " SELECT id, name, unit, description FROM var_types"

LOAD_GRID_POINTS = "WITH " + AXES + """
SELECT id, latitude, longitude,
       'SRID=4326;POINT(' || CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR) || ')' AS ewkt
FROM grid_points"""

LOAD_TIME_POINTS = "WITH " + DAYS + " SELECT id, obs_date, year, month, day FROM time_points"

LOAD_GRID_VALUES = "WITH " + GRID_FACTS + """
SELECT var_name, ym, obs_date, latitude, longitude, value FROM grid_facts"""

LOAD_GRID_VALUES_MONTHLY = "WITH " + AXES + """,
stamps AS (SELECT DISTINCT time AS stamp FROM population_cube),
bounds AS (SELECT min(stamp) AS t0, max(stamp) AS t1 FROM stamps),
months AS (
  SELECT m FROM bounds, generate_series(
    date_trunc('month', t0) + (t0 - date_trunc('day', t0)),
    make_timestamp(year(t1), 12, 31, 23, 59, 59), INTERVAL 1 MONTH) g(m)),
month_slice AS (SELECT m, (SELECT max(stamp) FROM stamps WHERE stamp <= m) AS stamp FROM months),
slice_vals AS (
  SELECT time AS stamp, latitude, longitude, total_population AS value,
         row_number() OVER (PARTITION BY time, latitude, longitude ORDER BY src_file DESC) AS rn
  FROM population_cube)
SELECT 'total-population' AS var_name,
       CAST(year(m) * 100 + month(m) AS INTEGER) AS ym, CAST(m AS DATE) AS obs_date,
       latitude, longitude, value
FROM month_slice JOIN slice_vals USING (stamp)
WHERE rn = 1 AND value IS NOT NULL AND CAST(value AS VARCHAR) NOT IN ('nan', '-nan')
  AND latitude IN (SELECT latitude FROM lat_axis) AND longitude IN (SELECT longitude FROM lon_axis)"""

LOAD_REGION_VALUES = "WITH " + REGION_FACTS + """
SELECT var_name, ym, obs_date, nuts_id, value FROM region_facts"""

APPEND_CHECKED = "WITH " + DAYS + "," + AXES + """,
batch AS (
  SELECT var_name, CAST(time AS DATE) AS obs_date, latitude, longitude, value FROM (
    SELECT 't2m' AS var_name, time, latitude, longitude, t2m AS value FROM climate_cube
    UNION ALL SELECT 'tp', time, latitude, longitude, tp FROM climate_cube)
  WHERE value IS NOT NULL AND CAST(value AS VARCHAR) NOT IN ('nan', '-nan'))
SELECT 'duplicate' AS kind, var_name, obs_date, latitude, longitude, count(*) AS n
FROM batch GROUP BY var_name, obs_date, latitude, longitude HAVING count(*) > 1
UNION ALL
SELECT 'orphan_point', NULL, NULL, latitude, longitude, count(*)
FROM batch b WHERE NOT EXISTS (
  SELECT 1 FROM grid_points g WHERE g.latitude = b.latitude AND g.longitude = b.longitude)
GROUP BY latitude, longitude
UNION ALL
SELECT 'orphan_time', NULL, obs_date, NULL, NULL, count(*)
FROM batch WHERE obs_date NOT IN (SELECT obs_date FROM time_points) GROUP BY obs_date"""

RELOAD_REGIONS_CASCADE = "WITH " + GRID_FACTS + """
SELECT 'region_values' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'grid_values', count(*) FROM grid_facts WHERE var_name IN ('t2m', 'tp')"""

CASCADE_DELETE = "WITH " + GRID_FACTS + """
SELECT var_name, ym, obs_date, latitude, longitude, value FROM grid_facts
WHERE var_name NOT IN ('tp', 'total-population')"""

STREAM_GRID_INGEST = "WITH " + GRID_FACTS + """
SELECT var_name, ym, obs_date, latitude, longitude, value FROM grid_facts
WHERE var_name IN ('t2m', 'tp', 'R0')"""

STREAM_REGION_INGEST = LOAD_REGION_VALUES

EXPORT_CUBE = "WITH " + GRID_FACTS + "," + DAYS + """,
months AS (
  SELECT make_date(2017, m, 1) AS time,
         (SELECT min(obs_date) FROM time_points WHERE year = 2017 AND month = m) AS day
  FROM range(1, 4) r(m)),
lats AS (SELECT latitude FROM lat_axis WHERE latitude BETWEEN 40 AND 46),
lons AS (SELECT longitude FROM lon_axis WHERE longitude BETWEEN 0 AND 6)
SELECT mo.time, la.latitude, lo.longitude, t.value AS t2m, r.value AS R0
FROM months mo CROSS JOIN lats la CROSS JOIN lons lo
LEFT JOIN grid_facts t ON t.var_name = 't2m' AND t.obs_date = mo.day
  AND t.latitude = la.latitude AND t.longitude = lo.longitude
LEFT JOIN grid_facts r ON r.var_name = 'R0' AND r.obs_date = mo.day
  AND r.latitude = la.latitude AND r.longitude = lo.longitude"""

# ---- lookups and maps ---------------------------------------------------------------

GRID_VALUE_LOOKUP = "WITH " + GRID_FACTS + """
SELECT q.request_id, f.value, f.var_name IS NOT NULL AS found
FROM value_requests q LEFT JOIN grid_facts f
  ON f.var_name = q.var_name AND f.obs_date = make_date(q.year, q.month, 1)
 AND f.latitude = q.latitude AND f.longitude = q.longitude
WHERE q.latitude IS NOT NULL AND q.longitude IS NOT NULL"""

REGION_VALUE_LOOKUP = "WITH " + REGION_FACTS + """
SELECT q.request_id, f.value, f.var_name IS NOT NULL AS found
FROM value_requests q LEFT JOIN region_facts f
  ON f.var_name = q.var_name AND f.nuts_id = q.nuts_id AND f.obs_date = make_date(q.year, q.month, 1)
WHERE q.nuts_id IS NOT NULL"""

STREAM_VALUE_LOOKUPS = "WITH " + GRID_FACTS + "," + REGION_FACTS + """
SELECT q.request_id, 'grid' AS kind, f.value, f.var_name IS NOT NULL AS found
FROM value_requests q LEFT JOIN grid_facts f
  ON f.var_name = q.var_name AND f.obs_date = make_date(q.year, q.month, 1)
 AND f.latitude = q.latitude AND f.longitude = q.longitude
WHERE q.latitude IS NOT NULL AND q.longitude IS NOT NULL
UNION ALL
SELECT q.request_id, 'region', f.value, f.var_name IS NOT NULL
FROM value_requests q LEFT JOIN region_facts f
  ON f.var_name = q.var_name AND f.nuts_id = q.nuts_id AND f.obs_date = make_date(q.year, q.month, 1)
WHERE q.latitude IS NULL OR q.longitude IS NULL"""

GRID_MAP = "WITH " + GRID_FACTS + "," + DAYS + """
SELECT latitude, longitude, value FROM grid_facts
WHERE var_name = 't2m'
  AND obs_date = (SELECT min(obs_date) FROM time_points WHERE year = 2017 AND month = 6)
  AND latitude BETWEEN 45 AND 50 AND longitude BETWEEN 5 AND 12
ORDER BY latitude, longitude"""

REGION_MAP = "WITH " + REGION_FACTS + "," + DAYS + """
SELECT nuts_id, value FROM region_facts
WHERE var_name = 'R0' AND length(nuts_id) = 4
  AND obs_date = (SELECT min(obs_date) FROM time_points WHERE year = 2017 AND month = 8)"""

POINTS_IN_REGIONS = "WITH " + AXES + "," + _membership("length(NUTS_ID) = 5") + """
SELECT DISTINCT grid_id AS id, latitude, longitude FROM membership ORDER BY id"""

REGION_GRID_MEMBERSHIP = "WITH " + AXES + "," + _membership("true") + """
SELECT nuts_id, grid_id, latitude, longitude FROM membership"""

# ---- scans and projections ---------------------------------------------------------

SCAN_GRID_CUBE = """
SELECT src_file, time, latitude, longitude, CASE WHEN isnan(t2m) THEN NULL ELSE t2m END AS t2m
FROM climate_cube
WHERE time BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2016-12-31 23:59:59'
  AND latitude BETWEEN 40 AND 45 AND longitude BETWEEN -10 AND 0"""

SCAN_REGION_CUBE = """
SELECT src_file, time, NUTS_ID AS nuts_id, CASE WHEN isnan(R0) THEN NULL ELSE R0 END AS R0
FROM region_cube"""

PROJECT_REGION_ATTRS = """
SELECT NUTS_ID AS nuts_id, CAST(LEVL_CODE AS INTEGER) AS levl_code, CAST(CNTR_CODE AS VARCHAR) AS cntr_code,
       NAME_LATN AS name_latn, NUTS_NAME AS nuts_name, CAST(MOUNT_TYPE AS DOUBLE) AS mount_type,
       CAST(URBN_TYPE AS DOUBLE) AS urbn_type, CAST(COAST_TYPE AS DOUBLE) AS coast_type
FROM region_shapes"""

COERCE_TYPES = """
SELECT CAST(NUTS_ID AS VARCHAR) AS nuts_id, CAST(LEVL_CODE AS INTEGER) AS levl_code,
       CAST(CNTR_CODE AS VARCHAR) AS cntr_code, CAST(MOUNT_TYPE AS DOUBLE) AS mount_type,
       CAST(URBN_TYPE AS DOUBLE) AS urbn_type, CAST(COAST_TYPE AS DOUBLE) AS coast_type
FROM region_shapes"""

# ---- selections ---------------------------------------------------------------------

FILTER_MONTH_RANGE = "WITH " + DAYS + """
SELECT id, obs_date, year, month, day FROM time_points
WHERE year * 100 + month BETWEEN 201611 AND 201702"""

FILTER_BBOX = "WITH " + AXES + """
SELECT id, latitude, longitude FROM grid_points
WHERE latitude BETWEEN 41.0 AND 48.5 AND longitude BETWEEN 2.0 AND 9.5"""

FILTER_VARIABLES = "WITH " + VARIABLES + """
SELECT id, name, unit, description FROM var_types
WHERE name IN ('t2m', 'R0', 'r0', 'ndvi', 'total-population')"""

FILTER_REGION_LEVEL = """
SELECT NUTS_ID AS nuts_id, CAST(LEVL_CODE AS INTEGER) AS levl_code FROM region_shapes
WHERE length(NUTS_ID) = 3"""

RESOLVE_VARIABLE = "WITH " + VARIABLES + """
SELECT q.request_id, v.id AS var_id
FROM value_requests q LEFT JOIN var_types v
  ON v.name = CASE WHEN q.var_name IS NULL OR q.var_name = '' THEN 't2m' ELSE q.var_name END"""

DROP_EMPTY_SLICES = """
SELECT latitude FROM climate_cube GROUP BY latitude
HAVING count(*) FILTER (WHERE t2m IS NOT NULL AND CAST(t2m AS VARCHAR) NOT IN ('nan', '-nan')) > 0"""

DROP_MISSING_CELLS = """
SELECT src_file, time, latitude, longitude, tp FROM climate_cube
WHERE tp IS NOT NULL AND CAST(tp AS VARCHAR) NOT IN ('nan', '-nan')"""

SEMI_JOIN_FACTS = "WITH " + GRID_FACTS + "," + DAYS + """
SELECT var_name, ym, obs_date, latitude, longitude, value FROM grid_facts
WHERE var_name = 'tp'
  AND (latitude, longitude) IN (
    SELECT (latitude, longitude) FROM grid_points
    WHERE latitude BETWEEN 41.0 AND 48.5 AND longitude BETWEEN 2.0 AND 9.5)
  AND obs_date IN (SELECT obs_date FROM time_points WHERE year * 100 + month BETWEEN 201611 AND 201702)"""

# ---- reshaping -------------------------------------------------------------------------

CUBE_TO_LONG = """
SELECT src_file, time, latitude, longitude, 't2m' AS var_name,
       CASE WHEN isnan(t2m) THEN NULL ELSE t2m END AS value FROM climate_cube
UNION ALL
SELECT src_file, time, latitude, longitude, 'tp', CASE WHEN isnan(tp) THEN NULL ELSE tp END
FROM climate_cube"""

LONG_TO_CUBE = "WITH " + GRID_FACTS + """
SELECT DATE '2019-03-01' AS obs_date, g.latitude, g.longitude,
       t.value AS t2m, p.value AS tp, r.value AS R0
FROM grid_points g
LEFT JOIN grid_facts t ON t.var_name = 't2m' AND t.obs_date = DATE '2019-03-01'
  AND t.latitude = g.latitude AND t.longitude = g.longitude
LEFT JOIN grid_facts p ON p.var_name = 'tp' AND p.obs_date = DATE '2019-03-01'
  AND p.latitude = g.latitude AND p.longitude = g.longitude
LEFT JOIN grid_facts r ON r.var_name = 'R0' AND r.obs_date = DATE '2019-03-01'
  AND r.latitude = g.latitude AND r.longitude = g.longitude"""

MONTH_SPINE = """
WITH y AS (SELECT min(year(time)) AS y0, max(year(time)) AS y1 FROM population_cube)
SELECT CAST(m AS DATE) AS month_start FROM y,
  generate_series(make_timestamp(y0, 1, 1, 0, 0, 0), make_timestamp(y1, 12, 1, 0, 0, 0), INTERVAL 1 MONTH) g(m)"""

GRID_CROSS_JOIN = "WITH " + AXES + """
SELECT CAST(id - 1 AS BIGINT) AS cell_index, lat_pos, lon_pos, latitude, longitude FROM grid_points"""

YEARLY_TO_MONTHLY = """
WITH stamps AS (SELECT DISTINCT time AS stamp FROM population_cube),
bounds AS (SELECT min(stamp) AS t0, max(stamp) AS t1 FROM stamps),
months AS (
  SELECT m FROM bounds, generate_series(
    date_trunc('month', t0) + (t0 - date_trunc('day', t0)),
    make_timestamp(year(t1), 12, 31, 23, 59, 59), INTERVAL 1 MONTH) g(m)),
month_slice AS (SELECT m, (SELECT max(stamp) FROM stamps WHERE stamp <= m) AS stamp FROM months),
cells AS (SELECT DISTINCT latitude, longitude FROM population_cube),
slice_vals AS (
  SELECT time AS stamp, latitude, longitude,
         CASE WHEN isnan(total_population) THEN NULL ELSE total_population END AS value,
         row_number() OVER (PARTITION BY time, latitude, longitude ORDER BY src_file DESC) AS rn
  FROM population_cube)
SELECT CAST(ms.m AS DATE) AS month, c.latitude, c.longitude, v.value
FROM month_slice ms CROSS JOIN cells c
LEFT JOIN slice_vals v ON v.stamp = ms.stamp AND v.latitude = c.latitude
  AND v.longitude = c.longitude AND v.rn = 1"""

UNION_TIME_AXES = """
WITH y AS (SELECT min(year(time)) AS y0, max(year(time)) AS y1 FROM population_cube),
stamps AS (
  SELECT time FROM climate_cube
  UNION SELECT time FROM r0_cube
  UNION SELECT m FROM y, generate_series(make_timestamp(y0, 1, 1, 0, 0, 0),
                                         make_timestamp(y1, 12, 1, 0, 0, 0), INTERVAL 1 MONTH) g(m))
SELECT CAST(row_number() OVER (ORDER BY time) - 1 AS BIGINT) AS position, time FROM stamps"""

# ---- keys and dimensions ------------------------------------------------------------------

RESOLVE_KEYS = "WITH " + GRID_FACTS + "," + DAYS + "," + VARIABLES + """
SELECT g.id AS grid_id, t.id AS time_id, v.id AS var_id, f.value
FROM grid_facts f
JOIN grid_points g ON g.latitude = f.latitude AND g.longitude = f.longitude
JOIN time_points t ON t.obs_date = f.obs_date
JOIN var_types v ON v.name = f.var_name
WHERE f.var_name = 'R0'"""

FIND_ORPHANS = "WITH " + AXES + """
SELECT 'region_cube' AS source, NUTS_ID AS nuts_id, CAST(NULL AS DOUBLE) AS latitude,
       CAST(NULL AS DOUBLE) AS longitude, count(*) AS n_rows
FROM region_cube WHERE NUTS_ID NOT IN (SELECT NUTS_ID FROM region_shapes) GROUP BY NUTS_ID
UNION ALL
SELECT 'r0_cube', NULL, latitude, longitude, count(*)
FROM r0_cube r WHERE NOT EXISTS (
  SELECT 1 FROM grid_points g WHERE g.latitude = r.latitude AND g.longitude = r.longitude)
GROUP BY latitude, longitude"""

DISTINCT_AXES = "WITH " + AXES + """,
sel AS (SELECT * FROM grid_points WHERE latitude BETWEEN 41.0 AND 48.5 AND longitude BETWEEN 2.0 AND 9.5)
SELECT 'latitude' AS axis, CAST(row_number() OVER (ORDER BY latitude) - 1 AS INTEGER) AS position,
       latitude AS value FROM (SELECT DISTINCT latitude FROM sel)
UNION ALL
SELECT 'longitude', CAST(row_number() OVER (ORDER BY longitude) - 1 AS INTEGER), longitude
FROM (SELECT DISTINCT longitude FROM sel)"""

FIND_DUPLICATE_KEYS = """
WITH cand AS (
  SELECT var_name, CAST(time AS DATE) AS obs_date, latitude, longitude, value FROM (
    SELECT 't2m' AS var_name, time, latitude, longitude, t2m AS value FROM climate_cube
    UNION ALL SELECT 'tp', time, latitude, longitude, tp FROM climate_cube
    UNION ALL SELECT 'R0', time, latitude, longitude, R0 FROM r0_cube)
  WHERE value IS NOT NULL AND CAST(value AS VARCHAR) NOT IN ('nan', '-nan'))
SELECT var_name, obs_date, latitude, longitude, count(*) AS n_rows, count(DISTINCT value) AS n_values
FROM cand GROUP BY var_name, obs_date, latitude, longitude HAVING count(*) >= 2"""

FIND_NULL_VIOLATIONS = "WITH " + VARIABLES + """,
counts AS (
  SELECT 'type' AS field, count(*) FILTER (WHERE type IS NULL) AS null_count, false AS required FROM var_flat
  UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL), true FROM var_flat
  UNION ALL SELECT 'unit', count(*) FILTER (WHERE unit IS NULL), true FROM var_flat
  UNION ALL SELECT 'grid', count(*) FILTER (WHERE grid IS NULL), false FROM var_flat
  UNION ALL SELECT 'level', count(*) FILTER (WHERE level IS NULL), false FROM var_flat
  UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL), false FROM var_flat)
SELECT field, null_count, required, required AND null_count > 0 AS violated FROM counts"""

GRID_AXIS_INDEX = "WITH " + AXES + """,
sel AS (SELECT * FROM grid_points WHERE latitude BETWEEN 41.0 AND 48.5 AND longitude BETWEEN 2.0 AND 9.5)
SELECT id, CAST(dense_rank() OVER (ORDER BY latitude) - 1 AS INTEGER) AS lat_index,
       CAST(dense_rank() OVER (ORDER BY longitude) - 1 AS INTEGER) AS lon_index
FROM sel"""

ASSIGN_IDS = "WITH " + DAYS + """,
existing AS (
  SELECT obs_date, CAST(row_number() OVER (ORDER BY obs_date) AS INTEGER) AS id
  FROM (SELECT DISTINCT CAST(time AS DATE) AS obs_date FROM climate_cube)),
new_days AS (SELECT obs_date FROM time_points WHERE obs_date NOT IN (SELECT obs_date FROM existing))
SELECT obs_date, id FROM existing
UNION ALL
SELECT obs_date, CAST((SELECT max(id) FROM existing) + row_number() OVER (ORDER BY obs_date) AS INTEGER)
FROM new_days"""

DEDUPE_VARIABLES = "WITH " + VARIABLES + """
SELECT name, type, unit, description, entry_id AS first_entry_id
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY entry_id, pos) AS rn FROM var_flat)
WHERE rn = 1"""

SORT_CELLS = "WITH " + GRID_FACTS + """
SELECT latitude, longitude, value FROM grid_facts
WHERE var_name = 'tp' AND obs_date = DATE '2018-07-01' ORDER BY latitude, longitude"""

FIRST_TIME_IN_MONTH = "WITH " + DAYS + """
SELECT q.year, q.month, min(t.obs_date) AS obs_date
FROM (SELECT DISTINCT year, month FROM value_requests) q
LEFT JOIN time_points t ON t.year = q.year AND t.month = q.month
GROUP BY q.year, q.month"""

# ---- scalar functions ---------------------------------------------------------------------

TIME_PARTS = """
SELECT time, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       CAST(day(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour,
       CAST(minute(time) AS INTEGER) AS minute, CAST(second(time) AS INTEGER) AS second
FROM (SELECT DISTINCT time FROM climate_cube)"""

NORMALIZE_TO_DAY = """
SELECT time, CAST(time AS DATE) AS obs_date FROM (SELECT DISTINCT time FROM climate_cube)"""

DATE_FROM_PARTS = "SELECT request_id, make_date(year, month, day) AS obs_date FROM value_requests"

SNAP_TO_MONTH = "SELECT request_id, make_date(year, month, 1) AS month_start FROM value_requests"

POINT_EWKT = """
SELECT request_id,
       'SRID=4326;POINT(' || CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR) || ')' AS ewkt
FROM value_requests WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

# ---- analyses -------------------------------------------------------------------------------

ZONAL_REGION_MEANS = "WITH " + GRID_FACTS + "," + _membership("true") + """
SELECT m.nuts_id, f.var_name, f.ym, count(*) AS n_cells, avg(f.value) AS mean_value
FROM membership m JOIN grid_facts f ON f.latitude = m.latitude AND f.longitude = m.longitude
WHERE f.var_name IN ('t2m', 'R0') AND day(f.obs_date) = 1
GROUP BY m.nuts_id, f.var_name, f.ym"""

REGION_GRID_R0_COMPARISON = "WITH " + GRID_FACTS + "," + REGION_FACTS + "," + _membership("true") + """,
grid_mean AS (
  SELECT m.nuts_id, f.ym, count(*) AS n_cells, avg(f.value) AS grid_mean_r0
  FROM membership m JOIN grid_facts f ON f.latitude = m.latitude AND f.longitude = m.longitude
  WHERE f.var_name = 'R0' AND day(f.obs_date) = 1
  GROUP BY m.nuts_id, f.ym),
region_r0 AS (
  SELECT nuts_id, ym, value AS region_r0 FROM region_facts WHERE var_name = 'R0' AND day(obs_date) = 1)
SELECT r.nuts_id, r.ym, r.region_r0, g.grid_mean_r0, g.n_cells, r.region_r0 - g.grid_mean_r0 AS diff
FROM region_r0 r JOIN grid_mean g ON g.nuts_id = r.nuts_id AND g.ym = r.ym"""

REQUEST_SERIES = "WITH " + GRID_FACTS + "," + VARIABLES + """,
req AS (
  SELECT request_id, var_name, latitude, longitude FROM value_requests
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND var_name IN (SELECT name FROM var_types)),
months AS (
  SELECT CAST(m AS DATE) AS month FROM generate_series(
    TIMESTAMP '2016-01-01', TIMESTAMP '2019-12-01', INTERVAL 1 MONTH) g(m))
SELECT q.request_id, mo.month, f.value
FROM req q CROSS JOIN months mo
LEFT JOIN grid_facts f ON f.var_name = q.var_name AND f.obs_date = mo.month
  AND f.latitude = q.latitude AND f.longitude = q.longitude"""

VALIDATE_LOAD_BATCH = "WITH " + AXES + "," + VARIABLES + """,
cand AS (
  SELECT var_name, CAST(time AS DATE) AS obs_date, latitude, longitude, value,
         value IS NOT NULL AND CAST(value AS VARCHAR) NOT IN ('nan', '-nan') AS ok FROM (
    SELECT 't2m' AS var_name, time, latitude, longitude, t2m AS value FROM climate_cube
    UNION ALL SELECT 'tp', time, latitude, longitude, tp FROM climate_cube
    UNION ALL SELECT 'R0', time, latitude, longitude, R0 FROM r0_cube
    UNION ALL SELECT 'total-population', time, latitude, longitude, total_population FROM population_cube)),
keys AS (
  SELECT count(*) AS n, count(DISTINCT value) AS nv FROM cand WHERE ok
  GROUP BY var_name, obs_date, latitude, longitude)
SELECT 'missing_value' AS "check", count(*) FILTER (WHERE NOT ok) AS n FROM cand
UNION ALL SELECT 'off_grid_cell', count(*) FROM cand c
  WHERE ok AND NOT EXISTS (SELECT 1 FROM grid_points g WHERE g.latitude = c.latitude AND g.longitude = c.longitude)
UNION ALL SELECT 'duplicate_key', count(*) FROM keys WHERE n >= 2
UNION ALL SELECT 'conflicting_key', count(*) FROM keys WHERE n >= 2 AND nv >= 2
UNION ALL SELECT 'unknown_region', count(*) FROM region_cube WHERE NUTS_ID NOT IN (SELECT NUTS_ID FROM region_shapes)
UNION ALL SELECT 'null_unit', count(*) FROM var_flat WHERE unit IS NULL"""

MONTHLY_COVERAGE = "WITH " + GRID_FACTS + """
SELECT var_name, ym, count(DISTINCT obs_date) AS n_days,
       count(DISTINCT (latitude, longitude)) AS n_cells,
       (SELECT count(*) FROM grid_points) AS n_grid,
       count(DISTINCT (latitude, longitude)) / (SELECT count(*) FROM grid_points) AS coverage
FROM grid_facts GROUP BY var_name, ym"""

MERGE_CORRECTIONS = "WITH " + GRID_FACTS + """,
per_file AS (
  SELECT var_name, obs_date, latitude, longitude, src_file, arg_max(value, time) AS value
  FROM grid_cand WHERE var_name IN ('t2m', 'tp', 'R0')
  GROUP BY var_name, obs_date, latitude, longitude, src_file),
ranked AS (
  SELECT var_name, obs_date, latitude, longitude,
         arg_min(value, src_file) AS old_value, arg_max(value, src_file) AS new_value,
         count(*) AS n_files
  FROM per_file GROUP BY var_name, obs_date, latitude, longitude)
SELECT var_name, obs_date, latitude, longitude, old_value, new_value FROM ranked
WHERE n_files >= 2 AND old_value <> new_value"""

REGION_HIERARCHY_CHECK = """
SELECT NUTS_ID AS nuts_id, 'level_mismatch' AS problem FROM region_shapes
WHERE LEVL_CODE <> length(NUTS_ID) - 2
UNION ALL
SELECT NUTS_ID, 'missing_parent' FROM region_shapes
WHERE length(NUTS_ID) > 2
  AND substr(NUTS_ID, 1, length(NUTS_ID) - 1) NOT IN (SELECT NUTS_ID FROM region_shapes)
UNION ALL
SELECT NUTS_ID, 'country_mismatch' FROM region_shapes
WHERE CNTR_CODE IS NULL OR CNTR_CODE <> substr(NUTS_ID, 1, 2)"""

TRANSMISSION_SEASON_LENGTH = "WITH " + GRID_FACTS + """
SELECT latitude, longitude, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n_months,
       count(*) FILTER (WHERE value >= 1) AS season_months,
       CAST(min(month(obs_date)) FILTER (WHERE value >= 1) AS INTEGER) AS first_month,
       CAST(max(month(obs_date)) FILTER (WHERE value >= 1) AS INTEGER) AS last_month
FROM grid_facts WHERE var_name = 'R0' AND day(obs_date) = 1
GROUP BY latitude, longitude, year(obs_date)"""

T2M_MONTHLY_ANOMALIES = "WITH " + GRID_FACTS + """,
t AS (SELECT *, month(obs_date) AS moy FROM grid_facts WHERE var_name = 't2m' AND day(obs_date) = 1),
clim AS (SELECT latitude, longitude, moy, avg(value) AS climatology FROM t GROUP BY ALL)
SELECT t.latitude, t.longitude, t.ym, t.value, c.climatology, t.value - c.climatology AS anomaly
FROM t JOIN clim c USING (latitude, longitude, moy)"""

REGION_ROLLUP_CHECK = "WITH " + REGION_FACTS + """,
r AS (SELECT nuts_id, ym, value FROM region_facts WHERE var_name = 'R0' AND day(obs_date) = 1),
kids AS (
  SELECT substr(nuts_id, 1, length(nuts_id) - 1) AS parent, ym, avg(value) AS children_mean, count(*) AS n_children
  FROM r WHERE length(nuts_id) > 2 GROUP BY ALL)
SELECT r.nuts_id, r.ym, r.value, k.children_mean, k.n_children, r.value - k.children_mean AS diff
FROM r JOIN kids k ON k.parent = r.nuts_id AND k.ym = r.ym"""

REGION_SEASON_LENGTH = "WITH " + GRID_FACTS + "," + _membership("true") + """,
season AS (
  SELECT latitude, longitude, year(obs_date) AS year, count(*) FILTER (WHERE value >= 1) AS season_months
  FROM grid_facts WHERE var_name = 'R0' AND day(obs_date) = 1
  GROUP BY latitude, longitude, year(obs_date))
SELECT m.nuts_id, CAST(s.year AS INTEGER) AS year, count(*) AS n_cells,
       avg(s.season_months) AS mean_season_months, max(s.season_months) AS max_season_months
FROM season s JOIN membership m ON m.latitude = s.latitude AND m.longitude = s.longitude
GROUP BY m.nuts_id, s.year"""

POPULATION_AT_RISK = "WITH " + GRID_FACTS + "," + _membership("true") + """,
people AS (""" + LOAD_GRID_VALUES_MONTHLY + """),
counted AS (
  SELECT nuts_id, p.ym, p.value AS people, CASE WHEN r.value >= 1 THEN p.value ELSE 0 END AS risk
  FROM membership m JOIN people p USING (latitude, longitude)
  JOIN grid_facts r ON r.var_name = 'R0' AND r.obs_date = p.obs_date
    AND r.latitude = p.latitude AND r.longitude = p.longitude
  WHERE day(r.obs_date) = 1)
SELECT nuts_id, ym, count(*) AS n_cells, sum(people) AS people, sum(risk) AS people_at_risk,
       CASE WHEN sum(people) <> 0 THEN sum(risk) / sum(people) END AS share
FROM counted GROUP BY nuts_id, ym"""

MAP_OVERVIEWS = "WITH " + GRID_FACTS + """
SELECT var_name, ym, size AS block_size, floor(latitude / size) * size AS south,
       floor(longitude / size) * size AS west, count(*) AS n_cells, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM grid_facts, (VALUES (CAST(0.5 AS DOUBLE)), (2.5), (10)) s(size)
WHERE day(obs_date) = 1 AND abs(value) < 'infinity'
GROUP BY ALL"""

APPEND_REGION_CHECKED = """WITH batch AS (
  SELECT 'R0' AS var_name, CAST(time AS DATE) AS obs_date, NUTS_ID AS nuts_id, R0 AS value FROM region_cube
  UNION ALL SELECT 't2m_mean', CAST(time AS DATE), NUTS_ID, t2m_mean FROM region_cube)
SELECT 'missing_value' AS kind, var_name, obs_date, nuts_id, count(*) AS n FROM batch
WHERE value IS NULL OR CAST(value AS VARCHAR) IN ('nan', '-nan') GROUP BY ALL
UNION ALL SELECT 'duplicate', var_name, obs_date, nuts_id, count(*) FROM batch GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'orphan_variable', var_name, NULL, NULL, count(*) FROM batch
WHERE var_name NOT IN ('t2m', 'tp', 'R0') GROUP BY ALL
UNION ALL SELECT 'orphan_time', NULL, obs_date, NULL, count(*) FROM batch
WHERE day(obs_date) <> 1 OR year(obs_date) NOT BETWEEN 2016 AND 2018 GROUP BY ALL
UNION ALL SELECT 'orphan_region', NULL, NULL, nuts_id, count(*) FROM batch
WHERE nuts_id NOT IN (SELECT NUTS_ID FROM region_shapes) GROUP BY ALL"""

# job name -> SQL of its result
UPDATE_REGION_MEANS = "WITH " + GRID_FACTS + "," + _membership("true") + """,
changes AS (""" + MERGE_CORRECTIONS + """)
SELECT nuts_id, f.var_name, f.ym, count(c.var_name) AS n_changed, count(*) AS n_cells,
       avg(CASE WHEN c.var_name IS NULL THEN f.value ELSE c.old_value END) AS old_mean, avg(f.value) AS new_mean
FROM membership m JOIN grid_facts f ON f.latitude = m.latitude AND f.longitude = m.longitude
LEFT JOIN changes c ON c.var_name = f.var_name AND c.obs_date = f.obs_date
  AND c.latitude = f.latitude AND c.longitude = f.longitude
WHERE f.var_name IN ('t2m', 'R0') AND day(f.obs_date) = 1
GROUP BY nuts_id, f.var_name, f.ym HAVING count(c.var_name) > 0"""

WITHDRAW_DELIVERY = "WITH " + GRID_FACTS + """,
flagged AS (SELECT *, contains(src_file, '_2018_') AS gone FROM grid_cand),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY var_name, obs_date, latitude, longitude
                               ORDER BY src_file DESC, time DESC) AS place_before,
         row_number() OVER (PARTITION BY var_name, obs_date, latitude, longitude
                            ORDER BY gone, src_file DESC, time DESC) AS place_after
  FROM flagged)
SELECT var_name, obs_date, latitude, longitude, CASE WHEN a.gone THEN 'removed' ELSE 'replaced' END AS change,
       b.value AS old_value, CASE WHEN NOT a.gone THEN a.value END AS new_value
FROM ranked b JOIN ranked a USING (var_name, obs_date, latitude, longitude)
WHERE b.place_before = 1 AND a.place_after = 1 AND b.gone"""

EXPORT_NETCDF = "WITH " + GRID_FACTS + "," + VARIABLES + """
SELECT f.var_name, f.ym, v.unit, v.description, ['created_at', 'description', 'source'] AS global_attributes,
       (SELECT count(*) FROM lat_axis) AS n_latitudes, (SELECT count(*) FROM lon_axis) AS n_longitudes,
       count(*) AS n_values, min(f.value) AS min_value, max(f.value) AS max_value
FROM grid_facts f LEFT JOIN var_types v ON v.name = f.var_name
WHERE day(f.obs_date) = 1 GROUP BY ALL"""

BY_JOB: dict[str, str] = {
    "ingest_manifest": INGEST_MANIFEST,
    "audit_source_files": AUDIT_SOURCE_FILES,
    "load_regions": LOAD_REGIONS,
    "load_var_types": LOAD_VAR_TYPES,
    "load_grid_points": LOAD_GRID_POINTS,
    "load_time_points": LOAD_TIME_POINTS,
    "load_grid_values": LOAD_GRID_VALUES,
    "load_grid_values_monthly": LOAD_GRID_VALUES_MONTHLY,
    "load_region_values": LOAD_REGION_VALUES,
    "append_checked": APPEND_CHECKED,
    "reload_regions_cascade": RELOAD_REGIONS_CASCADE,
    "cascade_delete": CASCADE_DELETE,
    "stream_grid_ingest": STREAM_GRID_INGEST,
    "stream_region_ingest": STREAM_REGION_INGEST,
    "export_cube": EXPORT_CUBE,
    "grid_value_lookup": GRID_VALUE_LOOKUP,
    "region_value_lookup": REGION_VALUE_LOOKUP,
    "grid_map": GRID_MAP,
    "region_map": REGION_MAP,
    "points_in_regions": POINTS_IN_REGIONS,
    "scan_grid_cube": SCAN_GRID_CUBE,
    "scan_region_cube": SCAN_REGION_CUBE,
    "scan_regions": SCAN_REGIONS,
    "project_region_attrs": PROJECT_REGION_ATTRS,
    "filter_month_range": FILTER_MONTH_RANGE,
    "filter_bbox": FILTER_BBOX,
    "filter_variables": FILTER_VARIABLES,
    "filter_region_level": FILTER_REGION_LEVEL,
    "resolve_variable": RESOLVE_VARIABLE,
    "drop_empty_slices": DROP_EMPTY_SLICES,
    "drop_missing_cells": DROP_MISSING_CELLS,
    "cube_to_long": CUBE_TO_LONG,
    "long_to_cube": LONG_TO_CUBE,
    "month_spine": MONTH_SPINE,
    "grid_cross_join": GRID_CROSS_JOIN,
    "resolve_keys": RESOLVE_KEYS,
    "semi_join_facts": SEMI_JOIN_FACTS,
    "yearly_to_monthly": YEARLY_TO_MONTHLY,
    "find_orphans": FIND_ORPHANS,
    "distinct_axes": DISTINCT_AXES,
    "find_duplicate_keys": FIND_DUPLICATE_KEYS,
    "find_null_violations": FIND_NULL_VIOLATIONS,
    "grid_axis_index": GRID_AXIS_INDEX,
    "assign_ids": ASSIGN_IDS,
    "dedupe_variables": DEDUPE_VARIABLES,
    "sort_cells": SORT_CELLS,
    "first_time_in_month": FIRST_TIME_IN_MONTH,
    "union_time_axes": UNION_TIME_AXES,
    "time_parts": TIME_PARTS,
    "normalize_to_day": NORMALIZE_TO_DAY,
    "date_from_parts": DATE_FROM_PARTS,
    "snap_to_month": SNAP_TO_MONTH,
    "point_ewkt": POINT_EWKT,
    "coerce_types": COERCE_TYPES,
    "region_grid_membership": REGION_GRID_MEMBERSHIP,
    "zonal_region_means": ZONAL_REGION_MEANS,
    "region_grid_r0_comparison": REGION_GRID_R0_COMPARISON,
    "request_series": REQUEST_SERIES,
    "validate_load_batch": VALIDATE_LOAD_BATCH,
    "monthly_coverage": MONTHLY_COVERAGE,
    "merge_corrections": MERGE_CORRECTIONS,
    "region_hierarchy_check": REGION_HIERARCHY_CHECK,
    "transmission_season_length": TRANSMISSION_SEASON_LENGTH,
    "t2m_monthly_anomalies": T2M_MONTHLY_ANOMALIES,
    "region_rollup_check": REGION_ROLLUP_CHECK,
    "region_season_length": REGION_SEASON_LENGTH,
    "population_at_risk": POPULATION_AT_RISK,
    "map_overviews": MAP_OVERVIEWS,
    "append_region_checked": APPEND_REGION_CHECKED,
    "export_netcdf": EXPORT_NETCDF,
    "update_region_means": UPDATE_REGION_MEANS,
    "withdraw_delivery": WITHDRAW_DELIVERY,
}

# jobs whose row order is part of the result
ORDERED = {"grid_map", "sort_cells", "points_in_regions"}
