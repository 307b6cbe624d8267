"""DuckDB statements that state what several queries return, used as tests.

Each constant is a complete statement over views named like the stored
tables (``pings``, ``zones``, ...). The geometry follows the same
cross-product rules as the Spark expressions, evaluated by brute force over
every (ping, zone, edge) triple inside the zone's bounding box; sessions are
a recursive walk over each driver's pings in time order carrying the anchor.
"""

from __future__ import annotations

# Valid pings, with a row number so repeated rows stay distinct.
_VALID_PINGS = """
vp AS (
  SELECT row_number() OVER () AS pid, driver, "timestamp", latitude, longitude, received_at
  FROM pings
  WHERE driver IS NOT NULL AND "timestamp" IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND regexp_matches(driver, '[^ ]')
)"""

# Valid zone rings, their bounding boxes and their edges.
_VALID_ZONES = """
vz AS (
  SELECT row_number() OVER () AS zid, id_zone, polygon
  FROM zones
  WHERE polygon IS NOT NULL AND len(polygon) >= 3
    AND NOT list_bool_or(list_transform(polygon, lambda v: v IS NULL OR v.lat IS NULL OR v.lng IS NULL
                                                  OR isnan(v.lat) OR isnan(v.lng)))
    AND polygon[1].lat = polygon[len(polygon)].lat AND polygon[1].lng = polygon[len(polygon)].lng
),
zb AS (
  SELECT zid, id_zone,
         list_min(list_transform(polygon, lambda v: v.lng)) AS minx,
         list_max(list_transform(polygon, lambda v: v.lng)) AS maxx,
         list_min(list_transform(polygon, lambda v: v.lat)) AS miny,
         list_max(list_transform(polygon, lambda v: v.lat)) AS maxy
  FROM vz
),
ze0 AS (SELECT zid, polygon, unnest(range(1, len(polygon))) AS i FROM vz),
ze AS (
  SELECT zid, i - 1 AS edge_index, polygon[i].lng AS ax, polygon[i].lat AS ay,
         polygon[i + 1].lng AS cx, polygon[i + 1].lat AS cy
  FROM ze0
)"""

# Status of every valid finite ping against every zone whose box holds it.
_PING_ZONE_STATUS = """
pc AS (
  SELECT vp.pid, zb.zid, zb.id_zone, vp.longitude AS px, vp.latitude AS py
  FROM vp JOIN zb ON vp.longitude BETWEEN zb.minx AND zb.maxx AND vp.latitude BETWEEN zb.miny AND zb.maxy
  WHERE isfinite(vp.latitude) AND isfinite(vp.longitude)
),
pz AS (
  SELECT pc.pid, pc.zid, pc.id_zone,
    bool_or((ze.cx - ze.ax) * (pc.py - ze.ay) - (ze.cy - ze.ay) * (pc.px - ze.ax) = 0
            AND pc.px BETWEEN least(ze.ax, ze.cx) AND greatest(ze.ax, ze.cx)
            AND pc.py BETWEEN least(ze.ay, ze.cy) AND greatest(ze.ay, ze.cy)) AS on_edge,
    sum(CASE WHEN ((ze.ay > pc.py) <> (ze.cy > pc.py))
              AND (((ze.cx - ze.ax) * (pc.py - ze.ay) - (ze.cy - ze.ay) * (pc.px - ze.ax) > 0) = (ze.cy > ze.ay))
             THEN 1 ELSE 0 END) AS n_cross
  FROM pc JOIN ze ON pc.zid = ze.zid
  GROUP BY pc.pid, pc.zid, pc.id_zone
),
inside AS (SELECT pid, zid, id_zone FROM pz WHERE NOT on_edge AND n_cross % 2 = 1),
pzone AS (SELECT pid, max(id_zone) AS id_zone FROM inside GROUP BY pid),
zp AS (
  SELECT vp.pid, vp.driver, vp."timestamp", vp.latitude, vp.longitude, vp.received_at, pzone.id_zone
  FROM vp JOIN pzone USING (pid)
)"""

GEOMETRY_PREFIX = "WITH " + ",".join([_VALID_PINGS, _VALID_ZONES, _PING_ZONE_STATUS])


def _sessions(minutes: int, source: str = "zp") -> str:
    return f"""
zn AS (
  SELECT driver, "timestamp", latitude, longitude, id_zone,
         row_number() OVER (PARTITION BY driver ORDER BY "timestamp") AS rn
  FROM {source}
),
walk AS (
  SELECT driver, rn, "timestamp" AS anchor FROM zn WHERE rn = 1
  UNION ALL
  SELECT zn.driver, zn.rn,
         CASE WHEN zn."timestamp" >= walk.anchor + INTERVAL {minutes} MINUTE THEN zn."timestamp" ELSE walk.anchor END
  FROM walk JOIN zn ON zn.driver = walk.driver AND zn.rn = walk.rn + 1
),
assigned AS (
  SELECT zn.driver, zn."timestamp", zn.id_zone, walk.anchor AS session_created_at
  FROM zn JOIN walk USING (driver, rn)
),
szc AS (
  SELECT driver, session_created_at, id_zone, CAST(count(*) AS INTEGER) AS "count"
  FROM assigned GROUP BY ALL
),
sess AS (
  SELECT driver, session_created_at, id_zone, "count" FROM szc
  QUALIFY row_number() OVER (PARTITION BY driver, session_created_at ORDER BY "count" DESC, id_zone DESC) = 1
),
lead AS (
  SELECT id_zone, driver, session_created_at, "count" FROM sess
  QUALIFY row_number() OVER (PARTITION BY id_zone
                             ORDER BY "count" DESC, driver COLLATE "binary" DESC, session_created_at) = 1
)"""


SESSIONS_PREFIX = GEOMETRY_PREFIX.replace("WITH ", "WITH RECURSIVE ", 1) + "," + _sessions(10)

CLEAN_PINGS = (
    "WITH " + _VALID_PINGS + ' SELECT driver, "timestamp", latitude, longitude, received_at FROM vp'
)

VALID_ZONES = "WITH " + _VALID_ZONES + " SELECT id_zone, polygon FROM vz"

ZONE_MATCHES = GEOMETRY_PREFIX + """
SELECT vp.driver, vp."timestamp", vp.latitude, vp.longitude, inside.id_zone
FROM inside JOIN vp USING (pid)"""

BOUNDARY_PINGS = GEOMETRY_PREFIX + """
SELECT vp.driver, vp."timestamp", vp.latitude, vp.longitude, pz.id_zone
FROM pz JOIN vp USING (pid) WHERE pz.on_edge"""

MAP_TO_ZONE = GEOMETRY_PREFIX + """
SELECT driver, "timestamp", latitude, longitude, id_zone FROM zp"""

ASSIGN_SESSIONS = SESSIONS_PREFIX + """
SELECT zn.driver, zn."timestamp", zn.latitude, zn.longitude, zn.id_zone, walk.anchor AS session_created_at
FROM zn JOIN walk USING (driver, rn)"""

SESSION_ZONE_COUNTS = SESSIONS_PREFIX + " SELECT * FROM szc"

SESSIONIZE = SESSIONS_PREFIX + " SELECT * FROM sess"

TOP_DRIVER_PER_ZONE = SESSIONS_PREFIX + " SELECT * FROM lead"


def _day(ts: str) -> str:
    """UTC date of a timestamp, independent of the session time zone."""
    return f"(DATE '1970-01-01' + CAST({ts} // 86400000000 AS INTEGER))"


def _utc_day(col: str) -> str:
    return _day(f"epoch_us({col})")


ZONE_AUDIT = """
SELECT id_zone,
  CAST(coalesce(len(polygon), 0) AS INTEGER) AS n_vertices,
  coalesce(len(polygon) >= 1
    AND NOT list_bool_or(list_transform(polygon, lambda v: v IS NULL OR v.lat IS NULL OR v.lng IS NULL))
    AND polygon[1].lat = polygon[len(polygon)].lat AND polygon[1].lng = polygon[len(polygon)].lng, false) AS closed,
  CASE WHEN coalesce(len(polygon) >= 3
    AND NOT list_bool_or(list_transform(polygon, lambda v: v IS NULL OR v.lat IS NULL OR v.lng IS NULL OR isnan(v.lat) OR isnan(v.lng)))
    AND polygon[1].lat = polygon[len(polygon)].lat AND polygon[1].lng = polygon[len(polygon)].lng, false)
  THEN list_sum(list_transform(range(1, len(polygon)),
        lambda i: polygon[i].lng * polygon[i + 1].lat - polygon[i + 1].lng * polygon[i].lat)) / 2 END AS signed_area,
  NULL AS winding, NULL AS valid
FROM zones"""
ZONE_AUDIT = f"""
WITH a AS ({ZONE_AUDIT}), {_VALID_ZONES.strip()}
SELECT a.id_zone, a.n_vertices, a.closed, a.signed_area,
  CASE WHEN a.signed_area > 0 THEN 'ccw' WHEN a.signed_area < 0 THEN 'cw' WHEN a.signed_area = 0 THEN 'degenerate' END AS winding,
  coalesce(z.polygon IS NOT NULL AND len(z.polygon) >= 3
    AND NOT list_bool_or(list_transform(z.polygon, lambda v: v IS NULL OR v.lat IS NULL OR v.lng IS NULL OR isnan(v.lat) OR isnan(v.lng)))
    AND z.polygon[1].lat = z.polygon[len(z.polygon)].lat AND z.polygon[1].lng = z.polygon[len(z.polygon)].lng, false) AS valid
FROM (SELECT row_number() OVER () AS r, * FROM a) a JOIN (SELECT row_number() OVER () AS r, polygon FROM zones) z USING (r)"""

PING_QUALITY_REPORT = f"""
SELECT {_utc_day('received_at')} AS arrival_date, count(*) AS n_rows,
  count(*) FILTER (WHERE driver IS NULL OR "timestamp" IS NULL OR latitude IS NULL OR longitude IS NULL) AS n_null_field,
  count(*) FILTER (WHERE driver IS NOT NULL AND NOT regexp_matches(driver, '[^ ]')) AS n_blank_driver,
  count(*) FILTER (WHERE regexp_matches(driver, '[^ ]') AND (starts_with(driver, ' ') OR ends_with(driver, ' '))) AS n_padded_driver,
  count(*) FILTER (WHERE (latitude IS NOT NULL AND NOT isfinite(latitude)) OR (longitude IS NOT NULL AND NOT isfinite(longitude))) AS n_nonfinite,
  count(*) FILTER (WHERE (isfinite(latitude) AND (latitude < -90 OR latitude > 90)) OR (isfinite(longitude) AND (longitude < -180 OR longitude > 180))) AS n_out_of_range,
  count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS n_null_island
FROM pings GROUP BY 1"""

LATE_PING_REPORT = f"""
WITH d AS (SELECT received_at, epoch_us(received_at) - epoch_us("timestamp") AS us FROM pings WHERE "timestamp" IS NOT NULL)
SELECT {_utc_day('received_at')} AS arrival_date, count(*) AS n_pings,
  count(*) FILTER (WHERE us > 300000000) AS n_over_5m, count(*) FILTER (WHERE us > 3600000000) AS n_over_1h,
  count(*) FILTER (WHERE us > 86400000000) AS n_over_1d, count(*) FILTER (WHERE us < 0) AS n_negative,
  max(us) / 1e6 AS max_delay_seconds
FROM d GROUP BY 1"""

PING_DEDUP = "WITH " + _VALID_PINGS + """
SELECT driver, "timestamp", latitude, longitude, min(received_at) AS received_at, CAST(count(*) AS INTEGER) AS n_copies
FROM vp GROUP BY ALL"""

DUPLICATE_PING_REPORT = "WITH " + _VALID_PINGS + """,
f AS (SELECT driver, count(*) AS r, count(DISTINCT received_at) AS e FROM vp GROUP BY driver, "timestamp", latitude, longitude)
SELECT driver, sum(r) AS n_rows, sum(r - e) AS n_exact, sum(e - 1) AS n_resent FROM f GROUP BY driver
HAVING sum(r - e) > 0 OR sum(e - 1) > 0"""

ARRIVAL_ORDER_REPORT = """
WITH p AS (SELECT driver, epoch_us(received_at) AS r, epoch_us("timestamp") AS t FROM pings
           WHERE driver IS NOT NULL AND "timestamp" IS NOT NULL),
w AS (SELECT driver, t, max(t) OVER (PARTITION BY driver ORDER BY r RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM p)
SELECT driver, count(*) AS n_rows, count(*) FILTER (WHERE t < m) AS n_out_of_order,
  coalesce(max((m - t) / 1e6) FILTER (WHERE t < m), 0.0) AS max_lag_seconds
FROM w GROUP BY driver"""

ZONE_HOURLY_ACTIVITY = GEOMETRY_PREFIX + """
SELECT id_zone, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour, count(*) AS n_pings,
  count(DISTINCT driver) AS n_drivers FROM zp GROUP BY 1, 2"""

ZONE_WINDOW_COUNTS = GEOMETRY_PREFIX + """
SELECT id_zone, to_timestamp((epoch_us("timestamp") // 600000000) * 600) AS window_start, count(*) AS n_pings,
  count(DISTINCT driver) AS n_drivers FROM zp GROUP BY 1, 2"""

ZONE_DAY_ROLLUP = GEOMETRY_PREFIX + f""",
zd AS (SELECT id_zone, {_utc_day('"timestamp"')} AS day, driver FROM zp)
SELECT 2 AS level, id_zone, day, count(*) AS n_pings, count(DISTINCT driver) AS n_drivers FROM zd GROUP BY id_zone, day
UNION ALL SELECT 1, id_zone, NULL, count(*), count(DISTINCT driver) FROM zd GROUP BY id_zone
UNION ALL SELECT 0, NULL, NULL, count(*), count(DISTINCT driver) FROM zd"""

ZONE_WEEKDAY_HOUR_CUBE = GEOMETRY_PREFIX + f""",
c AS (SELECT id_zone, CAST(isodow({_utc_day('"timestamp"')}) AS INTEGER) AS weekday,
             CAST((epoch_us("timestamp") // 3600000000) % 24 AS INTEGER) AS hour_of_day FROM zp)
SELECT CAST(grouping(id_zone, weekday, hour_of_day) AS INTEGER) AS mask, id_zone, weekday, hour_of_day, count(*) AS n_pings
FROM c GROUP BY CUBE (id_zone, weekday, hour_of_day)
HAVING grouping(id_zone, weekday, hour_of_day) <> 7
UNION ALL SELECT 7, NULL, NULL, NULL, count(*) FROM c"""

ZONE_COOCCURRENCE = GEOMETRY_PREFIX + f""",
dz AS (SELECT DISTINCT driver, {_utc_day('"timestamp"')} AS day, id_zone FROM zp)
SELECT a.id_zone AS zone_a, b.id_zone AS zone_b, count(*) AS n_driver_days, count(DISTINCT a.driver) AS n_drivers
FROM dz a JOIN dz b ON a.driver = b.driver AND a.day = b.day AND a.id_zone < b.id_zone GROUP BY 1, 2"""

ZONE_TRANSITIONS = GEOMETRY_PREFIX + """,
z AS (SELECT DISTINCT driver, "timestamp", latitude, longitude, id_zone FROM zp),
l AS (SELECT driver, id_zone, "timestamp",
        lag(id_zone) OVER w AS pz, lag("timestamp") OVER w AS pt FROM z
      WINDOW w AS (PARTITION BY driver ORDER BY "timestamp", latitude, longitude, id_zone))
SELECT pz AS from_zone, id_zone AS to_zone, count(*) AS n_moves, count(DISTINCT driver) AS n_drivers FROM l
WHERE pz IS NOT NULL AND pz <> id_zone AND epoch_us("timestamp") - epoch_us(pt) <= 1800000000 GROUP BY 1, 2"""

# Valid finite pings with their zone or null, in track order.
_LOCATED = GEOMETRY_PREFIX + """,
loc AS (SELECT vp.driver, vp."timestamp", vp.received_at, vp.latitude, vp.longitude, pzone.id_zone
        FROM vp LEFT JOIN pzone USING (pid) WHERE isfinite(vp.latitude) AND isfinite(vp.longitude)),
lt AS (SELECT *, lag(id_zone) OVER w AS pz, lag("timestamp") OVER w AS pt, row_number() OVER w AS rn FROM loc
       WINDOW w AS (PARTITION BY driver ORDER BY "timestamp", received_at, latitude, longitude))"""

ZONE_ENTRIES = _LOCATED + """
SELECT driver, "timestamp", id_zone, pz AS from_zone FROM lt
WHERE id_zone IS NOT NULL AND (rn = 1 OR pz IS DISTINCT FROM id_zone)"""

ZONE_VISITS = _LOCATED + """,
st AS (SELECT *, CASE WHEN id_zone IS NOT NULL AND (rn = 1 OR pz IS DISTINCT FROM id_zone
                       OR epoch_us("timestamp") - epoch_us(pt) > 600000000) THEN 1 ELSE 0 END AS s FROM lt),
g AS (SELECT *, sum(s) OVER (PARTITION BY driver ORDER BY rn) AS v FROM st)
SELECT driver, id_zone, min("timestamp") AS start_ts, max("timestamp") AS end_ts, count(*) AS n_pings,
  (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS dwell_seconds
FROM g WHERE id_zone IS NOT NULL GROUP BY driver, v, id_zone"""

# Valid pings with finite coordinates, optionally in range, collapsed, with the previous fix.
_FIX_PAIRS = "WITH " + _VALID_PINGS + """,
fx AS (SELECT DISTINCT driver, "timestamp", latitude, longitude FROM vp
       WHERE isfinite(latitude) AND isfinite(longitude) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pr AS (SELECT driver, lag("timestamp") OVER w AS from_ts, "timestamp" AS to_ts,
         lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lng0, latitude AS lat1, longitude AS lng1 FROM fx
       WINDOW w AS (PARTITION BY driver ORDER BY "timestamp", latitude, longitude)),
pd AS (SELECT *, 2 * 6371.0088 * asin(least(1.0, sqrt(
          pow(sin((lat1 - lat0) * pi() / 180 / 2), 2)
          + cos(lat0 * pi() / 180) * cos(lat1 * pi() / 180) * pow(sin((lng1 - lng0) * pi() / 180 / 2), 2)))) AS distance_km,
         (epoch_us(to_ts) - epoch_us(from_ts)) / 1e6 AS secs
       FROM pr WHERE from_ts IS NOT NULL)"""

SPEED_OUTLIERS = _FIX_PAIRS + """
SELECT driver, from_ts, to_ts, distance_km, CASE WHEN secs > 0 THEN distance_km / (secs / 3600.0) END AS speed_kmh
FROM pd WHERE (secs > 0 AND distance_km / (secs / 3600.0) > 200) OR (secs = 0 AND distance_km > 0)"""

DRIVER_DAILY_DISTANCE = _FIX_PAIRS + f""",
legs AS (SELECT driver, {_utc_day('to_ts')} AS day, sum(distance_km) AS d, count(*) AS n FROM pd
         WHERE secs > 0 AND secs <= 600 AND distance_km / (secs / 3600.0) <= 200 GROUP BY 1, 2),
days AS (SELECT DISTINCT driver, {_utc_day('"timestamp"')} AS day FROM vp)
SELECT days.driver, days.day, coalesce(legs.d, 0.0) AS distance_km, coalesce(legs.n, 0) AS n_legs
FROM days LEFT JOIN legs USING (driver, day)"""

DRIVER_LAST_POSITION = GEOMETRY_PREFIX + """,
best AS (SELECT * FROM vp WHERE isfinite(latitude) AND isfinite(longitude)
         QUALIFY row_number() OVER (PARTITION BY driver ORDER BY "timestamp" DESC, received_at DESC, latitude DESC, longitude DESC) = 1)
SELECT best.driver, best."timestamp", best.latitude, best.longitude, best.received_at, pzone.id_zone
FROM best LEFT JOIN pzone USING (pid)"""

UNZONED_PING_CELLS = GEOMETRY_PREFIX + """,
un AS (SELECT vp.* FROM vp LEFT JOIN pzone USING (pid)
       WHERE pzone.pid IS NULL AND isfinite(vp.latitude) AND isfinite(vp.longitude)),
onb AS (SELECT DISTINCT pid FROM pz WHERE on_edge)
SELECT CAST(floor(latitude * 100) AS INTEGER) AS cell_lat, CAST(floor(longitude * 100) AS INTEGER) AS cell_lng,
  count(*) AS n_pings, count(DISTINCT driver) AS n_drivers, count(onb.pid) AS n_boundary
FROM un LEFT JOIN onb USING (pid) GROUP BY 1, 2"""

TOP_SESSIONS_PER_ZONE = SESSIONS_PREFIX + """
SELECT id_zone, CAST(rank AS INTEGER) AS rank, driver, session_created_at, "count" FROM (
  SELECT *, row_number() OVER (PARTITION BY id_zone ORDER BY "count" DESC, driver DESC, session_created_at) AS rank FROM sess)
WHERE rank <= 3"""

DAILY_ZONE_LEADERS = SESSIONS_PREFIX + f"""
SELECT {_utc_day('session_created_at')} AS day, id_zone, driver, session_created_at, "count" FROM sess
QUALIFY row_number() OVER (PARTITION BY {_utc_day('session_created_at')}, id_zone
                           ORDER BY "count" DESC, driver DESC, session_created_at) = 1"""

DRIVER_HOME_ZONE = SESSIONS_PREFIX + """,
dz AS (SELECT driver, id_zone, count(*) AS n FROM sess GROUP BY 1, 2),
tot AS (SELECT driver, sum(n) AS t FROM dz GROUP BY 1)
SELECT driver, id_zone, n AS n_sessions, n / t AS share FROM dz JOIN tot USING (driver)
QUALIFY row_number() OVER (PARTITION BY driver ORDER BY n DESC, id_zone DESC) = 1"""

DRIVER_RANK = SESSIONS_PREFIX + """,
s AS (SELECT driver, count(*) AS n_sessions FROM sess GROUP BY 1),
z AS (SELECT driver, count(*) AS n_zoned_pings FROM zp GROUP BY 1),
r AS (SELECT s.driver, s.n_sessions, coalesce(z.n_zoned_pings, 0) AS n_zoned_pings,
        row_number() OVER (ORDER BY s.n_sessions DESC, coalesce(z.n_zoned_pings, 0) DESC, s.driver) AS rank
      FROM s LEFT JOIN z USING (driver))
SELECT CAST(rank AS INTEGER) AS rank, driver, n_sessions, n_zoned_pings FROM r WHERE rank <= 100"""

ZONE_SESSION_PERCENTILES = SESSIONS_PREFIX + """,
o AS (SELECT id_zone, "count", row_number() OVER (PARTITION BY id_zone ORDER BY "count") AS k,
        count(*) OVER (PARTITION BY id_zone) AS n FROM sess)
SELECT id_zone, max(n) AS n_sessions,
  max("count") FILTER (WHERE k = greatest(ceil(0.5 * n), 1)) AS p50,
  max("count") FILTER (WHERE k = greatest(ceil(0.9 * n), 1)) AS p90,
  max("count") FILTER (WHERE k = greatest(ceil(0.99 * n), 1)) AS p99,
  max("count") AS max_count
FROM o GROUP BY id_zone"""

ZONE_ACTIVITY = SESSIONS_PREFIX + """,
ids AS (SELECT DISTINCT id_zone FROM vz),
pc2 AS (SELECT id_zone, count(*) AS n_pings, count(DISTINCT driver) AS n_drivers FROM zp GROUP BY 1),
sc AS (SELECT id_zone, count(*) AS n_sessions FROM sess GROUP BY 1)
SELECT ids.id_zone, coalesce(n_pings, 0) AS n_pings, coalesce(n_drivers, 0) AS n_drivers,
  coalesce(n_sessions, 0) AS n_sessions, lead.driver AS leader_driver, lead."count" AS leader_count
FROM ids LEFT JOIN pc2 USING (id_zone) LEFT JOIN sc USING (id_zone) LEFT JOIN lead USING (id_zone)"""

DRIVER_DAILY_SUMMARY = SESSIONS_PREFIX + f""",
allp AS (SELECT vp.driver, vp."timestamp", pzone.id_zone FROM vp LEFT JOIN pzone USING (pid)),
d AS (SELECT driver, {_utc_day('"timestamp"')} AS day, count(*) AS n_pings, count(id_zone) AS n_zoned,
        count(DISTINCT id_zone) AS n_zones, min("timestamp") AS first_ts, max("timestamp") AS last_ts FROM allp GROUP BY 1, 2),
s AS (SELECT driver, {_utc_day('session_created_at')} AS day, count(*) AS n_sessions FROM sess GROUP BY 1, 2)
SELECT d.driver, d.day, n_pings, n_zoned, coalesce(n_sessions, 0) AS n_sessions, n_zones, first_ts, last_ts
FROM d LEFT JOIN s USING (driver, day)"""

SESSION_GAP_SESSIONS = SESSIONS_PREFIX + """,
g AS (SELECT driver, "timestamp", session_created_at,
        CASE WHEN lag("timestamp") OVER w IS NULL OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 1800000000
             THEN 1 ELSE 0 END AS s
      FROM assigned WINDOW w AS (PARTITION BY driver ORDER BY "timestamp")),
h AS (SELECT *, sum(s) OVER (PARTITION BY driver ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT driver, min("timestamp") AS shift_start, max("timestamp") AS shift_end, count(*) AS n_pings,
  count(DISTINCT session_created_at) AS n_anchored FROM h GROUP BY driver, k"""

_LOG_LATEST = """
latest AS (SELECT DISTINCT id_zone, run_id, run_started_at, driver, session_created_at, "count" FROM leader_log
           QUALIFY row_number() OVER (PARTITION BY id_zone ORDER BY run_started_at DESC, run_id DESC) = 1)"""

LEADER_LOG_LATEST = "WITH " + _LOG_LATEST + " SELECT * FROM latest"

LEADER_LOG_DEDUP = """
WITH r AS (SELECT run_id, id_zone, driver, session_created_at, "count", run_started_at, count(*) AS k FROM leader_log GROUP BY ALL)
SELECT run_id, max(run_started_at) AS run_started_at, sum(k) AS n_rows, count(*) AS n_distinct,
  count(DISTINCT id_zone) AS n_zones,
  CASE WHEN min(k) = max(k) THEN CAST(sum(k) // count(*) AS INTEGER) END AS copies
FROM r GROUP BY run_id"""

LEADER_CHANGES = """
WITH d AS (SELECT DISTINCT id_zone, run_id, run_started_at, driver FROM leader_log),
l AS (SELECT *, lag(driver) OVER (PARTITION BY id_zone ORDER BY run_started_at, run_id) AS previous_driver FROM d)
SELECT id_zone, run_id, run_started_at, previous_driver, driver FROM l
WHERE previous_driver IS NOT NULL AND previous_driver <> driver"""

LEADER_FREQUENCY = """
WITH d AS (SELECT DISTINCT * FROM leader_log)
SELECT id_zone, driver, count(DISTINCT run_id) AS n_runs, min(run_started_at) AS first_run_at,
  max(run_started_at) AS last_run_at, max("count") AS best_count FROM d GROUP BY 1, 2"""

LEADER_VS_LOG = SESSIONS_PREFIX + "," + _LOG_LATEST + """
SELECT coalesce(lead.id_zone, latest.id_zone) AS id_zone,
  CASE WHEN latest.id_zone IS NULL THEN 'new_only' WHEN lead.id_zone IS NULL THEN 'log_only'
       WHEN lead.driver = latest.driver AND lead.session_created_at = latest.session_created_at
            AND lead."count" = latest."count" THEN 'same' ELSE 'changed' END AS status,
  lead.driver AS new_driver, latest.driver AS log_driver
FROM lead FULL OUTER JOIN latest ON lead.id_zone = latest.id_zone"""

LEADER_MERGE = SESSIONS_PREFIX + "," + _LOG_LATEST + """,
both_sides AS (
  SELECT id_zone, driver, session_created_at, "count", 'old' AS source, 1 AS pref FROM latest
  UNION ALL SELECT id_zone, driver, session_created_at, "count", 'new', 0 FROM lead)
SELECT id_zone, driver, session_created_at, "count", source FROM both_sides
QUALIFY row_number() OVER (PARTITION BY id_zone ORDER BY "count" DESC, driver DESC, session_created_at, pref DESC) = 1"""

# Legs between consecutive distinct valid finite fixes, and their contacts with zone edges.
_LEGS = "WITH " + ",".join([_VALID_PINGS, _VALID_ZONES]) + """,
fx AS (SELECT DISTINCT driver, "timestamp", latitude, longitude FROM vp WHERE isfinite(latitude) AND isfinite(longitude)),
lg AS (SELECT driver, lag("timestamp") OVER w AS from_ts, "timestamp" AS to_ts,
         lag(longitude) OVER w AS x0, lag(latitude) OVER w AS y0, longitude AS x1, latitude AS y1 FROM fx
       WINDOW w AS (PARTITION BY driver ORDER BY "timestamp", latitude, longitude)),
legs AS (SELECT * FROM lg WHERE from_ts IS NOT NULL AND NOT (x0 = x1 AND y0 = y1)),
cand AS (SELECT legs.*, zb.zid, zb.id_zone FROM legs JOIN zb
         ON least(x0, x1) <= zb.maxx AND greatest(x0, x1) >= zb.minx AND least(y0, y1) <= zb.maxy AND greatest(y0, y1) >= zb.miny),
o AS (SELECT cand.driver, cand.from_ts, cand.to_ts, cand.id_zone, ze.edge_index,
        sign((x1 - x0) * (ze.ay - y0) - (y1 - y0) * (ze.ax - x0)) AS o1,
        sign((x1 - x0) * (ze.cy - y0) - (y1 - y0) * (ze.cx - x0)) AS o2,
        sign((ze.cx - ze.ax) * (y0 - ze.ay) - (ze.cy - ze.ay) * (x0 - ze.ax)) AS o3,
        sign((ze.cx - ze.ax) * (y1 - ze.ay) - (ze.cy - ze.ay) * (x1 - ze.ax)) AS o4,
        greatest(least(x0, x1), least(ze.ax, ze.cx)) <= least(greatest(x0, x1), greatest(ze.ax, ze.cx))
          AND greatest(least(y0, y1), least(ze.ay, ze.cy)) <= least(greatest(y0, y1), greatest(ze.ay, ze.cy)) AS boxes
      FROM cand JOIN ze ON cand.zid = ze.zid),
hits AS (SELECT driver, from_ts, to_ts, id_zone, CAST(edge_index AS INTEGER) AS edge_index,
           CASE WHEN o1 * o2 < 0 AND o3 * o4 < 0 THEN 'cross' ELSE 'touch' END AS kind FROM o
         WHERE CASE WHEN o1 = 0 AND o2 = 0 AND o3 = 0 AND o4 = 0 THEN boxes ELSE o1 * o2 <= 0 AND o3 * o4 <= 0 END)"""

BOUNDARY_CROSSINGS = _LEGS + " SELECT * FROM hits"

ZONE_CROSSING_COUNTS = _LEGS + """
SELECT id_zone, count(DISTINCT (driver, from_ts, to_ts)) AS n_legs, count(*) AS n_crossings,
  count(DISTINCT driver) AS n_drivers FROM hits WHERE kind = 'cross' GROUP BY id_zone"""


ZONE_SLIDING_COUNTS = GEOMETRY_PREFIX + """,
w AS (SELECT id_zone, (epoch_us("timestamp") // 300000000) * 300 - 300 * k AS s
      FROM zp, range(0, 6) t(k))
SELECT id_zone, to_timestamp(s) AS window_start, count(*) AS n_pings FROM w GROUP BY 1, 2"""

# Zoned pings that are not more than an hour behind the latest fix among
# zoned pings that arrived strictly earlier.
SESSIONS_STREAM_WATERMARK = GEOMETRY_PREFIX.replace("WITH ", "WITH RECURSIVE ", 1) + """,
seen AS (SELECT *, max(epoch_us("timestamp")) OVER (ORDER BY epoch_us(received_at)
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM zp),
ontime AS (SELECT * FROM seen WHERE m IS NULL OR epoch_us("timestamp") >= m - 3600000000),
""" + _sessions(10, "ontime").lstrip() + " SELECT * FROM sess"


ZONE_HOPS = GEOMETRY_PREFIX.replace("WITH ", "WITH RECURSIVE ", 1) + """,
z AS (SELECT DISTINCT driver, "timestamp", latitude, longitude, id_zone FROM zp),
l AS (SELECT driver, id_zone, "timestamp", lag(id_zone) OVER w AS pz, lag("timestamp") OVER w AS pt FROM z
      WINDOW w AS (PARTITION BY driver ORDER BY "timestamp", latitude, longitude, id_zone)),
tr AS (SELECT pz AS from_zone, id_zone AS to_zone, count(*) AS n_moves FROM l
       WHERE pz IS NOT NULL AND pz <> id_zone AND epoch_us("timestamp") - epoch_us(pt) <= 1800000000 GROUP BY 1, 2),
e AS (SELECT from_zone, to_zone FROM tr WHERE n_moves >= 3),
src AS (SELECT 150 AS id_zone WHERE EXISTS (SELECT 1 FROM e WHERE from_zone = 150)
                              OR EXISTS (SELECT 1 FROM vz WHERE id_zone = 150)),
bfs(id_zone, hops) AS (
  SELECT id_zone, 0 FROM src
  UNION
  SELECT e.to_zone, bfs.hops + 1 FROM bfs JOIN e ON e.from_zone = bfs.id_zone WHERE bfs.hops < 400)
SELECT CAST(id_zone AS BIGINT) AS id_zone, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY 1"""
