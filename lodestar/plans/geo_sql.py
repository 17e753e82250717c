"""Reference SQL (DuckDB dialect) stating what each geo query returns.

Each constant is a complete query over views named like the raw tables
(``geo_requests``, ``poi_list``). They are written for clarity, not speed:
labelling pairs every request with every POI. Tests compare the Spark queries
with them.
"""

from __future__ import annotations


def _coordinate(column: str) -> str:
    text = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"AND isfinite({value}) THEN {value} END"
    )


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


PARSED = f"""parsed AS (
  SELECT request_id, request_ts, country, province, city,
         {_coordinate('latitude')} AS latitude, {_coordinate('longitude')} AS longitude
  FROM geo_requests)"""

CLEANED = """cleaned AS (
  SELECT min(request_id) AS request_id, request_ts, country, province, city, latitude, longitude
  FROM parsed GROUP BY request_ts, country, province, city, latitude, longitude)"""

GEO_TIME = """geo_time AS (
  SELECT *, row_number() OVER (PARTITION BY request_ts, latitude, longitude
                               ORDER BY request_id, country NULLS FIRST, province NULLS FIRST,
                                        city NULLS FIRST) AS pos
  FROM parsed),
located AS (
  SELECT request_id, request_ts, country, province, city, latitude, longitude FROM geo_time WHERE pos = 1)"""

POIS = f"""pois AS (
  SELECT regexp_replace(poi_id, '^\\s+|\\s+$', '', 'g') AS poi_id,
         {_coordinate('latitude')} AS latitude, {_coordinate('longitude')} AS longitude
  FROM poi_list),
upois AS (
  SELECT min(poi_id) AS poi_id, latitude, longitude FROM pois GROUP BY latitude, longitude)"""

DIST = """pairs AS (
  SELECT c.*, p.poi_id,
         sqrt((c.latitude - p.latitude) * (c.latitude - p.latitude)
              + (c.longitude - p.longitude) * (c.longitude - p.longitude)) AS distance
  FROM cleaned c JOIN upois p
    ON c.latitude IS NOT NULL AND c.longitude IS NOT NULL
   AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL),
ranked AS (
  SELECT *, min(distance) OVER (PARTITION BY request_ts, country, province, city, latitude, longitude) AS best,
         row_number() OVER (PARTITION BY request_ts, country, province, city, latitude, longitude
                            ORDER BY distance, poi_id) AS pos
  FROM pairs)"""

_UNLABELLED = """SELECT c.*, CAST(NULL AS VARCHAR) AS poi_id, CAST(NULL AS DOUBLE) AS distance FROM cleaned c
  WHERE c.latitude IS NULL OR c.longitude IS NULL
     OR NOT EXISTS (SELECT 1 FROM upois WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

LABELLED = f"""labelled AS (
  SELECT request_id, request_ts, country, province, city, latitude, longitude, poi_id, distance
  FROM ranked WHERE distance = best
  UNION ALL
  {_UNLABELLED})"""

LABELLED_FIRST = f"""labelled_first AS (
  SELECT request_id, request_ts, country, province, city, latitude, longitude, poi_id, distance
  FROM ranked WHERE pos = 1
  UNION ALL
  {_UNLABELLED})"""


def _stats(name: str, source: str, extra_keys: str = "") -> str:
    keys = f"{extra_keys}poi_id"
    return f"""{name}_agg AS (
  SELECT {keys}, count(poi_id) AS request_count, max(distance) AS radius,
         avg(distance) AS mean_distance, stddev_samp(distance) AS stddev_distance
  FROM {source} GROUP BY {keys}),
{name} AS (
  SELECT *, CASE WHEN radius > 0 THEN request_count / (pi() * radius * radius) END AS density
  FROM {name}_agg)"""


STATS = _stats("stats", "labelled")

THRESHOLDS = """thresholds AS (
  SELECT poi_id, mean_distance + 3 * stddev_distance AS threshold FROM stats WHERE poi_id IS NOT NULL)"""

INLIERS = """inliers AS (
  SELECT l.* FROM labelled l JOIN thresholds t ON l.poi_id = t.poi_id
  WHERE t.threshold IS NOT NULL AND l.distance <= t.threshold)"""

TRIMMED = _stats("trimmed", "inliers")

ZSCORES = """moments AS (
  SELECT avg(density) AS mean_density, stddev_samp(density) AS stddev_density FROM trimmed),
zscores AS (
  SELECT t.poi_id, t.density, m.mean_density, m.stddev_density,
         CASE WHEN m.stddev_density <> 0 THEN (t.density - m.mean_density) / m.stddev_density END AS zscore
  FROM trimmed t CROSS JOIN moments m)"""


def _phi(z: str) -> str:
    series = f"list_reduce(range(120, 0, -1), lambda acc, k: 1 + acc * ({z}) * ({z}) / (2 * k + 1), 1.0)"
    body = f"0.5 + exp(-({z}) * ({z}) / 2) / sqrt(2 * pi()) * ({z}) * {series}"
    return f"CASE WHEN {z} IS NULL THEN NULL WHEN {z} < -8 THEN 0.0 WHEN {z} > 8 THEN 1.0 ELSE {body} END"


PHI = f"""phis AS (SELECT poi_id, zscore, {_phi('zscore')} AS phi FROM zscores)"""

SCORES = """scores AS (
  SELECT poi_id, round(CASE WHEN zscore < 0 THEN -10 * phi ELSE 10 * (phi - 0.5) END, 2) + 0.0 AS popularity
  FROM phis)"""

_LABEL_CHAIN = (PARSED, CLEANED, POIS, DIST, LABELLED)
_SCORE_CHAIN = (*_LABEL_CHAIN, STATS, THRESHOLDS, INLIERS, TRIMMED, ZSCORES)

PARSE_REQUESTS_SQL = _with(PARSED) + "SELECT * FROM parsed"

QUARANTINE_REQUESTS_SQL = f"""
SELECT request_id, request_ts, latitude AS raw_latitude, longitude AS raw_longitude,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing' ELSE 'unparsable' END AS reason
FROM geo_requests
WHERE ({_coordinate('latitude')}) IS NULL OR ({_coordinate('longitude')}) IS NULL"""

PARSE_POIS_SQL = _with(POIS) + "SELECT * FROM pois"

CLEAN_REQUESTS_SQL = _with(PARSED, CLEANED) + "SELECT * FROM cleaned"

DEDUP_POIS_SQL = _with(POIS) + "SELECT * FROM upois"

DEDUP_GEO_TIME_SQL = _with(PARSED, GEO_TIME) + "SELECT * FROM located"

LABEL_REQUESTS_SQL = _with(*_LABEL_CHAIN) + "SELECT * FROM labelled"

LABEL_REQUESTS_FIRST_SQL = _with(PARSED, CLEANED, POIS, DIST, LABELLED_FIRST) + "SELECT * FROM labelled_first"

REQUEST_POI_DISTANCES_SQL = _with(PARSED, CLEANED, POIS) + """
SELECT c.request_id, p.poi_id,
       sqrt((c.latitude - p.latitude) * (c.latitude - p.latitude)
            + (c.longitude - p.longitude) * (c.longitude - p.longitude)) AS distance
FROM cleaned c CROSS JOIN upois p"""

MIN_DISTANCE_PER_LOCATION_SQL = _with(*_LABEL_CHAIN) + """
SELECT latitude, longitude, min(distance) AS distance FROM pairs GROUP BY latitude, longitude"""

NEAREST_POI_SQL = _with(*_LABEL_CHAIN) + """
SELECT DISTINCT latitude, longitude, poi_id, distance FROM ranked WHERE distance = best"""

K_NEAREST_POIS_SQL = _with(PARSED, CLEANED, POIS) + """,
loc AS (SELECT DISTINCT latitude, longitude FROM cleaned WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT l.latitude, l.longitude, p.poi_id,
         sqrt((l.latitude - p.latitude) * (l.latitude - p.latitude)
              + (l.longitude - p.longitude) * (l.longitude - p.longitude)) AS distance
  FROM loc l JOIN upois p ON p.latitude IS NOT NULL AND p.longitude IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance, poi_id) AS rank FROM d)
SELECT latitude, longitude, CAST(rank AS INTEGER) AS rank, poi_id, distance FROM r WHERE rank <= 3"""

POI_NEIGHBOR_DISTANCE_SQL = _with(POIS) + """,
u AS (SELECT * FROM upois WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT a.poi_id, b.poi_id AS neighbor_id,
         sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude)
              + (a.longitude - b.longitude) * (a.longitude - b.longitude)) AS distance
  FROM u a JOIN u b ON a.poi_id <> b.poi_id),
r AS (SELECT *, row_number() OVER (PARTITION BY poi_id ORDER BY distance, neighbor_id) AS pos FROM d)
SELECT poi_id, neighbor_id, distance FROM r WHERE pos = 1"""

POI_RADIUS_COUNTS_SQL = _with(PARSED, GEO_TIME, POIS) + """
SELECT p.poi_id, count(l.request_id) AS request_count
FROM upois p LEFT JOIN located l
  ON l.latitude IS NOT NULL AND l.longitude IS NOT NULL
 AND sqrt((l.latitude - p.latitude) * (l.latitude - p.latitude)
          + (l.longitude - p.longitude) * (l.longitude - p.longitude)) <= 0.05
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
GROUP BY p.poi_id"""

POI_STATS_SQL = _with(*_LABEL_CHAIN, STATS) + "SELECT * FROM stats"

OUTLIER_THRESHOLDS_SQL = _with(*_LABEL_CHAIN, STATS, THRESHOLDS) + "SELECT * FROM thresholds"

INLIER_REQUESTS_SQL = _with(*_LABEL_CHAIN, STATS, THRESHOLDS, INLIERS) + "SELECT * FROM inliers"

OUTLIER_REQUESTS_SQL = _with(*_LABEL_CHAIN, STATS, THRESHOLDS) + """
SELECT l.request_id, l.request_ts, l.poi_id, l.distance, t.threshold
FROM labelled l JOIN thresholds t ON l.poi_id = t.poi_id
WHERE t.threshold IS NOT NULL AND l.distance > t.threshold"""

POI_STATS_TRIMMED_SQL = _with(*_LABEL_CHAIN, STATS, THRESHOLDS, INLIERS, TRIMMED) + "SELECT * FROM trimmed"

DENSITY_ZSCORE_SQL = _with(*_SCORE_CHAIN) + "SELECT * FROM zscores"

NORMAL_CDF_SQL = _with(*_SCORE_CHAIN, PHI) + "SELECT * FROM phis"

POI_POPULARITY_SQL = _with(*_SCORE_CHAIN, PHI, SCORES) + "SELECT * FROM scores ORDER BY poi_id"

POI_POPULARITY_MONOTONE_SQL = _with(*_SCORE_CHAIN, PHI) + """
SELECT poi_id, round(20 * (phi - 0.5), 2) + 0.0 AS popularity FROM phis ORDER BY poi_id"""

TOP_POPULAR_POIS_SQL = _with(*_SCORE_CHAIN, PHI, SCORES) + """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, poi_id) AS INTEGER) AS rank, poi_id, popularity
FROM scores WHERE popularity IS NOT NULL ORDER BY popularity DESC, poi_id LIMIT 10"""

_DAY = "CAST(timezone('UTC', request_ts) AS DATE)"

POI_STATS_BY_DAY_SQL = _with(*_LABEL_CHAIN) + f""",
dl AS (SELECT *, {_DAY} AS day FROM labelled WHERE poi_id IS NOT NULL),
{_stats('daily', 'dl', 'day, ')}
SELECT poi_id, day, request_count, radius, mean_distance, stddev_distance, density FROM daily"""

POI_POPULARITY_BY_DAY_SQL = _with(*_LABEL_CHAIN) + f""",
dl AS (SELECT *, {_DAY} AS day FROM labelled),
{_stats('ds', 'dl', 'day, ')},
dt AS (SELECT day, poi_id, mean_distance + 3 * stddev_distance AS threshold FROM ds WHERE poi_id IS NOT NULL),
di AS (SELECT l.* FROM dl l JOIN dt t ON l.day = t.day AND l.poi_id = t.poi_id
       WHERE t.threshold IS NOT NULL AND l.distance <= t.threshold),
{_stats('dtr', 'di', 'day, ')},
dm AS (SELECT day, avg(density) AS m, stddev_samp(density) AS s FROM dtr GROUP BY day),
dz AS (SELECT t.day, t.poi_id, CASE WHEN m.s <> 0 THEN (t.density - m.m) / m.s END AS zscore
       FROM dtr t JOIN dm m ON t.day = m.day),
dp AS (SELECT day, poi_id, zscore, {_phi('zscore')} AS phi FROM dz)
SELECT day, poi_id, round(CASE WHEN zscore < 0 THEN -10 * phi ELSE 10 * (phi - 0.5) END, 2) + 0.0 AS popularity
FROM dp"""

POI_HOURLY_COUNTS_SQL = _with(*_LABEL_CHAIN) + """
SELECT poi_id, CAST(hour(timezone('UTC', request_ts)) AS INTEGER) AS hour, count(*) AS request_count
FROM labelled WHERE poi_id IS NOT NULL GROUP BY ALL"""

POI_DAILY_TREND_SQL = _with(*_LABEL_CHAIN) + f""",
d AS (SELECT poi_id, {_DAY} AS day, count(*) AS request_count FROM labelled WHERE poi_id IS NOT NULL GROUP BY ALL)
SELECT a.poi_id, a.day, a.request_count, CAST(sum(b.request_count) AS BIGINT) AS count_7d
FROM d a JOIN d b ON a.poi_id = b.poi_id AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.poi_id, a.day, a.request_count"""

POI_DISTANCE_HISTOGRAM_SQL = _with(*_LABEL_CHAIN) + """
SELECT poi_id, CAST(floor(distance / 0.01) AS INTEGER) AS bin, count(*) AS request_count
FROM labelled WHERE poi_id IS NOT NULL GROUP BY ALL"""

REQUEST_GRID_COUNTS_SQL = _with(PARSED, GEO_TIME) + """
SELECT CAST(floor(latitude * 10) AS INTEGER) AS cell_lat, CAST(floor(longitude * 10) AS INTEGER) AS cell_lon,
       count(*) AS request_count
FROM located WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""

REQUEST_DUPLICATE_GROUPS_SQL = _with(PARSED) + """
SELECT request_ts, latitude, longitude, count(*) AS row_count, count(DISTINCT request_id) AS id_count,
       min(request_id) AS kept_id
FROM parsed GROUP BY request_ts, latitude, longitude HAVING count(*) >= 2"""

CONFLICTING_REQUEST_IDS_SQL = """
WITH v AS (
  SELECT request_id, count(*) AS n FROM geo_requests
  GROUP BY request_id, request_ts, country, province, city, latitude, longitude)
SELECT request_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS variant_count
FROM v GROUP BY request_id HAVING count(*) >= 2"""


def _place(column: str) -> str:
    return f"lower(nfc_normalize(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')))"


REQUESTS_BY_PLACE_SQL = _with(PARSED, GEO_TIME) + f"""
SELECT {_place('country')} AS country, {_place('province')} AS province, {_place('city')} AS city,
       count(*) AS request_count,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_location
FROM located GROUP BY 1, 2, 3"""

POI_SHARE_BY_CITY_SQL = _with(*_LABEL_CHAIN) + f""",
c AS (SELECT poi_id, {_place('city')} AS city, count(*) AS request_count
      FROM labelled WHERE poi_id IS NOT NULL GROUP BY 1, 2)
SELECT poi_id, city, request_count, request_count / sum(request_count) OVER (PARTITION BY poi_id) AS share FROM c"""

# Labels as if no request whose id different requests share had ever been received.
TRUSTED_LABELS_SQL = _with(
    PARSED.replace(
        "FROM geo_requests)",
        """FROM geo_requests
  WHERE request_id NOT IN (
    SELECT request_id FROM (SELECT DISTINCT * FROM geo_requests) GROUP BY request_id HAVING count(*) > 1))""",
    ),
    CLEANED, POIS, DIST, LABELLED,
) + "SELECT * FROM labelled"

REQUEST_SESSIONS_SQL = _with(PARSED, GEO_TIME) + f""",
p AS (SELECT {_place('country')} AS country, {_place('province')} AS province, {_place('city')} AS city, request_ts
      FROM located),
s AS (SELECT *, CASE WHEN request_ts - lag(request_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM p WINDOW w AS (PARTITION BY country, province, city ORDER BY request_ts)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY country, province, city ORDER BY request_ts
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM s)
SELECT country, province, city, min(request_ts) AS session_start, max(request_ts) AS session_end,
       count(*) AS request_count
FROM n GROUP BY country, province, city, session"""

OVERUSED_LOCATIONS_SQL = _with(PARSED, GEO_TIME) + """,
c AS (SELECT latitude, longitude, count(*) AS request_count FROM located
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT latitude, longitude, request_count, request_count / (SELECT sum(request_count) FROM c) AS share
FROM c WHERE request_count > (SELECT avg(request_count) + 3 * stddev_samp(request_count) FROM c)"""

POI_CLOSURE_IMPACT_SQL = _with(PARSED, CLEANED, POIS, DIST) + """,
own AS (SELECT request_ts, country, province, city, latitude, longitude, poi_id, distance FROM ranked WHERE pos = 1),
other AS (
  SELECT o.*, p.poi_id AS takeover_id,
         sqrt((o.latitude - p.latitude) * (o.latitude - p.latitude)
              + (o.longitude - p.longitude) * (o.longitude - p.longitude)) AS after
  FROM own o LEFT JOIN upois p ON p.poi_id <> o.poi_id AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL),
best AS (SELECT *, row_number() OVER (PARTITION BY request_ts, country, province, city, latitude, longitude
                                      ORDER BY after, takeover_id) AS pos FROM other)
SELECT poi_id, takeover_id, count(*) AS request_count, avg(distance) AS mean_distance_before,
       avg(after) AS mean_distance_after
FROM best WHERE pos = 1 GROUP BY poi_id, takeover_id"""

POI_CATCHMENT_OVERLAP_SQL = _with(*_LABEL_CHAIN, STATS, THRESHOLDS, INLIERS, TRIMMED) + """,
circles AS (
  SELECT p.poi_id, p.latitude, p.longitude, t.radius, t.request_count
  FROM upois p JOIN trimmed t ON t.poi_id = p.poi_id
  WHERE p.poi_id NOT IN (SELECT poi_id FROM upois GROUP BY poi_id HAVING count(*) > 1)),
touching AS (
  SELECT a.poi_id AS poi_a, b.poi_id AS poi_b, a.request_count AS n_a, b.request_count AS n_b,
         sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude)
              + (a.longitude - b.longitude) * (a.longitude - b.longitude)) AS distance
  FROM circles a JOIN circles b ON a.poi_id < b.poi_id
  WHERE sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude)
             + (a.longitude - b.longitude) * (a.longitude - b.longitude)) <= a.radius + b.radius),
inside AS (
  SELECT i.poi_id, c.poi_id AS partner, count(*) AS n
  FROM inliers i JOIN circles c
    ON sqrt((i.latitude - c.latitude) * (i.latitude - c.latitude)
            + (i.longitude - c.longitude) * (i.longitude - c.longitude)) <= c.radius
  GROUP BY ALL)
SELECT o.poi_a, o.poi_b, o.distance, coalesce(x.n, 0) / o.n_a AS share_a, coalesce(y.n, 0) / o.n_b AS share_b
FROM touching o LEFT JOIN inside x ON x.poi_id = o.poi_a AND x.partner = o.poi_b
LEFT JOIN inside y ON y.poi_id = o.poi_b AND y.partner = o.poi_a"""


def _heat_levels() -> str:
    """Counts level by level: what a level does not show is left for the cells around it."""
    steps = []
    for level in range(10, -1, -1):
        source = "finest" if level == 10 else f"left_{level + 1}"
        steps.append(f"""level_{level} AS (
  SELECT {level} AS level, CAST(floor(cell_lat / {2 ** (10 - level)}) AS INTEGER) AS cell_lat,
         CAST(floor(cell_lon / {2 ** (10 - level)}) AS INTEGER) AS cell_lon, sum(n) AS n
  FROM {source} GROUP BY ALL),
left_{level} AS (
  SELECT f.* FROM {source} f JOIN level_{level} l
    ON l.n < 10 AND l.cell_lat = floor(f.cell_lat / {2 ** (10 - level)}) AND l.cell_lon = floor(f.cell_lon / {2 ** (10 - level)}))""")
    return ",\n".join(steps)


PRIVATE_HEAT_MAP_SQL = _with(PARSED, GEO_TIME) + f""",
finest AS (
  SELECT floor(latitude * 1024) AS cell_lat, floor(longitude * 1024) AS cell_lon, count(*) AS n
  FROM located WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL),
{_heat_levels()}
""" + "\nUNION ALL\n".join(
    f"SELECT level, cell_lat, cell_lon, CAST(n AS BIGINT) AS request_count FROM level_{n} WHERE n >= 10" for n in range(11)
)
