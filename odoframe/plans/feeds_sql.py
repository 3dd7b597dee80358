"""SQL statements of the feed jobs' results (DuckDB dialect, views named after the tables), used by the tests."""

_FEEDS = """SELECT directory_id, system_id, fetched_at,
       CASE WHEN json_valid(body) THEN json_extract(body, '$.data.en.feeds') END AS feeds
FROM feed_directory"""

# Every entry of data.en.feeds, by position, exactly as stored.
FEED_URLS_SQL = f"""
WITH d AS ({_FEEDS})
SELECT d.directory_id, d.system_id, CAST(f.key AS INTEGER) AS position,
       json_extract_string(f.value, '$.name') AS name, json_extract_string(f.value, '$.url') AS url
FROM d, json_each(d.feeds) AS f
WHERE json_type(d.feeds) = 'ARRAY'
"""

# First free_bike_status url per document, single quotes removed; NULL when there is none.
STATUS_FEED_URL_SQL = f"""
WITH d AS ({_FEEDS}),
e AS (SELECT d.directory_id, CAST(f.key AS INTEGER) AS pos, json_extract_string(f.value, '$.url') AS url
      FROM d, json_each(d.feeds) AS f
      WHERE json_type(d.feeds) = 'ARRAY' AND json_extract_string(f.value, '$.name') = 'free_bike_status'),
first AS (SELECT directory_id, arg_min(url, pos) AS url FROM e GROUP BY 1)
SELECT d.directory_id, d.system_id, d.fetched_at, replace(first.url, '''', '') AS url
FROM d LEFT JOIN first USING (directory_id)
"""

# One raw ping per vehicle of every readable status document.
FLATTENED_SNAPSHOTS_SQL = """
WITH d AS (
  SELECT snapshot_id, system_id, received_at,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.data.bikes') END AS bikes,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.last_updated') END AS lu
  FROM feed_snapshots
)
SELECT d.snapshot_id, d.system_id,
       json_extract_string(f.value, '$.bike_id') AS bike_id,
       json_extract_string(f.value, '$.vehicle_type_id') AS vehicle_type_id,
       TRY_CAST(json_extract_string(f.value, '$.lat') AS DOUBLE) AS lat,
       TRY_CAST(json_extract_string(f.value, '$.lon') AS DOUBLE) AS lon,
       TRY_CAST(json_extract_string(f.value, '$.is_reserved') AS BOOLEAN) AS is_reserved,
       TRY_CAST(json_extract_string(f.value, '$.is_disabled') AS BOOLEAN) AS is_disabled,
       json_extract_string(f.value, '$.pricing_plan_id') AS pricing_plan_id,
       strftime(to_timestamp(CAST(d.lu AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS last_updated,
       d.received_at AS ingested_at
FROM d, json_each(d.bikes) AS f
WHERE json_type(d.bikes) = 'ARRAY'
"""
