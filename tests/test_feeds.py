"""Feed documents: listing, resolving and flattening, with broken documents."""

import datetime as dt

from odoframe.sources import feeds

# Made-up discovery documents for the test; hosts are placeholders.
DIRECTORY = [
    (1, "s1", dt.datetime(2022, 11, 1), '{"data":{"en":{"feeds":[{"name":"system_information","url":"u1"},'
                                        '{"name":"free_bike_status","url":"\'https://a.example/fbs\'"},'
                                        '{"name":"free_bike_status","url":"https://a.example/second"}]}}}'),
    (2, "s2", dt.datetime(2022, 11, 1), '{"data":{"fr":{"feeds":[{"name":"free_bike_status","url":"x"}]}}}'),
    (3, "s3", dt.datetime(2022, 11, 1), '{"data":{"en":{"feeds":[{"name":"Free_Bike_Status","url":"y"},{"url":"z"}]}}'),
    (4, "s4", dt.datetime(2022, 11, 1), None),
    (5, "s5", dt.datetime(2022, 11, 1), '{"data":{"en":{"feeds":[{"name":"vehicle_types","url":"v"},'
                                        '{"name":"free_bike_status","url":" spaced "}]}}}'),
]

# Made-up status documents, some deliberately broken.
SNAPSHOTS = [
    (10, "s1", dt.datetime(2022, 11, 1, 12), '{"last_updated":1667304000,"data":{"bikes":['
     '{"bike_id":"b1","lat":42.1,"lon":-88.1,"is_reserved":false,"is_disabled":false,"vehicle_type_id":"t",'
     '"pricing_plan_id":"p","extra":1},{"bike_id":"b2","lat":null,"lon":0}]}}'),
    (11, "s1", dt.datetime(2022, 11, 1, 12), '{"last_updated":1667304000,"data":{"bikes":[]}}'),
    (12, "s1", dt.datetime(2022, 11, 1, 12), '{"last_updated":1667304000,"data":{"vehicles":[{"bike_id":"b3"}]}}'),
    (13, "s1", dt.datetime(2022, 11, 1, 12), '{"last_updated":1667304000,"data":{"bikes":[{"bike_id":"b4"'),
    (14, "s1", dt.datetime(2022, 11, 1, 13), '{"last_updated":1667304000,"data":{"bikes":['
     '{"bike_id":"b1","lat":42.1,"lon":-88.1,"is_reserved":false,"is_disabled":false,"vehicle_type_id":"t",'
     '"pricing_plan_id":"p","extra":1},{"bike_id":"b2","lat":null,"lon":0}]}}'),
]


def test_list_feeds_keeps_every_entry_as_stored(spark):
    docs = spark.createDataFrame(DIRECTORY, "directory_id long, system_id string, fetched_at timestamp, body string")
    rows = [tuple(r) for r in feeds.list_feeds(docs).orderBy("directory_id", "position").collect()]
    assert rows == [
        (1, "s1", 0, "system_information", "u1"),
        (1, "s1", 1, "free_bike_status", "'https://a.example/fbs'"),
        (1, "s1", 2, "free_bike_status", "https://a.example/second"),
        (5, "s5", 0, "vehicle_types", "v"),
        (5, "s5", 1, "free_bike_status", " spaced "),
    ]


def test_resolve_feed_first_match_without_quotes(spark):
    docs = spark.createDataFrame(DIRECTORY, "directory_id long, system_id string, fetched_at timestamp, body string")
    got = {r["directory_id"]: r["url"] for r in feeds.resolve_feed(docs).collect()}
    assert got == {1: "https://a.example/fbs", 2: None, 3: None, 4: None, 5: " spaced "}


def test_flatten_and_quarantine(spark):
    docs = spark.createDataFrame(SNAPSHOTS, "snapshot_id long, system_id string, received_at timestamp, body string")
    parsed = feeds.parse_snapshots(docs)
    rows = feeds.flatten_snapshots(parsed).orderBy("snapshot_id", "bike_id").collect()
    assert [(r["snapshot_id"], r["bike_id"], r["lat"], r["lon"]) for r in rows] == [
        (10, "b1", 42.1, -88.1), (10, "b2", None, 0.0), (14, "b1", 42.1, -88.1), (14, "b2", None, 0.0)]
    assert rows[0]["last_updated"] == "2022-11-01 12:00:00"
    assert sorted(r["snapshot_id"] for r in feeds.quarantined(parsed).collect()) == [12, 13]
