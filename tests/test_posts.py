from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from tagtally.operators import posts as P
from tagtally.plans import posts_jobs
from tests.messages import BASE_MS, log_frame, post_json

# 2025-03-09 07:59:59.999 UTC
LATE_IN_HOUR_MS = 1741507199999


def test_a_post_has_its_hour_country_and_tags_in_order(spark):
    log = log_frame(spark, [post_json(LATE_IN_HOUR_MS, "pt ", ["zeta", "Alpha", "zeta"], pretty=True)])
    (post,) = P.extract_posts(log).collect()
    assert (post.hour, post.country, post.hashTag) == ("2025030907", "pt ", ["zeta", "Alpha", "zeta"])
    assert P.extract_posts(log, key_format="unpadded").first().hour == "2025397"


def test_cases_of_a_tag_are_one_tag_and_cases_of_a_country_are_not(spark):
    posts = [post_json(tags=["ΟΔΟΣ", "Rain"], country="GR"), post_json(tags=["οδος", "RAIN", "rain"], country="gr")]
    got = {(r.hashTag, r.country): r["count"] for r in P.hourly_tag_counts(log_frame(spark, posts)).collect()}
    assert got == {("οδος", "GR"): 1, ("rain", "GR"): 1, ("οδος", "gr"): 1, ("rain", "gr"): 2}


def test_only_whole_json_objects_are_posts(spark):
    """The broken payloads are made up for the test."""
    good = post_json()
    bad = [good + " trailing", good + good, good + "}", good + "," + good, "[" + good + "]", "null", "7", '"x"', "", good[:-1], "," + good]
    log = log_frame(spark, [good, " \n" + good + "\t", "{}", *bad])
    reasons = {r.offset: r.reason for r in P.classify_messages(log).collect()}
    first = min(reasons)
    assert [reasons[first + i] for i in range(3)] == [None, None, "bad_created_at"]
    assert [reasons[first + 3 + i] for i in range(len(bad))] == ["not_json"] * len(bad)
    assert P.extract_posts(log).count() == 2


def test_a_long_fraction_of_a_millisecond_is_dropped(spark):
    payload = post_json(LATE_IN_HOUR_MS).replace(str(LATE_IN_HOUR_MS), f"{LATE_IN_HOUR_MS}.9999999999")
    assert P.extract_posts(log_frame(spark, [payload])).first().hour == "2025030907"


def _counts(spark, payloads):
    rows = P.hourly_tag_counts(log_frame(spark, payloads)).collect()
    return {(r.hour, r.hashTag, r.country): r["count"] for r in rows}


def test_odd_payloads(spark):
    """Made-up payloads that are almost, or only just, valid posts."""
    whole = post_json()
    closing = whole + ',{"id":-7}] more text'
    grouped = post_json(created_at="1,704,106,800,000")
    mixed = whole.replace('"hashtagEntities": [', '"hashtagEntities": ["b", 5, null, {"text": "Zwei"}, ')
    exponent = whole.replace(str(BASE_MS), "1.7041068e12")
    log = log_frame(spark, [closing, grouped, mixed, exponent])
    assert sorted((r.offset, r.hour, r.hashTag) for r in P.extract_posts(log).collect()) == [
        (2, "2024010111", ["Zwei", "a"]),
        (3, "2024010111", ["a"]),
    ]
    assert {r.offset: r.reason for r in P.rejected_messages(log).collect()} == {0: "not_json", 1: "bad_created_at"}


def test_edge_messages(spark):
    h = "2024010111"
    cases = [
        (post_json(tags=["Spark", "SQL"]), {(h, "spark", "US"): 1, (h, "sql", "US"): 1}),
        (post_json(tags=["Go", "GO"]), {(h, "go", "US"): 2}),
        (post_json(tags=[]), {}),
        (post_json(omit=["hashtagEntities"]), {}),
        (post_json(tags=None), {}),
        (post_json(country=None), {}),
        (post_json(omit=["place"]), {}),
        (post_json(omit=["createdAt"]), {}),
        (post_json(created_at=None), {}),
        (post_json(created_at=str(BASE_MS)), {(h, "a", "US"): 1}),
        (post_json(created_at=BASE_MS + 0.5), {(h, "a", "US"): 1}),
        (post_json(created_at="soon"), {}),
        (post_json(created_at="2024-01-01T11:00:00Z"), {}),
        (post_json(created_at=9000000000000000000), {}),
        ('{"createdAt":', {}),
        (None, {}),
        ("not json at all", {}),
        ('[{"createdAt": 1704106800000}]', {}),
        (b'{"createdAt":1704106800000,"place":{"countryCode":"US"},"hashtagEntities":[{"text":"\xff"}]}', {}),
        (post_json(country="us"), {(h, "a", "us"): 1}),
        (post_json(country=""), {(h, "a", ""): 1}),
        (post_json(country=" US"), {(h, "a", " US"): 1}),
        (post_json(tags=["a,b"]), {(h, "a,b", "US"): 1}),
        (post_json(tags=['"q"', "[x]", "t\tab", " pad "]), {(h, '"q"', "US"): 1, (h, "[x]", "US"): 1, (h, "t\tab", "US"): 1, (h, " pad ", "US"): 1}),
        (post_json(tags=["a", None]), {(h, "a", "US"): 1}),
        (post_json(tags=[None]), {}),
        (post_json(tags=["МИР"]), {(h, "мир", "US"): 1}),
        (post_json(tags=["ΣΑΣ"]), {(h, "σας", "US"): 1}),
        (post_json(tags=[""]), {(h, "", "US"): 1}),
        (post_json(created_at=1704934800000), {("2024011101", "a", "US"): 1}),
        (post_json(omit=["createdAt"]).replace('"user": {', '"user": {"createdAt": 1704106800000, '), {}),
    ]
    for payload, expected in cases:
        assert _counts(spark, [payload]) == expected, payload


def test_escaped_tags_are_decoded(spark):
    payload = '{"createdAt":1704106800000,"place":{"countryCode":"US"},"hashtagEntities":[{"text":"\\u00c9t\\u00e9"}]}'
    assert _counts(spark, [payload]) == {("2024010111", "été", "US"): 1}


def test_archive_copies_count_once_and_resends_again(spark):
    rows = [post_json(tags=["x"])] * 2
    log = log_frame(spark, rows, first_offset=5).union(log_frame(spark, rows[:1], first_offset=5))
    counts = {r.hashTag: r["count"] for r in P.hourly_tag_counts(log).collect()}
    assert counts == {"x": 2}


def test_other_topics_are_ignored(spark):
    log = log_frame(spark, [post_json()], topic="profile_updates")
    assert P.hourly_tag_counts(log).count() == 0


def test_occurrence_positions_follow_non_null_tags(spark):
    log = log_frame(spark, [post_json(tags=["A", None, "b", "A"])])
    rows = sorted((r.position, r.hashTag) for r in P.tag_occurrences(P.valid_posts(log)).collect())
    assert rows == [(0, "a"), (1, "b"), (2, "a")]


def test_reasons_follow_rule_order(spark):
    payloads = [
        None,
        "nope",
        b"\xff\xfe",
        "[1, 2]",
        post_json(created_at="soon", country=None),
        post_json(country=None, tags=[]),
        post_json(tags=[None]),
        post_json(),
    ]
    rows = P.classify_messages(log_frame(spark, payloads)).orderBy("offset").collect()
    assert [r.reason for r in rows] == [
        "null_value",
        "not_json",
        "not_json",
        "not_json",
        "bad_created_at",
        "no_country",
        "no_tags",
        None,
    ]


def test_payload_is_parsed_once_and_topic_filter_reaches_the_scan(spark, workdir):
    log_frame(spark, [post_json()]).write.parquet(f"{workdir}/log")
    log = spark.read.parquet(f"{workdir}/log")
    plan = P.hourly_tag_counts(log)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"from_json\(ArrayType\(StructType\(StructField\(createdAt", plan)) == 1
    # Tag lists that do not fit the schema are read again; nothing else is.
    assert len(re.findall(r"from_json\(StructField\(hashtagEntities,ArrayType\(StringType", plan)) == 1
    assert plan.count("from_json(") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "EqualTo(topic,posts)" in plan


def test_hour_key_ignores_session_time_zone(spark):
    log = log_frame(spark, [post_json(LATE_IN_HOUR_MS)])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert P.extract_posts(log).first().hour == "2025030907"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_lower_case_matches_full_unicode_mapping(spark):
    words = ["İstanbul", "ΣΑΣ ΟΔΟΣ", "STRAẞE", "ﬀ", "ＡＢＣ", "Ǆ", "ΌΣΟΣ"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    assert [r.l for r in df.select(F.lower("w").alias("l")).collect()] == [w.lower() for w in words]


def test_author_concentration_counts_uses_by_author(spark, workdir):
    def by(author, tags):
        # Made-up authors; only integer ids count.
        return json.dumps(json.loads(post_json(tags=tags)) | {"user": author})

    payloads = [
        by({"id": 1}, ["A", "a", "b"]),
        by({"id": 1}, ["a"]),
        by({"id": 2}, ["a"]),
        by({"id": "3"}, ["a"]),
        by({"id": 4.5}, ["a"]),
        by({}, ["a"]),
        by(None, ["a"]),
        by("someone", ["a"]),
    ]
    root = f"{workdir}/authors"
    log_frame(spark, payloads).write.parquet(f"{root}/post_messages.parquet")
    rows = posts_jobs.tag_author_concentration(spark, root).collect()
    assert sorted(map(tuple, rows)) == [("20240101", "a", 4, 2, 3, 0.75), ("20240101", "b", 1, 1, 1, 1.0)]
