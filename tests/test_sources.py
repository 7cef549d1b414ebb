"""Readers and publishing: round trips through files in a fresh scratch folder."""

from __future__ import annotations

import os

import pytest
from compare import rows
from pyspark.sql import functions as F

from lectern.operators import json_events, reports
from lectern.sources import files, schemas
from lectern.sources.tables import complete_versions, latest_version, publish, read_published, read_table


def test_text_lines_are_numbered_per_file(spark, scratch):
    for name, text in (("a.txt", "first\n\nthird.\r\n"), ("b.txt", "only")):
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(text)
    got = sorted((os.path.basename(r.source), r.line_no, r.value) for r in files.read_numbered_text(spark, scratch).collect())
    assert got == [("a.txt", 1, "first"), ("a.txt", 2, ""), ("a.txt", 3, "third.\r"), ("b.txt", 1, "only")]
    assert files.read_text(spark, scratch).count() == 4


def test_line_numbers_hold_across_many_splits(spark, scratch):
    import random

    rnd = random.Random(11)
    expected = []
    for name in ("big.txt", "small.txt", "empty.txt"):
        count = {"big.txt": 3000, "small.txt": 3, "empty.txt": 0}[name]
        lines = ["".join(rnd.choice("ab .\r") for _ in range(rnd.randrange(0, 30))) for _ in range(count)]
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
        expected += [(name, i + 1, line) for i, line in enumerate(lines)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = files.read_numbered_text(spark, scratch)
        got = sorted((os.path.basename(r.source), r.line_no, r.value) for r in df.collect())
        splits = df.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(expected)
    assert splits > 1


def test_csv_keeps_quoted_line_breaks_commas_and_quotes(spark, scratch):
    path = os.path.join(scratch, "posts.csv")
    with open(path, "w") as f:
        f.write('title,score,subreddit\n"Hello, ""world""\nsecond line",12,news\nplain,3,misc\n')
    df = files.read_csv(spark, path, schema="title string, score long, subreddit string", multiline=True)
    got = sorted(tuple(r) for r in df.collect())
    assert got == [('Hello, "world"\nsecond line', 12, "news"), ("plain", 3, "misc")]


def test_posts_round_trip_through_csv(spark, sf001, scratch):
    original = read_table(spark, sf001, "posts")
    out = os.path.join(scratch, "posts_csv")
    writer = original.write.option("header", True).option("escape", '"').option("nullValue", "\\N")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out)
    back = files.read_csv(spark, out, schema=schemas.POSTS, multiline=True, null_value="\\N")
    from compare import diff

    assert rows(back.collect()) == rows(original.collect()), diff(rows(back.collect()), rows(original.collect()))


def test_multiline_json_files_and_quarantine(spark, scratch):
    good = '[\n {"event_id": 1, "kind": "view", "user": {"id": 5, "name": null, "home": {"city": "S\\u00e3o"}},\n  "tags": ["a"], "ts": "t", "value": 1},\n {"event_id": 2, "kind": "Vote", "user": {"id": 6, "name": "n", "home": {"city": null}}, "ts": "u", "value": null, "note": "x\\ny"}\n]'
    with open(os.path.join(scratch, "good.json"), "w") as f:
        f.write(good)
    with open(os.path.join(scratch, "bad.json"), "w") as f:
        # A file cut short on purpose for the test: it must land in the quarantine.
        f.write(good[:40])
    df = files.read_json(spark, scratch, schema=schemas.JSON_EVENT)
    valid, bad = files.split_corrupt(df)
    got = sorted((r.event_id, r.kind, r.user.home.city, r.tags, r.value, r.note) for r in valid.collect())
    assert got == [(1, "view", "São", ["a"], 1.0, None), (2, "Vote", None, None, None, "x\ny")]
    assert [os.path.basename(r.source) for r in bad.collect()] == ["bad.json"]
    assert valid.select("event_id").count() == 2


def test_json_documents_in_a_table_parse_the_same(spark):
    good = '[{"event_id": 1, "kind": "view", "user": {"id": 5, "name": "caf\\u00e9", "home": {"city": "x"}}, "ts": "t", "value": 2}]'
    # p2 is cut short on purpose for the test; p3 writes the same text unescaped.
    docs = spark.createDataFrame([(1, "p1", good), (2, "p2", good[:20]), (3, "p3", good.replace("\\u00e9", "é"))],
                                 "file_id long, path string, content string")
    parsed = json_events.parse_documents(docs)
    events = json_events.events(parsed).collect()
    assert sorted((e.file_id, e.user.name) for e in events) == [(1, "café"), (3, "café")]
    assert [r.path for r in json_events.invalid_documents(parsed).collect()] == ["p2"]


def test_report_shards_read_by_position(spark, scratch):
    shard = os.path.join(scratch, "run1")
    os.makedirs(shard)
    with open(os.path.join(shard, "part-r-00000"), "w") as f:
        f.write("10\t60\t30\t75\n")
    with open(os.path.join(shard, "part-r-00001"), "w") as f:
        f.write("Month\t\t\t\n 2\t120\t60\t150\n")
    with open(os.path.join(shard, "notes.txt"), "w") as f:
        f.write("not a shard\n")
    lines = reports.drop_header_rows(files.read_parts(spark, shard))
    hours = reports.in_hours(lines.withColumn("run_id", F.lit(1)), keys=("run_id",)).orderBy("month_no")
    assert [tuple(r)[1:] for r in hours.collect()] == [(2, 2.0, 1.0, 2.5), (10, 1.0, 0.5, 1.25)]
    with pytest.raises(FileNotFoundError):
        files.read_parts(spark, shard, pattern="nothing*")


def test_values_and_union(spark):
    nums = files.from_values(spark, [1, 2, 3], "value int")
    both = files.union_all([nums, nums])
    assert sorted(r.value for r in both.collect()) == [1, 1, 2, 2, 3, 3]


def test_publish_keeps_versions_and_reads_the_newest(spark, scratch):
    root = os.path.join(scratch, "t")
    publish(spark.range(3), root)
    publish(spark.range(5), root)
    assert len(complete_versions(spark, root)) == 2
    assert read_published(spark, root).count() == 5
    os.makedirs(os.path.join(root, "v99999999999999999999-unfinished"))
    assert read_published(spark, root).count() == 5
    assert latest_version(spark, os.path.join(scratch, "missing")) is None
