"""CSV files made up for the tests, read back with every odd field intact."""

import pytest
from pyspark.sql import types as T

from riskweave.plans import ingest, requests
from riskweave.sources.tables import MissingColumnError, csv_scan, csv_scan_headerless

SCHEMA = T.StructType([T.StructField("user", T.LongType()), T.StructField("name", T.StringType()), T.StructField("fans", T.IntegerType())])


def write(folder, name, text):
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_fields_survive(spark, tmp_path):
    first = write(tmp_path, "b.csv", 'user,extra,name,fans\n9007199254740993,x," two\nlines, ""quoted"" ",3\nNA,"NA",nan,NA\n7,,Na ,5.0\n')
    second = write(tmp_path, "a.csv", 'name,fans,user\n"",,8\n"ünï\r\n",-1,9\n')
    got = rows(csv_scan(spark, {2: second, 1: first}, SCHEMA))
    assert got == [(1, 1, 9007199254740993, ' two\nlines, "quoted" ', 3), (2, 1, None, None, None), (3, 1, 7, "Na ", 5),
                   (4, 2, 8, None, None), (5, 2, 9, "ünï\r\n", -1)]


@pytest.mark.parametrize("quoted_breaks", [True, False])
def test_positions_over_many_files_and_splits(spark, tmp_path, quoted_breaks):
    names = [f"name {k}" for k in range(3000)]
    for part in range(3):
        write(tmp_path, f"part-{2 - part}.csv", "user,name,fans\n" + "".join(f"{k},{names[k]},1\n" for k in range((2 - part) * 1000, (3 - part) * 1000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = rows(csv_scan(spark, {1: str(tmp_path)}, SCHEMA, quoted_breaks=quoted_breaks).select("row_seq", "user", "name"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(k + 1, k, names[k]) for k in range(3000)]


def test_wrong_files_fail(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="fans"):
        csv_scan(spark, {1: write(tmp_path, "a.csv", "user,name\n1,a\n")}, SCHEMA)
    with pytest.raises(Exception, match="column user takes bigint, not: 1x"):
        csv_scan(spark, {1: write(tmp_path, "b.csv", "user,name,fans\n1x,a,1\n")}, SCHEMA).collect()
    with pytest.raises(Exception, match="MALFORMED"):
        csv_scan(spark, {1: write(tmp_path, "c.csv", "user,name,fans\n1,a\n")}, SCHEMA).collect()


def test_score_list_without_header(spark, tmp_path):
    schema = T.StructType([T.StructField("user", T.LongType())])
    assert rows(csv_scan_headerless(spark, write(tmp_path, "ids.csv", "5\r\nNA\r\n5\r\n"), schema, "\r\n")) == [(1, 5), (2, None), (3, 5)]


def test_loaded_files_feed_the_jobs(spark, tmp_path):
    profile = "user,user_name,user_profile,user_register_type,user_register_app,user_least_login_app,user_freq_ip,user_fans_num," \
              "user_follow_num,user_post_num,user_post_like_num,user_register_time,user_least_login_time,user_status\n"
    line = "request_user,request_target,request_time,request_device_type,request_app_channel,request_app_version,request_ip\n"
    days = {1: write(tmp_path, "p1", profile + "1,A,,1,1,1,1.2.3.4,1,2,3,4,5,6,1\n"), 2: write(tmp_path, "p2", profile + "2,B,,1,1,NA,,1,2,3,4,5,6,NA\n")}
    log = {1: write(tmp_path, "r1", line + "1,10,100,ios,a,1.0,\n1,11,160,ios,a,1.0,\n")}
    root = ingest.load_raw_files(spark, log, days, write(tmp_path, "ids", "2\n3\n"))
    found = {(r.user, r.request_num) for r in requests.account_activity(spark, root).collect()}
    assert found == {(1, 2), (2, None)}
