"""CSV files are matched by header name, keep every value, and fail on what they cannot hold."""

import pytest

from barwise.sources.stages import read_bars_csv, read_feed_csv

HEADER = "symbol,date,open,high,low,close,adj_close,volume,file_id,line_no,received_at"
STAMP = "2024-03-05T10:00:00.123456Z"


def test_columns_follow_their_names(spark, tmp_path):
    # Made-up lines: odd symbols, an empty text and a missing value.
    (tmp_path / "a b.csv").write_text(f'{HEADER}\n"A, ""x"" ",2024-03-04,0.1,3,1,2,,7,1,1,{STAMP}\n"",2024-03-04,1,3,1,2,2,7,1,2,{STAMP}\n')
    order = ["volume", "note", *reversed(HEADER.split(",")[:7]), *HEADER.split(",")[8:]]
    values = dict(zip(HEADER.split(","), [" É ", "2024-03-04", 1, 3, 0.30000000000000004, 2, 2, 9, 2, 1, STAMP]), note="x,y")
    (tmp_path / "b.csv").write_text(",".join(order) + "\n" + ",".join(f'"{values[c]}"' for c in order) + "\n")
    rows = read_feed_csv(spark, str(tmp_path)).orderBy("file_id", "line_no").collect()
    assert [r.symbol for r in rows] == ['A, "x" ', "", " É "]
    assert [r.adj_close for r in rows] == [None, 2.0, 2.0]
    assert (rows[2].low, rows[2].volume, rows[2].received_at.microsecond) == (0.30000000000000004, 9.0, 123456)


def test_missing_column_and_bad_number_stop_the_job(spark, tmp_path):
    (tmp_path / "short.csv").write_text("symbol,date\nA,2024-03-04\n")
    with pytest.raises(ValueError, match="volume"):
        read_feed_csv(spark, str(tmp_path / "short.csv"))
    (tmp_path / "bad.csv").write_text(f"{HEADER}\nA,2024-03-04,1,3,1,two,2,7,1,1,{STAMP}\n")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read_feed_csv(spark, str(tmp_path / "bad.csv")).collect()


def test_plain_price_file_is_numbered_across_splits(spark, tmp_path):
    lines = [f"{i},2024-03-04,1,3,1,{'AB'[i % 2]},2" for i in range(1, 4001)]
    (tmp_path / "plain.csv").write_text("\n".join(["volume,date,open,high,low,symbol,close", *lines]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_bars_csv(spark, str(tmp_path / "plain.csv")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(r.line_no for r in rows) == list(range(1, 4001))
    assert all(r.line_no == r.volume and r.symbol == "AB"[r.line_no % 2] for r in rows)
