"""Ingesting gzip CSV exports: missing-value rules, quoting, quarantine and
resuming.  The CSV records below are made up for the tests."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from forumlens.schemas import TABLES
from forumlens.sources.csv_export import convert_export, files_by_header, ingest_table, read_export

BADGES_HEADER = "Id,UserId,Name,Date,Class,TagBased"


def _write(path, name, lines):
    path.mkdir(parents=True, exist_ok=True)
    with gzip.open(path / name, "wt", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(lines) + "\r\n")


def test_text_and_number_missing_values(spark, tmp_path):
    _write(tmp_path / "comments", "part-0.csv.gz", [
        # Columns in a different order than the declared schema.
        "Text,Id,PostId,Score,CreationDate,UserId,UserDisplayName,ContentLicense",
        '"a, b",1,10,NA,2020-01-01T00:00:00.000,,"",CC',
        '"say ""hi""",2,10,"",,NA,NA,"NA"',
        '"two\nlines",3,11,5,NA,7,end\\,',
        'ÅÉÎ  padded  ,4,11,-3,x,8, lead,',
        'NA,5,12,1,,9,"",',
    ])
    got = {r.Id: r for r in read_export(spark, str(tmp_path / "comments"), "comments").collect()}
    assert [got[i].Reason for i in range(1, 6)] == [None] * 5
    assert got[1].Text == "a, b" and got[1].Score is None and got[1].UserId is None
    assert got[1].UserDisplayName == "" and got[1].ContentLicense == "CC"
    assert got[2].Text == 'say "hi"' and got[2].Score is None and got[2].CreationDate == ""
    assert got[2].UserDisplayName is None and got[2].ContentLicense is None
    assert got[3].Text == "two\nlines" and got[3].CreationDate is None
    assert got[3].UserDisplayName == "end\\" and got[3].ContentLicense == ""
    assert got[4].Text == "ÅÉÎ  padded  " and got[4].Score == -3 and got[4].UserDisplayName == " lead"
    assert got[5].Text is None


def test_bad_fields_are_quarantined_with_a_reason(spark, tmp_path):
    _write(tmp_path / "badges", "part-0.csv.gz", [
        BADGES_HEADER,
        "1,7,Teacher,2019-06-01,3,TRUE",
        "2,7,Student,2019-06-01,3,false",
        "3,seven,Editor,2019-06-01,3,False",
        "4,7,Critic,2019-06-01,1.5,maybe",
        "5,NA,Scholar,NA,NA,NA",
    ])
    got = {r.Id: r for r in read_export(spark, str(tmp_path / "badges"), "badges").collect()}
    assert got[1].TagBased is True and got[2].TagBased is False and got[1].Reason is None
    assert got[3].Reason == "UserId: not a whole number: seven"
    assert got[4].Reason == ("Class: not a whole number: 1.5; "
                             "TagBased: not true or false: maybe")
    assert got[5].Reason is None and got[5].UserId is None and got[5].TagBased is None


def test_ingest_resumes_without_losing_or_repeating_rows(spark, tmp_path):
    export = tmp_path / "export" / "badges"
    rows = [f"{i},{i % 3},B{i % 4},2020-01-0{1 + i % 9},{1 + i % 3},false" for i in range(30)]
    _write(export, "part-0.csv.gz", [BADGES_HEADER] + rows[:10])
    _write(export, "part-1.csv.gz", [BADGES_HEADER] + rows[10:15] + ["99,x,Bad,,1,true"])
    out, ck = str(tmp_path / "tables"), str(tmp_path / "ck")
    first = ingest_table(spark, str(export), out, "badges", ck, max_files_per_trigger=1)
    assert first.count() == 15
    # More files arrive; a second run with the same checkpoint takes only them.
    _write(export, "part-2.csv.gz", [BADGES_HEADER] + rows[15:30])
    again = ingest_table(spark, str(export), out, "badges", ck, max_files_per_trigger=1)
    assert sorted(r.Id for r in again.collect()) == list(range(30))
    # A run with nothing new changes nothing.
    assert ingest_table(spark, str(export), out, "badges", ck).count() == 30
    quarantine = spark.read.parquet(f"{out}/badges_quarantine.parquet").collect()
    assert [r.Reason for r in quarantine] == ["UserId: not a whole number: x"]
    assert quarantine[0].Raw.UserId == "x" and quarantine[0].Raw.Name == "Bad"


def test_stored_tables_round_trip_through_csv(spark, data_root, tmp_path):
    src = spark.read.parquet(f"{data_root}/odd/users.parquet")
    (src.repartition(3).write.option("header", True).option("escape", '"')
        .option("nullValue", "NA").option("compression", "gzip")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(str(tmp_path / "export" / "users")))
    summary = convert_export(spark, str(tmp_path / "export"), str(tmp_path / "tables"),
                             str(tmp_path / "ck"), tables=("users",))
    assert [tuple(r) for r in summary.collect()] == [("users", src.count(), 0)]
    stored = spark.read.parquet(str(tmp_path / "tables" / "users.parquet")).drop("batch")
    expected = src.select(*[F.when(F.col(c) == "NA", None).otherwise(F.col(c)).alias(c)
                            if t == "string" else F.col(c) for c, t in src.dtypes])
    assert stored.exceptAll(expected).count() == 0
    assert expected.exceptAll(stored).count() == 0


def test_records_with_wrong_field_counts_are_quarantined(spark, tmp_path):
    _write(tmp_path / "badges", "part-0.csv.gz", [
        BADGES_HEADER,
        "1,7,Teacher,2019-06-01,3,true",
        "2,7,Extra,2019-06-01,3,true,surplus",
        "3,7,Short",
    ])
    got = {r.Id: r.Reason for r in read_export(spark, str(tmp_path / "badges"), "badges").collect()}
    assert got[1] is None
    assert got[2].startswith("malformed record")
    assert got[3].startswith("malformed record")


def test_backslash_before_closing_quote_is_text(spark, tmp_path):
    _write(tmp_path / "votes", "part-0.csv.gz", [
        "Id,PostId,VoteTypeId,CreationDate,UserId,BountyAmount",
        '1,2,3,"end\\",NA,"NA"',
        '2,2,3,"a\\""b",,',
    ])
    got = {r.Id: r for r in read_export(spark, str(tmp_path / "votes"), "votes").collect()}
    assert got[1].CreationDate == "end\\" and got[1].BountyAmount is None and got[1].Reason is None
    assert got[2].CreationDate == 'a\\"b' and got[2].UserId is None


def test_a_batch_written_but_not_committed_is_replaced_not_repeated(spark, tmp_path):
    import os

    export = tmp_path / "export" / "badges"
    rows = [f"{i},1,B,2020-01-01,1,true" for i in range(20)]
    _write(export, "part-0.csv.gz", [BADGES_HEADER] + rows[:10])
    _write(export, "part-1.csv.gz", [BADGES_HEADER] + rows[10:])
    out, ck = str(tmp_path / "tables"), tmp_path / "ck"
    assert ingest_table(spark, str(export), out, "badges", str(ck), max_files_per_trigger=1).count() == 20
    # Simulate a stop after the last batch wrote its files but before the
    # stream recorded the batch as done: drop that batch's commit marker.
    commits = sorted((ck / "commits").iterdir(), key=lambda p: int(p.name) if p.name.isdigit() else -1)
    last = [p for p in commits if p.name.isdigit()][-1]
    batch_dir = tmp_path / "tables" / "badges.parquet" / f"batch={last.name}"
    before = sorted(f.name for f in batch_dir.iterdir() if f.name.startswith("part-"))
    os.remove(last)
    crc = last.parent / f".{last.name}.crc"
    if crc.exists():
        os.remove(crc)
    again = ingest_table(spark, str(export), out, "badges", str(ck), max_files_per_trigger=1)
    after = sorted(f.name for f in batch_dir.iterdir() if f.name.startswith("part-"))
    assert after != before  # the batch ran again and replaced its own files
    assert sorted(r.Id for r in again.collect()) == list(range(20))


def test_files_may_order_their_columns_differently(spark, tmp_path):
    export = tmp_path / "an export+1 [new]" / "badges"
    _write(export, "part-0.csv.gz", [BADGES_HEADER, "1,7,Teacher,2019-06-01,3,true"])
    _write(export, "part-1.csv.gz",
           ["UserId,Id,Name,Date,Class,TagBased,Note", "7,2,Student,2019-06-01,3,true,extra",
            "x,3,Student,2019-06-01,3,true,extra"])
    (export / "part-2.csv").touch()  # an empty file holds no records
    got = ingest_table(spark, str(export).replace("[", "\\[").replace("]", "\\]"),
                       str(tmp_path / "out"), "badges", str(tmp_path / "ck"))
    assert sorted((r.Id, r.UserId, r.Name) for r in got.collect()) == [(1, 7, "Teacher"), (2, 7, "Student")]
    bad = spark.read.parquet(str(tmp_path / "out" / "badges_quarantine.parquet")).collect()
    assert [(r.Raw.Id, r.Raw.UserId) for r in bad] == [("3", "x")]


def test_a_file_without_the_columns_is_refused(spark, tmp_path):
    import pytest

    _write(tmp_path / "badges", "part-0.csv.gz", ["Id,UserId,Name", "1,7,Teacher"])
    with pytest.raises(ValueError, match="lacks"):
        read_export(spark, str(tmp_path / "badges"), "badges")


def test_line_breaks_in_texts_are_kept_whatever_ends_a_record(spark, tmp_path):
    text = "a\r\nb\nc\rd"
    for i, end in enumerate(["\r\n", "\n"]):
        folder = tmp_path / "badges"
        folder.mkdir(exist_ok=True)
        with gzip.open(folder / f"part-{i}.csv.gz", "wt", encoding="utf-8", newline="") as fh:
            fh.write(BADGES_HEADER + end + f'{i},7,"{text}",2019-06-01,3,true' + end)
    got = read_export(spark, str(tmp_path / "badges"), "badges").collect()
    assert [(r.Name, r.TagBased, r.Reason) for r in got] == [(text, True, None)] * 2


def test_headers_are_told_from_the_start_of_each_file(spark, tmp_path):
    rows = [f"{i},{random.random()},Teacher,NA,3,false" for i in range(300_000)]
    _write(tmp_path, "whole.csv.gz", [BADGES_HEADER, *rows])
    # The second half is gone, so reading this file to its end fails.
    whole = (tmp_path / "whole.csv.gz").read_bytes()
    half = tmp_path / "half.csv.gz"
    half.write_bytes(whole[:len(whole) // 2])
    assert files_by_header(spark, [str(half)], TABLES["badges"].names) == {BADGES_HEADER + "\r": [str(half)]}
    with pytest.raises(Exception):
        spark.read.text(str(half)).count()
