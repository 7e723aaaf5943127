"""Streaming answers: rows arrive in any order, in several runs that resume
from the checkpoint, and the answer equals the batch answer."""

import pytest
from pyspark.sql import functions as F

from forumlens.plans.badges import top_badge_per_year
from forumlens.plans.comments import top_questions_by_comment_score
from forumlens.plans.posts import posts_per_year, top_users_by_views
from forumlens.plans.votes import negative_votes_by_period
from forumlens.sources.tables import read_table
from forumlens.streaming import (
    negative_votes_by_period_stream,
    posts_per_year_stream,
    top_badge_per_year_stream,
    top_questions_by_comment_score_stream,
    top_users_by_views_stream,
)


def _split_shuffled(spark, df, folder, parts=4):
    """Write the rows in random order as ``parts`` separate Parquet folders."""
    shuffled = df.withColumn("__r", F.rand(11)).withColumn("__p", (F.col("__r") * parts).cast("int"))
    paths = []
    for p in range(parts):
        path = f"{folder}/part{p}"
        shuffled.where(F.col("__p") == p).drop("__r", "__p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, paths, source, upto):
    for i, path in enumerate(paths[:upto]):
        target = f"{source}/f{i}.parquet"
        spark.read.parquet(path).coalesce(1).write.mode("ignore").parquet(target)


def _run_in_two_parts(spark, tmp_path, df, start):
    """Deliver half the files, run; deliver the rest, run again (resume)."""
    paths = _split_shuffled(spark, df, str(tmp_path / "parts"))
    source = str(tmp_path / "source")
    work = str(tmp_path / "work")
    _arrive(spark, paths, source, 2)
    start(f"{source}/*/*.parquet", work).collect()
    _arrive(spark, paths, source, len(paths))
    return start(f"{source}/*/*.parquet", work)


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return {t: read_table(spark, f"{data_root}/odd", t)
            for t in ("posts", "users", "comments", "votes", "badges")}


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


def test_posts_per_year_stream(spark, tmp_path, odd):
    got = _run_in_two_parts(spark, tmp_path, odd["posts"],
                            lambda src, w: posts_per_year_stream(spark, src, w, 1))
    assert _bag(got) == _bag(posts_per_year(odd["posts"]))


def test_top_badge_per_year_stream(spark, tmp_path, odd):
    got = _run_in_two_parts(spark, tmp_path, odd["badges"],
                            lambda src, w: top_badge_per_year_stream(spark, src, w, 1))
    assert _bag(got) == _bag(top_badge_per_year(odd["badges"]))


def test_top_users_by_views_stream(spark, tmp_path, odd):
    got = _run_in_two_parts(
        spark, tmp_path, odd["posts"],
        lambda src, w: top_users_by_views_stream(spark, src, odd["users"], w,
                                                 max_files_per_trigger=1))
    assert got.collect() == top_users_by_views(odd["users"], odd["posts"]).collect()


def test_top_questions_by_comment_score_stream(spark, tmp_path, odd):
    got = _run_in_two_parts(
        spark, tmp_path, odd["comments"],
        lambda src, w: top_questions_by_comment_score_stream(
            spark, src, odd["posts"], odd["users"], w, max_files_per_trigger=1))
    expected = top_questions_by_comment_score(odd["comments"], odd["posts"], odd["users"])
    assert got.collect() == expected.collect()


def test_negative_votes_by_period_stream(spark, tmp_path, odd):
    got = _run_in_two_parts(
        spark, tmp_path, odd["votes"],
        lambda src, w: negative_votes_by_period_stream(spark, src, odd["posts"], w,
                                                       max_files_per_trigger=1))
    assert got.collect() == negative_votes_by_period(odd["posts"], odd["votes"]).collect()


def test_rerun_without_new_rows_changes_nothing(spark, tmp_path, odd):
    source = str(tmp_path / "source")
    odd["posts"].repartition(3).write.parquet(f"{source}/all")
    work = str(tmp_path / "work")
    first = _bag(posts_per_year_stream(spark, f"{source}/*/*.parquet", work))
    assert _bag(posts_per_year_stream(spark, f"{source}/*/*.parquet", work)) == first


def test_a_running_stream_answers_while_rows_arrive(spark, tmp_path, odd):
    from forumlens.streaming.incremental import current_state, maintain_aggregate, stream_table
    from forumlens.streaming.report_streams import (
        KEYS,
        negative_votes_by_period_answer,
        negative_votes_by_period_updates,
    )

    paths = _split_shuffled(spark, odd["votes"], str(tmp_path / "parts"), parts=3)
    source, out = str(tmp_path / "source"), str(tmp_path / "state")
    _arrive(spark, paths, source, 1)
    updates = negative_votes_by_period_updates(
        stream_table(spark, f"{source}/*/*.parquet", "votes"))
    query = maintain_aggregate(updates, str(tmp_path / "ck"), out, available_now=False,
                               processing_time="1 second")
    try:
        query.processAllAvailable()
        _arrive(spark, paths, source, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    answer = negative_votes_by_period_answer(
        current_state(spark, out, KEYS["negative_votes_by_period"]), odd["posts"])
    assert answer.collect() == negative_votes_by_period(odd["posts"], odd["votes"]).collect()


def test_a_batch_rerun_after_a_stop_does_not_double_count(spark, tmp_path, odd):
    import os

    source = str(tmp_path / "source")
    parts = _split_shuffled(spark, odd["posts"], str(tmp_path / "parts"), parts=2)
    _arrive(spark, parts, source, 2)
    work = tmp_path / "work"
    posts_per_year_stream(spark, f"{source}/*/*.parquet", str(work), 1).collect()
    # Stop after the last batch wrote its output but before it was committed.
    commits = work / "checkpoint" / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    os.remove(last)
    crc = commits / f".{last.name}.crc"
    if crc.exists():
        os.remove(crc)
    again = posts_per_year_stream(spark, f"{source}/*/*.parquet", str(work), 1)
    assert _bag(again) == _bag(posts_per_year(odd["posts"]))


def test_snapshots_keep_the_answer_and_survive_a_rerun(spark, tmp_path, odd):
    import os

    from forumlens.streaming.incremental import current_state, maintain_aggregate, stream_table
    from forumlens.streaming.report_streams import (
        KEYS,
        negative_votes_by_period_answer,
        negative_votes_by_period_updates,
    )

    paths = _split_shuffled(spark, odd["votes"], str(tmp_path / "parts"), parts=5)
    source, out, ck = str(tmp_path / "source"), str(tmp_path / "state"), tmp_path / "ck"
    keys = KEYS["negative_votes_by_period"]
    expected = negative_votes_by_period(odd["posts"], odd["votes"]).collect()

    def run():
        updates = negative_votes_by_period_updates(
            stream_table(spark, f"{source}/*/*.parquet", "votes", max_files_per_trigger=1))
        maintain_aggregate(updates, str(ck), out, keys=keys, snapshot_every=2)
        return negative_votes_by_period_answer(current_state(spark, out, keys), odd["posts"])

    _arrive(spark, paths, source, 3)
    run().collect()
    _arrive(spark, paths, source, 5)
    assert run().collect() == expected
    assert os.path.isdir(f"{out}/snapshots/batch=2") and os.path.isdir(f"{out}/snapshots/batch=4")
    # Stop after snapshot batch 4 was written but before it was committed.
    commits = ck / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    os.remove(last)
    crc = commits / f".{last.name}.crc"
    if crc.exists():
        os.remove(crc)
    assert run().collect() == expected


def test_after_batch_hook_refreshes_a_stored_answer(spark, tmp_path, odd):
    from forumlens.streaming.incremental import current_state, maintain_aggregate, stream_table
    from forumlens.streaming.report_streams import KEYS, posts_per_year_answer, posts_per_year_updates

    paths = _split_shuffled(spark, odd["posts"], str(tmp_path / "parts"), parts=3)
    source, out, answer = str(tmp_path / "source"), str(tmp_path / "state"), str(tmp_path / "answer")
    _arrive(spark, paths, source, 3)
    keys = KEYS["posts_per_year"]

    def refresh(batch_id):
        posts_per_year_answer(current_state(spark, out, keys)).write.mode("overwrite").parquet(answer)

    updates = posts_per_year_updates(stream_table(spark, f"{source}/*/*.parquet", "posts", 1))
    maintain_aggregate(updates, str(tmp_path / "ck"), out, keys=keys, after_batch=refresh)
    assert _bag(spark.read.parquet(answer)) == _bag(posts_per_year(odd["posts"]))
