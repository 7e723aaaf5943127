"""Vote bursts against plain Python, with votes arriving in any order."""

import random
from collections import defaultdict
from datetime import date, timedelta

from forumlens.schemas import TABLES
from forumlens.streaming.vote_bursts import vote_burst_stream


def plain_bursts(votes):
    days = defaultdict(lambda: defaultdict(set))
    for v in votes:
        if v["VoteTypeId"] in (3, 4, 12) and v["CreationDate"][:2] == "20":
            days[v["PostId"]][date.fromisoformat(v["CreationDate"][:10])].add(v["Id"])
    found = set()
    for post, cast in days.items():
        def week(day):
            return sum(len(cast.get(day - timedelta(n), ())) for n in range(7))
        found |= {(post, str(day), week(day)) for day in cast if week(day) >= 5 > week(day - timedelta(1))}
    return found


def test_bursts_are_alerted_once_whatever_the_order(spark, tmp_path):
    rng = random.Random(8)
    # Made-up votes on three posts.
    votes = [dict(Id=i, PostId=rng.choice([1, 1, 1, 2, 3]), VoteTypeId=rng.choice([2, 3, 3, 4, 12]),
                  CreationDate=rng.choice([f"2020-0{rng.randrange(1, 4)}-{rng.randrange(1, 29):02d}"] * 30
                                          + ["unknown"])) for i in range(120)]
    arriving = votes + rng.sample(votes, 20)
    rng.shuffle(arriving)
    source, work = tmp_path / "votes", str(tmp_path / "work")

    def arrive(part, name):
        rows = [tuple(v.get(c) for c in TABLES["votes"].names) for v in part]
        spark.createDataFrame(rows, TABLES["votes"]).coalesce(1).write.parquet(str(source / name))

    for n in range(3):
        arrive(arriving[n::4], f"part{n}")
    first = vote_burst_stream(spark, str(source / "*"), work, max_files_per_trigger=1)
    assert {tuple(r) for r in first.collect()} == plain_bursts(arriving[0::4] + arriving[1::4] + arriving[2::4])
    arrive(arriving[3::4], "part3")
    last = {tuple(r) for r in vote_burst_stream(spark, str(source / "*"), work).collect()}
    assert last == plain_bursts(votes) and last
    alerts = [(r["PostId"], r["Day"]) for r in spark.read.parquet(f"{work}/alerts").collect()]
    assert {(post, day) for post, day, _ in last} <= set(alerts)
    again = vote_burst_stream(spark, str(source / "*"), work)   # nothing new
    assert {tuple(r) for r in again.collect()} == last
    assert spark.read.parquet(f"{work}/alerts").count() == len(alerts)
