"""Users' visits, reputation, ranks and suggestions against plain Python over the
smallest tables, and at the edges of their rules over rows made up for the tests."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from forumlens.plans import experts, visits
from forumlens.schemas import TABLES
from forumlens.sources.tables import load_tables


def made(spark, name, *rows):
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_root, request):
    return load_tables(spark, f"{data_root}/{request.param}")


def moment(text):
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?", text):
        return None
    try:
        return datetime.fromisoformat(text[:23])
    except ValueError:
        return None


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_visits(tables):
    actions = [(u, moment(d), 1) for u, d in rows(tables["posts"], "OwnerUserId", "CreationDate")]
    actions += [(u, moment(d), 0) for _, u, d in
                set(rows(tables["comments"], "Id", "UserId", "CreationDate"))]
    of_user = defaultdict(list)
    for user, at, post in actions:
        if user is not None and at:
            of_user[user].append((at, post))
    expected = []
    for user, done in of_user.items():
        done.sort()
        visit = [done[0]]
        for action in [*done[1:], (datetime.max, 0)]:
            if action[0] - visit[-1][0] > timedelta(minutes=30):
                posts = sum(p for _, p in visit)
                expected.append((user, visit[0][0].isoformat(timespec="milliseconds"),
                                 round((visit[-1][0] - visit[0][0]).total_seconds() / 60, 6),
                                 posts, len(visit) - posts))
                visit = []
            visit.append(action)
    found = visits.activity_sessions(tables["posts"], tables["comments"]).collect()
    assert sorted((r[0], r[1], round(r[2], 6), r[3], r[4]) for r in found) == sorted(expected)


def test_a_pause_of_exactly_half_an_hour_stays_in_the_visit(spark):
    posts = made(spark, "posts", *[dict(Id=i, PostTypeId=1, OwnerUserId=1, CreationDate=d) for i, d in enumerate(
        ["2020-01-01", "2020-01-01T00:30:00.0009", "2020-01-01T01:00:00.001", "2020-01-01T24:00:00",
         "2020-01-01T01:30:00.0011"])])
    found = visits.activity_sessions(posts, made(spark, "comments")).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, "2020-01-01T00:00:00.000", 30.0, 2, 0), (1, "2020-01-01T01:00:00.001", 30.0, 2, 0)]


def test_posting_around_badges(tables):
    awards = [(u, n, moment(d)) for _, u, n, d in set(rows(tables["badges"], "Id", "UserId", "Name", "Date"))]
    posted = defaultdict(list)
    for user, at in rows(tables["posts"], "OwnerUserId", "CreationDate"):
        if user is not None and moment(at):
            posted[user].append(moment(at))
    expected, month = defaultdict(lambda: [0, 0, 0]), timedelta(days=30)
    for user, name, at in awards:
        if at:
            own = expected[name]
            own[0] += 1
            own[1] += sum(timedelta(0) <= at - p < month for p in posted[user])
            own[2] += sum(timedelta(0) < p - at <= month for p in posted[user])
    found = visits.posting_around_badges(tables["badges"], tables["posts"]).collect()
    assert {r["Name"]: list(r)[1:] for r in found} == expected


def test_reputation_history(tables):
    owner = dict(rows(tables["posts"], "Id", "OwnerUserId"))
    points = Counter()
    for _, post, kind, day in set(rows(tables["votes"], "Id", "PostId", "VoteTypeId", "CreationDate")):
        if kind in (1, 2, 3) and owner.get(post) is not None and moment(day):
            points[owner[post], day[:10]] += {1: 15, 2: 10, 3: -2}[kind]
    so_far, expected = Counter(), []
    for (user, day), own in sorted(points.items(), key=lambda p: p[0][1]):
        so_far[user] += own
        expected.append((user, day, own, so_far[user]))
    # A day whose votes cancel out is still a row.
    assert sorted(tuple(r) for r in visits.reputation_history(
        tables["votes"], tables["posts"]).collect()) == sorted(expected)


def test_ranks_solve_their_equations(tables):
    posts = rows(tables["posts"], "Id", "PostTypeId", "OwnerUserId", "ParentId")
    askers = {i: u for i, kind, u, _ in posts if kind == 1 and u is not None}
    links = [(askers[parent], u) for _, kind, u, parent in posts
             if kind == 2 and u is not None and parent in askers and askers[parent] != u]
    users = sorted({u for link in links for u in link})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    passes, leaving = np.zeros((n, n)), Counter(a for a, _ in links)
    for asker, user in links:
        passes[at[user], at[asker]] += 1 / leaving[asker]
    for u in users:
        if not leaving[u]:
            passes[:, at[u]] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))
    found = {r["UserId"]: r for r in experts.expert_ranking(tables["posts"]).collect()}
    assert sorted(found) == users
    assert sum(r["Rank"] for r in found.values()) == pytest.approx(1)
    assert [found[u]["Rank"] for u in users] == pytest.approx(exact, rel=1e-3)
    answers = Counter(u for _, u in links)
    assert all(found[u]["Answers"] == answers[u] for u in users)


def test_users_who_answer_in_a_circle(spark):
    # 1 asks, 2 answers; 2 asks, 1 and 3 answer; answers to oneself don't count.
    posts = made(spark, "posts", dict(Id=1, PostTypeId=1, OwnerUserId=1), dict(Id=2, PostTypeId=1, OwnerUserId=2),
                 *[dict(Id=10 + i, PostTypeId=2, ParentId=p, OwnerUserId=u)
                   for i, (p, u) in enumerate([(1, 2), (1, 1), (2, 1), (2, 3), (1, None), (99, 4)])])
    found = {r["UserId"]: r["Rank"] for r in experts.expert_ranking(posts).collect()}
    base = (0.15 + 0.85 * found[3]) / 3
    assert found[2] == pytest.approx(base + 0.85 * found[1], rel=1e-3)
    assert found[1] == found[3] == pytest.approx(base + 0.85 * found[2] / 2, rel=1e-3)
    assert experts.expert_ranking(made(spark, "posts")).collect() == []


def test_ranks_meet_links_without_broadcasts(spark, monkeypatch):
    # User n's question is answered by users n + 1 and n + 2.
    posts = made(spark, "posts", *[dict(Id=n, PostTypeId=1, OwnerUserId=n) for n in range(1, 31)],
                 *[dict(Id=100 * i + n, PostTypeId=2, ParentId=n, OwnerUserId=n + i)
                   for n in range(1, 31) for i in (1, 2)])
    plans, store = {}, experts.stage_table

    def plan_after_run(df):
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString()

    def stage_table(df, purpose):
        plans[purpose] = plan_after_run(df)
        return store(df, purpose)

    monkeypatch.setattr(experts, "stage_table", stage_table)
    plans["result"] = plan_after_run(experts.expert_ranking(posts, error=1e6))
    for name in ("ranks", "result"):
        assert "ShuffledHashJoin" in plans[name] and "Broadcast" not in plans[name]


def test_suggestions(tables):
    posts = rows(tables["posts"], "Id", "PostTypeId", "OwnerUserId", "ParentId", "Tags", "ClosedDate", "Score")
    users = {u for u, in rows(tables["users"], "Id")}
    tags = {i: set(re.findall("<([^<>]+)>", t or "")) for i, kind, _, _, t, _, _ in posts if kind == 1}
    answers = [(parent, u, score) for _, kind, u, parent, _, _, score in posts if kind == 2]
    answered = {parent for parent, _, _ in answers}
    expected = []
    for question, kind, asker, _, _, closed, _ in posts:
        if kind == 1 and closed is None and question not in answered:
            scores = Counter()
            for parent, user, score in answers:
                if user in users and user != asker and parent in tags:
                    scores[user] += score * len(tags[parent] & tags[question])
            best = sorted((-s, u) for u, s in scores.items() if s > 0)[:5]
            expected += [(question, place, u, -s) for place, (s, u) in enumerate(best, 1)]
    found = experts.suggest_answerers(tables["posts"], tables["users"]).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_suggestions_total_only_users_who_may_be_among_the_best(spark):
    # 400 users answered on each of 6 tags, a few of them with much higher scores;
    # scores below 0 and ties occur.
    rng = np.random.default_rng(5)
    scores = {(tag, user): int(rng.pareto(1.0) * 10) - 3 for tag in "abcdef" for user in range(400)}
    sets = [(number, list(tags)) for number, tags in enumerate(["a", "ab", "bcd", "abcdef", "ef", "xa", "x"])]
    by_tag = spark.createDataFrame([(*key, score) for key, score in scores.items()],
                                   "tag string, UserId long, score long")
    found = defaultdict(dict)
    for row in experts._best_candidates(spark.createDataFrame(sets, "SetId long, tags array<string>"),
                                        by_tag, 6).collect():
        found[row["SetId"]][row["UserId"]] = row["TagScore"]
    for number, tags in sets:
        totals = {u: sum(scores.get((tag, u), 0) for tag in tags) for u in range(400)}
        best = sorted((-total, u) for u, total in totals.items() if total > 0)[:6]
        assert sorted((-total, u) for u, total in found[number].items())[:6] == best
        assert len(found[number]) < 100


def test_planted_circles_of_users_are_found(spark):
    rng, posts = np.random.default_rng(2), []
    for question in range(400):
        circle = question % 4
        inside = rng.integers(0, 12, 4) + 100 * circle
        posts.append(dict(Id=question, PostTypeId=1, OwnerUserId=int(inside[0])))
        for answer, user in enumerate(inside[1:]):
            if rng.random() < 0.1:
                user = 100 * rng.integers(0, 4) + rng.integers(0, 12)
            posts.append(dict(Id=1000 + 10 * question + answer, PostTypeId=2, ParentId=question,
                              OwnerUserId=int(user)))
    table = made(spark, "posts", *posts)
    found = {r["UserId"]: (r["CommunityId"], r["Members"]) for r in experts.answer_communities(table).collect()}
    assert found == {100 * c + u: (100 * c, 12) for c in range(4) for u in range(12)}
    again = experts.answer_communities(table.repartition(7)).collect()
    assert {r["UserId"]: (r["CommunityId"], r["Members"]) for r in again} == found
