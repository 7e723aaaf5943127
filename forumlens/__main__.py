"""Command line: run jobs over a table folder, convert a CSV export, run SQL,
or keep a report answer current over a stream.

    python -m forumlens list
    python -m forumlens run NAME TABLES_DIR [--out PATH] [--show N]
    python -m forumlens report TABLES_DIR OUT_DIR
    python -m forumlens convert EXPORT_DIR OUT_DIR CHECKPOINT_DIR
    python -m forumlens sql TABLES_DIR "SELECT ..."
    python -m forumlens stream NAME SOURCE WORK_DIR --tables TABLES_DIR [--once]
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from forumlens.catalog import JOBS

    parser = argparse.ArgumentParser(prog="forumlens")
    parser.add_argument("--large-data", action="store_true",
                        help="wide adaptive shuffles and RocksDB state for very large inputs")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run a job and show or store its answer")
    run.add_argument("name", choices=sorted(JOBS), metavar="NAME")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the answer here as Parquet")
    run.add_argument("--show", type=int, default=20)
    rep = sub.add_parser("report", help="write the five report answers")
    rep.add_argument("tables_dir")
    rep.add_argument("out_dir")
    conv = sub.add_parser("convert", help="convert a gzip CSV export (resumable)")
    conv.add_argument("export_dir")
    conv.add_argument("out_dir")
    conv.add_argument("checkpoint_dir")
    conv.add_argument("--max-files-per-trigger", type=int,
                      help="files taken at once (default: a few for every core)")
    sql = sub.add_parser("sql", help="run SQL over the five tables")
    sql.add_argument("tables_dir")
    sql.add_argument("statement")
    sql.add_argument("--out", help="folder to write the whole answer to, as Parquet")
    stream = sub.add_parser("stream", help="keep one report answer current over arriving files")
    stream.add_argument("name", choices=["posts_per_year", "top_badge_per_year",
                                         "top_users_by_views", "top_questions_by_comment_score",
                                         "negative_votes_by_period"])
    stream.add_argument("source", help="folder or glob of arriving Parquet files")
    stream.add_argument("work_dir", help="shared folder for the checkpoint and state")
    stream.add_argument("--tables", help="folder with the posts and users tables")
    stream.add_argument("--once", action="store_true",
                        help="process what has arrived, show the answer and stop")
    stream.add_argument("--out", help="with --once: write the whole answer here as Parquet")
    stream.add_argument("--interval", default="1 minute")
    stream.add_argument("--answer-every", type=int, default=1,
                        help="rewrite WORK_DIR/answer every N batches while running (0: never)")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(sorted(JOBS)))
        return 0

    from forumlens.session import build_session

    spark = build_session(large_data=args.large_data)
    if args.cmd == "run":
        df = JOBS[args.name](spark, args.tables_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.cmd == "report":
        from forumlens.plans.report import write_report
        write_report(spark, args.tables_dir, args.out_dir).show(truncate=False)
    elif args.cmd == "convert":
        from forumlens.sources.csv_export import convert_export
        convert_export(spark, args.export_dir, args.out_dir, args.checkpoint_dir,
                       max_files_per_trigger=args.max_files_per_trigger).show(truncate=False)
    elif args.cmd == "sql":
        from forumlens.plans.report import sql_over_tables
        df = sql_over_tables(spark, args.tables_dir, args.statement)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(truncate=False)  # says so itself when it shows only the first rows
    elif args.cmd == "stream":
        _stream(spark, args)
    return 0


def _stream(spark, args) -> None:
    from forumlens.sources.tables import read_table
    from forumlens.streaming import report_streams as rs
    from forumlens.streaming.incremental import current_state, maintain_aggregate, stream_table

    source_table = {"posts_per_year": "posts", "top_badge_per_year": "badges",
                    "top_users_by_views": "posts", "top_questions_by_comment_score": "comments",
                    "negative_votes_by_period": "votes"}[args.name]
    updates = getattr(rs, f"{args.name}_updates")(stream_table(spark, args.source, source_table))
    keys = rs.KEYS[args.name]
    work = args.work_dir.rstrip("/")
    state, checkpoint, answer_path = f"{work}/state", f"{work}/checkpoint", f"{work}/answer"
    tables = {t: read_table(spark, args.tables, t) for t in ("posts", "users")} if args.tables else {}

    def answer():
        current = current_state(spark, state, keys)
        return {
            "posts_per_year": lambda: rs.posts_per_year_answer(current),
            "top_badge_per_year": lambda: rs.top_badge_per_year_answer(current),
            "top_users_by_views": lambda: rs.top_users_by_views_answer(current, tables["users"]),
            "top_questions_by_comment_score": lambda: rs.top_questions_by_comment_score_answer(
                current, tables["posts"], tables["users"]),
            "negative_votes_by_period":
                lambda: rs.negative_votes_by_period_answer(current, tables["posts"]),
        }[args.name]()

    def refresh(batch_id: int) -> None:
        if args.answer_every and batch_id % args.answer_every == 0:
            answer().write.mode("overwrite").parquet(answer_path)

    query = maintain_aggregate(updates, checkpoint, state, available_now=args.once,
                               processing_time=args.interval, keys=keys,
                               after_batch=None if args.once else refresh)
    if not args.once:
        query.awaitTermination()
        return
    if args.out:
        answer().write.parquet(args.out)
    else:
        answer().show(50, truncate=False)  # says so itself when it shows only the first rows


if __name__ == "__main__":
    sys.exit(main())
