"""The queries.

Each query is a function from input DataFrames to a lazy DataFrame, plus a
``*_job(spark, tables_dir)`` that binds it to a folder of stored tables.
Where an answer can be stated in plain SQL, a ``<query>.sql`` file beside
the module states it for DuckDB over the same tables; the test suite runs
both and compares the results.

Modules:

* ``posts``      -- posts per year, views per asker, top questions and users.
* ``badges``     -- badge counts, shares and each year's leading badge.
* ``comments``   -- comment score totals and the best-commented questions.
* ``votes``      -- vote periods, negative-vote rankings, bounties.
* ``answers``    -- acceptance, tags, answer counts, first-answer delay.
* ``activity``   -- monthly active users.
* ``lifecycle``  -- answer scores, edits, vote peaks, deleted accounts, account
                    age and retention.
* ``threads``    -- whole discussions; tags that go together.
* ``quality``    -- missing values, unreadable dates, repeated ids,
                    orphan references, per-user activity.
* ``cleaning``   -- clean copies of the tables, with every change reported.
* ``approx``     -- top-k answers for which an estimate would do.
* ``report``     -- the stored five-answer report, the two-form agreement
                    check and SQL over the tables.
* ``report_sql`` -- the five report answers written as Spark SQL.
"""

from importlib import resources


def answer_sql(name: str) -> str:
    """The plain-SQL statement of a query's answer, for cross-checking."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def has_answer_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
