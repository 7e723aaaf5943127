"""forumlens: Spark jobs over a question-and-answer site's data export.

The export has five tables -- posts, users, comments, votes and badges --
delivered as gzip CSV files and stored here as Parquet.  The library loads
them, answers the site's standing analytic questions (posts per year, most
viewed askers, the leading badge of each year, the questions with the best
comment scores, and negative votes around 2019-2021), keeps those answers
current over streams, and checks the data's quality and the agreement of
independently written forms of each answer.

Every job is a declarative DataFrame or Spark SQL plan, so Catalyst prunes
columns, pushes filters into the Parquet scan and picks join strategies, and
adaptive execution re-plans with the sizes it sees at run time.

Layout:

* ``schemas``      -- the five declared table schemas.
* ``functions``    -- column expressions: date validation, years, vote periods.
* ``sources``      -- stored-table loading and the CSV export ingestion.
* ``operators``    -- reusable DataFrame operators (joins, pivots, top-k,
                      table comparison).
* ``plans``        -- the queries, one function per answer, plus their jobs.
* ``streaming``    -- the answers kept current over arriving rows.
* ``catalog``      -- every job by name; ``python -m forumlens`` runs them.
* ``session``      -- session settings for large inputs and the shared
                      checkpoint folder.
"""

__version__ = "0.1.0"
