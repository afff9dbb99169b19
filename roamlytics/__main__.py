"""Run a job on text files: ``python -m roamlytics JOB --facts PATH... --lookup PATH... --out FOLDER``.

``visit_stats`` takes photo files as facts and place files as lookup; ``genre_avg_rating`` and
``genre_top_movies`` take rating files and movie files.  A path is a file or a folder, and one
given twice is read twice.  The result goes to the output folder as tab-separated text files.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from roamlytics.plans import text_jobs
from roamlytics.session import build_session


def main(arguments: Sequence[str] | None = None) -> DataFrame:
    """Run the job that the arguments name, in the active session if there is one; return its written result."""
    parser = argparse.ArgumentParser(prog="roamlytics", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["visit_stats", "genre_avg_rating", "genre_top_movies"])
    parser.add_argument("--facts", nargs="+", required=True, metavar="PATH", help="photo or rating files")
    parser.add_argument("--lookup", nargs="+", required=True, metavar="PATH", help="place or movie files")
    parser.add_argument("--out", required=True, metavar="FOLDER", help="new folder for the result")
    given = parser.parse_args(arguments)
    spark = build_session()
    if given.job == "visit_stats":
        return text_jobs.visit_stats_from_text(spark, given.facts, given.lookup, given.out)
    if given.job == "genre_avg_rating":
        return text_jobs.genre_avg_rating_from_text(spark, given.lookup, given.facts, given.out)
    return text_jobs.genre_top_movies_from_text(spark, given.lookup, given.facts, given.out)


if __name__ == "__main__":
    main()
