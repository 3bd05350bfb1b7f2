"""Start a job from the command line: ``python -m shelfmend cleanup /data/catalog /data/cleaned``."""

from __future__ import annotations

import argparse

from shelfmend.plans.authors import run_author_merge
from shelfmend.plans.cleanup import run_cleanup, run_subject_import
from shelfmend.plans.delivery import run_delivery
from shelfmend.plans.export import run_book_export
from shelfmend.plans.subjects import run_subject_job
from shelfmend.session import build_session
from shelfmend.sources.versions import latest_version


def main(arguments: list[str] | None = None) -> None:
    """Run one job over ``source`` and publish its tables in ``target``."""
    parser = argparse.ArgumentParser(prog="shelfmend", description=main.__doc__)
    parser.add_argument("job", choices=("authors", "subjects", "cleanup", "import", "deliver", "export"))
    parser.add_argument("source", help="folder of a catalog's Parquet tables, or one that a job published in")
    parser.add_argument("target", help="folder to publish the new tables in")
    parser.add_argument("--split-initials", action="store_true", help="key JRR like J R R")
    parser.add_argument("--allow-repeated-labels", action="store_true", help="rename labels even if the new name is taken")
    options = parser.parse_args(arguments)
    spark = build_session()
    published = latest_version(spark, options.source)
    source = published.tables if published else options.source
    if options.job == "authors":
        run_author_merge(spark, source, options.target, split_initials=options.split_initials)
    elif options.job == "subjects":
        run_subject_job(spark, source, options.target, guard=not options.allow_repeated_labels)
    elif options.job == "cleanup":
        run_cleanup(spark, source, options.target, options.split_initials, not options.allow_repeated_labels)
    elif options.job == "import":
        run_subject_import(spark, source, options.target)
    elif options.job == "deliver":
        run_delivery(spark, source, options.target)
    else:
        run_book_export(spark, source, options.target)


if __name__ == "__main__":
    main()
