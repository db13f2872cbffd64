"""Program that scores transaction files as they are moved into a folder.

    PYTHONPATH=. spark-submit --conf spark.checkpoint.dir=DIR fraudlens/streaming/score_folder.py --files DIR --out DIR --model DIR

``--files`` is the folder that holds ``incoming/``, which is created if it is missing, ``--model`` one that
``save_model`` wrote. ``log/`` in ``--out`` has one row for each delivered file.
All folders must be on storage that every executor reaches. The job runs until it is stopped, or
with ``--once`` until the files present are done. Started again with the same ``--out``, it goes on
where it ended.
"""

from __future__ import annotations

import argparse
import posixpath
from collections.abc import Sequence

from fraudlens.model.training import load_model
from fraudlens.session import build_session
from fraudlens.sources.inbox import inbox_lines_from_folder
from fraudlens.sources.stored import make_folder
from fraudlens.streaming.inbox_job import start_inbox_job


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Score transaction files moved into a folder.")
    parser.add_argument("--files", required=True, help="folder that holds the accepted folder")
    parser.add_argument("--out", required=True, help="folder for predictions, status and rejects")
    parser.add_argument("--model", required=True, help="folder of a saved model")
    parser.add_argument("--accepted", default="incoming", help="folder in --files whose .csv files are scored")
    parser.add_argument("--every", default="30 seconds", help="time between looks at the folder")
    parser.add_argument("--once", action="store_true", help="stop when the files present are done")
    options = parser.parse_args(arguments)

    spark = build_session("score-folder")
    model, meta = load_model(spark, options.model)
    make_folder(spark, posixpath.join(options.files, options.accepted))
    lines = inbox_lines_from_folder(spark, options.files)
    start_inbox_job(spark, lines, options.out, model, meta, options.accepted, options.once,
                    options.every).awaitTermination()


if __name__ == "__main__":
    main()
