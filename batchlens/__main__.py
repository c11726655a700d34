"""Run a job over a folder of tables, or over text files: ``python -m batchlens JOB PATH... [--out PATH] [--show N]``.

``python -m batchlens --list`` names the jobs.  Keyword parameters of a job
(``--param item_id=100``) are passed through as integers or floats when they
parse as such.
"""

from __future__ import annotations

import argparse
import inspect

from batchlens.plans import files, graph, similarity, splits, streams, summaries, weather, words
from batchlens.session import local_session

MODULES = (summaries, weather, words, graph, similarity, splits, streams, files)


def jobs() -> dict[str, object]:
    """Every function of the plan modules that takes ``(spark, folder, ...)`` or paths of text files."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            takes_paths = params[:2] == ["spark", "folder"] or module is files
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_paths:
                found[name] = fn
    return found


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m batchlens")
    parser.add_argument("job", nargs="?")
    parser.add_argument("paths", nargs="*", help="the folder of tables, or the job's text files in order")
    parser.add_argument("--out", help="write the result here as Parquet (a folder that does not exist yet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE passed to the job")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name}: {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return
    params = {k: _value(v) for k, v in (p.split("=", 1) for p in args.param)}
    spark = local_session()
    result = available[args.job](spark, *args.paths, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
