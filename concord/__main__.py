"""Command line: create or drop a store, load admissions, resolve, profile.

    python -m concord create-store --store ROOT --vocabulary FILE.csv
    python -m concord drop-store --store ROOT
    python -m concord ingest-admissions --store ROOT --apc PATH
    python -m concord ingest-feeds --store ROOT --tables DIR
    python -m concord reconcile --store ROOT --tables DIR --out PATH
    python -m concord release --store ROOT --tables DIR --out PATH
    python -m concord resolve --store ROOT --out PATH
    python -m concord profile --tables DIR --out PATH

``--database`` names the catalog database (default ``concord``);
``--master`` is passed to the session builder when given.
"""

from __future__ import annotations

import argparse
import json
import sys

from concord import schemas
from concord.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="concord", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--master")
    p.add_argument("--shared-folder", help="spark.checkpoint.dir, where the cluster sets none")
    p.add_argument("--database", default="concord")
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("create-store", help="create an empty store and seed its vocabulary")
    c.add_argument("--store", required=True)
    c.add_argument("--vocabulary", required=True, help="headed CSV: concept_code,codesystem,description")
    d = sub.add_parser("drop-store", help="remove the store's tables and view")
    d.add_argument("--store", required=True)
    i = sub.add_parser("ingest-admissions", help="load admission episodes into the store")
    i.add_argument("--store", required=True)
    i.add_argument("--apc", required=True, help="Parquet file or folder of admission episodes")
    for name, text in (("ingest-feeds", "load every raw feed into the store"),
                       ("reconcile", "write what only the feeds or only the store hold"),
                       ("release", "publish all participants with their resolved code")):
        a = sub.add_parser(name, help=text)
        a.add_argument("--store", required=True)
        a.add_argument("--tables", required=True, help="folder of <table>.parquet feeds")
        if name != "ingest-feeds":
            a.add_argument("--out", required=True)
    r = sub.add_parser("resolve", help="write one resolved code per participant")
    r.add_argument("--store", required=True)
    r.add_argument("--out", required=True)
    f = sub.add_parser("profile", help="write the ten source-profiling tables")
    f.add_argument("--tables", required=True, help="folder of <table>.parquet feeds")
    f.add_argument("--emergency", help="Parquet file or folder of emergency attendances to count")
    f.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master, shared_folder=args.shared_folder)
    from concord.sources import store as st
    if args.command == "create-store":
        vocab = spark.read.csv(args.vocabulary, header=True, schema=schemas.VOCABULARY_FILE)
        _, n = st.create_store(spark, st.Store(args.store, args.database), vocab)
        print(json.dumps({"store": args.store, "concepts": n}))
    elif args.command == "drop-store":
        dropped = st.drop_store(spark, st.Store(args.store, args.database)).collect()
        print(json.dumps({"dropped": [r["name"] for r in dropped]}))
    elif args.command == "ingest-admissions":
        from concord.plans.ingest import ingest_admissions
        store = st.open_store(spark, st.Store(args.store, args.database))
        apc = spark.read.schema(schemas.APC).parquet(args.apc)
        result = ingest_admissions(spark, store, apc)
        print(json.dumps({"run_id": result.run_id, "appended": result.appended.count(),
                          "quarantined": result.quarantined.count()}))
    elif args.command == "ingest-feeds":
        from concord import jobs
        from concord.plans.ingest import ingest_reports
        store = st.open_store(spark, st.Store(args.store, args.database))
        result = ingest_reports(spark, store, jobs.raw_reports(spark, args.tables))
        print(json.dumps({"run_id": result.run_id, "appended": result.appended.count(),
                          "quarantined": result.quarantined.count()}))
    elif args.command == "reconcile":
        from concord import jobs
        from concord.plans.reconcile import reconcile
        store = st.open_store(spark, st.Store(args.store, args.database))
        stored = store.read(spark, "reported_ethnicity")
        tasks = jobs.report_tasks(spark, args.tables, stored)
        result = reconcile(jobs.raw_reports(spark, args.tables, tasks), stored,
                           store.read(spark, "concept"), f"{args.out}/all", tasks)
        result.differences.write.parquet(f"{args.out}/differences")
        print(json.dumps([r.asDict() for r in result.totals.collect()]))
    elif args.command == "release":
        from concord.plans.release import release_participants
        from concord.sources.tables import read_table
        from concord.sources.versions import publish_version
        store = st.open_store(spark, st.Store(args.store, args.database))
        rows = release_participants(
            *[store.read(spark, t) for t in ("participant", "reported_ethnicity", "concept")],
            read_table(spark, args.tables, "ethnicity_category"))
        print(json.dumps({"version": publish_version(rows, args.out)}))
    elif args.command == "resolve":
        from concord.operators.resolve import resolve_best
        store = st.open_store(spark, st.Store(args.store, args.database))
        resolve_best(store.read(spark, "reported_ethnicity"),
                     store.read(spark, "concept")).write.parquet(args.out)
    elif args.command == "profile":
        from concord import jobs
        from concord.plans.profile_report import write_report
        emergency = spark.read.schema(schemas.AE).parquet(args.emergency) if args.emergency else None
        write_report(jobs.profile_report(spark, args.tables, emergency), args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
