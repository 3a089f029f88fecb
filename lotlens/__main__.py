"""Command line: ``spark-submit -m lotlens <job> ...`` or ``python -m lotlens <job> ...``.

Every job reads from the paths it is given and writes a new version of its output folder
(see ``lotlens.sources.versions``); nothing is deleted.
"""

from __future__ import annotations

import argparse
import sys

from lotlens.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lotlens", description=__doc__)
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="job", required=True)

    i = sub.add_parser("ingest", help="convert a raw CSV scrape to a Parquet listing table (seven typed columns)")
    i.add_argument("--csv", required=True)
    i.add_argument("--out", required=True)

    c = sub.add_parser("clean", help="clean raw listings, write them as CSV, print the quality profile")
    c.add_argument("--listings", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--format", default="parquet", choices=["parquet", "csv"])

    for name in ("model-report", "market-report"):
        r = sub.add_parser(name, help=f"write the full {name.replace('-', ' ')}")
        r.add_argument("--listings", required=True)
        r.add_argument("--out", required=True)
        r.add_argument("--format", default="parquet", choices=["parquet", "csv", "extract"],
                       help="raw listings as Parquet or CSV, or an extract written by the extracts job")
        r.add_argument("--text", action="store_true", help="write one formatted text line per group")
        if name == "market-report":
            r.add_argument("--edges", default="middle", choices=["middle", "up", "down"],
                           help="band of a price of exactly 20000 or 50000")
            r.add_argument("--words", default="content", choices=["content", "space", "ascii"], help="word rule")

    e = sub.add_parser("extracts", help="write the model and market CSV extracts of cleaned listings")
    e.add_argument("--listings", required=True)
    e.add_argument("--model-out", required=True)
    e.add_argument("--market-out", required=True)

    s = sub.add_parser("subsets", help="write nested 10/30/50/70 %% benchmark subsets of the market extract")
    s.add_argument("--listings", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--seed", type=int, default=42)

    a = sub.add_parser("store-model", help="store the model report partials of cleaned listings")
    a.add_argument("--listings", required=True)
    a.add_argument("--report", required=True)
    m = sub.add_parser("append-delivery", help="merge a new delivery into a stored model report")
    m.add_argument("--delivery", required=True)
    m.add_argument("--report", required=True)

    st = sub.add_parser("stream", help="keep cleaning, funnel and reports up to date from arriving deliveries")
    st.add_argument("--source", required=True, help="folder or glob where delivery files land")
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    st.add_argument("--files-per-batch", type=int, help="delivery files read per micro-batch (default: as many as hold 512 MB)")

    v = sub.add_parser("market-version", help="write the market report of extract text files under one rule set")
    v.add_argument("--files", required=True, help="folder of market extract text files")
    v.add_argument("--version", required=True, choices=["script", "rdd", "sql"])
    v.add_argument("--out", required=True)

    u = sub.add_parser("update-listings", help="merge a delivery into the stored table of current listings")
    u.add_argument("--delivery", required=True)
    u.add_argument("--table", required=True)

    n = sub.add_parser("intake", help="take in a delivery: rejects apart, listings and model report brought up to date")
    n.add_argument("--delivery", required=True)
    n.add_argument("--out", required=True, help="folder of the outputs rejects, listings and model_report")

    w = sub.add_parser("latest", help="print the folder that holds the newest version of an output")
    w.add_argument("--out", required=True)

    q = sub.add_parser("quarantine", help="split market extract lines into records and rejected lines")
    q.add_argument("--tables", required=True, help="folder holding extract_lines.parquet")
    q.add_argument("--records-out", required=True)
    q.add_argument("--rejects-out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    """Run one job from command-line arguments."""
    args = _parser().parse_args(argv)
    spark = build_session(args.master, f"lotlens-{args.job}")
    from lotlens.operators import cleaning
    from lotlens.plans import batches, extracts, reports, subsets
    from lotlens.sources.tables import read_listings

    if args.job == "ingest":
        from lotlens.sources.versions import write_version
        print(write_version(read_listings(spark, args.csv, "csv"), args.out))
    elif args.job == "clean":
        from lotlens.plans.cleaning import run_cleaning
        run_cleaning(spark, args.listings, args.out, args.format).show(30, truncate=False)
    elif args.job == "model-report":
        print(reports.run_model_report(spark, args.listings, args.out, args.format, args.text))
    elif args.job == "market-report":
        from lotlens.functions import text
        rule = {"content": text.CONTENT_RULE, "space": text.SPACE_RULE, "ascii": text.ASCII_RULE}[args.words]
        print(reports.run_market_report(spark, args.listings, args.out, args.format, args.text, args.edges, rule))
    elif args.job == "extracts":
        cleaned = cleaning.clean_listings(read_listings(spark, args.listings))
        batches.run_prepare_extracts(cleaned, args.model_out, args.market_out).show()
    elif args.job == "subsets":
        extract = cleaning.clean_listings(read_listings(spark, args.listings)).select(
            "city", "daysonmarket", "description", "price", "year")
        print(subsets.run_benchmark_subsets(extract, args.out, args.seed))
    elif args.job == "store-model":
        print(batches.store_model_partials(cleaning.clean_listings(read_listings(spark, args.listings)), args.report))
    elif args.job == "append-delivery":
        print(batches.run_append_delivery(spark, args.delivery, args.report))
    elif args.job == "stream":
        from lotlens.streaming import listings as S
        now, per = not args.continuous, args.files_per_batch
        started = [S.start_clean_stream(spark, args.source, f"{args.out}/cleaned", args.checkpoint, now, per),
                   S.start_funnel_stream(spark, args.source, f"{args.out}/funnel", args.checkpoint, now, per),
                   S.start_model_report_stream(spark, args.source, f"{args.out}/model", args.checkpoint, now, per),
                   S.start_market_report_stream(spark, args.source, f"{args.out}/market", args.checkpoint, now, per)]
        for query in started:
            S.run_to_end(query)
    elif args.job == "market-version":
        from lotlens.sources.lines import read_text_lines
        print(extracts.run_market_version(read_text_lines(spark, args.files), args.version, args.out))
    elif args.job == "update-listings":
        from lotlens.plans.history import run_update_listings
        print(run_update_listings(spark, args.delivery, args.table))
    elif args.job == "intake":
        from lotlens.plans.intake import run_delivery_intake
        run_delivery_intake(spark, args.delivery, args.out).orderBy("make_name", "model_name").show(100, truncate=False)
    elif args.job == "latest":
        from lotlens.sources.versions import latest_version
        print(latest_version(spark, args.out) or f"nothing written under {args.out}")
    elif args.job == "quarantine":
        extracts.run_line_quarantine(spark, args.tables, args.records_out, args.rejects_out).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
