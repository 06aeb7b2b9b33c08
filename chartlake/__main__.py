"""Command line: run one layer, or all three in order.

    python -m chartlake bronze --input LANDING --output BRONZE [--checkpoint DIR] [--seed STORE_DIR]
    python -m chartlake silver --input BRONZE --output SILVER [--checkpoint DIR]
    python -m chartlake gold --input SILVER --chart-data-output P --artist-data-output P
                                   --song-data-output P --relationship-data-output P [--checkpoint DIR]
    python -m chartlake pipeline --input LANDING --root LAKE [--seed STORE_DIR]
    python -m chartlake history --input EXPORT_CSV --output BRONZE

``--key`` (bronze, pipeline) and ``--cluster-by`` (all layers) take column names separated by
commas and apply to tables that do not exist yet.  Each layer drains the input that is available and stops.  Bad arguments exit with
status 2; a failed layer exits with an error.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="chartlake")
    sub = p.add_subparsers(dest="layer", required=True)
    b = sub.add_parser("bronze", help="landing CSV files to the bronze table")
    b.add_argument("--input", required=True)
    b.add_argument("--output", required=True)
    b.add_argument("--checkpoint")
    b.add_argument("--seed", help="folder whose chart_store.parquet is the initial bronze content")
    b.add_argument("--max-files-per-trigger", type=int)
    s = sub.add_parser("silver", help="bronze table to the silver table")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint")
    g = sub.add_parser("gold", help="silver table to the four gold tables")
    g.add_argument("--input", required=True)
    for name in ("chart", "artist", "song", "relationship"):
        g.add_argument(f"--{name}-data-output", required=True)
    g.add_argument("--checkpoint")
    a = sub.add_parser("pipeline", help="bronze, silver and gold in order")
    a.add_argument("--input", required=True)
    a.add_argument("--root", required=True)
    a.add_argument("--seed")
    h = sub.add_parser("history", help="first load of bronze from one large CSV export")
    h.add_argument("--input", required=True)
    h.add_argument("--output", required=True)
    columns = lambda text: tuple(text.split(","))
    for layer in (b, a):
        layer.add_argument("--key", type=columns, help="merge key of the chart tables")
    for layer in (b, s, g, a):
        layer.add_argument("--cluster-by", type=columns, default=(), help="columns that new chart tables are clustered by")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    from chartlake.sources import split_csv
    from chartlake.sources.lake import stored_bronze
    from chartlake.streaming import layers

    spark = SparkSession.builder.appName(f"chartlake-{args.layer}").getOrCreate()
    seed = stored_bronze(spark, args.seed) if getattr(args, "seed", None) else None
    if args.layer == "bronze":
        layers.run_bronze(spark, args.input, args.output, args.checkpoint, seed=seed,
                          max_files_per_trigger=args.max_files_per_trigger or layers.FILES_PER_BATCH,
                          keys=args.key, cluster_by=args.cluster_by)
    elif args.layer == "silver":
        layers.run_silver(spark, args.input, args.output, args.checkpoint, cluster_by=args.cluster_by)
    elif args.layer == "gold":
        outputs = {n: getattr(args, f"{n}_data_output") for n in ("chart", "artist", "song", "relationship")}
        layers.run_gold(spark, args.input, outputs, args.checkpoint, cluster_by=args.cluster_by)
    elif args.layer == "history":
        split_csv.load_history(spark, args.input, args.output)
    else:
        layers.run_pipeline(spark, args.input, args.root, seed=seed, keys=args.key, cluster_by=args.cluster_by)
    return 0


if __name__ == "__main__":
    sys.exit(main())
