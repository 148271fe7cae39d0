"""Command-line entry point for the corpus jobs. Spark configuration comes from ``spark-submit`` or ``--conf``."""

import argparse
from collections.abc import Sequence

from wakeline.llm import jobs
from wakeline.session import start_session
from wakeline.sources.tables import publish_table

JOBS = {
    job.__name__: job
    for job in (
        jobs.render_pages,
        jobs.predict_languages,
        jobs.classify_quality,
        jobs.minhash_near_dedup,
        jobs.suffix_array_dedup,
        jobs.lattice_likelihood,
        jobs.mix_to_weights,
        jobs.byte_bpe_round_trip,
        jobs.align_tokenizers,
        jobs.balance_shards,
        jobs.merkle_proofs,
        jobs.learned_partition_search,
        jobs.voronoi_top_k,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a job on a folder of Parquet tables, and store its result as the next version of a table of its name."""
    parser = argparse.ArgumentParser(
        prog="python -m wakeline.llm",
        description=main.__doc__,
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of those below")
    parser.add_argument(
        "tables", help="the folder that holds documents, labels, pages or embeddings"
    )
    parser.add_argument("output", help="the folder for the result")
    args = parser.parse_args(arguments)
    spark = start_session(dict(setting.split("=", 1) for setting in args.conf))
    publish_table(JOBS[args.job](spark, args.tables), f"{args.output}/{args.job}")
