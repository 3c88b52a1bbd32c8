"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is staged as Parquet in the
shared directory set by ``spark.checkpoint.dir`` and read back, so losing an executor recomputes at
most part of one stage. An empty input passes through all stages and produces no rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfstat.llm import stages
from shelfstat.llm.packing import assemble_sequences
from shelfstat.llm.tables import load_with_parallelism
from shelfstat.session import build_session
from shelfstat.sources import scratch

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_dedup", stages.remove_near_copies),
    ("substring_dedup", stages.remove_shared_passages),
    ("mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed pieces."""
    docs = load_with_parallelism(spark, data_dir, "documents")
    for _, stage_fn in STAGES:
        docs = scratch.stage_as_parquet(stage_fn(spark, docs, data_dir)).frame
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write padded sequences to a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args, spark = parser.parse_args(), build_session()
    with scratch.scratch_scope(spark):
        sequences = assemble_sequences(
            run(spark, args.data_dir), stages.SEQUENCE_TOKENS
        )
        sequences.write.parquet(args.output)


if __name__ == "__main__":
    main()
