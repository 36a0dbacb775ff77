"""Turn raw documents into packed training sequences: filter, deduplicate, mask secrets, pack."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm import stages
from tickerloom.llm.packing import assemble_sequences
from tickerloom.llm.queries import read_corpus
from tickerloom.session import ScratchSpace, build_session

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("simhash_near_dedup", stages.keep_one_near_copy),
    ("secret_scans", stages.mask_secrets),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    scratch = ScratchSpace(spark)
    df = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        df = scratch.materialize(stage(spark, df, sf_dir), name)
        scratch.release(keep_latest=1)
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.data)).write.parquet(options.output)
