"""Build packed training sequences from raw documents: quality rules, toxicity filtering, deduplication, packing.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and
`labels` tables. Each stage's output is checkpointed as Parquet and read back by the next, so losing an
executor requires recomputing at most part of one stage.

Null text is treated as empty, so the quality rules reject it. Null and duplicate keys are allowed, duplicate rows
are deduplicated, extra columns pass through all but the last stage, and empty input produces no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from classmill import storage
from classmill.llm import near_duplicates, quality_rules, queries, toxicity
from classmill.session import session_builder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the current rule policy accepts."""
    return quality_rules.filter_by_policy(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return near_duplicates.drop_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per segment with its token IDs and position."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Outputs are written to `<folder>/<stage>`, by default in a new shared directory. Pass the directory
    of an interrupted run on the same input to resume after its last completed stage.
    """
    folder = folder or storage.make_unique_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{folder}/{name}"
        if not storage.exists(spark, output_path):
            with storage.staged(spark, output_path) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of the documents and labels tables")
    parser.add_argument(
        "output_dir", help="folder for the stages' outputs; name it again to resume"
    )
    args = parser.parse_args()
    packed_df = run(session_builder().getOrCreate(), args.data_dir, args.output_dir)
    packed_df.selectExpr(
        "count_if(start = 0) AS documents", "count_if(offset = 0) AS sequences"
    ).show()


if __name__ == "__main__":
    main()
