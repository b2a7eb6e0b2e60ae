"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but the last are filters
that return a subset of the input rows with every column preserved. Every stage treats null text as empty, sorts null
IDs last, and returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.bpe import BytePairTokenizer, default_vocabulary_path
from tillwatch.llm.corpus import read_table, table_path
from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.exact_dedup import drop_exact_duplicates
from tillwatch.llm.queries import token_digests, train_quality_classifier
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.plans.parallel import repartition_if_few_splits
from tillwatch.session import build_session
from tillwatch.sources.storage import new_scratch_path, fingerprint_paths
from tillwatch.sources.versioned import VersionedTable


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Duplicate rows are kept or dropped together.
    """
    return train_quality_classifier(spark, sf_dir).keep_accepted(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest ID.

    Duplicate rows are collapsed into one.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster. Duplicate rows are collapsed into one."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark in ``sf_dir``.

    Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count, and digests of the tokens and the decoded text."""
    return (
        BytePairTokenizer.load(spark)
        .round_trip(docs)
        .select("doc_id", *token_digests(), "token_ids")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokenized output.

    Each stage is checkpointed as Parquet under ``output`` (by default a new directory in shared scratch storage) and
    read back by the next stage. A checkpoint from an earlier run is reused as long as its upstream input files have the
    same paths, sizes and modification times. For example, changing the benchmark reruns only the last two stages.
    """
    output = output or new_scratch_path(spark, "corpus")
    new_inputs_by_stage = {
        "quality_classifier": [
            table_path(sf_dir, "documents"),
            table_path(sf_dir, "labels"),
        ],
        "benchmark_decontamination": [table_path(sf_dir, "benchmark")],
        "bpe_encoding": [default_vocabulary_path()],
    }
    docs = repartition_if_few_splits(read_table(spark, sf_dir, "documents"), "doc_id")
    input_fingerprints = {}
    for name, stage in STAGES:
        input_fingerprints |= {
            path: fingerprint_paths(spark, path)
            for path in new_inputs_by_stage.get(name, [])
        }
        stage_table = VersionedTable(spark, f"{output}/{name}")
        checkpoint = stage_table.latest()
        if checkpoint is None or checkpoint.notes != input_fingerprints:
            checkpoint = stage_table.write(
                stage(spark, docs, sf_dir), input_fingerprints
            )
        docs = checkpoint.rows
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' results; name it again to resume",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(
            name, VersionedTable(spark, f"{args.output}/{name}").latest().rows.count()
        )


if __name__ == "__main__":
    main()
