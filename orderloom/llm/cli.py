"""Prepare a text corpus step by step. Each command reads Parquet and writes a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.chat import format_conversations
from orderloom.llm.corpus import STEP_SETTINGS
from orderloom.llm.decontamination import cut_contamination, drop_contaminated
from orderloom.llm.language import LanguageRules, filter_by_language
from orderloom.llm.language_model import fit_language_model
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.minhash import MinHash
from orderloom.llm.mixing import Mixture, mix_sources
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.neighbours import Index, nearest_neighbours
from orderloom.llm.repeats import remove_duplicate_substrings
from orderloom.llm.token_files import write_token_files
from orderloom.llm.toxicity import fit_toxicity
from orderloom.session import build_session, session_settings
from orderloom.sources.filesystem import FileSystem
from orderloom.workspace import temporary_steps

Command = Callable[[DataFrame, Namespace], DataFrame | None]


def languages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that are confidently in a wanted language."""
    labelled = (
        docs.sparkSession.read.parquet(options.labelled) if options.labelled else docs
    )
    return filter_by_language(
        docs, fit_language_model(labelled), LanguageRules(options.keep)
    )


def dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, MinHash(options.shingle_words))


def repeats(docs: DataFrame, options: Namespace) -> DataFrame:
    """Give each document's text without the passages that occur earlier in the corpus."""
    found = remove_duplicate_substrings(docs, options.length)
    return found.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    ).drop("kept")


def decontaminate(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop the documents that quote a benchmark, or cut out just the quoted words."""
    remove = cut_contamination if options.cut else drop_contaminated
    return remove(
        docs, docs.sparkSession.read.parquet(options.benchmark), options.window_words
    )


def toxicity(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add a toxicity score, learnt from confirmed toxic texts and the documents themselves."""
    model = fit_toxicity(
        docs.sparkSession.read.parquet(options.confirmed), docs, options.prior
    )
    return docs.withColumn("toxicity", model.score(F.col("text")))


def licenses(files: DataFrame, options: Namespace) -> DataFrame:
    """Find the licence that covers each file."""
    return scan_licenses(files)


def mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Leave documents out or repeat them until their sources have the wanted weights."""
    return mix_sources(
        docs, Mixture(dict(options.weights), options.share, options.max_copies)
    )


def tokens(docs: DataFrame, options: Namespace) -> None:
    """Write the documents as token files."""
    write_token_files(docs, options.output, options.tokenizer, options.end_id)


def chat(turns: DataFrame, options: Namespace) -> DataFrame:
    """Format conversations as training examples with loss spans."""
    return format_conversations(turns, trained_roles=options.trained_roles)


def neighbours(vectors: DataFrame, options: Namespace) -> DataFrame:
    """Find the nearest embeddings of each query."""
    queries = vectors.sparkSession.read.parquet(options.queries)
    return nearest_neighbours(vectors, queries, options.k, Index(recall=options.recall))


def source_weight(given: str) -> tuple[str, float]:
    """A source and its weight from ``SOURCE=WEIGHT``."""
    source, weight = given.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m orderloom.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def options_of(command: Command) -> Callable[..., object]:
        purpose = command.__doc__
        own = commands.add_parser(command.__name__, help=purpose, description=purpose)
        own.set_defaults(command=command)
        own.add_argument("--input", required=True, help="a Parquet file or folder")
        own.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        return own.add_argument

    option = options_of(languages)
    option("--keep", nargs="+", metavar="CODE", help="default: every known language")
    option("--labelled", help="texts with a lang to learn from; default: the input")
    options_of(dedup)("--shingle-words", type=int, default=MinHash.shingle_words)
    options_of(repeats)(
        "--length", type=int, default=100, help="the shortest repeat, in bytes"
    )
    option = options_of(decontaminate)
    option("--benchmark", required=True, help="items with an item_id and a text")
    option("--window-words", type=int, default=10)
    option("--cut", action="store_true", help="keep the rest of each document")
    option = options_of(toxicity)
    option("--confirmed", required=True, help="texts known to be toxic")
    option("--prior", type=float, required=True, help="the toxic share of the input")
    options_of(licenses)
    option = options_of(mix)
    option(
        "--weights",
        type=source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    option("--share", type=float, default=Mixture.share, help="of the input's words")
    option("--max-copies", type=int, default=Mixture.max_copies)
    option = options_of(tokens)
    option("--tokenizer", required=True, help="a JSON file of the tokenizers library")
    option("--end-id", type=int, required=True, help="the id that ends each document")
    options_of(chat)(
        "--trained-roles", nargs="+", default=["assistant"], metavar="ROLE"
    )
    option = options_of(neighbours)
    option("--queries", required=True, help="rows with a vec_id and an embedding")
    option("-k", type=int, default=10)
    option("--recall", type=float, default=Index.recall)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Its intermediate results are removed when it ends."""
    options = _build_parser().parse_args(arguments)
    spark = build_session()
    if FileSystem(spark, options.output).exists(options.output):
        raise SystemExit(f"{options.output} exists already")
    with session_settings(spark, STEP_SETTINGS), temporary_steps(spark):
        result = options.command(spark.read.parquet(options.input), options)
        if result is not None:
            result.write.parquet(options.output)
