"""Run one corpus operator on the tables in a folder, and write its result as Parquet."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from floortally.llm.chat import format_conversations
from floortally.llm.chat_layouts import normalize_turns
from floortally.llm.decontamination import find_contamination, remove_contamination
from floortally.llm.jaccard_join import deduplicate_by_class, similarity_classes
from floortally.llm.katz import fit_katz, score_documents
from floortally.llm.lines import apply_line_bitmaps, keep_bitmaps
from floortally.llm.mixing import Recipe, mix_sources, join_mixture_documents
from floortally.llm.pii import pseudonymize_pii
from floortally.llm.quality import fit_quality, filter_by_quality
from floortally.llm.queries import MIN_QUALITY, SURROGATE_KEY_SETTING, read_table
from floortally.llm.substrings import remove_repeated_spans
from floortally.llm.top_k import top_inner_products
from floortally.llm.vocabulary import encode
from floortally.session import build_session

COMMANDS = {
    "passages": "documents without their repeated passages",
    "near-copies": "one document of each group of near copies",
    "decontaminate": "documents without their passages of the benchmark table",
    "search": "the ten best embeddings for each row of the queries table",
    "score": "each document's log probability under a trigram model of all",
    "lines": "documents without their shared lines",
    "surrogates": f"documents with personal data replaced, by the key in {SURROGATE_KEY_SETTING}",
    "quality": "the documents that a classifier of the labels table accepts",
    "chats": "training text and loss masks for the JSON chat_records table",
    "mix": "the documents of a mixture, by --recipe",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m floortally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, summary in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary)
        subparser.add_argument(
            "--source", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    subparsers.choices["mix"].add_argument(
        "--recipe", type=Recipe.from_json, default=Recipe(), help="a JSON object"
    )
    args = parser.parse_args(argv)
    _run_command(args, partial(read_table, build_session(), args.source)).write.parquet(
        args.output
    )


def _run_command(
    args: argparse.Namespace, load_table: Callable[[str], DataFrame]
) -> DataFrame:
    if args.command == "search":
        return top_inner_products(load_table("queries"), load_table("embeddings"))
    if args.command == "chats":
        return format_conversations(normalize_turns(load_table("chat_records")))
    docs = load_table("documents")
    match args.command:
        case "passages":
            return remove_repeated_spans(docs)
        case "near-copies":
            return deduplicate_by_class(docs, similarity_classes(docs))
        case "decontaminate":
            return remove_contamination(
                docs, find_contamination(docs, load_table("benchmark"))
            )
        case "score":
            corpus = encode(docs)
            return score_documents(fit_katz(corpus), corpus)
        case "lines":
            return apply_line_bitmaps(docs, keep_bitmaps(docs))
        case "surrogates":
            return pseudonymize_pii(
                docs, docs.sparkSession.conf.get(SURROGATE_KEY_SETTING).encode()
            )
        case "quality":
            return filter_by_quality(
                docs, fit_quality(docs, load_table("labels")), MIN_QUALITY
            )
    return join_mixture_documents(docs, mix_sources(docs, args.recipe))


if __name__ == "__main__":
    main()
