"""Tests for the LLM data CLI. All texts, chat turns and insults are synthetic."""

import os
from itertools import count

import pytest

from orderloom.llm import cli, queries
from orderloom.llm.license_templates import TEMPLATES
from orderloom.llm.token_files import read_token_files
from tests.llm.texts import make_documents, random_text
from tests.support import assert_same_rows


@pytest.fixture
def new_path(tmp_path):
    return (str(tmp_path / f"table{i}") for i in count()).__next__


@pytest.fixture
def table(spark, new_path):
    def write_table(*rows_and_schema):
        make_documents(spark, *rows_and_schema).write.parquet(path := new_path())
        return path

    return write_table


@pytest.fixture
def run(spark, new_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, input_path, *options, read=spark.read.parquet):
        cli.main(
            [
                command,
                "--input",
                input_path,
                "--output",
                output_path := new_path(),
                *options,
            ]
        )
        return read(output_path)

    return run_command


def test_removes_duplicates_repeated_passages_and_contamination(run, table):
    passage = random_text(1, 60)
    contaminated = "Quoted: nine ten. Done."
    docs = table([(1, passage), (2, f"{passage} more"), (3, contaminated)])
    benchmark = table([(1, "Nine ten")], "item_id long, text string")
    assert_same_rows(run("dedup", docs).select("doc_id"), [(1,), (3,)])
    deduplicated = run("repeats", docs).select("text")
    assert_same_rows(deduplicated, [(passage,), (" more",), (contaminated,)])
    decontaminated = run("decontaminate", docs, "--benchmark", benchmark, "--cut")
    assert decontaminated.filter("doc_id = 3").first().text == "Quoted: Done."


def test_documents_are_filtered_mixed_and_tokenized(spark, run, table):
    rows = [(1, "the other thing", "en", "web"), (2, "schön und gut", "de", "books")]
    docs = table(rows, "doc_id long, text string, lang string, source string")
    assert_same_rows(run("languages", docs, "--keep", "de").select("doc_id"), [(2,)])
    assert_same_rows(
        run("mix", docs, "--weights", "web=1").select("doc_id"), [(1,), (1,)]
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)
    options = "--tokenizer", tokenizer_path, "--end-id", "2"
    tokenized = run(
        "tokens", docs, *options, read=lambda path: read_token_files(spark, path)
    )
    assert_same_rows(tokenized.select("doc_id", "start"), [(1, 0), (2, 4)])


def test_scores_toxicity_and_detects_licenses(run, table):
    toxic_rows = [(i, "you grobnik") for i in range(30)]
    docs = table([*toxic_rows, *((i, "thank you") for i in range(30, 150))])
    scored = run(
        "toxicity", docs, "--confirmed", table(toxic_rows[:20]), "--prior", "0.2"
    )
    assert_same_rows(
        scored.filter("toxicity > 0.5").select("doc_id", "text"), toxic_rows
    )
    license_name, notice = TEMPLATES[0]
    rows = [(1, "a/LICENSE", notice), (2, "a/b/c.txt", "text")]
    files = table(rows, "doc_id long, path string, text string")
    assert_same_rows(
        run("licenses", files).select("license"), [(license_name,), (license_name,)]
    )


def test_formats_conversations_and_finds_nearest_neighbours(run, table):
    turns = table(
        [(1, 0, "user", "hi")], "conv_id long, turn long, role string, text string"
    )
    assert run("chat", turns).first().formatted == "<s>[INST] hi [/INST]"
    vectors = table(
        [(1, [1.0]), (2, [3.0]), (3, [4.0])], "vec_id long, embedding array<double>"
    )
    neighbours = run("neighbours", vectors, "--queries", vectors, "-k", "1")
    assert_same_rows(neighbours.select("query_id", "vec_id"), [(1, 2), (2, 3), (3, 2)])


def test_fails_fast_when_output_exists(run, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        cli.main(["dedup", "--input", "missing", "--output", str(tmp_path)])
